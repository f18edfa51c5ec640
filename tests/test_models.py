"""Tests for jobs with no single correct output, using reference fits and holdout accuracy. All data is synthetic."""

import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import (
    as_dicts,
    assert_same_rows,
    get_executed_plan,
    create_df,
    group_rows,
    select_fields,
)
from zonalog.operators import adjusting, demographics, identity, predicting, segmenting
from zonalog.operators.joining import BROADCAST_LIMIT_SETTING, HOT_KEY_SETTING
from zonalog.plans import people as jobs
from zonalog.schema import FIELD_NAMES, PERSON_KEY, STORED_PERSON_SCHEMA
from zonalog.sources.tables import read_table
from zonalog.vocabulary import CATEGORIES, RANGES


def create_people_df(spark, rows):
    return create_df(
        spark,
        [{**dict.fromkeys(FIELD_NAMES), **row} for row in rows],
        STORED_PERSON_SCHEMA,
    )


def is_in_range(row, *columns):
    return all(
        row[name] is not None and RANGES[name][0] <= row[name] <= RANGES[name][1]
        for name in columns
    )


def feature_matrix(rows, columns):
    return np.array([[float(row[name]) for name in columns] for row in rows])


def one_hot_encode(rows, column):
    values = list(dict.fromkeys(row[column] for row in rows))
    return (
        np.array(
            [[row[column] == value for value in values] for row in rows], dtype=float
        ),
        values,
    )


def assign_split(row, needs_imputation):
    is_held_out = row["id_persona"] is not None and row["id_persona"] % 7 == 0
    return "fill" if needs_imputation else "test" if is_held_out else "train"


def test_adjusted_means_match_least_squares_fit(spark, tables):
    rows = [
        row
        for row in tables.rows("personas_demo")
        if (row["ingreso_mensual"] or 0) > 0
        and None not in (row["estado"], row["ocupacion"])
    ]
    (states, state_names), (occupations, _) = one_hot_encode(
        rows, "estado"
    ), one_hot_encode(rows, "ocupacion")
    income = feature_matrix(rows, ["ingreso_mensual"])[:, 0]
    coefficients = np.linalg.lstsq(
        np.hstack([states, occupations]), income, rcond=None
    )[0]
    adjusted_means = (
        coefficients[: len(state_names)]
        + (occupations @ coefficients[len(state_names) :]).mean()
    )
    assert_same_rows(
        jobs.adjusted_state_income(spark, tables.path),
        [
            {
                "estado": name,
                "records": int(indicator.sum()),
                "raw_mean": float(income[indicator > 0].mean()),
                "adjusted_mean": float(adjusted_mean),
            }
            for name, indicator, adjusted_mean in zip(
                state_names, states.T, adjusted_means
            )
        ],
    )


def test_disconnected_state_groups_are_adjusted_independently(spark):
    rows = [
        ("a", "x", 100),
        ("a", "y", 300),
        ("b", "y", 400),
        ("b", "y", 400),
        ("c", "z", 900),
        ("d", "z", 500),
        (None, "x", 7),
    ]
    people_df = create_people_df(
        spark,
        [
            {"estado": state, "ocupacion": job, "ingreso_mensual": Decimal(income)}
            for state, job, income in rows
        ],
    )
    adjusted_means = dict(
        adjusting.adjusted_state_income(people_df)
        .select("estado", "adjusted_mean")
        .collect()
    )
    assert adjusted_means == pytest.approx({"a": 250, "b": 350, "c": 900, "d": 500})


def test_segment_inertia_matches_best_of_ten_kmeans_runs(spark, tables, tmp_path):
    assigned = as_dicts(jobs.person_segments(spark, tables.path, f"{tmp_path}/model"))
    columns = (*PERSON_KEY, *segmenting.FEATURES)
    assert_same_rows(
        [select_fields(row, *columns) for row in assigned],
        [
            select_fields(row, *columns)
            for row in tables.rows("personas_demo")
            if is_in_range(row, *RANGES)
        ],
    )
    points = feature_matrix(assigned, segmenting.FEATURES)
    points /= points.std(axis=0)

    def compute_inertia(labels):
        return sum(
            (
                (points[labels == label] - points[labels == label].mean(axis=0)) ** 2
            ).sum()
            for label in set(labels)
        )

    def run_reference_kmeans(seed):
        centroids = points[
            np.random.default_rng(seed).choice(len(points), 5, replace=False)
        ]
        for _ in range(60):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        return compute_inertia(labels)

    segments = np.array([row["segment"] for row in assigned])
    assert compute_inertia(segments) <= 1.02 * min(map(run_reference_kmeans, range(10)))
    assert np.all(
        np.diff([points[segments == segment, 2].mean() for segment in range(1, 6)]) > 0
    )

    saved_model = segmenting.Segmentation.load(spark, f"{tmp_path}/model")
    assert saved_model == segmenting.fit_segments(
        read_table(spark, tables.path, "personas_demo").repartition(5)
    )


@pytest.mark.parametrize(
    "cents", [[0], [0, 1, 2], [0, 1, 2, 3, 5_000_000], [0, 1, 2, 3, 4, 5, 5_000_000]]
)
def test_uses_all_five_segments_given_enough_distinct_points(spark, cents):
    people_df = create_people_df(
        spark,
        [
            {
                "edad": 30,
                "antiguedad_anos": 2,
                "ingreso_mensual": 8000 + Decimal(cent) / 100,
            }
            for cent in cents * 3
        ],
    )
    assigned = sorted(
        segmenting.fit_segments(people_df)
        .assign(people_df)
        .select("ingreso_mensual", "segment")
        .distinct()
        .collect()
    )
    segments = [segment for _, segment in assigned]
    assert len(segments) == len(cents) and segments == sorted(segments)
    assert set(segments) == set(range(1, min(len(cents), 5) + 1))


def test_income_model_matches_least_squares_baseline_and_reloads(
    spark, tables, tmp_path
):
    rows = [
        row
        for row in tables.rows("personas_demo")
        if is_in_range(row, "edad", "antiguedad_anos")
    ]
    splits = np.array(
        [assign_split(row, not is_in_range(row, "ingreso_mensual")) for row in rows]
    )
    predictions = as_dicts(jobs.income_model(spark, tables.path, str(tmp_path)))
    assert Counter(row["row_use"] for row in predictions) == Counter(splits)
    assert np.isfinite(feature_matrix(predictions, ["predicted_income"])).all()

    design = np.hstack(
        [
            feature_matrix(rows, ["edad", "antiguedad_anos"]),
            *(one_hot_encode(rows, name)[0] for name in CATEGORIES),
        ]
    )
    income = np.array([float(row["ingreso_mensual"] or 0) for row in rows])
    weights = np.linalg.lstsq(
        design[splits == "train"], income[splits == "train"], rcond=None
    )[0]
    baseline_rmse = np.sqrt(((design @ weights - income)[splits == "test"] ** 2).mean())
    holdout = feature_matrix(
        [row for row in predictions if row["row_use"] == "test"],
        ["ingreso_mensual", "predicted_income"],
    )
    rmse = np.sqrt((np.diff(holdout) ** 2).mean())
    assert rmse <= 1.05 * baseline_rmse
    assert spark.read.parquet(f"{tmp_path}/test_result").first().rmse == pytest.approx(
        rmse
    )

    saved_model = PipelineModel.load(f"{tmp_path}/model")
    new_df = create_people_df(
        spark, [*rows[:200], {"edad": 30, "antiguedad_anos": 2, "estado": "never seen"}]
    )
    scored_df = saved_model.transform(predicting.predict_income(saved_model, new_df))
    assert (
        scored_df.agg(
            F.max(F.abs(col("prediction") - col("predicted_income")))
        ).first()[0]
        < 1e-6
    )


def test_activity_model_matches_logistic_regression_baseline_and_reloads(
    spark, tables, tmp_path
):
    rows = [row for row in tables.rows("personas_demo") if is_in_range(row, *RANGES)]
    splits = np.array([assign_split(row, row["activo"] is None) for row in rows])
    predictions = as_dicts(jobs.activity_model(spark, tables.path, str(tmp_path)))
    assert Counter(row["row_use"] for row in predictions) == Counter(splits)
    assert all(0 <= row["active_probability"] <= 1 for row in predictions)

    def log_loss(active, probability):
        return -np.log(np.where(active, probability, 1 - probability)).mean()

    features = feature_matrix(rows, segmenting.FEATURES)
    design = np.column_stack(
        [np.ones(len(rows)), (features - features.mean(axis=0)) / features.std(axis=0)]
    )
    active = np.array([bool(row["activo"]) for row in rows])
    train = splits == "train"
    weights = np.zeros(4)
    for _ in range(20):
        probability = 1 / (1 + np.exp(-design @ weights))
        hessian = (design[train].T * (probability * (1 - probability))[train]) @ design[
            train
        ]
        weights += np.linalg.solve(
            hessian, design[train].T @ (active - probability)[train]
        )
    loss = log_loss(
        *feature_matrix(
            [row for row in predictions if row["row_use"] == "test"],
            ["activo", "active_probability"],
        ).T
    )
    assert loss <= 1.01 * log_loss(
        active[splits == "test"], probability[splits == "test"]
    )
    assert spark.read.parquet(
        f"{tmp_path}/test_result"
    ).first().log_loss == pytest.approx(loss)
    assert (
        predicting.predict_activity(
            PipelineModel.load(f"{tmp_path}/model"), create_people_df(spark, rows[:1])
        )
        .first()
        .active_probability
        > 0
    )


def test_models_fit_single_training_row_and_ignore_holdout_rows(spark):
    person = {"edad": 30, "antiguedad_anos": 2}
    people_df = create_people_df(
        spark,
        [
            {
                **person,
                "id_persona": 1,
                "ingreso_mensual": Decimal(9000),
                "activo": False,
            },
            {
                **person,
                "id_persona": 7,
                "ingreso_mensual": Decimal(60000),
                "activo": True,
            },
        ],
    )
    income_df = predicting.prepare_income_rows(people_df)
    activity_df = predicting.prepare_activity_rows(people_df)
    assert [
        row.predicted_income
        for row in predicting.predict_income(
            predicting.fit_income_model(income_df), income_df
        ).collect()
    ] == [9000, 9000]
    assert all(
        row.active_probability < 0.01
        for row in predicting.predict_activity(
            predicting.fit_activity_model(activity_df), activity_df
        ).collect()
    )
    holdout_df = income_df.filter("id_persona = 7")
    assert (
        predicting.predict_income(predicting.fit_income_model(holdout_df), holdout_df)
        .first()
        .predicted_income
        is None
    )


def test_stratified_sample_returns_distinct_weighted_rows_per_state(spark, tables):
    strata = group_rows(
        (
            rows[0]
            for rows in group_rows(tables.rows("personas_demo"), *FIELD_NAMES).values()
        ),
        "estado",
    )
    sample = as_dicts(jobs.stratified_sample(spark, tables.path))
    assert set(group_rows(sample, *FIELD_NAMES)) <= set(
        group_rows(tables.rows("personas_demo"), *FIELD_NAMES)
    )
    assert set(group_rows(sample, "estado")) == set(strata)
    for state, sampled_rows in group_rows(sample, "estado").items():
        assert (
            len(sampled_rows)
            == len(group_rows(sampled_rows, *FIELD_NAMES))
            == min(len(strata[state]), 100)
        )
        assert {row["stratum_rows"] for row in sampled_rows} == {len(strata[state])}
        assert sum(row["weight"] for row in sampled_rows) == pytest.approx(
            len(strata[state])
        )
    people_df = read_table(spark, tables.path, "personas_demo")
    assert_same_rows(
        demographics.stratified_sample(people_df.union(people_df).repartition(7)),
        sample,
    )


def test_stratified_sample_is_not_biased_by_id_or_duplicates(spark):
    people_df = create_people_df(
        spark,
        [
            {"id_persona": person_id, "estado": str(person_id % 20)}
            for person_id in [*range(4000), *list(range(1000)) * 5]
        ],
    )
    bucket_counts = Counter(
        row.id_persona // 1000
        for row in demographics.stratified_sample(people_df, 40, seed=5).collect()
    )
    assert all(160 < bucket_counts[bucket] < 240 for bucket in range(4))


def test_fuzzy_matching_finds_re_registrations_with_few_false_positives(spark):
    rng = random.Random(2)

    def random_word():
        return "".join(rng.choices("abcdeilmnorstuñé", k=7)).title()

    given_names, surnames, cities = (
        [random_word() for _ in range(count)] for count in (40, 60, 200)
    )

    def add_typo(name):
        pos = rng.randrange(1, len(name) - 1)
        return (
            name[:pos]
            + rng.choice(
                [
                    name[pos + 1] + name[pos],
                    name[pos],
                    "x" + name[pos : pos + 2],
                    "x" + name[pos + 1],
                ]
            )
            + name[pos + 2 :]
        )

    originals = [
        {
            "demo_id": "first",
            "id_persona": person_id,
            "nombre": rng.choice(given_names),
            "apellido": rng.choice(surnames),
            "ciudad": rng.choice(cities),
            "edad": rng.randint(18, 65),
            "antiguedad_anos": rng.randint(1, 15),
            "ingreso_mensual": Decimal(rng.randint(800_000, 6_500_000)) / 100,
            **{name: rng.choice(values) for name, values in CATEGORIES.items()},
        }
        for person_id in range(1, 2001)
    ]
    mutations = [
        lambda person: {"apellido": add_typo(person["apellido"])},
        lambda person: {
            "nombre": add_typo(person["nombre"]).upper(),
            "ciudad": random_word(),
        },
        lambda person: {
            "ingreso_mensual": person["ingreso_mensual"] + 500,
            "apellido": add_typo(person["apellido"]),
        },
        lambda person: {
            "ciudad": random_word(),
            "estado": None,
            "ingreso_mensual": Decimal(9000),
            "edad": person["edad"] + 1,
        },
        lambda person: {},
    ]
    duplicates = [
        {**person, "demo_id": "second", **mutations[person["id_persona"] % 5](person)}
        for person in originals[:500]
    ]
    links = as_dicts(
        identity.probable_matches(
            create_people_df(
                spark,
                [
                    *originals,
                    *duplicates,
                    *duplicates[:9],
                    {"demo_id": "x", "id_persona": 1},
                ],
            )
        )
    )

    true_positives = [
        link for link in links if link["id_persona"] == link["match_id_persona"]
    ]
    assert len(true_positives) == len(duplicates) and len(true_positives) >= 0.98 * len(
        links
    )
    assert all(
        0 < link["score"] <= 1 and link["match_demo_id"] == "first"
        for link in true_positives
    )
    assert all(
        link["score"] == 1 for link in true_positives if link["id_persona"] % 5 == 4
    )
    assert all(
        link["score"] < 1
        for link in true_positives
        if link["id_persona"] % 5 in (1, 2, 3)
    )


def test_transitive_matches_form_one_group_when_hot_keys_are_split(spark, settings):
    settings({HOT_KEY_SETTING: "3", BROADCAST_LIMIT_SETTING: "-1"})
    ana = {
        "nombre": "Ana",
        "apellido": "Ruiz",
        "ciudad": "Leon",
        "edad": 30,
        "ingreso_mensual": Decimal(9000),
    }
    chain = [
        ana,
        {**ana, "apellido": "Ruis"},
        {**ana, "apellido": "Ruis", "ciudad": "Tula"},
        {**ana, "apellido": "Luis", "ciudad": "Tula", "ingreso_mensual": Decimal(9500)},
    ]
    hot_key_rows = [{**ana, "nombre": "Eva", "apellido": "Mora"}] * 20
    rows = [
        {**person, "demo_id": "a", "id_persona": person_id}
        for person_id, person in enumerate([*chain, *hot_key_rows], 1)
    ]
    links = identity.probable_matches(create_people_df(spark, rows)).collect()
    groups = {
        person_id: link.group_id_persona
        for link in links
        for person_id in (link.id_persona, link.match_id_persona)
    }
    assert groups == {
        person_id: 1 if person_id <= 4 else 5 for person_id in range(1, 25)
    }


def test_name_blocking_uses_one_shuffle_and_skewed_blocks_yield_same_links(
    spark, settings
):
    rng = random.Random(6)
    rows = [
        {
            "demo_id": "a",
            "id_persona": person_id,
            "nombre": rng.choice(["Ana", "Ania", "Eva"]),
            "ciudad": "Leon",
            "apellido": "".join(rng.choices("abc", k=rng.randint(1, 4))),
            "edad": rng.choice([30] * 9 + [*range(18, 40)]),
        }
        for person_id in range(1, 301)
    ]
    profiles_df = identity._build_profiles(create_people_df(spark, rows))
    blocks = {}
    for row in profiles_df.collect():
        for side, (exact_name, fuzzy_name) in enumerate(
            [(row.nombre, row.apellido), (row.apellido, row.nombre)]
        ):
            for pos in range(len(fuzzy_name) + 1):
                blocks.setdefault(
                    (
                        side,
                        exact_name,
                        row.edad,
                        fuzzy_name[:pos] + fuzzy_name[pos + 1 :],
                    ),
                    set(),
                ).add(row.number)
    expected_links = sorted(
        {
            (member, min(block))
            for block in blocks.values()
            for member in block
            if member != min(block)
        }
    )

    links_df = identity._generate_candidate_links(profiles_df)
    plan = get_executed_plan(links_df)
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan
    assert sorted(map(tuple, links_df.collect())) == expected_links
    settings({HOT_KEY_SETTING: "8"})
    assert (
        sorted(map(tuple, identity._generate_candidate_links(profiles_df).collect()))
        == expected_links
    )


def test_income_model_fits_high_cardinality_category(spark):
    rng = random.Random(3)
    incomes = [rng.randint(10_000, 60_000) for _ in range(4_500)]
    people = [
        {
            "id_persona": person_id,
            "edad": 30,
            "antiguedad_anos": 5,
            "ocupacion": f"job {job}",
            "ingreso_mensual": Decimal(income),
        }
        for job, income in enumerate(incomes)
        for person_id in (1, 7)
    ]
    income_df = predicting.prepare_income_rows(create_people_df(spark, people))
    metrics = predicting.evaluate_income_rmse(
        predicting.predict_income(predicting.fit_income_model(income_df), income_df)
    ).first()
    assert metrics.test_rows == len(incomes) and metrics.rmse < 5
