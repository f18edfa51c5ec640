import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, lit, xxhash64

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    roc_auc,
    get_data_dir,
    create_df,
    random_prose,
)
from zonalog.llm import queries
from zonalog.llm.labelled import sample_labelled_documents
from zonalog.llm.quality_classifier import NeighbourModel, fit_neighbours, score_quality
from zonalog.llm.toxicity import FeatureConfig, FtrlParams, fit_toxicity, score_toxicity

LABEL_SCHEMA = "doc_id long, label int"
SMALL_FEATURES = FeatureConfig(bits=16)


def make_labelled_rows(count=240):
    """Build rows where every third text contains a synthetic insult and every second is uppercased with "!!" added."""
    rng = random.Random(5)
    texts = [
        f"{random_prose(rng, 2)} {'grobnik' * (n % 3 == 0)} {random_prose(rng, 2)}"
        for n in range(count)
    ]
    return [
        (n, text if n % 2 else text.upper().replace(" ", "!! "))
        for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("query", "column", "folds", "fold", "least"),
    [
        (queries.quality_scores, "quality", 3, 1, 0.98),
        (queries.toxicity_scores, "toxic", 5, 0, 0.85),
    ],
)
def test_held_out_auc_meets_threshold(spark, query, column, folds, fold, least):
    labels = dict(
        spark.read.parquet(f"{get_data_dir()}/labels.parquet")
        .select("doc_id", column)
        .collect()
    )
    rows = query(spark, get_data_dir()).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert (
        roc_auc([(row.score, labels.get(row.doc_id)) for row in rows if row.held_out])
        >= least
    )


def test_sample_is_bounded_and_ignores_invalid_labels(spark):
    documents_df = create_df(spark, [*EDGE_CASE_ROWS, *make_labelled_rows(30)])
    edge_case_labels = [
        (9001, 1),
        (9002, None),
        (9003, 7),
        (9004, 0),
        (9004, 0),
        (9005, 1),
        (9006, 0),
        (9006, 1),
        (None, 1),
        (77, 1),
    ]
    sample = sample_labelled_documents(
        documents_df, create_df(spark, edge_case_labels, LABEL_SCHEMA), 10
    ).collect()
    assert {(row.label, row.text) for row in sample} == {
        (1, ""),
        (0, "the same row twice."),
        (1, "another text"),
    }
    assert (
        sample_labelled_documents(
            documents_df,
            create_df(spark, [(n, 1) for n in range(30)], LABEL_SCHEMA),
            10,
        ).count()
        == 10
    )


def test_knn_scores_match_brute_force(spark):
    rows = make_labelled_rows()
    model = fit_neighbours(
        create_df(spark, rows),
        create_df(spark, [(n, n % 2) for n in range(0, 240, 3)], LABEL_SCHEMA),
        neighbours=50,
    )
    df = create_df(
        spark,
        [(*row, "old") for row in [*rows, *EDGE_CASE_ROWS, (8000, rows[1][1] * 2000)]],
        "doc_id long, text string, score string",
    )
    scores = {row.doc_id: row.score for row in score_quality(df, model).collect()}
    for (doc_id, _), vector in zip(
        rows, model.embed(pa.array([text for _, text in rows]))
    ):
        votes = sorted(
            (
                (float(vector @ other), label)
                for other, label in zip(model.vectors, model.labels)
            )
        )[-50:]
        votes = [(cosine, label) for cosine, label in votes if cosine > 0]
        assert scores[doc_id] == pytest.approx(
            sum(c * label for c, label in votes) / sum(c for c, _ in votes), abs=1e-2
        )
        assert round(scores[doc_id]) == doc_id % 2
    assert scores[9001] == scores[9002] == model.labels.mean() and scores[8000] > 0.5


def test_knn_includes_ties_with_kth_neighbour():
    vectors = np.array([[1], [0.5], [0.5], [0.5], [0.25]], np.float32)
    labels = np.array([0, 1, 1, 0, 1])
    model = NeighbourModel(
        np.ones(2, np.float32),
        np.ones((2, 1), np.float32),
        vectors,
        labels,
        neighbours=2,
    )
    assert model.score(pa.array(["any text"])) == pytest.approx([1 / 2.5])


@pytest.mark.parametrize("negative_l1", [0.4, 2.0])
def test_ftrl_matches_published_update_rule(negative_l1):
    ftrl = FtrlParams(alpha=0.5, l1=0.4, negative_l1=negative_l1)
    rng = random.Random(6)
    state = np.zeros((8, 2), np.float32)
    z = [0.0] * 8
    n = [0.0] * 8
    for _ in range(200):
        active = sorted(rng.sample(range(1, 8), 3))
        label = int(2 in active)
        rates = {i: 1 / ((1 + n[i] ** 0.5) / 0.5 + 0.1) for i in active}
        l1 = {i: negative_l1 if z[i] > 0 else 0.4 for i in active}
        w = {
            i: 0 if abs(z[i]) <= l1[i] else -(z[i] - np.sign(z[i]) * l1[i]) * rates[i]
            for i in active
        }
        gradient = 1 / (1 + np.exp(-sum(w.values()))) - label
        for i in active:
            z[i] += gradient - ((n[i] + gradient**2) ** 0.5 - n[i] ** 0.5) / 0.5 * w[i]
            n[i] += gradient**2
        ftrl.learn(state, np.array(active), np.ones(3, np.float32), label)
    assert state == pytest.approx(np.column_stack([z, n]), rel=1e-3)


def test_skip_grams_do_not_cross_document_boundaries():
    base, substituted, reordered, _ = SMALL_FEATURES.of(
        pa.array(["a b c", "A, x c!", "c a", ""])
    )
    assert (
        len(base),
        len(set(base) & set(substituted)),
        len(set(base) & set(reordered)),
    ) == (7, 4, 3)


def test_toxicity_model_is_sparse_and_independent_of_partitioning(spark):
    rows = make_labelled_rows()
    labels_df = create_df(
        spark, [(n, int(n % 3 == 0)) for n in range(200)], LABEL_SCHEMA
    )
    options = {"shard_examples": 70, "epochs": 3, "features": SMALL_FEATURES}
    model, repartitioned_model = (
        fit_toxicity(create_df(spark, rows).repartition(n), labels_df, **options)
        for n in (1, 5)
    )
    assert (
        np.array_equal(model.weights, repartitioned_model.weights)
        and 0 < len(model.active) < 200
    )
    long_toxic_row = (8000, "plain " * 100_000 + "grobnik")
    scores = {
        row.doc_id: row.score
        for row in score_toxicity(
            create_df(spark, [*rows, *EDGE_CASE_ROWS, long_toxic_row]), model
        ).collect()
    }
    assert all(round(scores[n]) == (n % 3 == 0) for n in range(200, 240))
    assert scores[9001] == scores[9002] < 0.5 < scores[8000]


def reference_features(text):
    words = text.split()
    pairs = {(gap, *pair): 0.5 for gap in (1, 2) for pair in zip(words, words[gap:])}
    return {None: 1, **dict.fromkeys(words, 1), **pairs}


def reference_weight(feature, z, n, ftrl=FtrlParams()):
    penalty = 0 if feature is None else ftrl.negative_l1 if z > 0 else ftrl.l1
    return -math.copysign(max(abs(z) - penalty, 0), z) / (
        (ftrl.beta + n**0.5) / ftrl.alpha + ftrl.l2
    )


def reference_score(state, text):
    return 1 / (
        1
        + math.exp(
            -sum(
                reference_weight(f, *state[f]) * value
                for f, value in reference_features(text).items()
            )
        )
    )


@pytest.mark.parametrize("shards", [1, 3])
def test_scores_match_reference_ftrl_with_shard_averaging(spark, shards):
    rng = random.Random(11)
    rows = [
        (n, " ".join(rng.choices("abcde", k=rng.randint(0, 7)))) for n in range(300)
    ]
    documents_df = create_df(spark, rows)
    labels_df = create_df(
        spark, [(n, int("a b" in text)) for n, text in rows], LABEL_SCHEMA
    )
    sort_keys = array(*(xxhash64(lit(epoch), "draw") for epoch in range(2)))
    examples, state = (
        sample_labelled_documents(documents_df, labels_df, 300)
        .withColumn("order", sort_keys)
        .collect(),
        {},
    )
    for epoch in range(2):
        shard_states = [defaultdict(lambda: (0.0, 0.0), state) for _ in range(shards)]
        for example in sorted(examples, key=lambda row: row.order[epoch]):
            shard_state = shard_states[example.draw % shards]
            error = reference_score(shard_state, example.text) - example.label
            for feature, value in reference_features(example.text).items():
                (z, n), gradient = shard_state[feature], error * value
                sigma = ((n + gradient**2) ** 0.5 - n**0.5) / FtrlParams().alpha
                shard_state[feature] = (
                    z + gradient - sigma * reference_weight(feature, z, n),
                    n + gradient**2,
                )
        state = {
            feature: np.mean([s[feature] for s in shard_states], axis=0)
            for feature in set().union(*shard_states)
        }

    model = fit_toxicity(
        documents_df,
        labels_df,
        shard_examples=300 // shards,
        epochs=2,
        features=FeatureConfig(bits=18),
    )
    scored = score_toxicity(
        documents_df.withColumn("score", lit("old")), model
    ).collect()
    assert [row.score for row in scored] == pytest.approx(
        [reference_score(state, row.text) for row in scored], abs=1e-3
    )


def test_learns_toxic_bigram_and_skip_gram_of_benign_words(spark):
    rng = random.Random(12)

    def make_text(doc_id):
        # The insult is synthetic. Every text contains both of its words, but only a third have them in order.
        first, second = ("soggy", "turnip") if doc_id % 3 == 0 else ("turnip", "soggy")
        return f"{random_prose(rng, 1)} {first} {rng.choice(['', random_prose(rng, 1).split()[0]])} {second} {random_prose(rng, 1)}"

    documents_df = create_df(spark, [(n, make_text(n)) for n in range(500)])
    model = fit_toxicity(
        documents_df,
        create_df(spark, [(n, int(n % 3 == 0)) for n in range(400)], LABEL_SCHEMA),
        features=SMALL_FEATURES,
    )
    held_out = score_toxicity(documents_df.filter("doc_id >= 400"), model).collect()
    assert all(round(row.score) == (row.doc_id % 3 == 0) for row in held_out)


def test_benign_padding_does_not_mask_toxic_word(spark):
    rng = random.Random(7)
    benign_words = [f"word{n}" for n in range(300)]
    # The insult is synthetic. Non-toxic texts are longer, so every benign word correlates with the negative class.
    rows = [
        (
            n,
            " ".join(
                rng.sample(benign_words, 60)
                if n % 4
                else [*rng.sample(benign_words, 5), "grobnik"]
            ),
        )
        for n in range(200)
    ]
    labels_df = create_df(
        spark, [(n, int(n % 4 == 0)) for n in range(200)], LABEL_SCHEMA
    )
    padded_df = create_df(
        spark, [(1, " ".join([*benign_words, "grobnik"])), (2, " ".join(benign_words))]
    )

    def fit_and_predict(ftrl):
        model = fit_toxicity(
            create_df(spark, rows), labels_df, features=SMALL_FEATURES, ftrl=ftrl
        )
        return [
            round(row.score)
            for row in score_toxicity(padded_df, model).orderBy("doc_id").collect()
        ]

    assert fit_and_predict(FtrlParams()) == [1, 0]
    assert fit_and_predict(FtrlParams(l1=0.5, negative_l1=0.5)) == [0, 0]


@pytest.mark.parametrize(
    ("fit", "score"), [(fit_neighbours, score_quality), (fit_toxicity, score_toxicity)]
)
def test_scores_default_to_one_half_without_training_data(spark, fit, score):
    model = fit(create_df(spark, []), create_df(spark, [], LABEL_SCHEMA))
    assert {
        row.score for row in score(create_df(spark, EDGE_CASE_ROWS), model).collect()
    } == {0.5}
    assert score(create_df(spark, []), model).collect() == []
