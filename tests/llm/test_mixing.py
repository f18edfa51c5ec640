import random
from collections import Counter
from fractions import Fraction
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpus import create_df, split_words
from zonalog.llm.mixing import bounded_knapsack, fit_budget, mix_sources
from zonalog.llm.queries import mix_by_words

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def exact_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: Fraction(remaining_budget * weight, sum(uncapped.values()))
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 4), max_size=4),
    st.integers(0, 200),
)
def test_knapsack_matches_brute_force_optimum(counts, budget):
    lengths = np.array(list(counts), np.int64)
    available = np.array(list(counts.values()), np.int64)
    selected = bounded_knapsack(lengths, available, budget)
    min_error = min(
        abs(lengths @ np.array(choice, np.int64) - budget)
        for choice in product(*map(range, available + 1))
    )
    assert (
        abs(lengths @ selected - budget) == min_error
        and ((0 <= selected) & (selected <= available)).all()
    )


def test_fit_budget_includes_very_long_documents_in_knapsack():
    assert fit_budget(
        np.array([400_000, 150_000]), np.array([1, 3]), 400_000
    ).tolist() == [1, 0]


def test_fit_budget_meets_large_budget_exactly_and_preserves_length_distribution():
    lengths = np.arange(20_000, 0, -1)
    counts = 10**9 // lengths
    budget = int(lengths @ counts) // 3
    selected = fit_budget(lengths, counts, budget)
    assert lengths @ selected == budget and np.allclose(
        selected[:-50] / counts[:-50], 1 / 3, atol=0.01
    )


def test_sources_meet_capped_targets_regardless_of_partitioning(spark):
    rng = random.Random(10)
    doc_counts = {
        "b": 900,
        "B": 30,
        "a": 200,
        "é": 60,
        "😀": 100,
        "￿": 40,
        "": 120,
        None: 150,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (n, "w " * (7 if n % 3 else rng.randrange(60)), source)
        for n, source in enumerate(sources)
    ]
    rows += [
        (None, "w w", "a"),
        (-1, None, "a"),
        (-2, "", "nothing"),
        (-3, "w " * 3000, "b"),
    ]
    actual, repartitioned = (
        mix_by_words(
            create_df(spark, rows, SOURCE_DOCUMENT_SCHEMA).repartition(n)
        ).collect()
        for n in (1, 7)
    )
    assert Counter(actual) == Counter(repartitioned) and len(actual) == len(rows)

    sizes, sampled_sizes = Counter(), Counter()
    for row in actual:
        sizes[row.source] += len(split_words(row.text))
        sampled_sizes[row.source] += row.size * row.copies
    targets = exact_targets(sizes)
    assert sum(targets[source] == 3 * sizes[source] for source in sizes) >= 3
    for row in actual:
        assert (row.size, row.source_size) == (
            len(split_words(row.text)),
            sizes[row.source],
        ) and 0 <= row.copies <= 3
        assert (
            row.target == pytest.approx(float(targets[row.source]))
            and abs(sampled_sizes[row.source] - row.target) <= 0.5
        )


def test_handles_edge_case_weights_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        (1, 10, "a"),
        (1, 10, "a"),
        (2, None, "a"),
        (3, 5, "unweighted"),
        (4, 5, "zero"),
    ]
    schema = "doc_id long, size long, source string, copies string, mix string"
    documents_df = create_df(spark, [(*row, "old", "mine") for row in rows], schema)
    weights_df = create_df(
        spark,
        [("a", 1.0), ("a", 2.0), ("zero", 0.0), ("absent", 9.0)],
        "source string, weight double",
    )
    actual = mix_sources(documents_df, weights_df, col("size"), budget=1000).collect()
    assert sorted((row.doc_id, row.target, row.copies, row.mix) for row in actual) == [
        (1, 60, 3, "mine"),
        (1, 60, 3, "mine"),
        (2, 60, 3, "mine"),
        (3, 0, 0, "mine"),
        (4, 0, 0, "mine"),
    ]
