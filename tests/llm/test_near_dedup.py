import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, create_df, random_words, load_documents
from zonalog.llm import near_dedup
from zonalog.llm.near_dedup import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicate_clusters,
    prune_candidate_pairs,
)
from zonalog.operators.joining import BROADCAST_LIMIT_SETTING, HOT_KEY_SETTING


def brute_force_clusters(rows):
    shingle_sets = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        shingle_sets[doc_id] = (
            {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
            if tokens
            else set()
        )
    inverted_index, roots = defaultdict(list), {
        doc_id: doc_id for doc_id in shingle_sets
    }
    for doc_id, tokens in shingle_sets.items():
        for other_id, overlap in Counter(
            other_id for shingle in tokens for other_id in inverted_index[shingle]
        ).items():
            if (
                100 * overlap
                >= 75 * (len(tokens) + len(shingle_sets[other_id]) - overlap)
                and roots[other_id] != roots[doc_id]
            ):
                low, high = sorted((roots[other_id], roots[doc_id]))
                roots = {
                    member: low if root == high else root
                    for member, root in roots.items()
                }
        for shingle in tokens:
            inverted_index[shingle].append(doc_id)
    return {
        doc_id: (len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    }


def make_edge_case_texts():
    rng = random.Random(4)
    base = random_words(rng, 150)
    passage = random_words(rng, 60)
    long_doc = random_words(rng, 30_000)
    edited = [
        [rng.choice(base) if rng.random() < rate else word for word in base]
        for rate in (0.01, 0.03, 0.05)
        for _ in range(40)
    ]
    windows = [long_doc[start : start + 100] for start in range(0, 400, 10)]
    shared_prefix = [passage + random_words(rng, rng.randint(5, 25)) for _ in range(60)]
    # The first two share 24 of 32 shingles, exactly the Jaccard threshold; the first and third fall just below it.
    borderline = [long_doc[1000:1036], long_doc[1000:1028], long_doc[1009:1036]]
    texts = [
        " ".join(words)
        for words in (
            *edited,
            *windows,
            *shared_prefix,
            *borderline,
            long_doc,
            long_doc[:-900],
            *[base] * 5,
        )
    ]
    texts += ["Few Words", "few  words", "few words more", "É", "é", "", "", None]
    rng.shuffle(texts)
    return texts


def test_matches_brute_force_with_chains_threshold_ties_and_tiled_buckets(spark):
    rows = [*load_documents(spark), *enumerate(make_edge_case_texts(), 5000)]
    actual = find_near_duplicate_clusters(
        create_df(spark, rows), MinHashConfig(tile_sets=16)
    ).collect()
    assert {doc_id: tuple(rest) for doc_id, *rest in actual} == brute_force_clusters(
        rows
    )


def test_shared_boilerplate_avoids_pair_explosion_and_preserves_true_matches(
    spark, settings, monkeypatch
):
    settings({HOT_KEY_SETTING: "50", BROADCAST_LIMIT_SETTING: "20000"})
    rng = random.Random(6)
    template = random_words(rng, 134)
    # Any two pages have 62% Jaccard similarity. A few also have a near-duplicate that differs only at the end.
    pages = [template + random_words(rng, 40) for _ in range(600)]
    rows = list(
        enumerate(
            " ".join(page)
            for page in [*pages, *(page[:-9] + ["edit"] * 12 for page in pages[:20])]
        )
    )
    entry_counts = []
    original_tile_entries = near_dedup._tile_entries

    def spy_tile_entries(*args):
        entries_df = original_tile_entries(*args)
        entry_counts.append(entries_df.count())
        return entries_df

    monkeypatch.setattr(near_dedup, "_tile_entries", spy_tile_entries)
    actual = find_near_duplicate_clusters(
        create_df(spark, rows), MinHashConfig(tile_sets=8)
    ).collect()
    assert {doc_id: tuple(rest) for doc_id, *rest in actual} == brute_force_clusters(
        rows
    )
    assert sum(not row.kept for row in actual) == 20 and sum(entry_counts) < 3 * len(
        rows
    )


def make_near_duplicate_chain(count):
    """Return sliding windows over one synthetic text, each a near-duplicate of only its adjacent windows."""
    words = random_words(random.Random(8), 100 + 10 * count)
    return [(i, " ".join(words[10 * i : 10 * i + 100])) for i in range(count)]


def test_long_near_duplicate_chain_has_bounded_shuffle_count(spark, settings):
    n_partitions = 23
    rows = make_near_duplicate_chain(300)
    sc = spark.sparkContext
    settings({"spark.sql.shuffle.partitions": str(n_partitions)})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sc.setLocalProperty("spark.jobGroup.id", "chain")
    try:
        actual = find_near_duplicate_clusters(
            create_df(spark, rows).coalesce(2)
        ).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert {doc_id: tuple(rest) for doc_id, *rest in actual} == brute_force_clusters(
        rows
    )
    tracker = sc.statusTracker()
    job_ids = tracker.getJobIdsForGroup("chain")
    stages = [
        tracker.getStageInfo(stage_id)
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        0
        < sum(stage.numCompletedTasks >= n_partitions for stage in stages if stage)
        <= 16
    )


@pytest.mark.parametrize("links_per_task", [40, 5000])
def test_connected_components_contracts_edges_to_fit_task_limit(
    spark, settings, monkeypatch, links_per_task
):
    settings({HOT_KEY_SETTING: str(links_per_task)})
    nodes = random.Random(9).sample(range(-500, 500), 400)
    chain = nodes[:300]
    hub = nodes[300]
    leaves = nodes[301:]
    edges = [*pairwise(chain), *((leaf, hub) for leaf in leaves * 2), (7000, 7000)]
    original_least_connected = near_dedup._least_connected

    def spy_least_connected(batches):
        batches = list(batches)
        assert sum(map(len, batches)) <= links_per_task
        return original_least_connected(iter(batches))

    monkeypatch.setattr(near_dedup, "_least_connected", spy_least_connected)
    members = defaultdict(list)
    for node, component in near_dedup._connected_components(
        create_df(spark, edges, "one long, other long")
    ).collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        [sorted(chain), sorted([hub, *leaves])]
    )
    assert all(component in nodes for component, nodes in members.items())


def test_preserves_duplicate_rows_and_clusters_with_broadcast_disabled(spark, settings):
    settings({BROADCAST_LIMIT_SETTING: "0"})
    rows = make_near_duplicate_chain(20)
    actual = find_near_duplicate_clusters(create_df(spark, rows * 2)).collect()
    assert Counter(map(tuple, actual)) == {
        (doc_id, *rest): 2 for doc_id, rest in brute_force_clusters(rows).items()
    }


def test_sequential_test_prunes_early_and_retains_pairs_at_threshold():
    config = MinHashConfig()
    rng = np.random.default_rng(0)
    pairs = np.arange(20_000)

    def count_retained_pairs(similarity, batches=None):
        signatures = np.vstack(
            [np.zeros((1, 256)), rng.random((len(pairs), 256)) >= similarity]
        )
        return len(
            prune_candidate_pairs(
                signatures, pairs * 0, pairs + 1, config.checkpoints()[:batches]
            )[0]
        )

    assert (
        count_retained_pairs(0.75) == len(pairs)
        and count_retained_pairs(0.4) == 0
        and count_retained_pairs(0.1, batches=1) < 100
    )
    assert (1 - 0.75**config.band_rows) ** config.bands <= config.miss_probability
    with pytest.raises(ValueError):
        MinHashConfig(hashes=64)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [*EDGE_CASE_ROWS, (7, "NO id at all"), (8, "no id at ALL")]
    df = create_df(
        spark, [(*row, "mine") for row in rows], "doc_id long, text string, doc string"
    )
    actual = Counter(map(tuple, drop_near_duplicates(df).collect()))
    assert actual == Counter((*row, "mine") for row in rows if row[0] not in (None, 8))
