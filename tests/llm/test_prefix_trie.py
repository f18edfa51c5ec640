"""Tests for the conversation prefix trie. All conversations are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.llm.corpus import create_df, split_words
from zonalog.llm import queries
from zonalog.llm.prefix_trie import build_prefix_trie, with_end_digests
from zonalog.llm.turns import with_position
from zonalog.operators.joining import HOT_KEY_SETTING

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
]


def null_last(conv_id):
    return conv_id is None, conv_id or 0


def brute_force_trie(conversations):
    """Compute the expected trie nodes by enumerating all prefixes and scanning them for each node's subtree."""
    ids_by_prefix = defaultdict(list)
    for conv_id in sorted(conversations, key=null_last):
        for depth in range(len(conversations[conv_id]) + 1):
            ids_by_prefix[tuple(conversations[conv_id][:depth])].append(conv_id)
    nodes = Counter()
    for prefix, conv_ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(prefix)] == prefix]
        parents = {other[:-1] for other in subtree if other}
        terminal_ids = ",".join(
            "" if conv_id is None else str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        )
        nodes[
            conv_ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(conv_ids),
            sum(len(other) == len(prefix) + 1 for other in subtree),
            sum(other not in parents for other in subtree),
            sum(
                (len(ids_by_prefix[other]) - 1) * len(split_words(other[-1][1]))
                for other in subtree
                if other
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        ] += 1
    return nodes


def make_turn_rows(conversations):
    return [
        (conv_id, turn_index, *turn)
        for conv_id, turns in conversations.items()
        for turn_index, turn in enumerate(turns)
    ]


def collect_node_counts(nodes_df):
    return Counter(map(tuple, nodes_df.select(COLUMNS).collect()))


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_turns": 20, "band_turns": 1}, {"band_turns": 3}], ids=str
)
def test_trie_matches_brute_force_across_shard_and_band_sizes(spark, settings, sizes):
    settings({HOT_KEY_SETTING: "10"})
    rng = random.Random(8)
    sample_turns = [
        ("user", "hello there"),
        ("assistant", "hello there"),
        ("user", "a b\tc"),
        ("", ""),
    ]
    conv_ids = [None, -(2**63), 2**63 - 1, *rng.sample(range(-300_000, 300_000), 300)]
    conversations = {
        conv_id: rng.choices(sample_turns, (6, 2, 1, 1), k=rng.randint(0, 8))
        for conv_id in conv_ids
    }
    conversations |= {conv_id: [sample_turns[0]] * 3 for conv_id in conv_ids[::3]}
    conversations |= {
        10**9: sample_turns * 10,
        10**9 + 1: sample_turns * 9 + sample_turns[:1] * 2,
    }
    conv_ids_df = create_df(
        spark,
        [(conv_id,) for conv_id in [*conversations, *conv_ids[:9]]],
        "conv_id long",
    )

    trie = build_prefix_trie(
        create_df(spark, make_turn_rows(conversations), TURN_SCHEMA),
        conv_ids_df,
        **sizes,
    )
    assert collect_node_counts(with_end_digests(trie)) == brute_force_trie(
        conversations
    )
    assert {
        row.member: conversations[row.conv_id][: row.depth]
        for row in trie.ends.collect()
    } == conversations


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = "word " * 200_000
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (1, 6, "user", "again"),
        (1, 6, "user", "again"),
        (2, 0, "", ""),
        (2, 9, "user", long_text),
        (3, 0, "", ""),
        (3, 1, "user", long_text + "more"),
        (4, 0, "ab", "c"),
        (5, 0, "a", "bc"),
    ]
    conversations = {
        1: [("", ""), ("user", long_text), ("user", "again"), ("user", "again")],
        2: [("", ""), ("user", long_text)],
        3: [("", ""), ("user", long_text + "more")],
        4: [("ab", "c")],
        5: [("a", "bc")],
    }
    # Two conversations have the same tied turns in opposite order. Each turn is one word, so either order gives the same counts.
    rows += [
        (6, 0, "user", "x"),
        (6, 0, "user", "y"),
        (7, 3, "user", "y"),
        (7, 3, "user", "x"),
    ]
    conversations |= dict.fromkeys((6, 7), [("user", "x"), ("user", "y")])
    conflicting_df = create_df(spark, rows, TURN_SCHEMA).withColumns(
        dict.fromkeys(["depth", "position", "tokens", "band"], lit("x"))
    )
    assert collect_node_counts(
        queries.shared_prefixes(conflicting_df)
    ) == brute_force_trie(conversations)


def test_empty_input_has_no_root_node(spark):
    nodes_df = queries.shared_prefixes(create_df(spark, [], TURN_SCHEMA))
    assert nodes_df.columns == COLUMNS and nodes_df.collect() == []


def test_large_conversation_is_numbered_across_multiple_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    turns = [(None, turn, f"{turn}") for turn in [None, *range(-500, 4000, 3)]] + [
        (2, 0, "b"),
        (2, 0, "a"),
    ]
    numbered_df = with_position(
        create_df(spark, turns, "conv_id long, turn long, text string"),
        "text",
        stretch_turns=100,
    )
    rows = numbered_df.withColumn("task", spark_partition_id()).collect()
    assert {row.text: row.position for row in rows} == {
        text: position for position, (*_, text) in enumerate(turns[:-2], 1)
    } | {
        "a": 1,
        "b": 2,
    }
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 2
