"""Build a conversation prefix trie using vertical bitmaps, as in Eclat (Zaki, 2000) and SPAM (Ayres, 2002).

1. Conversations are hash-partitioned into shards by id, so a very common first turn does not cause skew.
   Only a hash and a token count of each turn are shuffled.
2. Each shard maps every (position, turn) to a bitset of the conversations containing it, and traverses its trie depth
   first. A child is the intersection of its parent's bitset with one posting, and its popcount is its size.
3. Nodes are matched across shards by the XOR of the 128-bit hashes along their path, and their popcounts are summed.
4. A node is owned by the shard of its smallest member. Each shard aggregates the nodes it owns over its local subtrees,
   and these partial sums add up to the global totals, so the number of stages does not depend on the trie depth.

To bound shard size regardless of conversation length, depths are split into bands. A conversation enters each band at
its exit node from the previous band, and propagates the totals of the deeper nodes it owns up to that node.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    asc_nulls_last,
    bit_xor,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lead,
    lit,
    pmod,
    sha2,
    size,
    struct,
    transform,
    xxhash64,
)

from zonalog.functions.basics import DIGEST_COLUMNS, digest, int_div, zero_if_null
from zonalog.llm.columns import word_count
from zonalog.llm.digests import concat_sha256
from zonalog.llm.turns import with_position
from zonalog.operators.joining import (
    join_lookup,
    join_null_safe,
    join_salted,
    union_by_name,
)
from zonalog.operators.ordered import number_chunk
from zonalog.workspace import save_table, stage, new_stage_path, temporary_stages

NODE_KEY = ("conv_id", "depth")
_SHARD_KEY = ("band", "shard")
_SUBTREE_SUM_COLUMNS = ("n_leaves", "saved_tokens")
_TRAVERSAL_COLUMNS = (
    *_SHARD_KEY,
    "number",
    "parent",
    *DIGEST_COLUMNS,
    "depth",
    "tokens",
    "members",
    "first",
)
_AGGREGATED_COLUMNS = (
    *NODE_KEY,
    "parent_conv_id",
    "tokens",
    "n_convs",
    "n_ends",
    "n_children",
    *_SUBTREE_SUM_COLUMNS,
)
_SHARDS_PER_TASK = 4


class PrefixTrie(NamedTuple):
    """``nodes`` has one row per node; ``ends`` maps each conversation (``member``) to its terminal node."""

    nodes: DataFrame
    ends: DataFrame


def _lowest_set_bit(bitset: int) -> int:
    return (bitset & -bitset).bit_length() - 1


def _iter_set_bits(bitset: int) -> Iterator[int]:
    while bitset:
        yield _lowest_set_bit(bitset)
        bitset &= bitset - 1


class _VerticalIndex:
    """Bitmap index of one shard's conversations, where lower bits correspond to smaller ids.

    Level 0 holds a conversation's entry node for the band, and subsequent levels hold its turns.
    """

    def __init__(self, steps: pa.Table):
        self.ids, self.paths = [], []
        self.postings = defaultdict(int)
        self.reaching = defaultdict(int)
        self.going_on = 0
        sorted_steps = steps.sort_by(
            [("conv_id", "ascending"), ("position", "ascending")]
        )
        columns = (
            sorted_steps[name].to_pylist()
            for name in ("conv_id", "goes_on", *DIGEST_COLUMNS, "tokens")
        )
        for conv_id, has_next_band, *turn in zip(*columns):
            if has_next_band is not None:
                self.going_on |= has_next_band << len(self.ids)
                self.ids.append(conv_id)
                self.paths.append([])
            bit = 1 << (len(self.ids) - 1)
            level = len(self.paths[-1])
            self.paths[-1].append(tuple(turn))
            self.postings[level, tuple(turn)] |= bit
            self.reaching[level] |= bit

    def children(self, members: int, level: int) -> Iterator[tuple[tuple, int]]:
        """Group members by their turn at ``level``.

        The lowest remaining member selects the next posting, so no intersection is empty.
        """
        members &= self.reaching[level]
        while members:
            turn = self.paths[_lowest_set_bit(members)][level]
            child = members & self.postings[level, turn]
            members ^= child
            yield turn, child

    def ending(self, members: int, level: int) -> list[int | None]:
        return [
            self.ids[bit]
            for bit in _iter_set_bits(
                members & ~self.reaching[level + 1] & ~self.going_on
            )
        ]


def _traverse_shard(steps: pa.Table) -> pa.Table:
    """List the nodes of one shard depth first, so that every parent has a lower ``number`` than its children."""
    band, shard = (steps[name][0].as_py() for name in _SHARD_KEY)
    base_depth = min(steps["position"].to_pylist())
    index = _VerticalIndex(steps)
    nodes, ends = [], []
    stack = [(None, 0, 0, 0, *entry) for entry in index.children(index.reaching[0], 0)]
    while stack:
        parent, level, high, low, (turn_high, turn_low, tokens), members = stack.pop()
        node_id, high, low = len(nodes), high ^ turn_high, low ^ turn_low
        # Members of this band's entry nodes were already counted in the previous band.
        count = 0 if band and not level else members.bit_count()
        nodes.append(
            (
                band,
                shard,
                node_id,
                parent,
                high,
                low,
                base_depth + level,
                tokens,
                count,
                index.ids[_lowest_set_bit(members)],
            )
        )
        ends.append(index.ending(members, level))
        stack.extend(
            (node_id, level + 1, high, low, *child)
            for child in index.children(members, level + 1)
        )
    columns = {
        name: pa.array(values, pa.int64())
        for name, values in zip(_TRAVERSAL_COLUMNS, zip(*nodes))
    }
    return pa.table(columns | {"ends": pa.array(ends, pa.list_(pa.int64()))})


def _aggregate_subtrees(walked: pa.Table) -> pa.Table:
    """Compute each node's child count, leaf count and saved tokens, counting only nodes owned by this shard."""
    nodes = walked.sort_by("number").to_pydict()
    nodes["n_children"] = [0] * len(walked)
    nodes["parent_conv_id"] = [
        None if parent is None else nodes["conv_id"][parent]
        for parent in nodes["parent"]
    ]
    for node_id, parent in reversed(list(enumerate(nodes["parent"]))):
        if parent is not None:
            nodes["n_children"][parent] += nodes["belongs"][node_id]
        for name in _SUBTREE_SUM_COLUMNS:
            if parent is not None:
                nodes[name][parent] += nodes[name][node_id]
            elif nodes["depth"][node_id]:
                # These sums were propagated to the previous band and are reported there.
                nodes[name][node_id] = 0
    return pa.table(
        {name: pa.array(nodes[name], pa.int64()) for name in _AGGREGATED_COLUMNS}
    )


def _long_schema(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} long" for name in names)


def _band_transitions(steps: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return the entry node, exit node and continuation flag for each conversation and band."""
    if conversations is not None:
        steps = union_by_name(
            steps,
            conversations.select(col("conv_id").cast("long"), lit(0).alias("band")),
        )
    bands = steps.groupBy("conv_id", "band").agg(
        *(zero_if_null(bit_xor(name)).alias(name) for name in DIGEST_COLUMNS)
    )
    band_window = Window.partitionBy("conv_id").orderBy("band")
    exit_hashes = {name: bit_xor(name).over(band_window) for name in DIGEST_COLUMNS}
    return bands.select(
        "conv_id",
        "band",
        lead("band").over(band_window).isNotNull().alias("goes_on"),
        struct(
            *(
                exit_hashes[name].bitwiseXOR(col(name)).alias(name)
                for name in DIGEST_COLUMNS
            )
        ).alias("entry"),
        struct(*(exit_hashes[name].alias(name) for name in DIGEST_COLUMNS)).alias(
            "exit"
        ),
    )


def _with_global_totals(walked: DataFrame) -> DataFrame:
    """Add global ids and counts to each shard's nodes, and the subtree sum contributions of the nodes it owns."""
    totals = walked.groupBy(*DIGEST_COLUMNS).agg(
        F.min("first").alias("conv_id"),
        F.sum("members").alias("n_convs"),
        F.sum(size("ends")).alias("n_ends"),
    )
    is_owner = ((col("members") > 0) & col("first").eqNullSafe(col("conv_id"))).cast(
        "long"
    )
    # Salt the join: the root and common prefixes are hot keys, with a row in every shard.
    return join_salted(walked, totals, DIGEST_COLUMNS, col("shard")).withColumns(
        {
            "belongs": is_owner,
            "n_leaves": is_owner * (col("n_ends") == col("n_convs")).cast("long"),
            "saved_tokens": is_owner * (col("n_convs") - 1) * col("tokens"),
        }
    )


def _with_lower_band_totals(
    shard_nodes: DataFrame, transitions: DataFrame
) -> DataFrame:
    """Add the totals of the nodes a conversation owns in deeper bands to its exit node in each band."""
    sums = [F.sum(name).alias(name) for name in _SUBTREE_SUM_COLUMNS]
    owned_totals = (
        shard_nodes.filter(col("band") > 0).groupBy("conv_id", "band").agg(*sums)
    )
    deeper_bands = (
        Window.partitionBy("conv_id")
        .orderBy(desc("band"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    multi_band = transitions.filter(col("goes_on") | (col("band") > 0))
    propagated_totals = (
        join_null_safe(multi_band, owned_totals, ["conv_id", "band"], "left")
        .select(
            *_SHARD_KEY,
            "exit.*",
            *(
                F.sum(name).over(deeper_bands).alias(name)
                for name in _SUBTREE_SUM_COLUMNS
            ),
        )
        .groupBy(*_SHARD_KEY, *DIGEST_COLUMNS)
        .agg(struct(*sums).alias("below"))
    )
    return join_lookup(
        shard_nodes, propagated_totals, [*_SHARD_KEY, *DIGEST_COLUMNS], "left"
    ).withColumns(
        {
            name: col(name) + zero_if_null(col("below")[name])
            for name in _SUBTREE_SUM_COLUMNS
        }
    )


def _aggregate_nodes(shard_nodes: DataFrame) -> DataFrame:
    global_columns = ("n_convs", "n_ends")
    sum_columns = ("n_children", *_SUBTREE_SUM_COLUMNS)
    shards = shard_nodes.select(
        *_SHARD_KEY,
        "number",
        "parent",
        "belongs",
        *NODE_KEY,
        "tokens",
        *global_columns,
        *_SUBTREE_SUM_COLUMNS,
    )
    partial_sums = shards.groupBy(*_SHARD_KEY).applyInArrow(
        _aggregate_subtrees, _long_schema(_AGGREGATED_COLUMNS)
    )
    return partial_sums.groupBy(*NODE_KEY).agg(
        *(
            F.max(name).alias(name)
            for name in ("parent_conv_id", "tokens", *global_columns)
        ),
        *(F.sum(name).alias(name) for name in sum_columns),
    )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    count_tokens: Callable[[Column], Column] = word_count,
    shard_turns: int = 2**15,
    band_turns: int = 2**12,
) -> PrefixTrie:
    """Build the prefix trie of (conv_id, turn, role, text) rows. ``conversations`` may add ids that have no turns.

    A node is a distinct prefix of (role, text) turns, and its members are the conversations that start with it. It is
    keyed by ``conv_id`` (its smallest member) and ``depth``; the root has depth 0. Each node has ``parent_conv_id``,
    ``tokens`` (for its last turn), ``n_convs`` (member count), ``n_ends`` (members that end there) and ``n_children``.
    ``n_leaves`` and ``saved_tokens`` cover its subtree, including the node itself. Saved tokens are those that need no
    reprocessing if all members share each node.

    Turns are ordered by turn number, nulls first. Ties are broken by a hash of role and text, so identical
    conversations get the same order. Duplicate rows count as repeated turns. A null role or text is treated as empty,
    and texts are compared in full. Null ids form a single conversation that sorts last. Other columns are ignored.
    With no conversations, the trie is empty and has no root.
    """
    spark = turns.sparkSession
    paths = [new_stage_path(spark, f"trie-{table}") for table in PrefixTrie._fields]
    with temporary_stages(spark):
        filled = turns.select("conv_id", "turn", "role", "text").fillna(
            "", ["role", "text"]
        )
        tokens = zero_if_null(count_tokens(col("text"))).cast("long").alias("tokens")
        hashed = filled.select(
            col("conv_id").cast("long"), "turn", *digest(["role", "text"]), tokens
        )
        steps = stage(
            with_position(hashed, *DIGEST_COLUMNS).select(
                "conv_id",
                int_div(col("position") - 1, band_turns).alias("band"),
                "position",
                *digest(["position", *DIGEST_COLUMNS]),
                "tokens",
            )
        )
        transitions = stage(_band_transitions(steps, conversations))
        entries = transitions.select(
            "conv_id",
            "band",
            (col("band") * band_turns).alias("position"),
            "entry.*",
            lit(0).alias("tokens"),
            "goes_on",
        )

        rows = union_by_name(steps, entries)
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_shards = max(
            math.ceil(rows.count() / shard_turns), num_partitions * _SHARDS_PER_TASK
        )
        shard = pmod(xxhash64("conv_id"), lit(num_shards))
        by_shard = rows.withColumn("shard", shard).groupBy(*_SHARD_KEY)
        shard_nodes = stage(
            _with_global_totals(
                stage(
                    by_shard.applyInArrow(
                        _traverse_shard,
                        f"{_long_schema(_TRAVERSAL_COLUMNS)}, ends array<long>",
                    )
                )
            )
        )

        nodes = _aggregate_nodes(
            _with_lower_band_totals(shard_nodes, transitions.withColumn("shard", shard))
        )
        ends = shard_nodes.select(*NODE_KEY, "n_ends", explode("ends").alias("member"))
        return PrefixTrie(*map(save_table, (nodes, ends), paths))


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Add ``ends_sha256`` to each node: the digest of the sorted, comma-separated ids that end there.

    A null id is rendered as an empty string. Ids are concatenated in chunks, so the full list is never held in memory.
    """
    sorted_ids = transform(
        array_sort(collect_list(struct("member"))),
        lambda end: end["member"].cast("string"),
    )
    chunks = trie.ends.groupBy(
        *NODE_KEY, "n_ends", number_chunk(col("member")).alias("range")
    ).agg(array_join(sorted_ids, ",", "").alias("ends_sha256"))
    digests = concat_sha256(
        chunks,
        NODE_KEY,
        asc_nulls_last("range"),
        ["ends_sha256"],
        is_whole=col("n_ends") == 1,
        separator=",",
    )
    nodes = join_null_safe(trie.nodes, digests, NODE_KEY, "left")
    return nodes.withColumn("ends_sha256", coalesce("ends_sha256", sha2(lit(""), 256)))
