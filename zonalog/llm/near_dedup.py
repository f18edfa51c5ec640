"""Near-duplicate clustering with MinHash LSH, sequential Bayesian pruning and exact verification.

Documents with identical shingle sets are deduplicated first. Distinct sets whose signatures match on an LSH band
are candidate pairs. Following BayesLSH (Satuluri and Parthasarathy, 2012), signatures are compared in batches, and
a pair is pruned as soon as the posterior probability that it meets the threshold falls below the configured miss
probability. The remaining pairs are verified on their full shingle sets.

The pairs in a bucket are never fully materialized. Each set is first compared with one hub neighbour, which
clusters a group of near-duplicates in linear time. Buckets that still contain multiple clusters are then split into
tiles of bounded size. Each tile tests its cross-cluster pairs, fetches texts only for sets in a pair that survives
pruning, and emits just enough edges to merge the clusters. No candidate pair is skipped.

Pages generated from the same template create oversized buckets without being near-duplicates. Before such a bucket
is tiled, each set's shingles that occur in no other cluster are counted. These are the rarest shingles, so this is
the PPJoin prefix filter (Xiao et al., 2008): it proves that most of the sets cannot match any other cluster, so
they are never paired.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    first,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from zonalog.functions.basics import DIGEST_COLUMNS, ceil_div, zero_if_null
from zonalog.llm.columns import document_key, temp_column_name
from zonalog.llm.words import (
    blocks,
    chain,
    distinct,
    find,
    mix,
    apply_text_udf,
    release_memory,
    split_words,
    sanitized_text,
)
from zonalog.operators.components import connected_components
from zonalog.operators.joining import broadcast_if_small, join_salted, join_semi
from zonalog.workspace import settled, stage

# Signatures keep 16 bits of each MinHash value. Collisions can add false candidates but never drop true ones.
_SIGNATURE_DTYPE = np.dtype("<u2")
_SHINGLE_BATCH_SIZE = 1024
_PROBE_BATCH_SIZE = 32
# A set occupies one tile slot (the ``places`` column) per this many shingles, rounded up.
_SHINGLES_PER_SLOT = 1000
_TILE_KEYS = ("bucket", "band", "row", "column")
_ENTRY_COLUMNS = (
    "node",
    "label",
    "n_shingles",
    "probe",
    "probing",
    "signature",
    "put_off",
)
_SKETCH_TYPE = "n_shingles long, digest_high long, digest_low long, signature binary"


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    ``miss_probability`` bounds the probability that a pair exactly at the threshold shares no band. It is also the
    posterior cutoff for pruning, split evenly across batches. More similar pairs are missed far less often.
    """

    shingle_words: int = 5
    threshold_percent: int = 75
    miss_probability: float = 1e-6
    band_rows: int = 4
    hashes: int = 256
    batch: int = 32
    tile_sets: int = 512
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold_percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "the threshold and the miss probability must lie strictly between nothing and all"
            )
        if self.bands * self.band_rows > self.hashes:
            raise ValueError(
                f"this miss probability needs {self.bands * self.band_rows} hashes"
            )

    @property
    def bands(self) -> int:
        band_match_prob = (self.threshold_percent / 100) ** self.band_rows
        return math.ceil(math.log(self.miss_probability) / math.log1p(-band_match_prob))

    def posterior(self, matches: int, compared: int) -> float:
        """Return the posterior probability that the similarity meets the threshold, given a uniform prior."""
        t, n = self.threshold_percent / 100, compared + 1
        return sum(
            math.comb(n, k) * t**k * (1 - t) ** (n - k) for k in range(matches + 1)
        )

    def checkpoints(self) -> list[tuple[int, int, int]]:
        """Return (start, end, minimum cumulative matches to avoid pruning) for each batch of hashes."""
        batches = list(pairwise([*range(0, self.hashes, self.batch), self.hashes]))
        min_posterior = self.miss_probability / len(batches)
        return [
            (
                start,
                end,
                next(
                    m for m in range(end + 1) if self.posterior(m, end) >= min_posterior
                ),
            )
            for start, end in batches
        ]


def _shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct shingles."""
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    for start, stop in pairwise(words.bounds):
        size = max(min(shingle_words, stop - start), 1)
        shingles = mix(hashes[start : stop - size + 1])
        for shift in range(1, size):
            shingles = chain(shingles, hashes[start + shift : stop - size + 1 + shift])
        yield distinct(shingles)


def _compute_sketches(texts: pa.Array, settings: MinHashConfig) -> pa.Array:
    """Return the shingle count, 128-bit shingle set digest and MinHash signature of each text."""
    multipliers = (
        np.random.default_rng(settings.seed).integers(
            0, 2**32, (settings.hashes, 1), np.uint32
        )
        | 1
    )
    counts, digests, signatures = [], [], []
    for shingles in _shingle_sets(texts, settings.shingle_words):
        hashes32 = (shingles >> np.uint64(32)).astype(np.uint32)
        min_hashes = np.full(settings.hashes, 2**32 - 1, np.uint32)
        for offset in range(0, len(hashes32), _SHINGLE_BATCH_SIZE):
            np.minimum(
                min_hashes,
                (multipliers * hashes32[offset : offset + _SHINGLE_BATCH_SIZE]).min(
                    axis=1
                ),
                out=min_hashes,
            )
        counts.append(len(shingles))
        digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
        signatures.append(min_hashes.astype(_SIGNATURE_DTYPE).tobytes())
    high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    fields = [
        pa.array(counts, pa.int64()),
        pa.array(high),
        pa.array(low),
        pa.array(signatures, pa.binary()),
    ]
    return pa.StructArray.from_arrays(
        fields, ["n_shingles", *DIGEST_COLUMNS, "signature"]
    )


def _signature_matrix(signatures: pa.Array, hashes: int) -> np.ndarray:
    return np.frombuffer(
        b"".join(signatures.to_numpy(zero_copy_only=False)), _SIGNATURE_DTYPE
    ).reshape(-1, hashes)


def prune_candidate_pairs(
    signatures: np.ndarray,
    one: np.ndarray,
    other: np.ndarray,
    checkpoints: list[tuple[int, int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Compare pairs of signature rows in batches and return the pairs that pass every checkpoint."""
    matches = np.zeros(len(one), np.int64)
    for start, end, min_matches in checkpoints:
        if not len(one):
            break
        matches += np.count_nonzero(
            signatures[one, start:end] == signatures[other, start:end], axis=1
        )
        keep_mask = matches >= min_matches
        one = one[keep_mask]
        other = other[keep_mask]
        matches = matches[keep_mask]
    return one, other


def _shingles(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(size, len(words))))))


def _is_similar(one: pa.Scalar, other: pa.Scalar, settings: MinHashConfig) -> bool:
    """Check whether the exact Jaccard similarity of two texts meets the threshold, using unhashed shingles."""
    left, right = (
        _shingles(text.as_buffer().to_pybytes(), settings.shingle_words)
        for text in (one, other)
    )
    overlap = len(left & right)
    return 100 * overlap >= settings.threshold_percent * (
        len(left) + len(right) - overlap
    )


def _least_connected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each endpoint of the edges (one, other) with the smallest node in its connected component."""
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        np.append(edges["one"].to_numpy(), edges["other"].to_numpy()),
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"node": nodes, "component": nodes[parents]})


def _connected_components(edges: DataFrame) -> DataFrame:
    """Return a (node, component) lookup table. Edges are contracted in shuffle rounds until they fit in one task."""

    def solve_locally(remaining_edges: DataFrame) -> DataFrame:
        return remaining_edges.coalesce(1).mapInArrow(
            _least_connected, "node long, component long"
        )

    return broadcast_if_small(connected_components(edges, solve_locally))


def _fetch_texts(nodes: DataFrame, sets: DataFrame, documents: DataFrame) -> DataFrame:
    """Fetch (node, content) for the given nodes, using the first document of each shingle set."""
    doc_lookup = broadcast_if_small(join_semi(sets.select("doc", "node"), nodes))
    contents = documents.select(
        document_key().alias("doc"), sanitized_text().alias("content")
    )
    texts = stage(contents.join(doc_lookup, "doc").select("node", "content"))
    # A node only has multiple rows if its document is duplicated in the input, so this shuffle is rarely needed.
    return (
        texts
        if texts.count() == doc_lookup.count()
        else stage(texts.dropDuplicates(["node"]))
    )


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join a (node, value) table to both sides of the pairs (one, other), adding ``own`` and ``central``.

    ``values`` is not shuffled as long as the pairs and the hub values are small enough to broadcast.
    """
    hub_values = join_semi(values.toDF("other", "central"), pairs.select("other"))
    # ``other`` may be the hub of a huge group. Join it last so its partition is large enough to be split as skewed.
    return (
        values.toDF("one", "own")
        .join(pairs, "one")
        .join(broadcast_if_small(hub_values), "other")
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, documents: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Keep the pairs (one, other) whose texts meet the similarity threshold."""

    def are_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _is_similar(one, other, settings)
                for one, other in zip(left_texts, right_texts)
            ],
            pa.bool_(),
        )

    pairs = broadcast_if_small(pairs)
    texts = _fetch_texts(
        pairs.select(explode(array("one", "other")).alias("node")), sets, documents
    )
    text_pairs = _join_pair_values(pairs, texts)
    return text_pairs.filter(
        arrow_udf(are_similar, "boolean")("own", "central")
    ).select("one", "other")


def _find_shared_buckets(sets: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Return (bucket, node, band, places, members) for the LSH buckets that contain more than one set."""
    band_bytes = settings.band_rows * _SIGNATURE_DTYPE.itemsize
    bucket_key = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    )
    slots = ceil_div(col("n_shingles"), _SHINGLES_PER_SLOT)
    banded = sets.withColumn("band", explode(sequence(lit(0), lit(settings.bands - 1))))
    banded = banded.select(
        bucket_key.alias("bucket"), "node", "band", slots.alias("places")
    )
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter(col("members") > 1)
    )
    return stage(
        join_salted(
            banded, shared_buckets, ["bucket"], col("node"), sizes=col("members")
        )
    )


def _find_hub_pairs(
    buckets: DataFrame, sets: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Pair each set with the highest-degree set in any of its buckets, keeping the pairs that survive pruning."""
    checkpoints = settings.checkpoints()

    def survives_pruning(left: pa.Array, right: pa.Array) -> pa.Array:
        rows = np.arange(len(left))
        signatures = np.vstack(
            [
                _signature_matrix(left, settings.hashes),
                _signature_matrix(right, settings.hashes),
            ]
        )
        return pa.array(
            np.isin(
                rows,
                prune_candidate_pairs(signatures, rows, rows + len(rows), checkpoints)[
                    0
                ],
            )
        )

    degrees = buckets.groupBy("node").agg(F.sum("members").alias("reach"))
    hubs = (
        buckets.join(degrees, "node")
        .groupBy("bucket")
        .agg(F.max(struct("reach", "node")).alias("centre"), F.count("*").alias("sets"))
    )
    pairs = (
        join_salted(buckets, hubs, ["bucket"], col("node"), sizes=col("sets"))
        .filter(col("node") != col("centre.node"))
        .groupBy(col("node").alias("one"))
        .agg(F.max("centre")["node"].alias("other"))
    )
    signature_pairs = _join_pair_values(
        broadcast_if_small(pairs), sets.select("node", "signature")
    )
    return signature_pairs.filter(
        arrow_udf(survives_pruning, "boolean")("own", "central")
    ).select("one", "other")


def _band_keys(
    signatures: np.ndarray, deferred_bands: pa.Array, settings: MinHashConfig
) -> np.ndarray:
    """Hash each band of each signature. Deferred bands get a per-row key so that they match no other signature."""
    banded = signatures[:, : settings.bands * settings.band_rows].reshape(
        -1, settings.bands, settings.band_rows
    )
    keys = reduce(chain, np.moveaxis(banded.astype(np.uint64), 2, 0))
    row_indices = np.repeat(
        np.arange(len(keys)), deferred_bands.value_lengths().to_numpy()
    )
    keys[row_indices, deferred_bands.flatten().to_numpy()] = ~row_indices.astype(
        np.uint64
    )
    return keys


def _iter_tile_candidates(
    batch: pa.RecordBatch, settings: MinHashConfig
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Compare each tile's probes with its targets. Yield the tile index and the pairs that survive pruning, as
    indices into the batch's flattened entries. A pair is only tested in its first shared, non-deferred band.
    """
    checkpoints = settings.checkpoints()
    entries = batch["entries"].flatten()
    node, label, size, is_probe, is_probing = (
        entries.field(name).to_numpy(zero_copy_only=False)
        for name in _ENTRY_COLUMNS[:5]
    )
    offsets = batch["entries"].offsets.to_numpy()
    for tile_idx, (band, (start, stop)) in enumerate(
        zip(batch["band"].to_pylist(), pairwise(offsets - offsets[0]))
    ):
        rows = np.arange(start, stop)
        signatures = _signature_matrix(
            entries.field("signature")[start:stop], settings.hashes
        )
        earlier_bands = _band_keys(
            signatures, entries.field("put_off")[start:stop], settings
        )[:, :band]
        probes = rows[is_probe[rows]]
        right = rows[~is_probe[rows]][None, :]
        candidates = [np.zeros((2, 0), np.int64)]
        for probe_start in range(0, len(probes), _PROBE_BATCH_SIZE):
            left = probes[probe_start : probe_start + _PROBE_BATCH_SIZE, None]
            min_size = np.minimum(size[left], size[right])
            max_size = np.maximum(size[left], size[right])
            is_eligible = (label[left] != label[right]) & (
                ~is_probing[right] | (node[left] < node[right])
            )
            i, j = np.nonzero(
                is_eligible & (100 * min_size >= settings.threshold_percent * max_size)
            )
            one = left[i, 0] - start
            other = right[0, j] - start
            is_first_band = ~(earlier_bands[one] == earlier_bands[other]).any(axis=1)
            candidates.append(
                np.stack(
                    prune_candidate_pairs(
                        signatures,
                        one[is_first_band],
                        other[is_first_band],
                        checkpoints,
                    )
                )
                + start
            )
        one, other = np.hstack(candidates)
        if len(one):
            yield tile_idx, one, other
    release_memory()


def _filter_candidate_entries(
    batches: Iterator[pa.RecordBatch], settings: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = batch["entries"].flatten()
        for tile_idx, one, other in _iter_tile_candidates(batch, settings):
            entry_indices = distinct(np.append(one, other))
            tile_keys = batch.select(_TILE_KEYS).take(
                np.full(len(entry_indices), tile_idx)
            )
            yield pa.record_batch(
                [*tile_keys.columns, *entries.take(entry_indices).flatten()],
                [*_TILE_KEYS, *_ENTRY_COLUMNS],
            )


def _iter_cross_cluster_edges(
    batches: Iterator[pa.RecordBatch], settings: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    """Verify each tile's candidate pairs and yield an edge whenever a pair merges two separate clusters."""
    for batch in batches:
        entries = batch["entries"].flatten()
        for _, one, other in _iter_tile_candidates(batch, settings):
            entry_indices = distinct(np.append(one, other))
            texts, labels = (
                entries.field(name).take(entry_indices) for name in ("content", "label")
            )
            sets = [
                shingles
                for block in blocks(texts)
                for shingles in _shingle_sets(block, settings.shingle_words)
            ]
            sizes = np.array(list(map(len, sets)))
            cluster_ids = labels.to_numpy().copy()
            one = np.searchsorted(entry_indices, one)
            other = np.searchsorted(entry_indices, other)
            probes, starts = np.unique(one, return_index=True)
            for probe, targets in zip(probes, np.split(other, starts[1:])):
                targets = targets[cluster_ids[targets] != cluster_ids[probe]]
                if not len(targets):
                    continue
                is_shared = (
                    find(
                        sets[probe],
                        np.concatenate([sets[target] for target in targets]),
                    )
                    >= 0
                )
                overlap = np.add.reduceat(
                    is_shared,
                    np.cumsum(sizes[targets]) - sizes[targets],
                    dtype=np.int64,
                )
                meets_threshold = 100 * overlap >= settings.threshold_percent * (
                    sizes[probe] + sizes[targets] - overlap
                )
                for target in targets[meets_threshold]:
                    if cluster_ids[target] != cluster_ids[probe] and _is_similar(
                        texts[probe], texts[target], settings
                    ):
                        yield pa.record_batch(
                            {
                                "one": cluster_ids[[probe]],
                                "other": cluster_ids[[target]],
                            }
                        )
                        cluster_ids[cluster_ids == cluster_ids[target]] = cluster_ids[
                            probe
                        ]


def _flag_linkable_nodes(
    nodes: DataFrame, sets: DataFrame, documents: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Flag whether each (node, label) can match another cluster in ``nodes`` (``may_link``), and whether it can be
    the smaller set of such a pair (``may_be_smaller``).

    At threshold t, the overlap of two matching sets is at least t of the larger and 2t / (1 + t) of the smaller.
    Shingles exclusive to one cluster cannot be part of that overlap.
    """

    def hash_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = _shingle_sets(texts, settings.shingle_words)
        return pa.array(
            [shingles.view(np.int64) for shingles in shingle_sets], pa.list_(pa.int64())
        )

    texts = _fetch_texts(nodes.select("node"), sets, documents).withColumnRenamed(
        "content", "text"
    )
    shingle_arrays = stage(
        texts.select(
            "node", apply_text_udf(hash_shingles, "array<long>").alias("shingles")
        ).join(nodes, "node")
    )
    shingles = shingle_arrays.select(
        "node", "label", explode("shingles").alias("shingle")
    )
    label_ranges = shingles.groupBy("shingle").agg(
        F.min("label").alias("label"), F.max("label").alias("last")
    )
    exclusive_counts = (
        shingles.join(
            label_ranges.filter(col("label") == col("last")), ["shingle", "label"]
        )
        .groupBy("node")
        .count()
    )
    size = F.size("shingles").cast("long")
    threshold_percent = settings.threshold_percent
    node_stats = shingle_arrays.select("node", size.alias("size")).join(
        exclusive_counts, "node", "left"
    )
    max_overlap = col("size") - zero_if_null("count")
    return node_stats.select(
        "node",
        (100 * max_overlap >= threshold_percent * col("size")).alias("may_link"),
        (
            (100 + threshold_percent) * max_overlap
            >= 2 * threshold_percent * col("size")
        ).alias("may_be_smaller"),
    )


def _find_multi_cluster_buckets(members: DataFrame) -> DataFrame:
    """Summarize the buckets that may still contain a cross-cluster edge, choosing the cheaper probe set for each.

    Every such edge has an endpoint outside the bucket's largest cluster (``main``) and an endpoint flagged
    ``may_be_smaller``, so probing with either group is sufficient.
    """
    largest_cluster = F.max(struct("places", "label"))
    slots = col("places")
    cluster_sizes = members.groupBy("bucket", "label").agg(
        F.sum(slots).alias("places"),
        F.sum(when(col("may_be_smaller"), slots).otherwise(0)).alias("smaller"),
    )
    non_main_slots = F.sum(slots) - largest_cluster["places"]
    smaller_set_slots = F.sum("smaller")
    return (
        cluster_sizes.groupBy("bucket")
        .agg(
            when(non_main_slots <= smaller_set_slots, largest_cluster["label"]).alias(
                "main"
            ),
            F.sum(slots).alias("all_places"),
            least(non_main_slots, smaller_set_slots).alias("probe_places"),
        )
        .filter(col("probe_places") > 0)
    )


def _join_multi_cluster_buckets(members: DataFrame) -> DataFrame:
    members = stage(
        members.select("bucket", "band", "node", "label", "places", "may_be_smaller")
    )
    return stage(
        join_salted(
            members,
            _find_multi_cluster_buckets(members),
            ["bucket"],
            col("node"),
            sizes=col("all_places"),
        )
    )


def _tile_entries(
    members: DataFrame, sets: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Assign the members of multi-cluster buckets to tiles so that each probe shares a tile with every member.

    A bucket with one huge cluster and a few other sets has few probes, so its cost is linear.
    """
    members = members.join(sets.select("node", "n_shingles", "signature"), "node")
    members = members.withColumn(
        "probing", coalesce(col("label") != col("main"), "may_be_smaller")
    )
    num_rows, num_columns = (
        ceil_div(col(name), settings.tile_sets)
        for name in ("probe_places", "all_places")
    )
    node_row, node_column = (
        pmod(xxhash64("node"), count) for count in (num_rows, num_columns)
    )
    probe_tiles = transform(
        sequence(lit(0), num_columns - 1),
        lambda column: struct(
            node_row.alias("row"), column.alias("column"), lit(True).alias("probe")
        ),
    )
    target_tiles = transform(
        sequence(lit(0), num_rows - 1),
        lambda row: struct(
            row.alias("row"), node_column.alias("column"), lit(False).alias("probe")
        ),
    )
    assignments = when(col("probing"), concat(probe_tiles, target_tiles)).otherwise(
        target_tiles
    )
    return members.select("*", inline(assignments)).select(*_TILE_KEYS, *_ENTRY_COLUMNS)


def _find_remaining_edges(
    entries: DataFrame, sets: DataFrame, documents: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return enough edges (one, other) between cluster labels to connect every similar pair of tile entries."""

    def group_by_tile(rows: DataFrame, *fields: str) -> DataFrame:
        return rows.groupBy(*_TILE_KEYS).agg(
            collect_list(struct(*fields)).alias("entries")
        )

    schema = entries.schema.toNullable()
    candidates = stage(
        group_by_tile(entries, *_ENTRY_COLUMNS).mapInArrow(
            lambda rows: _filter_candidate_entries(rows, settings), schema
        )
    )
    tiles_with_text = group_by_tile(
        candidates.join(
            _fetch_texts(candidates.select("node"), sets, documents), "node"
        ),
        *_ENTRY_COLUMNS,
        "content",
    )
    return tiles_with_text.mapInArrow(
        lambda rows: _iter_cross_cluster_edges(rows, settings), "one long, other long"
    )


def _with_component_label(
    rows: DataFrame, components: DataFrame, node: str = "node"
) -> DataFrame:
    """Set ``label`` to each node's component id, defaulting to the node itself if it has no edges."""
    joined = rows.join(components.toDF(node, "_component"), node, "left")
    return joined.withColumn("label", coalesce("_component", node)).drop("_component")


def _iter_tile_merges(
    members: DataFrame, sets: DataFrame, documents: DataFrame, settings: MinHashConfig
) -> Iterator[DataFrame]:
    """Yield label mappings that, applied in order, leave no cross-cluster edge in any bucket.

    Buckets whose probes fit in one row of tiles are processed first. They merge most near-duplicates among templated
    pages, which leaves fewer sets in the oversized buckets after prefix filtering.
    """

    def compute_merges(bucket_members: DataFrame) -> DataFrame:
        entries = _tile_entries(bucket_members, sets, settings)
        return _connected_components(
            _find_remaining_edges(entries, sets, documents, settings)
        )

    members = _join_multi_cluster_buckets(
        members.withColumn("may_be_smaller", lit(True))
    )
    is_oversized = col("probe_places") > settings.tile_sets
    oversized = members.filter(is_oversized).drop("may_be_smaller")
    no_bands = array().cast("array<int>")
    if oversized.isEmpty():
        yield compute_merges(members.withColumn("put_off", no_bands))
        return

    deferred_bands = oversized.groupBy("node").agg(
        collect_list("band").alias("put_off")
    )
    small_buckets = members.filter(~is_oversized).join(deferred_bands, "node", "left")
    yield (
        label_mapping := compute_merges(
            small_buckets.withColumn("put_off", coalesce("put_off", no_bands))
        )
    )
    oversized = stage(_with_component_label(oversized, label_mapping, "label"))
    link_flags = _flag_linkable_nodes(
        stage(oversized.select("node", "label").distinct()), sets, documents, settings
    )
    yield compute_merges(
        _join_multi_cluster_buckets(
            oversized.join(link_flags.filter("may_link"), "node")
        ).withColumn("put_off", no_bands)
    )


@settled
def _classes(documents: DataFrame, settings: MinHashConfig) -> DataFrame:
    sketch = apply_text_udf(
        lambda texts: _compute_sketches(texts, settings), _SKETCH_TYPE
    )
    sketches = stage(
        documents.select(document_key().alias("doc"), sketch.alias("sketch")).select(
            "doc", "sketch.*"
        )
    )
    sets = stage(
        sketches.filter(col("n_shingles") > 0)
        .groupBy(*DIGEST_COLUMNS, "n_shingles")
        .agg(
            F.min("doc").alias("doc"),
            first("signature").alias("signature"),
            F.count("*").alias("copies"),
        )
        # Sort so that node ids are deterministic across task retries.
        .sortWithinPartitions(*DIGEST_COLUMNS)
        .withColumn("node", monotonically_increasing_id())
    )
    buckets = _find_shared_buckets(sets, settings)

    edges = _verify_pairs(
        _find_hub_pairs(buckets, sets, settings), sets, documents, settings
    )
    labels = _connected_components(edges)
    labelled_sets = _with_component_label(
        sets.select(*DIGEST_COLUMNS, "doc", "node", "copies"), labels
    )
    for label_mapping in _iter_tile_merges(
        _with_component_label(buckets, labels), sets, documents, settings
    ):
        labelled_sets = _with_component_label(labelled_sets, label_mapping, "label")

    clustered_sets = stage(labelled_sets.withColumnRenamed("label", "class"))
    leaders = clustered_sets.groupBy("class").agg(
        F.min("doc").alias("leader"), F.count("*").alias("sets")
    )
    sets_with_leader = join_salted(
        clustered_sets, leaders, ["class"], col("node"), sizes=col("sets")
    )
    leader_by_digest = sets_with_leader.select(*DIGEST_COLUMNS, "leader", "copies")
    docs_with_leader = join_salted(
        sketches,
        leader_by_digest,
        DIGEST_COLUMNS,
        col("doc"),
        "left",
        sizes=col("copies"),
    )
    return docs_with_leader.select(
        "doc", "n_shingles", coalesce("leader", "doc").alias("leader")
    )


def find_near_duplicate_clusters(
    documents: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near-duplicate documents and return (doc_id, n_shingles, component_id, kept) for every row.

    Each document is represented by its distinct shingles after ASCII lower-casing; a text shorter than the shingle
    length forms a single shingle. Two documents are linked if their Jaccard similarity is at least the threshold.
    ``component_id`` is the smallest id in the connected component, and ``kept`` marks that document.

    Null or empty texts have no shingles and are never linked. Rows with the same id and text are treated as one
    document and get the same result. Null ids sort last. Other columns are ignored.
    """
    return _classes(documents, settings).select(
        "doc.doc_id",
        "n_shingles",
        col("leader.doc_id").alias("component_id"),
        (col("doc") == col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_clusters`` marks as kept, preserving all columns."""
    join_key = temp_column_name("doc")
    duplicates = (
        _classes(documents, settings)
        .filter(col("doc") != col("leader"))
        .select(col("doc").alias(join_key))
    )
    return documents.join(
        broadcast_if_small(duplicates), document_key() == col(join_key), "left_anti"
    )
