"""Compare term distributions across the sources of each language using an exact chi-squared divergence.

1. Texts are deduplicated within each language, keeping the number of copies per source.
2. Each distinct text is tokenized once. The copy counts weight its term counts and document frequencies.
3. Source pairs are evaluated sparsely. A term missing from one source contributes only through its count in the other,
   so a histogram of counts covers all such terms. Only shared terms are processed individually.

Probabilities are fixed-point integers scaled by ``SCALE`` and all sums use integer arithmetic, so results do not
depend on partitioning. At this scale no sum can exceed 2**63.
"""

import math
import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    first,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    row_number,
    size,
    split,
    stack,
    struct,
    when,
)

from zonalog.functions.basics import DIGEST_COLUMNS, digest, zero_if_null
from zonalog.llm.words import (
    blocks,
    hash_strings,
    concat_ranges,
    release_memory,
    split_words,
)
from zonalog.operators.joining import broadcast_if_small
from zonalog.workspace import settled, stage

SCALE = 10**9
_GROUP_KEY = ("lang", "source")
# Lowercases A-Z and maps ASCII non-letters to spaces. Non-ASCII bytes are unchanged.
_CASE_FOLD_TABLE = bytes(
    (
        byte
        if byte > 127
        else ord(chr(byte).lower() if chr(byte) in string.ascii_letters else " ")
    )
    for byte in range(256)
)
# Larger blocks produce fewer partial counts to shuffle.
_BLOCK_BYTES = 8 * 2**20
_COUNTS_AT_ONCE = 2**20
_PACKED_COUNTS_SCHEMA = "lang string, bucket long, terms string, source array<string>, count array<long>, documents array<long>"
_SINGLE_BUCKET_MAX_DOCUMENTS = 64


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Return each distinct (lang, text) with its ``holders`` (source, copies), using map-side partial aggregation."""
    hashed = texts.select("*", *digest(["text"]))
    dedup_key = ["lang", *DIGEST_COLUMNS]
    copy_counts = hashed.groupBy(*dedup_key, "source").agg(F.count("*").alias("copies"))
    source_lists = copy_counts.groupBy(*dedup_key).agg(
        collect_list(struct("source", "copies")).alias("holders")
    )
    distinct_texts = hashed.groupBy(*dedup_key).agg(first("text").alias("text"))
    return distinct_texts.join(source_lists.hint("merge"), dedup_key).select(
        "lang", "text", "holders"
    )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    as_bytes = texts.cast(pa.large_binary()).to_pylist()
    return pa.array(
        [text.translate(_CASE_FOLD_TABLE) for text in as_bytes], pa.binary()
    ).view(pa.string())


def _count_weighted_terms(
    block: pa.RecordBatch, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial term counts for a block of deduplicated texts, packed into one row per lang and term bucket."""
    words = split_words(_normalize_texts(block["text"]))
    vocab_size = max(len(words.vocabulary), 1)
    term_buckets = (hash_strings(words.vocabulary) % np.uint64(num_buckets)).astype(
        np.int64
    )
    term_ranks = np.argsort(np.argsort(term_buckets))
    text_term_keys, term_freqs = np.unique(
        words.owners() * vocab_size + words.codes, return_counts=True
    )
    text_ids, term_ids = np.divmod(text_term_keys, vocab_size)

    source_entries = block["holders"].flatten()
    source_counts = block["holders"].value_lengths().to_numpy()
    source_offsets = np.cumsum(source_counts) - source_counts
    copies = source_entries.field("copies").to_numpy()
    langs = block["lang"].take(np.repeat(np.arange(len(block)), source_counts))
    sources = source_entries.field("source")
    lang_ids, source_ids = (
        pc.dictionary_encode(names).indices.to_numpy().astype(np.int64)
        for names in (langs, sources)
    )

    # Each text expands to one entry per (term, source) pair, so process the cross product in chunks to bound memory.
    chunk_starts = np.flatnonzero(
        np.diff(np.cumsum(source_counts[text_ids]) // _COUNTS_AT_ONCE, prepend=-1)
    )
    for start, stop in pairwise([*chunk_starts, len(text_ids)]):
        repeats = source_counts[text_ids[start:stop]]
        entry_idx = concat_ranges(source_offsets[text_ids[start:stop]], repeats)
        term_idx = np.repeat(term_ids[start:stop], repeats)
        row_keys = lang_ids[entry_idx] * num_buckets + term_buckets[term_idx]
        keys = (lang_ids[entry_idx] * vocab_size + term_ranks[term_idx]) * (
            source_ids.max() + 1
        ) + source_ids[entry_idx]
        order = np.argsort(keys)
        key_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        weights = copies[entry_idx]
        doc_freqs = np.add.reduceat(weights[order], key_starts)
        counts = np.add.reduceat(
            (weights * np.repeat(term_freqs[start:stop], repeats))[order], key_starts
        )

        unique_idx = order[key_starts]
        row_starts = np.flatnonzero(np.diff(row_keys[unique_idx], prepend=-1))
        offsets = pa.array(np.append(row_starts, len(unique_idx)), pa.int32())
        yield pa.record_batch(
            {
                "lang": langs.take(entry_idx[unique_idx[row_starts]]),
                "bucket": row_keys[unique_idx[row_starts]] % num_buckets,
                "terms": pc.binary_join(
                    pa.ListArray.from_arrays(
                        offsets, words.vocabulary.take(term_idx[unique_idx])
                    ),
                    " ",
                ),
                "source": pa.ListArray.from_arrays(
                    offsets, sources.take(entry_idx[unique_idx])
                ),
                "count": pa.ListArray.from_arrays(offsets, counts),
                "documents": pa.ListArray.from_arrays(offsets, doc_freqs),
            }
        )


def term_counts(documents: DataFrame, min_documents: int = 3) -> DataFrame:
    """Count, per lang and source, the terms that occur in at least ``min_documents`` documents of that lang.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. Returns (lang, source, term, count,
    documents), the term's ``lang_count``, and ``is_first``, which is true for exactly one row per (lang, term).
    """
    # Vocabulary size grows roughly with the square root of corpus size (Heaps' law), so bucket sizes stay stable.
    num_buckets = math.isqrt(documents.count() // _SINGLE_BUCKET_MAX_DOCUMENTS) + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in blocks(batch["text"], _BLOCK_BYTES, len(batch)):
                yield from _count_weighted_terms(
                    batch.slice(start, len(texts)), num_buckets
                )
                start += len(texts)
        release_memory()

    packed = _deduplicate_texts(
        _select_clean_strings(documents, *_GROUP_KEY, "text")
    ).mapInArrow(count_partition, _PACKED_COUNTS_SCHEMA)
    # All counts for a term share a bucket, so no further shuffle is needed after unpacking.
    entries = arrays_zip(
        split("terms", " ").alias("term"), "source", "count", "documents"
    )
    unpacked = packed.repartition(num_buckets, "lang", "bucket").select(
        "lang", "bucket", inline(entries)
    )
    counts = unpacked.groupBy("term", "bucket", *_GROUP_KEY).agg(
        F.sum("count").alias("count"), F.sum("documents").alias("documents")
    )
    term_window = Window.partitionBy("term", "bucket", "lang")
    with_totals = counts.withColumns(
        {
            "lang_count": F.sum("count").over(term_window),
            "is_first": F.min("source").over(term_window) == col("source"),
            "is_kept": F.sum("documents").over(term_window) >= min_documents,
        }
    )
    return with_totals.filter("is_kept").select(
        *_GROUP_KEY, "term", "count", "documents", "lang_count", "is_first"
    )


def _select_clean_strings(documents: DataFrame, *columns: str) -> DataFrame:
    return documents.select(
        *(make_valid_utf8(coalesce(name, lit(""))).alias(name) for name in columns)
    )


def probability(count: Column, mass: Column) -> Column:
    """Return 1 + floor(SCALE * count / mass) for a smoothed count, using decimals if the product would overflow."""
    long_quotient = call_function("div", count * SCALE, mass)
    decimal_quotient = call_function("div", count.cast("decimal(19,0)") * SCALE, mass)
    return 1 + when(count < 2**63 // SCALE, long_quotient).otherwise(decimal_quotient)


def _divergence(p: Column | str, q: Column | str) -> Column:
    p, q = (col(value) if isinstance(value, str) else value for value in (p, q))
    return call_function("div", (p - q) * (p - q), q)


def _compute_group_stats(
    documents: DataFrame, histogram: DataFrame, smoothing: int
) -> DataFrame:
    """Assign each group an ID, its smoothed ``mass`` and ``lang_mass``, and its number of missing vocabulary terms."""
    group_totals = histogram.groupBy(*_GROUP_KEY).agg(
        F.sum(col("count") * col("terms")).alias("total"),
        F.sum("terms").alias("has"),
        F.sum("firsts").alias("firsts"),
    )
    groups = (
        _select_clean_strings(documents, *_GROUP_KEY)
        .distinct()
        .join(group_totals, list(_GROUP_KEY), "left")
    )
    vocab_size, lang_total = (
        zero_if_null(F.sum(name).over(Window.partitionBy("lang")))
        for name in ("firsts", "total")
    )

    def smoothed_mass(total: Column) -> Column:
        return greatest(total + smoothing * vocab_size, lit(1))

    stats = groups.select(
        *_GROUP_KEY,
        smoothed_mass(zero_if_null("total")).alias("mass"),
        smoothed_mass(lang_total).alias("lang_mass"),
        (vocab_size - zero_if_null("has")).alias("lacks"),
    )
    # Sort so that the IDs are deterministic across task retries.
    return stats.sortWithinPartitions(*_GROUP_KEY).withColumns(
        {
            "group": monotonically_increasing_id(),
            "unseen": probability(lit(smoothing).cast("long"), col("mass")),
        }
    )


def _disjoint_divergence_parts(
    prob_histogram: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return partial sums (group, other, value) of the divergence between groups, assuming they share no terms.

    ``prob_histogram`` holds the number of ``terms`` at each probability ``p`` in a group, including the unseen-term
    probability. Each bin is scored against the other group's unseen probability. It also corrects the reverse
    direction, where the other group scored those terms as unseen in both groups.
    """
    other_groups = groups.select(
        "lang", col("group").alias("other"), col("unseen").alias("other_unseen")
    )
    forward_score = _divergence("p", "other_unseen")
    reverse_correction = _divergence("other_unseen", "p") - _divergence(
        "other_unseen", "unseen"
    )
    pair_totals = (
        prob_histogram.repartition("group")
        .join(other_groups, "lang")
        .filter(col("group") != col("other"))
        .groupBy("group", "other")
        .agg(
            F.sum(col("terms") * forward_score).alias("outward"),
            F.sum(col("terms") * reverse_correction).alias("inward"),
        )
    )
    both_directions = stack(
        lit(2), "group", "other", "outward", "other", "group", "inward"
    )
    return pair_totals.select(both_directions.alias("group", "other", "value"))


def _shared_term_corrections(postings: DataFrame) -> DataFrame:
    """Return corrections (group, other, value) to ``_disjoint_divergence_parts`` for terms that both groups contain.

    A posting list has at most one entry per source, so one term never produces more pairs than the result has rows.
    """
    posting_lists = postings.groupBy("term", "lang").agg(
        collect_list(struct("group", "p", "unseen")).alias("holders")
    )
    pairs = (
        posting_lists.filter(size("holders") > 1)
        .select("holders", inline("holders"))
        .select(
            "group",
            "p",
            "unseen",
            inline("holders").alias("other", "q", "other_unseen"),
        )
        .filter(col("group") != col("other"))
    )
    disjoint_score = (
        _divergence("p", "other_unseen")
        + _divergence("unseen", "q")
        - _divergence("unseen", "other_unseen")
    )
    return pairs.groupBy("group", "other").agg(
        F.sum(_divergence("p", "q") - disjoint_score).alias("value")
    )


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("source", "lang").orderBy(desc("value"), "item")
    )
    return items.select(
        *_GROUP_KEY, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


@settled
def audit_sources(
    documents: DataFrame,
    *,
    min_documents: int = 3,
    smoothing: int = 1,
    top_terms: int = 200
) -> DataFrame:
    """Compare the sources of each language in (lang, source, text). Return (lang, source, part, item, value, rank).

    A lang's vocabulary is the V terms from ``term_counts``. Each source, and the lang as a whole, assigns a term the
    probability p = 1 + floor(SCALE * (count + smoothing) / (N + smoothing * V)), where N is its total term count.
    A term's score against a reference probability q is floor((p - q)**2 / q). In ``pair`` rows, the item is another
    source of the same lang and the value is the score summed over all V terms, or 0 if the vocabulary is empty. In
    ``term`` rows, the items are the source's ``top_terms`` highest-scoring terms whose p exceeds the lang's. Rank 1 has
    the highest value, and ties are broken by the item's byte order.

    A null text, lang or source is treated as an empty string. Every row counts as a document, including duplicates.
    Texts are never truncated, and those with the same 128-bit hash are treated as identical. A source with no terms
    still gets ``pair`` rows. Other columns are ignored, and empty input returns no rows.
    """
    counts = stage(term_counts(documents, min_documents).drop("documents"))
    histogram = stage(
        counts.groupBy(*_GROUP_KEY, "count").agg(
            F.count("*").alias("terms"), count_if("is_first").alias("firsts")
        )
    )
    groups = broadcast_if_small(_compute_group_stats(documents, histogram, smoothing))
    p = probability(col("count") + smoothing, col("mass"))
    postings = counts.join(groups, list(_GROUP_KEY)).withColumn("p", p)

    seen_bins = histogram.join(groups, list(_GROUP_KEY)).select(
        "lang", "group", "unseen", p.alias("p"), "terms"
    )
    prob_histogram = seen_bins.union(
        groups.select("lang", "group", "unseen", "unseen", "lacks")
    )
    partial_sums = _disjoint_divergence_parts(prob_histogram, groups).union(
        _shared_term_corrections(postings)
    )
    pairs = (
        partial_sums.groupBy("group", "other")
        .agg(F.sum("value").alias("value"))
        .join(groups.select("group", *_GROUP_KEY), "group")
        .join(
            groups.select(col("group").alias("other"), col("source").alias("item")),
            "other",
        )
    )

    q = probability(col("lang_count") + smoothing, col("lang_mass"))
    overrepresented = postings.filter(col("p") > q).withColumns(
        {"item": col("term"), "value": _divergence("p", q)}
    )
    return _rank_items(pairs, "pair").union(
        _rank_items(overrepresented, "term").filter(col("rank") <= top_terms)
    )
