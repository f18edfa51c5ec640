"""Deduplicate repeated runs of lines using a suffix array over line ids, keeping the first occurrence.

1. Assign an id to each line that occurs more than once. A unique line cannot be part of a repeat, so it terminates
   the suffixes before it.
2. Sort the suffixes by prefix doubling (Manber and Myers, 1993): each step ranks pairs made of a suffix's own rank
   and the rank of the suffix ``span`` lines ahead.
3. Compute the longest common prefix (LCP) array from adjacent suffix array entries. Each LCP interval holds all
   occurrences of one run, and every occurrence except the earliest is a duplicate.

Every indexed line contains a word, so a run of at least ``min_words`` words is a union of such runs of at most
``min_words`` lines. Doubling therefore stops at that depth: sorting deeper cannot change the result, and overlapping
duplicates merge into maximal runs. To handle skew, equal suffixes share one array entry, so very frequent lines are
aggregated before any shuffle, and joins on their occurrences are salted. Only DataFrame functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    first,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from zonalog.functions.basics import DIGEST_COLUMNS, digest, evaluate_once
from zonalog.llm.columns import (
    WHITESPACE_PATTERN,
    document_key,
    has_word,
    indices,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
)
from zonalog.operators.joining import broadcast_if_small, join_salted
from zonalog.operators.ordered import (
    greatest_of,
    neighbours,
    number_chunk,
    with_running_totals,
)
from zonalog.workspace import settled, stage

# Rank of the empty suffix, which sorts before all others.
_END_SENTINEL = -1
_RANK_PAIR_COLUMNS = ("left", "right")


def _join_entries(
    occurrences: DataFrame,
    entries: DataFrame,
    join_keys: tuple[str, str],
    position: Column,
) -> DataFrame:
    """Join occurrences to their entries, salting skewed keys based on each entry's occurrence ``count``."""
    return join_salted(
        occurrences, entries, join_keys, position, sizes=col("count")
    ).drop("count")


def _find_repeated_lines(documents: DataFrame, min_words: int) -> DataFrame:
    """Return (doc, at, line, words) for lines that occur more than once; the ``at`` index skips lines with no words."""
    content_lines = F.filter(split(text_or_empty(), "\n"), has_word)
    first_words = array_remove(split("content", WHITESPACE_PATTERN, min_words + 1), "")
    lines = stage(
        documents.select(document_key().alias("doc"), "text")
        .select("doc", posexplode(content_lines).alias("at", "content"))
        .select("doc", "at", *digest(["content"]), size(first_words).alias("words"))
    )
    repeated = lines.groupBy(*DIGEST_COLUMNS).count().filter(col("count") > 1)
    # Sort so that ids stay deterministic across task retries.
    line_ids = repeated.sortWithinPartitions(*DIGEST_COLUMNS).withColumn(
        "line", monotonically_increasing_id()
    )
    return (
        _join_entries(lines, line_ids, DIGEST_COLUMNS, struct("doc", "at"))
        .select("doc", "at", "line", "words")
        .distinct()
    )


def _lead_contiguous(column: str, offset: int) -> Column:
    """Return the value ``offset`` lines ahead, or null if a unique line or the end of the document comes first."""
    doc_window = Window.partitionBy("doc").orderBy("at")
    return when(
        lead("at", offset).over(doc_window) == col("at") + offset,
        lead(column, offset).over(doc_window),
    )


def _rank_pairs(pairs: DataFrame) -> DataFrame:
    """Globally sort distinct rank pairs and assign each a new, monotonically increasing rank."""
    return pairs.orderBy("left", "right").withColumn(
        "rank", monotonically_increasing_id()
    )


def build_suffix_array(lines: DataFrame, depth: int) -> tuple[DataFrame, DataFrame]:
    """Sort the suffixes of (doc, at, line, words) by their first ``depth`` lines (a power of two, at least 2).

    Returns the suffixes as (place, left, right), and the suffix array with one entry per distinct (left, right). Each
    entry has its ``rank``, earliest position (``first``), line ids (``head``) and per-line word counts (``sizes``).
    """

    def with_rank_pair(suffixes: DataFrame, span: int) -> DataFrame:
        right = coalesce(_lead_contiguous("rank", span), lit(_END_SENTINEL))
        return suffixes.withColumns({"left": col("rank"), "right": right}).drop("rank")

    suffixes, span = lines.withColumn("rank", col("line")), 1
    while 2 * span < depth:
        pairs = stage(with_rank_pair(suffixes, span))
        suffixes = _join_entries(
            pairs,
            _rank_pairs(pairs.groupBy(*_RANK_PAIR_COLUMNS).count()),
            _RANK_PAIR_COLUMNS,
            struct("doc", "at"),
        )
        span *= 2

    def collect_prefix(column: str) -> Column:
        return array_compact(
            array(
                col(column),
                *(_lead_contiguous(column, offset) for offset in range(1, depth)),
            )
        )

    pairs = stage(
        with_rank_pair(suffixes, span).select(
            struct("doc", "at").alias("place"),
            "left",
            "right",
            collect_prefix("line").alias("head"),
            collect_prefix("words").alias("sizes"),
        )
    )
    entries = pairs.groupBy("left", "right").agg(
        F.min("place").alias("first"),
        first("head").alias("head"),
        first("sizes").alias("sizes"),
        count("*").alias("count"),
    )
    return pairs.select("place", "left", "right"), stage(_rank_pairs(entries))


def _with_lcp(suffix_array: DataFrame) -> DataFrame:
    """Add ``lcp``, the number of leading lines that each entry shares with the previous entry."""
    empty_suffix = suffix_array.sparkSession.range(1).select(
        lit(_END_SENTINEL).cast("long").alias("rank")
    )
    entries = suffix_array.select("rank", "first", "head", "sizes").unionByName(
        empty_suffix, allowMissingColumns=True
    )
    line_matches = zip_with(
        "head",
        "previous_head",
        lambda current, previous: coalesce(current == previous, lit(False)),
    )
    lcp = coalesce(
        array_position(concat(line_matches, array(lit(False))), False) - 1, lit(0)
    )
    with_previous = neighbours(entries, [], "rank", number_chunk(col("rank")))
    return with_previous.select("rank", "first", "sizes", lcp.alias("lcp"))


def _prefix_word_count(num_lines: Column) -> Column:
    return aggregate(
        F.slice("sizes", 1, num_lines), lit(0), lambda acc, word_count: acc + word_count
    )


def _lcp_intervals(suffix_array: DataFrame, depth: int, min_words: int) -> DataFrame:
    """Return (first, lines, interval) for every entry prefix with at least ``min_words`` words.

    Entries that share a prefix of a given length are consecutive. An interval is identified by the rank of its first
    entry: the nearest one at or before the current entry whose ``lcp`` is shorter than the prefix.
    """
    interval_starts = {
        f"start{n}": greatest_of(when(col("lcp") < n, col("rank")))
        for n in range(1, depth + 1)
    }
    entries = stage(_with_lcp(suffix_array))
    with_starts = with_running_totals(
        entries, [], ["rank"], number_chunk(col("rank")), interval_starts
    )
    prefix_lengths = F.filter(
        sequence(lit(1), size("sizes")),
        lambda num_lines: _prefix_word_count(num_lines) >= min_words,
    )
    return with_starts.withColumn("lines", explode(prefix_lengths)).select(
        "first",
        "lines",
        element_at(array(*interval_starts), col("lines")).alias("interval"),
    )


@settled
def _copied_lines(documents: DataFrame, min_words: int) -> DataFrame:
    """Return (doc, copied) with the positions of all lines in duplicate runs of at least ``min_words`` words."""
    depth = max(2, 1 << (min_words - 1).bit_length())
    suffixes, suffix_array = build_suffix_array(
        _find_repeated_lines(documents, min_words), depth
    )

    # Later occurrences of an entry are full duplicates. Its first duplicates only the prefix shared with earlier entries.
    eligible_entries = suffix_array.filter(
        _prefix_word_count(size("sizes")) >= min_words
    ).withColumn("lines", size("sizes"))
    full_duplicates = (
        _join_entries(
            suffixes,
            eligible_entries.select(*_RANK_PAIR_COLUMNS, "first", "lines", "count"),
            _RANK_PAIR_COLUMNS,
            col("place"),
        )
        .filter(col("place") > col("first"))
        .select("place", "lines")
    )
    interval_members = stage(_lcp_intervals(suffix_array, depth, min_words))
    interval_stats = interval_members.groupBy("lines", "interval").agg(
        F.min("first").alias("earliest"), count("*").alias("count")
    )
    prefix_duplicates = (
        _join_entries(
            interval_members,
            interval_stats.filter(col("count") > 1),
            ("lines", "interval"),
            col("first"),
        )
        .filter(col("first") > col("earliest"))
        .select(col("first").alias("place"), "lines")
    )

    run_positions = sequence("place.at", col("place.at") + col("lines") - 1)
    duplicates = full_duplicates.unionByName(prefix_duplicates).select(
        "place.doc", explode(run_positions).alias("at")
    )
    return duplicates.groupBy("doc").agg(collect_set("at").alias("copied"))


def _remove_lines(lines: Column, duplicate_positions: Column) -> Column:
    line_indices = indices(size(lines))

    def build_result(content_indices: Column) -> Column:
        retained_indices = array_except(
            line_indices,
            transform(duplicate_positions, lambda pos: content_indices[pos]),
        )
        return struct(
            array_join(transform(retained_indices, lambda i: lines[i]), "\n").alias(
                "clean_text"
            ),
            size(content_indices).cast("long").alias("n_lines"),
            size(duplicate_positions).cast("long").alias("n_removed_lines"),
            size(
                array_except(
                    duplicate_positions,
                    transform(duplicate_positions, lambda pos: pos + 1),
                )
            )
            .cast("long")
            .alias("n_removed_runs"),
        )

    return evaluate_once(
        F.filter(line_indices, lambda i: has_word(lines[i])), build_result
    )


def remove_repeated_runs(documents: DataFrame, min_words: int = 8) -> DataFrame:
    """Remove every run of lines with at least ``min_words`` words that also starts at an earlier position.

    Positions are ordered by document id, then by line, so the first occurrence of each line is always kept. Lines
    are split on ``\\n`` and compared exactly, using a 128-bit hash. Lines with no words are never removed and do
    not interrupt a run. Adds ``clean_text``, ``n_lines`` (lines containing a word), ``n_removed_lines`` and
    ``n_removed_runs`` (the number of contiguous blocks removed).

    Null text produces an empty ``clean_text``. Rows with the same id and text count as one document, not as
    duplicates of each other. Null ids sort last, and texts that share an id are ordered by hash. Existing columns
    with the same names as the output columns are overwritten.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    key_col = temp_column_name("doc")
    positions_col = temp_column_name("copied")
    duplicates = broadcast_if_small(
        _copied_lines(documents, min_words).toDF(key_col, positions_col)
    )
    joined = documents.join(duplicates, document_key() == col(key_col), "left")
    positions = coalesce(col(positions_col), array().cast("array<int>"))
    cleaned = evaluate_once(
        split(text_or_empty(), "\n"), lambda lines: _remove_lines(lines, positions)
    )
    return with_struct_fields(joined, cleaned).drop(key_col, positions_col)
