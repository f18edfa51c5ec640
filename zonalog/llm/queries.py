"""Queries that run each operator with its production settings on the full tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each as ``<name>.parquet``.
The two conversation reports take a DataFrame of turns (conv_id, turn, role, text) instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    get,
    isnotnull,
    length,
    lit,
    sha2,
    size,
    transform,
)

from zonalog.llm import (
    chat_format,
    decontamination,
    licenses,
    line_dedup,
    mixing,
    near_dedup,
    pii,
    prefix_trie,
    quality_rules,
    source_divergence,
    toxicity,
    warc,
)
from zonalog.llm.columns import word_count
from zonalog.llm.digests import concat_sha256
from zonalog.llm.quality_classifier import fit_neighbours, score_quality
from zonalog.sources.tables import table_path
from zonalog.workspace import new_shared_path, save_table

SOURCE_WEIGHT_CYCLE = (5, 2, 1)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return decontamination.items_from_text(_table(spark, data_dir, "benchmark"))


def mix_by_words(documents: DataFrame) -> DataFrame:
    """Mix sources by word count, assigning weights round-robin from ``SOURCE_WEIGHT_CYCLE``."""
    weights = mixing.round_robin_weights(documents, SOURCE_WEIGHT_CYCLE)
    return mixing.mix_sources(documents, weights, word_count(col("text")))


def _in_fold(num_folds: int, fold: int) -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False))


def _load_training_labels(
    spark: SparkSession, data_dir: str, column: str, held_out: Column
) -> DataFrame:
    return (
        _table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col(column).alias("label"))
    )


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated runs of lines, keeping the first occurrence, and return each text with removal counts."""
    cleaned = line_dedup.remove_repeated_runs(_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        col("clean_text").alias("text"),
        "n_lines",
        "n_removed_lines",
        "n_removed_runs",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. A third of the ids are held out, and their labels are never used."""
    documents = _table(spark, data_dir, "documents")
    held_out = _in_fold(3, 1)
    model = fit_neighbours(
        documents, _load_training_labels(spark, data_dir, "quality", held_out)
    )
    return _select_predictions(score_quality(documents, model), held_out)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return the record metadata for each page."""
    output_dir = new_shared_path(spark, "warc")
    warc.write_warc(
        _table(spark, data_dir, "pages"), f"{output_dir}/archives", locate=None
    )
    entries = save_table(
        warc.read_warc(spark, f"{output_dir}/archives", payloads=False),
        f"{output_dir}/entries",
    )
    if (
        corrupt_entry := entries.filter(isnotnull("problem"))
        .select("file", "start", "problem")
        .first()
    ):
        raise OSError(
            f"an archive that was just written is damaged: {corrupt_entry.asDict()}"
        )
    return warc.resolve_revisits(entries).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document for benchmark contamination and list the leaked items."""
    scanned = decontamination.find_leaks(
        _table(spark, data_dir, "documents"), benchmark_items(spark, data_dir)
    )
    return scanned.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        *(
            array_max(f"leaks.{name}").alias(name)
            for name in ("score", "question_overlap", "answer_overlap")
        ),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licences in each document, returning the best match and the spans of all matches."""
    scanned = licenses.scan_licenses(_table(spark, data_dir, "documents"))
    best_match = get(
        "licenses",
        array_position("licenses.dice", array_max("licenses.dice")).cast("int") - 1,
    )
    spans = transform(
        "licenses",
        lambda match: concat_ws(":", match["license"], match["start"], match["end"]),
    )
    return scanned.select(
        "doc_id",
        *(best_match[name].alias(name) for name in ("license", "category", "dice")),
        size("licenses").cast("long").alias("n_matches"),
        array_join(spans, ",").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, including repeated copies."""
    sampled_words = (col("size") * col("copies")).alias("taken")
    mixed = mix_by_words(_table(spark, data_dir, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document. The counts and digest include only spans marked ``certain``."""
    scanned = pii.find_personal_data(
        _table(spark, data_dir, "documents"), pii.fit_default_detector(spark)
    )
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])),
            ",",
        )

    return scanned.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_dedup.find_near_duplicate_clusters(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. A fifth of the ids are held out, and their labels are never used."""
    documents = _table(spark, data_dir, "documents")
    held_out = _in_fold(5, 0)
    model = toxicity.fit_toxicity(
        documents, _load_training_labels(spark, data_dir, "toxic", held_out)
    )
    return _select_predictions(toxicity.score_toxicity(documents, model), held_out)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    return quality_rules.apply_quality_rules(
        _table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost_share",
        *(f"n_{reason}_lines" for reason in quality_rules.LINE_FAILURE_REASONS),
    )


def chat_digests(
    turns: DataFrame, vocabulary_path: str | None = None, **options
) -> DataFrame:
    """Format each conversation, then hash the turns and training text parsed back from the result.

    The digests are template-independent, so they show whether two formats of a corpus have the same training content.
    A turn is hashed as its role and its text, each followed by a newline. ``options`` are passed to ``format_chats``.
    """
    template = options.get("template", chat_format.ChatTemplate())
    vocabulary = chat_format.load_vocabulary(vocabulary_path, template)
    formatted = chat_format.with_token_counts(
        chat_format.format_chats(turns, **options), vocabulary, template
    )
    parsed = formatted.withColumns(
        {
            "turns": chat_format.parse_turns(col("text"), template),
            "trained": chat_format.extract_training_text(
                col("text"), col("loss_spans")
            ),
        }
    )
    lines = transform(
        "turns",
        lambda turn: format_string(
            "%s\n%s\n", turn["role"], array_join(turn["texts"], "")
        ),
    )
    hash_inputs = {"turns_sha256": array_join(lines, ""), "loss_sha256": col("trained")}
    counts = {
        "n_turns": size("turns"),
        "loss_chars": length("trained"),
        "formatted_chars": length("text"),
    }
    segments = parsed.withColumns(
        hash_inputs | {name: count.cast("long") for name, count in counts.items()}
    )
    return concat_sha256(
        segments,
        ["conv_id"],
        col("segment"),
        list(hash_inputs),
        is_whole=col("is_whole"),
        sums=[*counts, "n_tokens"],
    ).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
        "n_tokens",
    )


def shared_prefixes(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each node of the conversation prefix trie, with the words saved by prefix sharing in its subtree."""
    return prefix_trie.with_end_digests(
        prefix_trie.build_prefix_trie(turns, conversations)
    ).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        "ends_sha256",
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each source, rank other sources in the same language by divergence, and its most overrepresented terms."""
    return source_divergence.audit_sources(_table(spark, data_dir, "documents"))


# Reference SQL for ``source_divergences``. Builds a row for every source and retained term.
SOURCE_DIVERGENCES_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), tokens AS MATERIALIZED (
    SELECT document, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * (count(*) + 1) // sum(count(*) + 1) OVER (PARTITION BY lang) AS q
    FROM tokens GROUP BY lang, term HAVING count(DISTINCT document) >= 3
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), shares AS MATERIALIZED (
    SELECT lang, source, term, q, coalesce(n, 0) AS uses,
        1 + 1000000000::HUGEINT * (uses + 1) // sum(uses + 1) OVER (PARTITION BY lang, source) AS p
    FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM tokens GROUP BY ALL) USING (lang, source, term)
), sums AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares AS a JOIN shares AS b USING (lang, term) GROUP BY ALL
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang) LEFT JOIN sums USING (lang, source, item)
    WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE uses > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 200
"""

# Reference SQL for ``archived_pages``, run in DuckDB on the same table.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), originals AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN min(page_id) OVER (PARTITION BY payload_digest) END AS original
    FROM payloads
)
SELECT
    page_id, payload_bytes, payload_digest,
    CASE WHEN original < page_id THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN original < page_id THEN original END AS refers_to
FROM originals
"""

# Reference SQL for ``near_duplicates``. Compares every pair of documents that share a shingle.
NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT doc_id, unnest(list_distinct(
        [array_to_string(words[n : n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]
    )) AS shingle
    FROM texts
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles AS a JOIN shingles AS b USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes AS a ON a.doc_id = one
    JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""
