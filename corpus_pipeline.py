"""Build a training mix from raw documents: quality filtering, line dedup, near-dedup, decontamination and mixing.

Each stage consumes the output of the previous one. Stage output is written to Parquet and read back, so losing an
executor recomputes at most part of one stage. All stages except the last preserve their input columns.

Null text is treated as empty and fails the quality rules. Rows with the same id and text are treated as one document
and are kept or dropped together. Null ids sort last when choosing which duplicate to keep, and empty input produces an
empty mix. No stage truncates long texts, and all other columns pass through unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, length, lit, sequence, struct

from zonalog.llm.columns import temp_column_name, text_or_empty, word_count
from zonalog.llm.decontamination import drop_contaminated
from zonalog.llm.line_dedup import remove_repeated_runs
from zonalog.llm.near_dedup import MinHashConfig, drop_near_duplicates
from zonalog.llm.quality_rules import QualityRules, apply_quality_rules
from zonalog.llm.queries import benchmark_items, mix_by_words
from zonalog.sources.tables import table_path
from zonalog.workspace import new_shared_path, save_table, stage, temporary_stages

_PASSTHROUGH_COL = temp_column_name("others")


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``text`` into a struct so that an operator's output columns cannot overwrite them."""
    passthrough_cols = [docs[f"`{name}`"] for name in docs.columns if name != "text"]
    return docs.select(
        "doc_id", "text", struct(*passthrough_cols).alias(_PASSTHROUGH_COL)
    )


def _apply_clean_text(cleaned_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of ``docs``, replacing ``text`` with ``clean_text`` and recomputing ``n_chars`` if present."""
    overrides = {
        "text": col("clean_text"),
        "n_chars": length("clean_text").cast("long"),
    }
    return cleaned_df.select(
        *(
            overrides.get(name, col(_PASSTHROUGH_COL)[name]).alias(name)
            for name in docs.columns
        )
    )


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the lines and documents that fail the quality rules."""
    return _apply_clean_text(
        apply_quality_rules(_pack_passthrough_columns(docs)).filter("kept"), docs
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated runs of lines, keeping the first occurrence, and drop documents reduced to fragments.

    A fragment is below the quality rules' minimum word count, or has lost a share of its words that meets the
    near-duplicate threshold. The next stage could no longer detect it as a near-duplicate. Documents with no lines
    removed are always kept.
    """
    cleaned_df = remove_repeated_runs(_pack_passthrough_columns(docs))
    words_after = word_count(col("clean_text"))
    words_before = word_count(text_or_empty())
    is_fragment = (words_after < QualityRules.min_words) | (
        100 * words_after <= (100 - MinHashConfig.threshold_percent) * words_before
    )
    return _apply_clean_text(
        cleaned_df.filter((col("n_removed_lines") == 0) | ~is_fragment), docs
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, comparing texts after line dedup.

    A duplicate with many edited lines has already lost its unedited lines by this stage and may fall below the
    similarity threshold. To catch such duplicates, call ``drop_near_duplicates`` on the raw documents first.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, benchmark_items(spark, sf_dir))


def _unique_column_name(name: str, docs: DataFrame) -> str:
    return (
        _unique_column_name(f"mix_{name}", docs)
        if name in map(str.lower, docs.columns)
        else name
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy of each document, with its ``size`` in words and its 1-based ``epoch``.

    If either name collides with an input column, the new column is prefixed with ``mix_``.
    """
    sampled_df = mix_by_words(
        _pack_passthrough_columns(docs).withColumn(
            "source", col(_PASSTHROUGH_COL)["source"]
        )
    ).filter(col("copies") > 0)
    input_cols = (
        col(name) if name == "text" else col(_PASSTHROUGH_COL)[name].alias(name)
        for name in docs.columns
    )
    epochs = explode(sequence(lit(1), "copies"))
    return sampled_df.select(
        *input_cols,
        col("size").alias(_unique_column_name("size", docs)),
        epochs.alias(_unique_column_name("epoch", docs)),
    )


STAGES = [
    ("quality_rules", clean_lines),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Only the final output remains in the shared directory."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    *intermediate_stages, (_, final_transform) = STAGES
    with temporary_stages(spark):
        for _, transform in intermediate_stages:
            docs = stage(transform(spark, docs, sf_dir))
        return save_table(
            final_transform(spark, docs, sf_dir), new_shared_path(spark, "training-mix")
        )
