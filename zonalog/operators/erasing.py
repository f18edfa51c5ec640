"""Erasure of person data by run label, from stored records and from the raw lines of old archives."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from zonalog.operators.archive_lines import ARCHIVE_KEY, PARSERS, is_record_line
from zonalog.operators.joining import union_by_name

KEPT = "kept"
ERASED = "erased"
SET_ASIDE = "set_aside"
ARCHIVE_FILE_KEY = (*ARCHIVE_KEY, "file_format")


def _may_contain_label(label: str, file_format: str) -> Column:
    """Check, without parsing, whether a line could contain the label in any representation its format allows."""
    text = col("line_text")
    if file_format == "json":
        # Any character may be escaped, and a label given as a number or an array may vary in whitespace.
        return (
            text.contains(label) | text.contains("\\")
            if label[:1].isalpha()
            else lit(True)
        )
    quote = {"csv": '"', "sql": "'"}[file_format]
    return text.contains(label) | text.contains(label.replace(quote, 2 * quote))


def with_line_erasure_status(lines: DataFrame, label: str) -> DataFrame:
    """Add each archive line's erasure status (``fate``) in one pass, parsing only lines that may contain the label.

    A valid record whose demo_id equals the label is erased, whichever archive it is in. A malformed line cannot be
    attributed to a run, so it is quarantined for review if it contains the label anywhere. Everything else is kept:
    other records, headers, comments, table definitions and lines in unknown formats.
    """
    text = col("line_text")
    status_df = lines.withColumn("fate", lit(KEPT))
    for file_format, parse in PARSERS.items():
        is_candidate = is_record_line(file_format) & _may_contain_label(
            label, file_format
        )
        flagged_df = status_df.withColumn("_suspect", when(is_candidate, text))
        status = (
            when(col("is_valid") & (col("demo_id") == label), ERASED)
            .when(~col("is_valid") & col("_suspect").contains(label), SET_ASIDE)
            .otherwise(col("fate"))
        )
        status_df = parse(flagged_df, "_suspect", ["demo_id"]).select(
            *lines.columns, status.alias("fate")
        )
    return status_df


def with_record_erasure_status(records: DataFrame, label: str) -> DataFrame:
    """Add each stored record's erasure status (``fate``). Labels must match exactly, and null labels are kept."""
    return records.withColumn(
        "fate", when(col("demo_id") == label, ERASED).otherwise(KEPT)
    )


def build_erasure_report(
    table_name: str,
    before_df: DataFrame,
    removed_df: DataFrame,
    after_df: DataFrame,
    *keys: str
) -> DataFrame:
    """Count, per key, a table's rows before erasure, the removed rows by ``fate``, and the rows in the purged copy.

    The three inputs are counted independently, so the counts reconcile only if no rows were lost or left behind.
    """
    combined_df = union_by_name(
        before_df.select(*keys, lit("rows_before").alias("fate")),
        removed_df.select(*keys, "fate"),
        after_df.select(*keys, lit("rows_after").alias("fate")),
    )
    count_names = ("rows_before", ERASED, SET_ASIDE, "rows_after")
    counts_df = combined_df.groupBy(*keys).agg(
        *(count_if(col("fate") == name).alias(name) for name in count_names)
    )
    return counts_df.select(lit(table_name).alias("source_table"), "*")
