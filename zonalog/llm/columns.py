"""Column expressions and DataFrame helpers shared by the text operators. All of them run in the JVM."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    get,
    isnull,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def has_word(text: Column) -> Column:
    return text.rlike(r"[^\x20\x09-\x0D]")


def document_key() -> Column:
    """Return a key that identifies and sorts documents: by id, nulls last, with a text hash as the tiebreaker."""
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id"),
        F.hash(text_or_empty()).alias("variant"),
    )


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:12]}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, replacing columns with the same names.

    The struct is passed through a single-row generator to block predicate pushdown. A later ``where`` then reads
    the computed result instead of re-evaluating the expression for each field it references.
    """
    temp_col = temp_column_name("result")
    exploded_df = df.withColumn(temp_col, explode(array(struct_col)))
    fields = exploded_df.schema[temp_col].dataType.names
    return exploded_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def indices(count: Column) -> Column:
    """Return the array [0, ..., count - 1], or an empty array if ``count`` is less than 1."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan over an array of non-negative integers in O(log n) passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - offset), lit(0)))
        )

    return aggregate(
        indices(ceil(log2(size(values) + 1)).cast("int")), values, scan_step
    )
