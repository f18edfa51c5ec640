"""Parse the text lines of legacy archives into typed records, and reconcile the archives with each other.

Crashes left truncated, concatenated and replayed lines in these files, so each parser validates the whole line.
It adds ``is_valid`` and the requested fields, which are null for an invalid line.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    rank,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from zonalog.functions.basics import (
    DIGEST_COLUMNS,
    all_of,
    array_of,
    digest,
    sort_prefix_hash,
)
from zonalog.functions.literals import (
    NUMBER_PATTERN,
    BOOLEAN_PATTERN,
    INTEGER_PATTERN,
    quoted_pattern,
    unquote,
)
from zonalog.functions.sql_text import INSERT_SUFFIX, INSERT_PREFIX
from zonalog.functions.text import trim_bytes
from zonalog.operators.decoding import with_columns_evaluated_once, validate
from zonalog.operators.joining import union_by_name
from zonalog.schema import FIELDS_BY_NAME, FIELD_NAMES, PERSON_FIELDS, TEXT_FIELDS

FILE_FORMATS = ("json", "csv", "sql")
ARCHIVE_KEY = ("archive_label", "subscriber")
CSV_HEADER = ",".join(FIELD_NAMES)

_INTEGER_FIELDS = [field.name for field in PERSON_FIELDS if field.type == "int"]


class _ListSyntax(NamedTuple):
    """Syntax of a delimited record: the separator, the quote character, and the regex for each field type."""

    separator: str
    quote: str
    forms: Mapping[str, str]
    # Unquoted tokens that represent null.
    nulls: tuple[str, ...]


def _optionally_quoted(pattern: str) -> str:
    return f'(?:{pattern})?|"(?:{pattern})?"'


_CSV_SYNTAX = _ListSyntax(
    separator=",",
    quote='"',
    forms={
        "string": quoted_pattern('"') + r'|[^",\r\n]*+',
        "int": _optionally_quoted(INTEGER_PATTERN),
        "double": _optionally_quoted(NUMBER_PATTERN),
        "boolean": _optionally_quoted(BOOLEAN_PATTERN),
    },
    nulls=(),
)
# Older archivers wrote a null number as an unquoted None. A quoted 'None' is a string.
_SQL_SYNTAX = _ListSyntax(
    separator=", ",
    quote="'",
    forms={
        "string": quoted_pattern("'") + "|NULL",
        "int": f"{INTEGER_PATTERN}|None|NULL",
        "double": f"{NUMBER_PATTERN}|None|NULL",
        "boolean": "[01]",
    },
    nulls=("None", "NULL"),
)


def parse_json(
    lines: DataFrame, column: str, fields: Sequence[str] = FIELD_NAMES
) -> DataFrame:
    """Parse lines that must each be one standard JSON object with correctly typed numeric and boolean fields."""
    return (
        validate(lines, fields, col(column))
        .withColumn("is_valid", col("reason").isNull())
        .drop("reason")
    )


def _parse_list(
    lines: DataFrame, text: Column, syntax: _ListSyntax, fields: Sequence[str]
) -> DataFrame:
    """Parse delimited text that must have exactly one token per field, each matching the pattern for its type."""
    record_pattern = syntax.separator.join(
        f"(?:{syntax.forms[field.type]})" for field in PERSON_FIELDS
    )
    token_pattern = rf"\G({quoted_pattern(syntax.quote)}|[^,]*+){syntax.separator}"
    tokens = regexp_extract_all(
        concat(text, lit(syntax.separator)), lit(token_pattern), 1
    )

    def decode_token(token: Column) -> Column:
        return when(token.startswith(syntax.quote), unquote(token, syntax.quote)).when(
            ~token.isin(*syntax.nulls), token
        )

    tokenized = lines.withColumn(
        "_items",
        when(text.rlike(rf"\A{record_pattern}\z"), transform(tokens, decode_token)),
    )
    raw_values = {name: get("_items", index) for index, name in enumerate(FIELD_NAMES)}
    values = {
        name: raw_values[name].try_cast(FIELDS_BY_NAME[name].type)
        for name in FIELD_NAMES
    }
    # An integer that matches the pattern can still overflow.
    range_checks = (
        values[name].isNotNull() | (coalesce(raw_values[name], lit("")) == "")
        for name in _INTEGER_FIELDS
    )
    is_valid = col("_items").isNotNull() & all_of(range_checks)
    record = when(is_valid, struct(*(values[name].alias(name) for name in fields)))
    parsed = with_columns_evaluated_once(
        tokenized, {"is_valid": is_valid, "_record": record}
    )
    return parsed.select(*lines.columns, "is_valid", "_record.*")


def parse_csv(
    lines: DataFrame, column: str, fields: Sequence[str] = FIELD_NAMES
) -> DataFrame:
    """Parse lines that must each be one standard CSV record. An empty field is null, or '' in a string field."""
    return _parse_list(lines, col(column), _CSV_SYNTAX, fields)


def parse_sql(
    lines: DataFrame, column: str, fields: Sequence[str] = FIELD_NAMES
) -> DataFrame:
    """Parse lines that must each be one INSERT statement in the archiver's format. The SQL is not executed."""
    line = col(column)
    body = trim_bytes(line, len(INSERT_PREFIX), len(INSERT_SUFFIX))
    values = when(line.startswith(INSERT_PREFIX) & line.endswith(INSERT_SUFFIX), body)
    return _parse_list(lines, values, _SQL_SYNTAX, fields)


PARSERS = {"json": parse_json, "csv": parse_csv, "sql": parse_sql}


def is_record_line(file_format: str) -> Column:
    """Return a predicate for the data lines of a format, excluding empty lines, headers, comments and DDL."""
    text = col("line_text")
    is_boilerplate = {
        "json": lit(False),
        "csv": text == CSV_HEADER,
        "sql": text.startswith("--") | text.startswith("CREATE TABLE"),
    }[file_format]
    return (col("file_format") == file_format) & (text != "") & ~is_boilerplate


def load(
    lines: DataFrame, file_format: str, fields: Sequence[str] = FIELD_NAMES
) -> DataFrame:
    """Parse the record lines of one format."""
    return PARSERS[file_format](
        lines.filter(is_record_line(file_format)), "line_text", fields
    )


def reconcile_formats(lines: DataFrame) -> DataFrame:
    """Return the IDs whose valid line counts differ between a subscriber's JSON, CSV and SQL archives."""
    valid_dfs = (
        load(lines, name, ["id_persona"])
        .filter("is_valid")
        .select(*ARCHIVE_KEY, "id_persona", "file_format")
        for name in FILE_FORMATS
    )
    counts = (
        union_by_name(*valid_dfs)
        .groupBy(*ARCHIVE_KEY, "id_persona")
        .agg(
            *(
                count_if(col("file_format") == name).alias(f"{name}_lines")
                for name in FILE_FORMATS
            )
        )
    )
    return counts.filter(
        (col("json_lines") != col("csv_lines"))
        | (col("json_lines") != col("sql_lines"))
    )


def parse_all_formats(lines: DataFrame) -> DataFrame:
    """Parse the record lines of all three formats, retaining ``line_text`` only for invalid lines."""
    parsed = union_by_name(*(load(lines, name) for name in FILE_FORMATS))
    return parsed.withColumn("line_text", when(~col("is_valid"), col("line_text")))


def deduplicate_across_formats(parsed: DataFrame) -> DataFrame:
    """Deduplicate each subscriber's records, preferring the least lossy format: JSON, then CSV, then SQL.

    CSV conflates null and the empty string, and SQL also loses the string 'None' and null booleans, so a record is
    a duplicate if a preferred format has one that differs only in those ways. Replays are merged before the shuffle.
    """
    records = (
        parsed.filter("is_valid")
        .groupBy(*ARCHIVE_KEY, "file_format", *FIELD_NAMES)
        .agg(F.min("line_no").alias("line_no"))
    )
    dedup_keys = [
        (
            when(~col(name).isin("", "None"), col(name))
            if name in TEXT_FIELDS
            else col(name)
        )
        for name in FIELD_NAMES
        if name != "activo"
    ]
    format_priority = array_position(array_of(FILE_FORMATS), col("file_format"))
    dedup_window = Window.partitionBy(
        sort_prefix_hash(*dedup_keys, *ARCHIVE_KEY), *dedup_keys, *ARCHIVE_KEY
    )
    ranked = records.withColumn(
        "rank", rank().over(dedup_window.orderBy(format_priority))
    )
    return ranked.filter(col("rank") == 1).select(
        *ARCHIVE_KEY, col("file_format").alias("source_format"), "line_no", *FIELD_NAMES
    )


def compare_subscribers(lines: DataFrame) -> DataFrame:
    """Count the replayed, missing and exclusive records in each subscriber's JSON archive, within its label."""
    records = load(lines, "json").filter("is_valid")
    line_counts = records.groupBy(*digest(FIELD_NAMES), *ARCHIVE_KEY).agg(
        count("*").alias("lines")
    )
    record_window = Window.partitionBy(*DIGEST_COLUMNS, "archive_label")
    flagged = line_counts.withColumns(
        {
            "is_alone": count("*").over(record_window) == 1,
            "is_first_holder": F.min("subscriber").over(record_window)
            == col("subscriber"),
        }
    )
    archive_stats = flagged.groupBy(*ARCHIVE_KEY).agg(
        F.sum("lines").alias("valid_lines"),
        count("*").alias("records"),
        count_if("is_alone").alias("only_here"),
        count_if("is_first_holder").alias("first_held"),
    )
    label_record_count = F.sum("first_held").over(Window.partitionBy("archive_label"))
    return archive_stats.select(
        *ARCHIVE_KEY,
        "valid_lines",
        "records",
        (col("valid_lines") - col("records")).alias("replayed"),
        (label_record_count - col("records")).alias("missing"),
        "only_here",
    )


def consolidate(lines: DataFrame) -> DataFrame:
    """Deduplicate the JSON records of each label, counting each record's copies and distinct subscribers."""
    return (
        load(lines, "json")
        .filter("is_valid")
        .groupBy("archive_label", *FIELD_NAMES)
        .agg(count("*").alias("copies"), count_distinct("subscriber").alias("holders"))
    )
