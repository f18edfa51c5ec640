"""Readers and writers for person records in the three archive formats: JSON Lines, CSV and SQL scripts.

Every writer creates a new directory of part files and fails if it already exists. ``compression`` is any codec
supported by Spark's text writers, such as gzip; the readers infer it from the file extension.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sort_array,
    struct,
    to_csv,
    when,
)

from zonalog.functions.json_text import record_json
from zonalog.functions.literals import format_amount
from zonalog.functions.sql_text import (
    INSERT_SUFFIX,
    INSERT_PREFIX,
    insert_statement,
    create_table_ddl,
)
from zonalog.functions.text import trim_bytes
from zonalog.operators.joining import broadcast_if_small, union_by_name
from zonalog.schema import FIELD_NAMES, TEXT_FIELDS
from zonalog.sources.folders import Folder
from zonalog.workspace import run_concurrently

TABLE_DEFINITION_FILE = "00-create-table.sql"

# Standard CSV. Spark's defaults would trim whitespace, escape quotes with backslashes and write "" for empty strings.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Values may contain newlines, so most readers cannot split the CSV or SQL files. Cap the records per file instead.
_RECORDS_PER_FILE = 250_000
# Records are highly repetitive, so higher gzip levels barely improve the compression ratio.
GZIP_OPTIONS = {"zlib.compress.level": "BEST_SPEED"}
# Stop Hadoop from writing a hidden checksum file next to every local file. Other file systems are unaffected.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def write_jsonl(records: DataFrame, path: str, compression: str | None = None) -> None:
    """Write one JSON object per line with all 16 keys, preserving nulls and leaving non-ASCII text unescaped."""
    writer = records.select(record_json()).write.options(**GZIP_OPTIONS)
    if compression:
        # Compressed files are not splittable.
        writer = writer.option("maxRecordsPerFile", _RECORDS_PER_FILE)
    writer.text(path, compression)


def read_jsonl(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(paths)


def _csv_fields() -> list[Column]:
    formatted_cols = {"ingreso_mensual": format_amount(col("ingreso_mensual"))}
    return [formatted_cols.get(name, col(name)).alias(name) for name in FIELD_NAMES]


def _csv_record() -> Column:
    return to_csv(struct(*_csv_fields()), _CSV_OPTIONS)


# Per-format expressions that serialize a record exactly as the writer does, without the trailing newline.
SERIALIZERS = {"json": record_json, "csv": _csv_record, "sql": insert_statement}


def _csv_writer(
    records: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrameWriter:
    return records.select(*partition_cols, *_csv_fields()).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE
    )


def write_csv(records: DataFrame, path: str, compression: str | None = None) -> None:
    """Write CSV files, each with a header row. Nulls and empty strings are both written as empty fields."""
    _csv_writer(records).options(**GZIP_OPTIONS).csv(path, compression=compression)


def read_csv(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    """Read CSV files. Empty fields become empty strings in text columns and nulls in all other columns."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(paths).fillna("", subset=list(TEXT_FIELDS))


def _table_definition_sql(id_type: str = "INT") -> str:
    return f"-- Person records. Run this file before the INSERT files.\n\n{create_table_ddl(id_type)}"


def write_table_definition(folder: Folder, id_type: str = "INT") -> None:
    """Write the DDL file to a SQL script's directory if it is missing or was truncated by a crash."""
    ddl = _table_definition_sql(id_type)
    if sum(folder.sizes(TABLE_DEFINITION_FILE).values()) < len(ddl.encode()):
        (folder / TABLE_DEFINITION_FILE).write_text(ddl, overwrite=True)


def write_inserts(
    records: DataFrame, path: str, compression: str | None = None
) -> None:
    """Write one INSERT statement per record."""
    writer = records.select(insert_statement()).write.options(
        **GZIP_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE
    )
    writer.text(path, compression)


def write_sql_script(records: DataFrame, path: str) -> str:
    """Write the DDL file and a directory of INSERTs that sorts after it by name. Return that directory's path."""
    inserts_path = f"{path}/inserts"
    write_inserts(records, inserts_path)
    write_table_definition(Folder(records.sparkSession, path), "BIGINT")
    return inserts_path


def write_archives(
    records: DataFrame, path: str, partition_cols: Sequence[str]
) -> None:
    """Write the ``json``, ``csv`` and ``sql`` directories, each with one archive per ``partition_cols`` value.

    Each archive's SQL script has two parts that sort by name: the DDL, then the INSERTs.
    """

    # With many small archives, per-file and per-directory overhead dominates. Rebalancing on the top-level partition
    # column lets one task write each directory, which the commit moves as a whole, and still splits large archives.
    def rebalance(df: DataFrame) -> DataFrame:
        return df.hint("rebalance", partition_cols[0])

    fields_df = records.select(*partition_cols, *FIELD_NAMES)
    part_col = col("part")
    ddl_df = (
        fields_df.select(*partition_cols).distinct().withColumn("part", lit("1-table"))
    )
    statements_df = rebalance(
        union_by_name(fields_df.withColumn("part", lit("2-inserts")), ddl_df)
    )
    script_df = statements_df.select(
        *partition_cols,
        part_col,
        when(part_col == "1-table", _table_definition_sql()).otherwise(
            insert_statement()
        ),
    )
    json_writer = (
        rebalance(fields_df)
        .select(*partition_cols, record_json())
        .write.partitionBy(*partition_cols)
        .format("text")
    )
    csv_writer = (
        _csv_writer(rebalance(fields_df), partition_cols)
        .partitionBy(*partition_cols)
        .format("csv")
    )
    sql_writer = (
        script_df.write.option("maxRecordsPerFile", _RECORDS_PER_FILE)
        .partitionBy(*partition_cols, "part")
        .format("text")
    )
    run_concurrently(
        records.sparkSession,
        [
            partial(writer.save, f"{path}/{file_format}", **_NO_CHECKSUM_OPTIONS)
            for file_format, writer in {
                "sql": sql_writer,
                "json": json_writer,
                "csv": csv_writer,
            }.items()
        ],
    )


def read_inserts(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read the part files written by ``write_inserts`` as one row per statement, in a ``sql_text`` column.

    Values may contain newlines, so the delimiter is the end of one statement followed by the start of the next.
    If a value contains the delimiter itself, the split leaves an unbalanced quote. Only for those files, the
    fragments are sorted and merged wherever the split fell inside a string literal.
    """
    value_col = col("value")
    delimiter = f"{INSERT_SUFFIX}\n{INSERT_PREFIX}"
    quote_count = octet_length(value_col) - octet_length(replace(value_col, lit("'")))
    fragments_df = spark.read.text(paths, lineSep=delimiter).select(
        "value", "_metadata.file_path", "_metadata.file_block_start"
    )
    unbalanced_files_df = broadcast_if_small(
        fragments_df.filter(quote_count % 2 == 1).select("file_path").distinct()
    )

    position = struct("file_block_start", monotonically_increasing_id())
    preceding_window = (
        Window.partitionBy("file_path")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sorted_fragments = sort_array(collect_list(struct("place", "value")))["value"]
    merged_df = (
        fragments_df.withColumn("place", position)
        .join(unbalanced_files_df, "file_path", "semi")
        .withColumn(
            "closes",
            (coalesce(F.sum(quote_count).over(preceding_window), lit(0)) + quote_count)
            % 2
            == 0,
        )
        .withColumn("statement", count_if("closes").over(preceding_window))
        .groupBy("file_path", "statement")
        .agg(array_join(sorted_fragments, delimiter).alias("value"))
    )
    statements_df = (
        fragments_df.join(unbalanced_files_df, "file_path", "anti")
        .select("value")
        .union(merged_df.select("value"))
    )
    with_prefix = when(value_col.startswith(INSERT_PREFIX), value_col).otherwise(
        concat(lit(INSERT_PREFIX), value_col)
    )
    full_statement = when(
        value_col.endswith("\n"), trim_bytes(with_prefix, 0, 1)
    ).otherwise(concat(with_prefix, lit(INSERT_SUFFIX)))
    return statements_df.select(full_statement.alias("sql_text"))
