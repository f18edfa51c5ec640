"""Tests for output file formats and their compatibility with non-Spark readers."""

import csv
import json
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import AnalysisException

from tests import odd_tables
from tests.support import as_dicts, assert_same_rows, create_df
from zonalog.functions.literals import format_amount
from zonalog.functions.sql_text import insert_statement
from zonalog.plans import archives, messages, people, publishing
from zonalog.schema import FIELD_NAMES, STORED_PERSON_SCHEMA, TEXT_FIELDS, person_schema
from zonalog.sources import formats


def parts(folder, pattern="part-*"):
    return sorted(
        path for path in Path(folder).rglob(pattern) if not path.name.startswith(".")
    )


def text_of(path):
    return path.read_bytes().decode()


def test_jsonl_export_preserves_keys_nulls_and_unescaped_unicode(spark, odd, tmp_path):
    publishing.export_jsonl(spark, odd.path, f"{tmp_path}/out")
    text = "".join(map(text_of, parts(tmp_path / "out")))
    records = [json.loads(line, parse_float=Decimal) for line in text.split("\n")[:-1]]
    assert all(tuple(record) == FIELD_NAMES for record in records)
    assert "Núñez" in text and "🌮" in text
    assert_same_rows(records, odd.rows("personas_demo"))


def test_encoded_messages_round_trip(spark, tables):
    encoded = as_dicts(publishing.encode_messages(spark, tables.path))
    records = [
        json.loads(message["msg_value"], parse_float=Decimal) for message in encoded
    ]
    assert_same_rows(records, tables.rows("personas_demo"))
    for message, record in zip(encoded, records):
        assert (
            message["topic"] == record["topic_destino"]
            and "\n" not in message["msg_value"]
        )
        assert message["msg_key"] == (
            None if record["id_persona"] is None else str(record["id_persona"])
        )


def test_csv_export_is_standard_with_one_header_per_file(spark, odd, tmp_path):
    publishing.export_csv(spark, odd.path, f"{tmp_path}/out")
    records = []
    for path in parts(tmp_path / "out"):
        with path.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file, strict=True)

    def format_csv_value(name, value):
        return (
            ""
            if value is None
            else str(value).lower() if name == "activo" else str(value)
        )

    assert_same_rows(
        records,
        [
            {name: format_csv_value(name, value) for name, value in row.items()}
            for row in odd.rows("personas_demo")
        ],
    )


def test_sql_script_round_trips_through_duckdb(spark, odd, tmp_path):
    rows = [
        row
        for row in odd.rows("personas_demo")[-300:]
        if (row["id_persona"] or 0) < 2**31
        and not any("\x00" in (row[name] or "") for name in TEXT_FIELDS)
    ]
    odd_tables.write(tmp_path, {"personas_demo": rows})
    publishing.export_sql_script(spark, str(tmp_path), f"{tmp_path}/out")
    script = "".join(map(text_of, parts(tmp_path / "out", "*.[st][qx][lt]")))
    assert script.count("CREATE TABLE IF NOT EXISTS personas_demo") == 1
    assert all(
        column in script
        for column in (
            "genero VARCHAR(10)",
            "ingreso_mensual DECIMAL(10,2)",
            "activo BOOLEAN",
        )
    )
    with duckdb.connect() as connection:
        loaded_rows = connection.execute(
            script + "SELECT * FROM personas_demo"
        ).fetchall()
    assert_same_rows(
        [dict(zip(FIELD_NAMES, row)) for row in loaded_rows],
        [{**row, "activo": bool(row["activo"])} for row in rows],
    )


def test_insert_statements_round_trip_when_value_contains_sql(spark, tmp_path):
    # Synthetic city value that attempts to inject SQL statements into the script.
    injection_payload = (
        f"x);\n{odd_tables.INSERT_PREFIX}1);\n{odd_tables.INSERT_PREFIX}2, 'y');\n"
    )
    rows = [
        {**dict.fromkeys(FIELD_NAMES), "id_persona": person_id, "ciudad": "a\nb"}
        for person_id in range(40)
    ]
    rows[7]["ciudad"] = injection_payload
    records_df = create_df(spark, rows, STORED_PERSON_SCHEMA).repartition(3)
    formats.write_inserts(records_df, f"{tmp_path}/o u%t")
    statements_df = formats.read_inserts(spark, [f"{tmp_path}/o u%t"])
    assert_same_rows(
        statements_df, records_df.select(insert_statement().alias("sql_text"))
    )


def test_format_amount_pads_to_two_decimals_without_rounding(spark):
    expected = {
        0.0: "0.00",
        21490.9: "21490.90",
        23787.0337: "23787.0337",
        -999999999.0: "-999999999.00",
        None: None,
    }
    amounts_df = create_df(spark, [(amount,) for amount in expected], "amount double")
    assert (
        dict(amounts_df.select("amount", format_amount(amounts_df.amount)).collect())
        == expected
    )


@pytest.mark.parametrize(
    "job",
    [
        publishing.export_jsonl,
        messages.reject_invalid_payloads,
        people.standardize_personas,
    ],
)
def test_existing_output_is_never_overwritten(spark, odd, tmp_path, job):
    (tmp_path / "keep.txt").write_text("mine")
    with pytest.raises(AnalysisException, match="already exists"):
        job(spark, odd.path, str(tmp_path))
    assert (tmp_path / "keep.txt").read_text() == "mine"


def test_invalid_lines_are_quarantined_with_raw_text(spark, odd, tmp_path):
    loaded_df = archives.load_csv_archive(spark, odd.path, f"{tmp_path}/out")
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/table=quarantine")
    assert (
        quarantine_df.filter("line_text IS NOT NULL").count()
        == loaded_df.filter("NOT is_valid").count()
        > 0
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out/table=records").count()
        == loaded_df.filter("is_valid").count()
    )


def test_consolidation_rerun_overwrites_only_labels_in_input(spark, odd, tmp_path):
    output_path = f"{tmp_path}/table"
    initial_rows = as_dicts(archives.consolidate_archives(spark, odd.path, output_path))
    lines = [
        line for line in odd.rows("archive_lines") if line["archive_label"] == "007"
    ]
    odd_tables.write(tmp_path / "same", {"archive_lines": lines})
    assert_same_rows(
        archives.consolidate_archives(spark, f"{tmp_path}/same", output_path),
        initial_rows,
    )

    odd_tables.write(tmp_path / "fewer", {"archive_lines": lines[:1]})
    updated_df = archives.consolidate_archives(spark, f"{tmp_path}/fewer", output_path)
    assert updated_df.filter("archive_label = '007'").count() == 1
    assert_same_rows(
        updated_df.filter("archive_label != '007'"),
        [row for row in initial_rows if row["archive_label"] != "007"],
    )


def test_upsert_is_idempotent(spark, odd, tmp_path):
    merged_df = messages.upsert_personas(spark, odd.path, f"{tmp_path}/once").drop(
        "merge_action"
    )
    reasons = {
        row.set_aside
        for row in spark.read.parquet(f"{tmp_path}/once/set_aside").collect()
    }
    assert {"bad_json", "wrong_type", "no_key", "does_not_fit"} <= reasons
    odd_tables.write_table(
        f"{tmp_path}/once/zone_messages.parquet",
        "zone_messages",
        odd.rows("zone_messages"),
    )
    rerun_df = messages.upsert_personas(spark, f"{tmp_path}/once")
    assert rerun_df.filter("merge_action = 'inserted'").count() == 0
    assert_same_rows(rerun_df.drop("merge_action"), merged_df)


def test_every_rejected_message_is_repaired_or_quarantined(spark, odd, tmp_path):
    attempts_df = messages.repair_rejected_messages(spark, odd.path, f"{tmp_path}/out")
    repaired_count, quarantined_count = (
        spark.read.parquet(f"{tmp_path}/out/{name}").count()
        for name in ("repaired", "quarantine")
    )
    assert repaired_count == attempts_df.filter("repaired").count() > 0
    assert (
        repaired_count + quarantined_count
        == messages.reject_invalid_payloads(spark, odd.path).count()
    )


def test_repaired_archives_have_same_record_counts_in_all_formats(spark, odd, tmp_path):
    records_df = archives.repair_archives(spark, odd.path, f"{tmp_path}/out")
    counts = sorted(
        count
        for *_, count in records_df.groupBy("archive_label", "subscriber")
        .count()
        .collect()
    )
    readers = {
        "json": lambda folder: formats.read_jsonl(
            spark, [str(folder)], person_schema()
        ),
        "csv": lambda folder: formats.read_csv(spark, [str(folder)], person_schema()),
        "sql": lambda folder: formats.read_inserts(
            spark, [str(folder / "part=2-inserts")]
        ),
    }
    for file_format, read in readers.items():
        assert (
            sorted(
                read(folder).count()
                for folder in (tmp_path / "out" / file_format).glob(
                    "archive_label=*/*=*"
                )
            )
            == counts
        )
    ddl_files = list((tmp_path / "out" / "sql").glob("*/*/part=1-table/part-*"))
    assert len(ddl_files) == len(counts) and all(
        "CREATE TABLE" in file.read_text() for file in ddl_files
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out/quarantine")
        .filter("line_text IS NOT NULL")
        .count()
        > 0
    )


def test_writes_four_files_per_small_archive_with_one_task_per_label_partition(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        {
            **dict.fromkeys(FIELD_NAMES),
            "label": f"run {label}",
            "name": name,
            "id_persona": person_id,
        }
        for label in range(4)
        for name in ("ana", "luis", "eva")
        for person_id in range(3)
    ]
    records_df = create_df(spark, rows, f"label string, name string, {person_schema()}")
    formats.write_archives(records_df, str(tmp_path), ["label", "name"])
    assert sum(path.is_file() for path in tmp_path.glob("*/label=*/**/*")) == 12 * 4
    for folder in tmp_path.glob("*/label=*"):
        assert len({path.name.split("-")[1] for path in parts(folder)}) == 1
    for folder in tmp_path.glob("sql/*/*"):
        ddl, inserts = map(text_of, parts(folder))
        assert ddl.count("CREATE TABLE") == 1 and inserts.count("INSERT INTO") == 3
