"""Tests for erasing a run label. The truncated and unusually encoded lines are synthetic."""

import json
from pathlib import Path

import pytest

from tests import brute_force
from tests.odd_tables import format_archive_line
from tests.support import Tables, as_dicts, assert_same_rows, create_df
from zonalog.operators.erasing import with_line_erasure_status
from zonalog.plans.archives import erase_run_label
from zonalog.schema import FIELD_NAMES
from zonalog.sources.tables import SCHEMAS


@pytest.mark.parametrize("label", ["censo", "d'a\"ñ/", "demo_id", "7"])
def test_label_is_matched_regardless_of_format_and_escaping(spark, label):
    base_record = dict.fromkeys(FIELD_NAMES) | {"id_persona": 1}
    records = [
        base_record | {"demo_id": demo_id}
        for demo_id in (label, label.upper() + " ", None)
    ] + [base_record | {"ciudad": label}]
    texts = [
        (fmt, format_archive_line(record, fmt))
        for fmt in ("json", "csv", "sql")
        for record in records
    ]
    texts += [(fmt, text[:-2] + text[:70]) for fmt, text in texts]
    escaped_label = "".join(f"\\u{ord(character):04x}" for character in label)
    texts += [
        ("json", f'{{"demo_id": "{escaped_label}"}}'),
        ("json", f'{{"demo_id": {json.dumps(label)}, "demo_id": "later"}}'),
        ("json", '{"demo_id":   7}'),
        ("json", ""),
        ("csv", ",".join(FIELD_NAMES)),
        ("sql", f"-- {label}"),
        ("xml", label),
    ]
    archive_key = {"archive_label": label, "subscriber": "ana"}
    lines = [
        {**archive_key, "file_format": fmt, "line_no": line_no, "line_text": text}
        for line_no, (fmt, text) in enumerate(texts)
    ]
    expected_statuses = brute_force.classify_lines_for_erasure(lines, label)
    assert expected_statuses.count("erased") >= 4
    classified_df = with_line_erasure_status(
        create_df(spark, lines, SCHEMAS["archive_lines"]), label
    )
    assert_same_rows(
        classified_df,
        [{**line, "fate": status} for line, status in zip(lines, expected_statuses)],
    )


def test_erasure_removes_only_target_label_from_copies_and_is_idempotent(
    spark, odd, tmp_path
):
    input_contents = {path: path.read_bytes() for path in Path(odd.path).iterdir()}
    report = as_dicts(erase_run_label(spark, odd.path, f"{tmp_path}/purged", "censo"))
    assert all(
        row["rows_before"] == row["erased"] + row["set_aside"] + row["rows_after"]
        for row in report
    )
    assert {path: path.read_bytes() for path in input_contents} == input_contents

    purged = Tables(tmp_path / "purged")
    lines = odd.rows("archive_lines")
    classified_lines = list(
        zip(lines, brute_force.classify_lines_for_erasure(lines, "censo"))
    )
    assert any(
        status == "erased" and line["archive_label"] != "censo"
        for line, status in classified_lines
    )
    assert_same_rows(
        purged.rows("archive_lines"),
        [line for line, status in classified_lines if status == "kept"],
    )
    quarantined_lines = [
        line for line, status in classified_lines if status == "set_aside"
    ]
    assert quarantined_lines
    assert_same_rows(spark.read.parquet(f"{purged.path}/set_aside"), quarantined_lines)
    retained_rows = [
        row for row in odd.rows("personas_demo") if row["demo_id"] != "censo"
    ]
    assert_same_rows(purged.rows("personas_demo"), retained_rows)

    rerun_report = as_dicts(erase_run_label(spark, purged.path, label="censo"))
    assert all(row["rows_before"] == row["rows_after"] for row in rerun_report)
    with pytest.raises(Exception, match="already exists"):
        erase_run_label(spark, purged.path, purged.path, "007")
