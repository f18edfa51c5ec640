import logging
import os
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.support import as_dicts, assert_same_rows, group_rows, select_fields
from zonalog.schema import FIELD_NAMES, POSITION_COLUMNS, TEXT_FIELDS
from zonalog.sources.logs import LATEST, FolderLog
from zonalog.streaming.archiver import WRITERS, Archive, Subscriber
from zonalog.streaming.running import await_queries

SUBSCRIBER = Subscriber("censo", "ana")


class CrashingArchive(Archive):
    """Writes the CSV files of a batch and then fails before they are committed."""

    def write_format(self, file_format, records, path):
        super().write_format(file_format, records, path)
        if file_format == "csv":
            raise OSError("disk lost")


@pytest.fixture
def run(spark, tmp_path):
    def run_once(subscriber=SUBSCRIBER, archive_cls=Archive, **options):
        archive = archive_cls(spark, tmp_path / "archives", subscriber)
        await_queries(archive.subscribe(FolderLog(spark, tmp_path / "log"), **options))
        return archive

    return run_once


def get_file_mtimes(archive):
    paths = Path(archive.folder.path).rglob("*")
    return {
        path: path.stat().st_mtime_ns
        for path in paths
        if path.is_file() and "checkpoint" not in path.parts
    }


def test_messages_are_archived_exactly_once_across_restart_and_crash(odd, deliver, run):
    messages = odd.rows("zone_messages")
    deliver("first", messages[:500])
    assert run().received == len(brute_force.filter_zone_messages(messages[:500]))
    deliver("second", messages[500:])
    with pytest.raises(StreamingQueryException, match="disk lost"):
        run(archive_cls=CrashingArchive)
    archive = run(Subscriber("censo", " ANA\t"))
    assert archive.received == len(brute_force.filter_zone_messages(messages[500:]))

    expected = brute_force.build_archive_records(messages, "censo")
    records = [select_fields(record, *FIELD_NAMES) for record in expected]
    assert_same_rows(
        archive.records(),
        [select_fields(record, *POSITION_COLUMNS, *FIELD_NAMES) for record in expected],
    )
    assert_same_rows(archive.read_format("json"), records)
    assert_same_rows(
        archive.read_format("csv"),
        [{**row, **{name: row[name] or "" for name in TEXT_FIELDS}} for row in records],
    )
    assert_same_rows(
        archive.read_format("sql"),
        [{**row, "activo": bool(row["activo"])} for row in records],
    )
    rejected = [row for row in brute_force.checked(messages) if row["reason"]]
    assert_same_rows(
        archive.quarantine(),
        [select_fields(row, *archive.quarantine().columns) for row in rejected],
    )

    mtimes_before = get_file_mtimes(archive)
    assert run().received == 0
    assert get_file_mtimes(archive) == mtimes_before
    assert sum(b"CREATE TABLE" in path.read_bytes() for path in mtimes_before) == 1


def test_progress_log_reports_latest_message_and_skips_empty_batches(
    odd, deliver, run, caplog
):
    caplog.set_level(logging.INFO, "zonalog.streaming.archiver")
    messages = odd.rows("zone_messages")
    deliver("first", [])
    assert run().received == 0 and "has received" not in caplog.text
    deliver("second", messages[:200])
    run()
    zone_messages = brute_force.filter_zone_messages(messages[:200])
    latest = max(zone_messages, key=itemgetter("msg_time", *POSITION_COLUMNS))
    position = "topic {topic}, partition {msg_partition}, offset {msg_offset},".format(
        **latest
    )
    assert (
        f"has received {len(zone_messages)} messages in this session; latest: {position}"
        in caplog.text
    )


def test_new_subscriber_can_start_from_latest_offset(odd, deliver, run):
    messages = sorted(
        odd.rows("zone_messages"), key=lambda message: message["msg_offset"]
    )
    deliver("before", messages[:800])
    assert run(start=LATEST).records().count() == 0
    deliver("after", messages[800:])
    positions = [
        select_fields(record, *POSITION_COLUMNS)
        for record in brute_force.build_archive_records(messages[800:])
    ]
    assert_same_rows(run(start=LATEST).records().select(*POSITION_COLUMNS), positions)


def test_start_position_is_ignored_on_restart(odd, deliver, run):
    messages = sorted(
        odd.rows("zone_messages"), key=lambda message: message["msg_offset"]
    )
    deliver("before", messages[:800])
    run()
    deliver("during the stop", messages[800:])
    assert run(start=LATEST).records().count() == len(
        brute_force.build_archive_records(messages)
    )


def test_reads_old_files_and_skips_uncommitted_appends(odd, tmp_path, deliver, run):
    messages = odd.rows("zone_messages")
    deliver("recent", messages[:100])
    deliver("_drafts/unfinished/part", messages[200:])
    run()
    deliver("restored", messages[100:200])
    os.utime(tmp_path / "log" / "restored.parquet", (0, 0))
    assert run().records().count() == len(
        brute_force.build_archive_records(messages[:200])
    )


def test_compressed_archives_contain_same_records(spark, odd, tmp_path, deliver):
    deliver("all", odd.rows("zone_messages"))
    archive = Archive(spark, tmp_path / "archives", SUBSCRIBER, compression="gzip")
    await_queries(archive.subscribe(FolderLog(spark, tmp_path / "log")))
    for file_format in WRITERS:
        assert all(
            path.suffix == ".gz"
            for path in Path(archive.folder.path, file_format).glob("*/part-*")
        )
    totals = group_rows(
        as_dicts(archive.format_totals()), "zona", "records", "id_sum", "active_records"
    )
    assert all(len(format_rows) == 3 for format_rows in totals.values())
    assert (
        sum(record_count for _, record_count, _, _ in totals)
        == archive.records().count()
    )


@pytest.mark.parametrize(
    ("attempt", "fault"), [(f".{'0' * 32}", "no checkpoint"), ("", "without manifests")]
)
def test_rejects_existing_output_without_checkpoint_or_manifests(
    spark, tmp_path, deliver, run, attempt, fault
):
    deliver("none", [])
    folder = Archive(spark, tmp_path / "archives", SUBSCRIBER).folder
    Path(folder.path, "json", f"batch-000000000000{attempt}").mkdir(parents=True)
    with pytest.raises(FileExistsError, match=fault):
        run()


def test_subscribers_get_distinct_folders_under_root(spark, tmp_path):
    names = [
        ("a_b", "c"),
        ("a", "b_c"),
        ("..", "../x"),
        ("a", "*"),
        ("a", "%2A"),
        ("", ""),
    ]
    folders = {
        Path(Archive(spark, tmp_path, Subscriber(*name)).folder.path).resolve()
        for name in names
    }
    assert len(folders) == len(names)
    assert all(folder.parent.parent == tmp_path for folder in folders)
