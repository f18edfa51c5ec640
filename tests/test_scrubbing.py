"""Tests that a scrub reports archive corruption accurately and a restore recovers every record exactly once."""

import gzip
import random
from collections import Counter
from pathlib import Path

import pytest

from tests import brute_force
from tests.support import SimulatedCrash, as_dicts, assert_same_rows
from zonalog.cli import main
from zonalog.operators.comparing import compare_bags
from zonalog.sources.folders import Folder
from zonalog.sources.logs import FolderLog
from zonalog.streaming.archiver import PLAIN_MESSAGES_SETTING, Archive, Subscriber
from zonalog.streaming.running import await_queries
from zonalog.streaming.scrubbing import restore, scrub
from zonalog.streaming.subscribers import SharedArchiver

SUBSCRIBER = Subscriber("censo", "ana")


@pytest.fixture
def archive_of(spark, tmp_path, deliver):
    def archive_messages(name, messages, **options):
        deliver(name, messages)
        archive = Archive(spark, f"{tmp_path}/out", SUBSCRIBER, **options)
        await_queries(archive.subscribe(FolderLog(spark, f"{tmp_path}/log")))
        return archive

    return archive_messages


def collect_mismatches(report):
    return {
        row.output: (row.missing, row.surplus)
        for row in report.collect()
        if not row.is_sound
    }


def test_compare_bags_matches_counter_semantics(spark):
    rng = random.Random(4)
    values = [None, "", "x" * 100_000, *map(str, range(9000))]
    common = [
        (bag, rng.choice(values)) for bag in ("equal", "edited") for _ in range(6000)
    ]
    common += [("edited", "hot")] * 3000
    expected = Counter(
        common + [("edited", None), ("edited", "hot"), ("edited", "hot"), ("lost", "1")]
    )
    found = Counter(common + [("edited", ""), ("edited", "new"), ("stray", "1")])
    dfs = (
        spark.createDataFrame(list(side.elements()), "bag string, value string")
        for side in (expected, found)
    )
    counters = {
        "expected": expected,
        "found": found,
        "missing": expected - found,
        "surplus": found - expected,
    }
    assert_same_rows(
        compare_bags(*dfs, "bag"),
        [
            {"bag": bag}
            | {
                name: sum(n for (key, _), n in counts.items() if key == bag)
                for name, counts in counters.items()
            }
            for bag in ("equal", "edited", "lost", "stray")
        ],
    )


def test_missing_truncated_and_duplicate_lines_are_counted_and_restored(
    spark, odd, archive_of
):
    messages = odd.rows("zone_messages")
    archive = archive_of("first", messages[:-50])
    line_counts = {
        row.output: row.expected
        for row in scrub(archive).filter("is_sound AND expected = found").collect()
    }
    assert (
        line_counts["json"]
        == len(brute_force.build_archive_records(messages[:-50]))
        < line_counts["csv"]
        == line_counts["sql"]
    )
    assert line_counts["quarantine"] == archive.quarantine().count() > 0
    journal = as_dicts(archive.journal())
    json_files, csv_files, sql_files, quarantine_files = map(
        archive.files, ("json", "csv", "sql", "quarantine")
    )

    # Inject synthetic corruption.
    first, second, *rest = Path(*json_files).read_bytes().decode().split("\n")
    Folder(spark, *json_files).write_text(
        "\n".join([first[:20], second, second, *rest]), overwrite=True
    )
    Path(*csv_files).unlink()
    Path(*quarantine_files).write_bytes(b"no Parquet file")
    assert collect_mismatches(restore(archive)) == {"json": (1, 2)} | {
        name: (line_counts[name], 0) for name in ("csv", "quarantine")
    }
    assert (
        archive.files("sql") == sql_files
        and as_dicts(archive.journal()) == journal
        and archive.obsolete() == []
    )

    archive = archive_of("second", messages[-50:])
    archive.compact()
    assert_same_rows(
        archive.read_formats(),
        brute_force.build_records_by_format(messages, SUBSCRIBER.label),
    )


def test_subscriber_lagging_shared_ledger_passes_scrub(
    spark, odd, deliver, tmp_path, capsys
):
    messages = odd.rows("zone_messages")
    log = FolderLog(spark, f"{tmp_path}/log")
    archiver = SharedArchiver(spark, f"{tmp_path}/out", [SUBSCRIBER])
    for name, batch in {"taken": messages[:200], "missed": messages[200:250]}.items():
        deliver(name, batch)
        archiver.run(log)
        archiver.pause(SUBSCRIBER)
    archiver.archives[SUBSCRIBER].compact()
    assert (
        main(
            [
                "scrub",
                "--output",
                f"{tmp_path}/out",
                "--label",
                "censo",
                "--subscriber",
                "ana",
            ],
            spark,
        )
        == 0
    )
    assert capsys.readouterr().out.count("|true") == 4


def test_crashed_restore_changes_nothing_and_retry_repairs_corrupt_gzip(
    spark, odd, archive_of, tmp_path
):
    class CrashingArchive(Archive):
        def write_format(self, file_format, records, path):
            super().write_format(file_format, records, path)
            raise SimulatedCrash

    messages = odd.rows("zone_messages")[:200]
    archive = archive_of("all", messages, compression="gzip")
    file = Path(*archive.files("sql"))
    file.write_bytes(file.read_bytes()[:500])
    before = archive.store.current()
    with pytest.raises(SimulatedCrash):
        CrashingArchive(spark, f"{tmp_path}/out", SUBSCRIBER).rewrite(["sql"])
    assert archive.store.current() == before

    command = [
        "scrub",
        "--output",
        f"{tmp_path}/out",
        "--label",
        "censo",
        "--subscriber",
        "ana",
    ]
    with pytest.raises(SystemExit, match="sql"):
        main(command, spark)
    assert main([*command, "--restore", "--compression", "gzip"], spark) == 0
    assert all(path.endswith(".gz") for path in archive.files("sql"))
    assert_same_rows(
        archive.read_formats(),
        brute_force.build_records_by_format(messages, SUBSCRIBER.label),
    )


def test_restore_fails_when_ledger_entries_are_missing(odd, archive_of):
    archive = archive_of("all", odd.rows("zone_messages")[:50])
    before = archive.files("json")
    Path(*archive.ledger.store.files()).unlink()
    for operation in (lambda: restore(archive), lambda: archive.rewrite(["json"])):
        with pytest.raises(OSError, match="ledger"):
            operation()
    assert archive.files("json") == before


def test_empty_archive_returns_empty_report(spark, tmp_path):
    assert restore(Archive(spark, str(tmp_path), SUBSCRIBER)).collect() == []


def test_large_archive_is_scrubbed_and_restored_as_gzip(
    spark, odd, archive_of, settings
):
    settings({PLAIN_MESSAGES_SETTING: "100"})
    messages = odd.rows("zone_messages")[:300]
    archive = archive_of("all", messages)
    (file,) = archive.files("json")
    # Inject synthetic corruption by dropping the first line.
    _, _, rest = gzip.decompress(Path(file).read_bytes()).partition(b"\n")
    Folder(spark, file).write_bytes(gzip.compress(rest), overwrite=True)
    assert collect_mismatches(restore(archive)) == {"json": (1, 0)}
    assert [Path(path).suffix for path in archive.files("json")] == [".gz"]
    assert_same_rows(
        archive.read_formats(),
        brute_force.build_records_by_format(messages, SUBSCRIBER.label),
    )
