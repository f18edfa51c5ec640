"""Tests that multiple subscribers share a single parse of the log and progress independently."""

import gzip
from pathlib import Path

import pytest

from tests import brute_force, expected
from tests.support import assert_same_rows
from zonalog.plans import archives
from zonalog.sources.logs import FolderLog
from zonalog.streaming.archiver import (
    PLAIN_MESSAGES_SETTING,
    WRITERS,
    Archive,
    Subscriber,
    Upkeep,
)
from zonalog.streaming.running import await_queries
from zonalog.streaming.subscribers import SharedArchiver

ANA, LUIS, *OTHERS = (
    Subscriber(f"label {index}", name)
    for index, name in enumerate("ana luis eva ian sol".split())
)


@pytest.fixture
def log(spark, tmp_path):
    return FolderLog(spark, tmp_path / "log")


def test_subscribers_share_one_parse_and_use_their_own_default_labels(
    spark, odd, tmp_path, deliver, log
):
    messages = odd.rows("zone_messages")
    deliver("all", messages)
    archiver = SharedArchiver(
        spark, tmp_path / "out", [ANA, LUIS, *OTHERS, Subscriber(ANA.label, " ANA ")]
    )
    archiver.run(log)
    assert len(archiver.archives) == 5
    assert [path.parent.name for path in Path(tmp_path, "out").rglob("ledger")] == [
        "shared"
    ]
    assert [row.messages for row in archiver.ledger.progress.read().collect()] == [
        len(brute_force.filter_zone_messages(messages))
    ]
    for subscriber in (ANA, LUIS):
        assert_same_rows(
            archiver.archives[subscriber].read_formats(),
            brute_force.build_records_by_format(messages, subscriber.label),
        )
    distinct_counts = {
        tuple(archive.tally().first()[-3:]) for archive in archiver.archives.values()
    }
    assert len(distinct_counts) == 1 and all(distinct_counts.pop())


def test_failed_paused_and_late_subscribers_catch_up_from_ledger(
    spark, odd, tmp_path, deliver, log
):
    def fail_write(file_format, records, path):
        raise OSError("quota exceeded")

    batches, (paused, late, _) = [
        odd.rows("zone_messages")[index::3] for index in range(3)
    ], OTHERS
    archiver = SharedArchiver(
        spark, tmp_path / "out", [ANA, LUIS, paused], upkeep=Upkeep(every=2)
    )
    deliver(0, batches[0])
    archiver.run(log)
    archiver.archives[LUIS].write_format = fail_write
    archiver.pause(paused)
    for index in (1, 2):
        deliver(index, batches[index])
        with pytest.raises(OSError, match="quota exceeded"):
            archiver.run(log)
    assert [archive.cursor() for archive in archiver.archives.values()] == [2, 0, 0]
    assert len(archiver.ledger.store.current()) == 2

    # Ledger compaction has merged the batch that both lagging subscribers archived with one they are missing.
    restarted = SharedArchiver(spark, tmp_path / "out", [ANA, LUIS, paused, late])
    restarted.run(log)
    sessions = {
        ANA: [batches],
        LUIS: [batches[:1], batches[1:]],
        paused: [batches[:1], batches[1:]],
        late: [batches],
    }
    for subscriber, archive in restarted.archives.items():
        assert_same_rows(archive.journal(), brute_force.journal(*sessions[subscriber]))
    assert_same_rows(
        restarted.archives[LUIS].read_formats(),
        brute_force.build_records_by_format(sum(batches, []), LUIS.label),
    )
    assert restarted.archives[ANA].received == 0


def test_archive_rejects_mismatched_ledger(spark, odd, tmp_path, deliver, log):
    deliver("first", odd.rows("zone_messages")[:50])
    await_queries(Archive(spark, tmp_path / "out", ANA).subscribe(log))
    deliver("second", odd.rows("zone_messages")[50:100])
    with pytest.raises(ValueError, match="was not filled from the ledger"):
        SharedArchiver(spark, tmp_path / "out", [ANA]).run(log)


def test_large_archives_are_compressed_for_every_subscriber(
    spark, odd, tmp_path, settings
):
    settings({PLAIN_MESSAGES_SETTING: "100"})
    expected_counts = expected.archive_per_subscriber(odd)
    assert_same_rows(
        archives.archive_per_subscriber(spark, odd.path, f"{tmp_path}/out"),
        expected_counts,
    )
    for name in WRITERS:
        files = list(tmp_path.glob(f"out/*/*/{name}/*/part-*"))
        assert len({file.parents[2] for file in files}) == len(expected_counts)
        assert all(
            3 * file.stat().st_size < len(gzip.decompress(file.read_bytes()))
            for file in files
        )


def test_compression_can_be_disabled_at_any_size(
    spark, odd, tmp_path, deliver, log, settings
):
    settings({PLAIN_MESSAGES_SETTING: "10"})
    deliver("all", odd.rows("zone_messages")[:50])
    archiver = SharedArchiver(spark, tmp_path / "out", [ANA], compression="none")
    archiver.run(log)
    assert {
        Path(file).suffix
        for name in WRITERS
        for file in archiver.archives[ANA].files(name)
    } == {".txt", ".csv"}
