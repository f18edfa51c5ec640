"""Tests for graceful shutdown: the running batch finishes, no new one starts, and the journal records what was saved."""

import os
import signal
import threading

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force, expected
from tests.support import assert_same_rows
from zonalog.sources.logs import FolderLog
from zonalog.streaming import monitors
from zonalog.streaming.archiver import Archive, Subscriber
from zonalog.streaming.running import RunningQuery, await_queries

SUBSCRIBER = Subscriber("censo", "ana")


@pytest.fixture
def quarters(odd, tmp_path, deliver):
    batches = [odd.rows("zone_messages")[index::4] for index in range(4)]
    for batch_id, messages in enumerate(batches):
        deliver(batch_id, messages)
        os.utime(
            tmp_path / "log" / f"{batch_id}.parquet", (1e9 + batch_id, 1e9 + batch_id)
        )
    return batches


@pytest.fixture
def log(spark, tmp_path, quarters):
    return FolderLog(spark, tmp_path / "log", {"maxFilesPerTrigger": "1"})


@pytest.fixture
def open_archive(spark, tmp_path):
    """Return a factory for archives that share a write counter and call ``on_second_batch`` mid-write in the second batch."""

    def create_archive(on_second_batch=None):
        class InstrumentedArchive(Archive):
            def write_format(self, file_format, records, path):
                super().write_format(file_format, records, path)
                if file_format == "csv":
                    create_archive.writes += 1
                    if create_archive.writes == 2:
                        on_second_batch()

        return InstrumentedArchive(spark, tmp_path / "archives", SUBSCRIBER)

    create_archive.writes = 0
    return create_archive


@pytest.mark.parametrize("follow", [True, False])
def test_stop_commits_running_batch_and_restart_does_not_reprocess(
    log, quarters, open_archive, follow
):
    archive = open_archive(lambda: query.request_stop())
    query = archive.subscribe(log, follow=follow)
    await_queries(query)
    batch_sizes = [len(brute_force.filter_zone_messages(batch)) for batch in quarters]
    assert (
        archive.report() == (1, sum(batch_sizes[:2]), True)
        and query.exception() is None
    )
    assert_same_rows(archive.journal(), brute_force.journal(quarters[:2]))
    assert archive.ledger.store.last().batch_id == 1

    restarted = open_archive()
    await_queries(restarted.subscribe(log))
    assert (
        restarted.report() == (2, sum(batch_sizes[2:]), True)
        and open_archive.writes == 4
    )
    assert_same_rows(
        restarted.journal(), brute_force.journal(quarters[:2], quarters[2:])
    )
    assert [
        row.messages for row in sorted(restarted.ledger.progress.read().collect())
    ] == batch_sizes
    throughput_rows = sorted(restarted.throughput().collect())
    assert [row.received for row in throughput_rows] == batch_sizes
    assert all(
        row.messages_per_second == pytest.approx(row.received / row.seconds)
        for row in throughput_rows
    )


def test_keyboard_interrupt_is_raised_only_after_offsets_are_committed(
    log, quarters, open_archive, monkeypatch
):
    stop_requested = threading.Event()
    request_stop = RunningQuery.request_stop
    monkeypatch.setattr(
        RunningQuery,
        "request_stop",
        lambda query: (request_stop(query), stop_requested.set()),
    )

    def send_sigint():
        os.kill(os.getpid(), signal.SIGINT)
        stop_requested.wait(30)

    archive = open_archive(send_sigint)
    with pytest.raises(KeyboardInterrupt):
        await_queries(archive.subscribe(log, follow=True))
    assert archive.report().position_saved and archive.cursor() == 1


def test_failed_batch_is_not_journaled_and_offsets_are_reported_uncommitted(
    log, quarters, open_archive
):
    def fail():
        raise OSError("disk lost")

    archive = open_archive(fail)
    with pytest.raises(StreamingQueryException, match="disk lost"):
        await_queries(archive.subscribe(log))
    assert str(archive.report()).endswith("position not saved")
    assert_same_rows(archive.journal(), brute_force.journal(quarters[:1]))
    assert_same_rows(
        archive.read_formats(),
        brute_force.build_records_by_format(quarters[0], "censo"),
    )
    assert archive.records().count() == len(
        brute_force.build_archive_records(quarters[0])
    )


def test_batch_written_without_offset_commit_is_not_rewritten(
    spark, log, quarters, tmp_path
):
    class FailAfterWriteArchive(Archive):
        def catch_up(self):
            super().catch_up()
            raise OSError("power lost")

    with pytest.raises(StreamingQueryException, match="power lost"):
        await_queries(
            FailAfterWriteArchive(spark, tmp_path / "archives", SUBSCRIBER).subscribe(
                log
            )
        )
    archive = Archive(spark, tmp_path / "archives", SUBSCRIBER)
    await_queries(archive.subscribe(log))
    assert_same_rows(archive.journal(), brute_force.journal(quarters[:1], quarters[1:]))


def test_stateful_query_stops_between_batches(odd, log, tmp_path):
    batches = []

    def stop_on_second_batch(result):
        batches.append(result)
        if len(batches) == 2:
            query.request_stop()

    query = monitors.ingest_progress(log.stream(), f"{tmp_path}/out").start(
        follow=True, watch=stop_on_second_batch
    )
    await_queries(query)
    assert query.position_saved and len(batches) == 2
    await_queries(
        monitors.ingest_progress(log.stream(), f"{tmp_path}/out").start(
            watch=batches.append
        )
    )
    assert len(batches) == 4
    assert_same_rows(batches[-1], expected.ingest_progress(odd))
