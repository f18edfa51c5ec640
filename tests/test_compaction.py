"""Tests that compaction produces a few files of bounded size without losing, duplicating or modifying records."""

import gzip
import random
import threading
from collections import Counter
from dataclasses import asdict
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests import brute_force
from tests.support import SimulatedCrash, as_dicts, assert_same_rows
from zonalog.sources import compaction, folders
from zonalog.sources.compaction import FileSizeConfig, TextFiles, compact, pack_bins
from zonalog.sources.folders import Folder
from zonalog.sources.logs import FolderLog
from zonalog.sources.manifests import ManifestStore, batch_name
from zonalog.streaming.archiver import (
    PLAIN_MESSAGES_SETTING,
    WRITERS,
    Archive,
    Subscriber,
    Upkeep,
)
from zonalog.streaming.running import await_queries

FILE_SIZES = FileSizeConfig(
    smallest=2_000, target=4_000, largest=8_000, files_per_step=120
)
HEADER = "id,text"
SUBSCRIBER = Subscriber("censo", "ana")


class CrashAfterMerge(TextFiles):
    def merge(self, spark, bins, path):
        super().merge(spark, bins, path)
        raise SimulatedCrash


@given(st.lists(st.integers(0, 5_000), max_size=120))
def test_pack_bins_respects_size_bounds_and_packs_only_small_files(sizes):
    files = {str(index): size for index, size in enumerate(sizes)}
    bins = pack_bins(files, FILE_SIZES)
    packed_files = [path for paths in bins for path in paths]
    small_files = [path for path in files if files[path] < FILE_SIZES.smallest]
    assert packed_files in (small_files, small_files[:-1])
    bin_sizes = [sum(map(files.get, paths)) for paths in bins]
    assert all(size >= FILE_SIZES.target for size in bin_sizes[:-1]) and all(
        size <= FILE_SIZES.largest for size in bin_sizes
    )


def add_file(store, batch_id, records, zipped=False):
    def write(path):
        data = "".join(f"{line}\n" for line in [HEADER, *records]).encode()
        Path(path).mkdir(parents=True)
        Path(path, "part.gz" if zipped else "part").write_bytes(
            gzip.compress(data) if zipped else data
        )

    store.add_once(batch_name(batch_id), write)
    return records


def records_of(file):
    data, records = Path(file).read_bytes(), []
    for line in (
        (gzip.decompress(data) if file.endswith(".gz") else data)
        .decode()
        .removesuffix("\n")
        .split("\n")
    ):
        records += [
            (
                f"{records.pop()}\n{line}"
                if records and records[-1].count('"') % 2
                else line
            )
        ]
    assert records[0] == HEADER
    return records[1:]


def make_edge_case_records(rng, count):
    """Generate synthetic CSV records containing line breaks, quotes and lines that look like the header."""
    tokens = ["é😀", '""', "\n", "\r\n", "\r", f"\n{HEADER}\n", "\\", "\0", "text"]
    return [
        f'{rng.randrange(3)},"{"".join(rng.choices(tokens, k=rng.randrange(6)))}"'
        for _ in range(count)
    ]


def test_compacts_many_batches_into_few_files_after_crash(spark, tmp_path, settings):
    # Force even small files to be split across several tasks and read out of order.
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "900",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    store = ManifestStore(Folder(spark, tmp_path / "a b"))
    rng = random.Random(2)
    layouts = {"": TextFiles('"', HEADER)}
    counts = [rng.randrange(12) for _ in range(197)] + [100, 200, 1500]
    written = [
        add_file(store, batch_id, make_edge_case_records(rng, count))
        for batch_id, count in enumerate(counts)
    ]
    written.append(
        add_file(store, 200, ["1,before", f'2,"{"huge" * 3000}\n"', "3,after"])
    )
    files_before = store.files()
    (right_sized_file,) = (
        file
        for file, size in files_before.items()
        if FILE_SIZES.smallest <= size <= FILE_SIZES.largest
    )

    with pytest.raises(SimulatedCrash):
        compact(store, {"": CrashAfterMerge(**asdict(layouts[""]))}, FILE_SIZES)
    assert store.files() == files_before
    compact(store, layouts, FILE_SIZES)
    assert all(Path(file).exists() for file in files_before)
    store.sweep()

    files = store.files()
    assert Counter(record for file in files for record in records_of(file)) == Counter(
        sum(written, [])
    )
    assert (
        sum(size < FILE_SIZES.smallest for size in files.values()) <= 1
        and len(files) < 20
    )
    assert [
        len(records_of(file))
        for file, size in files.items()
        if size > FILE_SIZES.largest
    ] == [1]
    assert [file for file in files_before if Path(file).exists()] == [
        right_sized_file
    ] and right_sized_file in files
    assert (
        compact(store, layouts, FILE_SIZES).files == 0
        and store.files() == files
        and len(store.names()) == 1
    )


def test_merges_gzip_files_in_order_and_lists_previous_run_files_as_obsolete(
    spark, tmp_path, monkeypatch
):
    store = ManifestStore(Folder(spark, tmp_path))
    rng = random.Random(5)
    written = add_file(store, 0, make_edge_case_records(rng, 9), zipped=True)
    previous_run_files = list(store.files())
    monkeypatch.setattr(folders, "_own_paths", set())
    written = written + add_file(store, 1, make_edge_case_records(rng, 9), zipped=True)
    compact(store, {"": TextFiles('"', HEADER, "gzip")}, FILE_SIZES)
    store.sweep()
    (file,) = store.files()
    assert (
        file.endswith(".gz")
        and records_of(file) == written
        and store.obsolete() == previous_run_files
    )


def test_lists_only_files_added_since_last_compaction(spark, tmp_path, monkeypatch):
    store = ManifestStore(Folder(spark, tmp_path))
    layouts = {"": TextFiles('"', HEADER)}
    for batch_id in range(30):
        add_file(store, batch_id, ["1,settled"] * 300)
    compact(store, layouts, FILE_SIZES)
    existing_files = store.files()
    listed_paths = []
    list_files = Folder.files
    for batch_id in (30, 31):
        add_file(store, batch_id, ["2,new"])

    monkeypatch.setattr(
        Folder,
        "files",
        lambda folder: listed_paths.append(folder.path) or list_files(folder),
    )
    assert compact(store, layouts, FILE_SIZES).files == 2
    assert len(existing_files) == 30 and len(listed_paths) == 3
    assert (
        store.files() == {file: Path(file).stat().st_size for file in store.files()}
        and len(store.files()) == 31
    )


def test_compaction_aborts_when_concurrent_compaction_commits_first(spark, tmp_path):
    class CompactAfterMerge(TextFiles):
        def merge(self, spark, bins, path):
            super().merge(spark, bins, path)
            compact(store, {"": TextFiles('"', HEADER)}, FILE_SIZES)

    store = ManifestStore(Folder(spark, tmp_path))
    written = add_file(store, 0, ["1,one"]) + add_file(store, 1, ["2,two"])
    with pytest.raises(OSError, match="another compaction"):
        compact(store, {"": CompactAfterMerge('"', HEADER)}, FILE_SIZES)
    store.sweep()
    assert list(map(records_of, store.files())) == [written] and store.obsolete() == []


def test_compaction_preserves_archive_records_offsets_and_quarantine(
    spark, odd, tmp_path, deliver
):
    def archive_batch(name, messages):
        deliver(name, messages)
        archive = Archive(spark, tmp_path / "archives", SUBSCRIBER)
        await_queries(archive.subscribe(FolderLog(spark, tmp_path / "log")))
        return archive

    messages = odd.rows("zone_messages")
    archive_batch("first", messages[:500])
    archive = archive_batch("second", messages[500:1000])
    table_readers = (
        archive.quarantine,
        archive.journal,
        archive.throughput,
        archive.records,
    )
    rows_before = [as_dicts(read_table()) for read_table in table_readers]

    crashing_archive = Archive(spark, tmp_path / "archives", SUBSCRIBER)
    crashing_archive.layouts["sql"] = CrashAfterMerge(
        **asdict(crashing_archive.layouts["sql"])
    )
    with pytest.raises(SimulatedCrash):
        crashing_archive.compact()
    assert_same_rows(
        archive.read_formats(),
        brute_force.build_records_by_format(messages[:1000], "censo"),
    )
    archive.compact()
    for read_table, rows in zip(table_readers, rows_before):
        assert_same_rows(read_table(), rows)

    archive = archive_batch("third", messages[1000:])
    assert archive.received == len(brute_force.filter_zone_messages(messages[1000:]))
    assert archive.compact().files > 0 and archive.compact().files == 0
    assert_same_rows(
        archive.read_formats(), brute_force.build_records_by_format(messages, "censo")
    )
    (json_file,), (csv_file,), (sql_file,) = map(archive.files, WRITERS)
    assert Path(csv_file).read_bytes().count(b"id_persona,demo_id") == 1
    files_on_disk = {
        str(path)
        for name in WRITERS
        for path in Path(archive.folder.path, name).rglob("part-*")
    }
    assert (
        files_on_disk - set(archive.obsolete()) == {json_file, csv_file, sql_file}
        and len(files_on_disk) == 6
    )
    script_files = [
        path for path in Path(archive.folder.path, "sql").rglob("*") if path.is_file()
    ]
    assert sum(b"CREATE TABLE" in path.read_bytes() for path in script_files) == 1


def test_batch_archived_during_compaction_is_preserved(spark, odd, tmp_path, deliver):
    messages = odd.rows("zone_messages")
    first_merge_lock = threading.Lock()

    class AppendAfterMerge(TextFiles):
        def merge(self, spark, bins, path):
            super().merge(spark, bins, path)
            if first_merge_lock.acquire(blocking=False):
                deliver("meanwhile", messages[200:300])
                query.processAllAvailable()

    archive = Archive(spark, tmp_path / "archives", SUBSCRIBER)
    archive.layouts["json"] = AppendAfterMerge()
    deliver("first", messages[:100])
    query = archive.subscribe(FolderLog(spark, tmp_path / "log"), follow=True)
    try:
        query.processAllAvailable()
        deliver("second", messages[100:200])
        query.processAllAvailable()
        archive.compact()
    finally:
        query.stop()
    assert len(archive.files("json")) == 2 and archive.obsolete() == []
    assert_same_rows(
        archive.read_formats(),
        brute_force.build_records_by_format(messages[:300], "censo"),
    )


def test_running_archiver_auto_compacts(spark, odd, tmp_path, deliver):
    messages = odd.rows("zone_messages")
    for batch_id in range(5):
        deliver(batch_id, messages[batch_id::5])
    archive = Archive(spark, tmp_path / "archives", SUBSCRIBER, upkeep=Upkeep(every=2))
    await_queries(
        archive.subscribe(
            FolderLog(spark, tmp_path / "log", {"maxFilesPerTrigger": "1"})
        )
    )
    assert_same_rows(
        archive.read_formats(), brute_force.build_records_by_format(messages, "censo")
    )
    for output in (*archive.layouts, "ledger"):
        assert len(list(Path(archive.folder.path, output).rglob("part-*"))) == 2


def test_merges_larger_files_in_order_without_shuffle(
    spark, tmp_path, settings, monkeypatch
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    monkeypatch.setattr(compaction, "_BYTES_WORTH_A_SCAN", 100)
    monkeypatch.delattr(compaction, "_in_bins")
    store = ManifestStore(Folder(spark, tmp_path / "a b"))
    rng = random.Random(7)
    counts = [30, 0, 70, 5, 90, 80, 60, 1, 85, 75, 90, 88]
    written = [
        add_file(store, n, make_edge_case_records(rng, count), zipped=n % 5 == 3)
        for n, count in enumerate(counts)
    ]
    assert compact(store, {"": TextFiles('"', HEADER)}, FILE_SIZES).files == len(counts)
    assert len(store.files()) > 1 and sum(map(records_of, store.files()), []) == sum(
        written, []
    )


def test_large_archive_is_compacted_to_gzip(
    spark, odd, tmp_path, deliver, settings, monkeypatch
):
    settings({PLAIN_MESSAGES_SETTING: "250"})
    monkeypatch.setattr(compaction, "_BYTES_WORTH_A_SCAN", 0)
    messages = odd.rows("zone_messages")
    for name, batch in {"small": messages[:200], "large": messages[200:]}.items():
        deliver(name, batch)
        archive = Archive(spark, tmp_path / "archives", SUBSCRIBER)
        await_queries(archive.subscribe(FolderLog(spark, tmp_path / "log")))
    assert {Path(file).suffix for file in archive.files("csv")} == {".csv", ".gz"}
    table_readers = (archive.quarantine, archive.journal, archive.records)
    rows_before = [as_dicts(read_table()) for read_table in table_readers]

    assert (
        archive.compact().files > 0
        and archive.compact().files == 0
        and archive.obsolete() == []
    )
    assert [Path(file).suffix for name in WRITERS for file in archive.files(name)] == [
        ".gz"
    ] * 3
    assert_same_rows(
        archive.read_formats(), brute_force.build_records_by_format(messages, "censo")
    )
    for read_table, rows in zip(table_readers, rows_before):
        assert_same_rows(read_table(), rows)
