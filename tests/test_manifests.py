"""Tests for manifest-based commits. Truncated files and partially written directories are created on purpose."""

import shutil
from pathlib import Path

import pytest

from tests import brute_force, expected
from tests.support import SimulatedCrash, assert_same_rows
from zonalog.plans import live
from zonalog.sources import folders
from zonalog.sources.folders import Folder
from zonalog.sources.logs import FolderLog
from zonalog.sources.manifests import Manifest, ManifestStore, batch_name
from zonalog.streaming.archiver import Archive, Subscriber
from zonalog.streaming.running import await_queries


@pytest.fixture
def store(spark, tmp_path):
    return ManifestStore(Folder(spark, tmp_path / "store"))


def make_writer(text, then=None):
    def write(path):
        Path(path).mkdir(parents=True)
        Path(path, "part").write_text(text)
        if then:
            raise then

    return write


def read_contents(store):
    return [Path(file).read_text() for file in store.files()]


def test_add_once_is_atomic_and_idempotent(store, tmp_path):
    with pytest.raises(OSError, match="disk lost"):
        store.add_once("batch", make_writer("half", then=OSError("disk lost")))
    assert not any(path.is_file() for path in tmp_path.rglob("*"))
    assert store.add_once("batch", make_writer("first"))
    assert not store.add_once("batch", make_writer("second", then=OSError()))
    assert store.names() == ["batch"] and read_contents(store) == ["first"]


def test_uncommitted_files_from_crashed_writer_are_never_read(store):
    with pytest.raises(SimulatedCrash):
        store.add_once("batch", make_writer("half", then=SimulatedCrash()))
    assert store.names() == read_contents(store) == store.obsolete() == []
    assert store.add_once("batch", make_writer("whole")) and read_contents(store) == [
        "whole"
    ]
    assert [Path(file).read_text() for file in store.obsolete()] == ["half"]


@pytest.mark.parametrize("kept", [0, -1])
def test_truncated_manifest_commits_nothing(store, kept):
    store.add_once("batch", make_writer("lost"))
    (manifest,) = Path(store.folder.path, "_manifests").glob("_*")
    manifest.write_bytes(manifest.read_bytes()[:kept])
    assert store.last() is None and read_contents(store) == []
    assert store.add_once("batch", make_writer("again")) and read_contents(store) == [
        "again"
    ]


def test_files_are_retained_when_manifest_write_ack_is_lost(store, monkeypatch):
    write_text = Folder.write_text

    def write_then_time_out(file, text):
        write_text(file, text)
        raise TimeoutError

    monkeypatch.setattr(Folder, "write_text", write_then_time_out)
    with pytest.raises(TimeoutError):
        store.add_once("batch", make_writer("stored"))
    assert read_contents(store) == ["stored"]


def test_reader_retries_after_concurrent_compaction(store, monkeypatch):
    for batch_id in range(3):
        store.add_once(batch_name(batch_id), make_writer(str(batch_id)))
    reader = ManifestStore(store.folder)
    load = store._load

    def compact_then_load(file):
        if store.unpacked():
            with store.commit(Manifest(store.last().packed_name)) as new_path:
                make_writer("012")(new_path(""))
            store.sweep()
        return load(file)

    monkeypatch.setattr(reader, "_load", compact_then_load)
    assert read_contents(reader) == ["012"]


def test_expire_removes_only_commits_from_current_run(store, monkeypatch):
    store.add_once(batch_name(0), make_writer("earlier run"))
    monkeypatch.setattr(folders, "_own_paths", set())
    for batch_id in (1, 2):
        store.add_once(batch_name(batch_id), make_writer(f"batch {batch_id}"))
    store.expire(before=batch_name(2))
    assert (
        read_contents(store) == ["earlier run", "batch 2"]
        and len(store.folder.names()) == 2
    )


def test_copied_store_reads_its_own_files(spark, store, tmp_path):
    store.add_once("batch", make_writer("text"))
    copy = ManifestStore(
        Folder(spark, shutil.copytree(store.folder.path, tmp_path / "copy"))
    )
    assert read_contents(copy) == ["text"] and copy.paths()[0].startswith(
        f"{tmp_path}/copy/"
    )


def test_archives_and_live_tables_do_not_rename_files(
    spark, odd, tmp_path, deliver, monkeypatch
):
    monkeypatch.delattr(Folder, "move_to")
    messages = odd.rows("zone_messages")
    for batch_id in range(2):
        deliver(batch_id, messages[batch_id::2])
        archive = Archive(spark, tmp_path / "archives", Subscriber("censo", "ana"))
        await_queries(archive.subscribe(FolderLog(spark, tmp_path / "log")))
    assert archive.compact().files > 0
    assert_same_rows(
        archive.read_formats(), brute_force.build_records_by_format(messages, "censo")
    )
    assert_same_rows(
        live.ingest_progress(spark, odd.path), expected.ingest_progress(odd)
    )
