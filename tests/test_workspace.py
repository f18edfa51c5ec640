from types import SimpleNamespace

import pytest

from zonalog import workspace
from zonalog.operators.joining import broadcast_if_small
from zonalog.plans.catalog import JOBS
from zonalog.sources.folders import Folder


def session_without_setting(master):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: next(iter(checkpoint_dirs), None)
    )
    context.setCheckpointDir = checkpoint_dirs.append
    return SimpleNamespace(sparkContext=context, conf={})


def test_new_shared_path_is_under_checkpoint_dir(spark):
    assert workspace.new_shared_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(session_without_setting("yarn"))


def test_local_session_reuses_default_shared_folder():
    session = session_without_setting("local[2]")
    assert workspace.shared_folder(session) == workspace.shared_folder(session)


def test_temporary_stages_deletes_only_data_staged_inside_context(spark):
    retained_df = workspace.stage(spark.range(3))
    with workspace.temporary_stages(spark):
        files = workspace.stage(spark.range(3)).inputFiles()
        assert files and all(Folder(spark, file).exists() for file in files)
    assert not any(Folder(spark, file).exists() for file in files)
    assert retained_df.count() == 3


def test_lookups_staged_on_other_threads_are_cleaned_up_with_job(spark):
    checkpoints = Folder(spark, spark.sparkContext.getCheckpointDir())
    before = set(checkpoints.names())
    with workspace.temporary_stages(spark):
        (files,) = workspace.run_concurrently(
            spark, [lambda: broadcast_if_small(spark.range(3)).inputFiles()]
        )
    assert files and not any(Folder(spark, file).exists() for file in files)
    assert set(checkpoints.names()) <= before


def test_discard_deletes_only_paths_generated_by_current_run(spark, tmp_path):
    user_folder = Folder(spark, tmp_path)
    generated_folder = user_folder.fresh("own-")
    for folder in (user_folder, generated_folder):
        (folder / "data").write_text("kept")
    for path in (user_folder, user_folder / "data", generated_folder / "../data"):
        path.discard()
    generated_folder.discard()
    assert user_folder.names() == ["data"]


@pytest.mark.parametrize(
    "name",
    [
        "adjusted_state_income",
        "end_to_end_latency",
        "erase_run_label",
        "fuzzy_person_matching",
        "person_identity_clusters",
        "publish_people",
        "repair_archives",
        "repair_rejected_messages",
        "run_summary",
    ],
)
def test_jobs_clean_up_staged_data(spark, odd, monkeypatch, tmp_path, name):
    workspace.shared_folder(spark)
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    assert JOBS[name](spark, odd.path).count() > 0 and not list(
        tmp_path.rglob("stage-*")
    )
