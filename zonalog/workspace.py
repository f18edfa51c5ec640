"""Intermediate results in the cluster's shared folder, where the loss of an executor cannot touch them."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from zonalog.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Spark lets no one set that in a running session, so a copy of a session is told its original's folder by this.
INHERITED_FOLDER_SETTING = "spark.zonalog.inheritedFolder"

_Outcome = TypeVar("_Outcome")
_MAX_CONCURRENT_TASKS = 8
_stage_folder: ContextVar[str | None] = ContextVar("stage_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    context = spark.sparkContext
    named = spark.conf.get(INHERITED_FOLDER_SETTING, None) or spark.conf.get(
        SHARED_FOLDER_SETTING, None
    )
    folder = named or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="zonalog-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return an unused path in the shared folder."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Compute a frame once and cut its lineage. Suits narrow results that are read again whole.

    Inside ``temporary_stages`` the result is one of them, so that it does not outlive its job.
    """
    if _stage_folder.get():
        return stage(frame)
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def save_table(frame: DataFrame, path: str) -> DataFrame:
    """Write a frame to a new Parquet table and return that table. An existing path is an error."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def new_stage_path(spark: SparkSession, purpose: str) -> str:
    """Return an unused path for the result of one step. Inside ``temporary_stages`` it is removed with them."""
    return f"{_stage_folder.get() or shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def stage(frame: DataFrame) -> DataFrame:
    """Compute a frame once into a table. Suits large results whose readers want only some columns or rows."""
    return save_table(frame, new_stage_path(frame.sparkSession, "stage"))


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Remove on leaving the tables that ``stage`` wrote inside. For jobs that have saved their result by then."""
    with Folder(spark, shared_folder(spark)).scratch("stages") as folder:
        token = _stage_folder.set(folder.path)
        try:
            yield
        finally:
            _stage_folder.reset(token)


def settled(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make an operator save its result as a table and remove its stages. Its first argument must be a frame."""

    @wraps(operator)
    def run(frame: DataFrame, *arguments, **options) -> DataFrame:
        path = new_stage_path(frame.sparkSession, operator.__name__.strip("_"))
        with temporary_stages(frame.sparkSession):
            return save_table(operator(frame, *arguments, **options), path)

    return run


def run_concurrently(
    spark: SparkSession,
    tasks: Iterable[Callable[[], _Outcome]],
    at_once: int = _MAX_CONCURRENT_TASKS,
) -> list[_Outcome]:
    """Run independent Spark actions at the same time. All run to their end; then the first failure is raised."""
    with ThreadPoolExecutor(at_once) as pool:
        # Each thread gets the caller's folder for stages and its job group, so stopping a query cancels these too.
        runs = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
    return [run.result() for run in runs]
