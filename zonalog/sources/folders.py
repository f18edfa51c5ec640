"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import copy
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

_HIDDEN_PREFIXES = ("_", ".")
# Paths generated by this process. Nothing outside them is ever deleted.
_own_paths: set[str] = set()


class Folder:
    """A path on the cluster's file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._locate = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._locate(self.path)
        self._system = self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> "Folder":
        # Reuse the parent's FileSystem instance, which is slow to look up.
        child = copy.copy(self)
        child.path = f"{self.path}/{name}".rstrip("/")
        child._location = self._locate(child.path)
        return child

    def parent(self) -> "Folder":
        return Folder(
            self.spark,
            self._system.makeQualified(self._location).getParent().toString(),
        )

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def create(self) -> None:
        self._system.mkdirs(self._location)

    def _entries(self, pattern: str = "*") -> dict:
        if not self.exists():
            return {}
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return {
            status.getPath().getName(): status
            for status in self._system.listStatus(self._location, glob_filter)
        }

    def names(self) -> list[str]:
        """Return the sorted names of direct children, excluding the hidden entries that Spark also ignores."""
        return sorted(
            name for name in self._entries() if not name.startswith(_HIDDEN_PREFIXES)
        )

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each direct child whose name matches a glob pattern."""
        return {
            name: status.getLen() for name, status in self._entries(pattern).items()
        }

    def files(self) -> dict[str, int]:
        """Return the path and size in bytes of every file at or under this path that Spark would read."""
        return dict(self._files(self._system.getFileStatus(self._location)))

    def _files(self, status) -> Iterator[tuple[str, int]]:
        if status.isFile():
            yield self.path, status.getLen()
            return
        for name, child_status in sorted(self._entries().items()):
            if not name.startswith(_HIDDEN_PREFIXES):
                yield from (self / name)._files(child_status)

    def write_text(self, text: str, overwrite: bool = False) -> None:
        self.write_bytes(text.encode(), overwrite)

    def write_bytes(self, data: bytes, overwrite: bool = False) -> None:
        """Write a small file at this path."""
        stream = self._system.create(self._location, overwrite)
        try:
            stream.write(bytearray(data))
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._system.open(self._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        self._system.mkdirs(target._location.getParent())
        if target.exists() or not self._system.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def fresh(self, prefix: str) -> "Folder":
        """Return a unique child path starting with ``prefix``, registered so that ``discard`` can delete it."""
        unique_path = self / f"{prefix}{uuid.uuid4().hex}"
        _own_paths.add(unique_path._location.toString())
        return unique_path

    def is_own(self) -> bool:
        """Return whether this path is at or under one generated by ``fresh`` in this process."""
        return not _own_paths.isdisjoint(
            accumulate(self._location.toString().split("/"), "{}/{}".format)
        )

    def discard(self) -> None:
        """Delete this path if it ``is_own``. Caller-supplied paths and output from earlier runs are never deleted."""
        if self.is_own():
            self._system.delete(self._location, True)
            _own_paths.discard(self._location.toString())

    @contextmanager
    def scratch(self, name: str) -> Iterator["Folder"]:
        """Yield a unique temporary path under ``name`` and delete it recursively on exit."""
        temp_path = self.fresh(f"{name}/")
        try:
            yield temp_path
        finally:
            temp_path.discard()


def read_parquet(
    spark: SparkSession, paths: list[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet files and directories as one DataFrame, or return an empty one if ``paths`` is empty."""
    if paths:
        return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in struct_type)
    )
