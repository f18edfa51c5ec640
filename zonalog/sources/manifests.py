"""Manifest-based atomic commits that also work on object stores, which lack atomic directory renames.

Each attempt writes to unique paths and then stores a small manifest listing them. Readers only follow manifests,
so they never see data left by a failed attempt. A manifest's file name includes its size, so a partially written
manifest can be detected from a directory listing. Nothing is renamed or overwritten.
"""

import json
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError

from zonalog.sources.folders import Folder

_BATCH_PREFIX = "batch-"
_COMPACTED_MARKER = "-packed-"
_MANIFESTS_DIR = "_manifests"
_MANIFEST_FILE_PATTERN = re.compile(r"_(?P<name>.+)\.(?P<bytes>[0-9]+)\.[0-9a-f]{32}")
# Matches a path prefix up to and including the file or directory allocated to one write attempt.
_ATTEMPT_PATTERN = re.compile(r"(?:[^/.]+/)?(?P<name>[^/]+)\.[0-9a-f]{32}")


def batch_name(batch_id: int) -> str:
    """Return a zero-padded micro-batch name, so that names sort in batch order."""
    return f"{_BATCH_PREFIX}{batch_id:012d}"


def parse_batch_ids(names: Iterable[str]) -> list[int]:
    """Extract the batch ID from each name, skipping names without a batch prefix."""
    return [
        int(match[1])
        for name in names
        if (match := re.match(f"{_BATCH_PREFIX}([0-9]+)", name))
    ]


@dataclass
class Manifest:
    """A single commit: the ``paths`` of each output, relative to the store, and JSON-serializable metadata in ``notes``.

    ``sizes`` caches the size in bytes of paths known to be single files, avoiding repeated file system lookups.
    """

    name: str
    paths: dict[str, list[str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    sizes: dict[str, int] = field(default_factory=dict)

    @property
    def batch_id(self) -> int:
        return parse_batch_ids([self.name])[0]

    @property
    def packed_name(self) -> str:
        """The name for a compaction commit that supersedes this commit and all earlier ones, but no later batch."""
        base_name, _, version = self.name.partition(_COMPACTED_MARKER)
        return f"{base_name}{_COMPACTED_MARKER}{int(version or 0) + 1:06d}"


class ManifestStore:
    """The commits in one directory. Supports one writer, one compaction and any number of readers concurrently.

    A commit may have several outputs, each in a subdirectory named after it. A sole output uses the empty name.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._manifests = folder / _MANIFESTS_DIR

    def _listing(self, name_glob: str = "*") -> dict[str, str]:
        """Map commit names to file names for all fully written manifests, sorted by commit name."""
        sizes = self._manifests.sizes(f"_{name_glob}.*")
        matches = filter(None, map(_MANIFEST_FILE_PATTERN.fullmatch, sizes))
        return dict(
            sorted(
                (match["name"], match[0])
                for match in matches
                if int(match["bytes"]) == sizes[match[0]]
            )
        )

    def _load(self, file_name: str) -> Manifest:
        return Manifest(**json.loads((self._manifests / file_name).read_text()))

    def last_packed(self) -> str:
        """Return the name of the latest compaction commit, or an empty string if there is none."""
        return max(self._listing(f"*{_COMPACTED_MARKER}*"), default="")

    def names(self) -> list[str]:
        return list(self._listing())

    def unpacked(self) -> int:
        """Return the number of commits since the last compaction."""
        last_compaction = self.last_packed()
        return sum(name > last_compaction for name in self.names())

    def find(self, name: str) -> Manifest | None:
        return next(map(self._load, self._listing(name).values()), None)

    def current(self, since: str = "") -> list[Manifest]:
        """Return the active commits in order: the latest compaction and all later commits, from ``since`` onward."""
        while True:
            last_compaction, load_error = self.last_packed(), None
            try:
                manifests = [
                    self._load(file_name)
                    for name, file_name in self._listing().items()
                    if name >= max(last_compaction, since)
                ]
            except Py4JJavaError as error:
                load_error = error
            # Retry if a concurrent compaction finished, since it may have deleted some of these manifests.
            if last_compaction == self.last_packed():
                if load_error is not None:
                    raise load_error
                return manifests

    def last(self) -> Manifest | None:
        return next(reversed(self.current(since=max(self.names(), default=""))), None)

    def paths(
        self, output: str = "", manifests: Iterable[Manifest] | None = None
    ) -> list[str]:
        """Return the data paths of an output for the given commits, defaulting to all active commits."""
        selected_manifests = self.current() if manifests is None else manifests
        return [
            f"{self.folder.path}/{path}"
            for manifest in selected_manifests
            for path in manifest.paths.get(output, [])
        ]

    def paths_of(self, names: Iterable[str]) -> list[str]:
        """Return the data paths of the named commits, all of which must exist."""
        commit_names = list(names)
        manifest_files = (
            self._listing(f"{{{','.join(commit_names)}}}") if commit_names else {}
        )
        return self.paths(
            manifests=(self._load(manifest_files[name]) for name in commit_names)
        )

    def files(
        self, output: str = "", manifests: Iterable[Manifest] | None = None
    ) -> dict[str, int]:
        """Map every file under ``paths`` to its size in bytes. Only uncompacted paths need a file system lookup."""
        file_sizes = {}
        for manifest in self.current() if manifests is None else manifests:
            for path in manifest.paths.get(output, []):
                if path in manifest.sizes:
                    file_sizes[f"{self.folder.path}/{path}"] = manifest.sizes[path]
                else:
                    file_sizes |= (self.folder / path).files()
        return file_sizes

    def inside(self, path: str) -> str:
        """Return the path relative to the store root. Manifests use relative paths so that a store is relocatable."""
        return path.removeprefix(f"{self.folder.path}/")

    @contextmanager
    def commit(self, manifest: Manifest) -> Iterator[Callable[[str], str]]:
        """Yield a function that allocates an output path and adds it to the manifest. Write the manifest on success."""
        allocated_paths = []

        def new_path(output: str) -> str:
            allocated_paths.append(
                attempt_path := (self.folder / output).fresh(f"{manifest.name}.")
            )
            manifest.paths.setdefault(output, []).append(self.inside(attempt_path.path))
            return attempt_path.path

        try:
            yield new_path
        except Exception:
            for path in allocated_paths:
                path.discard()
            raise
        # The manifest may be persisted even if this write raises, so its data files must not be rolled back.
        manifest_json = json.dumps(vars(manifest))
        self._manifests.fresh(f"_{manifest.name}.{len(manifest_json)}.").write_text(
            manifest_json
        )

    def add_once(self, name: str, write_fn: Callable[[str], None]) -> bool:
        """Commit the output of ``write_fn`` unless the commit name already exists. Safe to retry after a crash."""
        if self._listing(name):
            return False
        with self.commit(Manifest(name)) as new_path:
            write_fn(new_path(""))
        return True

    def expire(self, before: str) -> None:
        """Delete this run's commits preceding ``before``, and any of their files that no later commit references."""
        listing = self._listing()
        expired_manifest_files = [
            file_name
            for name, file_name in listing.items()
            if name < before and (self._manifests / file_name).is_own()
        ]
        if not expired_manifest_files:
            return
        referenced_paths = _all_paths(
            self._load(file_name)
            for name, file_name in listing.items()
            if name >= before
        )
        referenced_attempts = {
            _ATTEMPT_PATTERN.match(path)[0] for path in referenced_paths
        }
        for file_name in expired_manifest_files:
            attempts = {
                _ATTEMPT_PATTERN.match(path)[0]
                for path in _all_paths([self._load(file_name)]) - referenced_paths
            }
            (self._manifests / file_name).discard()
            for attempt in attempts - referenced_attempts:
                (self.folder / attempt).discard()
            for attempt in attempts & referenced_attempts:
                for path in (
                    set(map(self.inside, (self.folder / attempt).files()))
                    - referenced_paths
                ):
                    (self.folder / path).discard()

    def sweep(self) -> None:
        """Delete the commits and files written by this run that a compaction has superseded."""
        self.expire(self.last_packed())

    def obsolete(self) -> list[str]:
        """List unreferenced data files: those that were superseded and those orphaned by retried attempts.

        A run only deletes its own files, so files from earlier runs are left for their owner to clean up.
        """
        manifests = self.current()
        active_names = [manifest.name for manifest in manifests]
        obsolete_files = []
        for output in sorted(
            {output for manifest in manifests for output in manifest.paths}
        ):
            referenced_files = self.files(output, manifests)
            for attempt in filter(
                None, map(_ATTEMPT_PATTERN.fullmatch, (self.folder / output).names())
            ):
                # Any other attempt may still be in progress.
                if attempt["name"] in active_names or attempt["name"] < active_names[0]:
                    obsolete_files += [
                        file
                        for file in (self.folder / output / attempt[0]).files()
                        if file not in referenced_files
                    ]
        return obsolete_files


def _all_paths(manifests: Iterable[Manifest]) -> set[str]:
    return {
        path
        for manifest in manifests
        for paths in manifest.paths.values()
        for path in paths
    }
