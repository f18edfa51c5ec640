"""Small-file compaction for long-lived outputs, safe to run while the writer is active.

Files are bin-packed by size, and each bin is rewritten by a single task that reads its files sequentially. Only bins
of tiny files are shuffled instead. Text is copied line by line without parsing, so values cannot change. New files
become visible only when a committed manifest lists them in place of the old ones, so readers see every record exactly
once even after a crash at any point.
"""

import logging
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameWriter,
    SparkSession,
    Window,
    WindowSpec,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    format_string,
    lag,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    replace,
    row_number,
    sort_array,
    struct,
    substring_index,
    when,
)

from zonalog.functions.basics import int_div
from zonalog.sources.formats import GZIP_OPTIONS
from zonalog.sources.manifests import Manifest, ManifestStore
from zonalog.workspace import run_concurrently

logger = logging.getLogger(__name__)

# Key in the manifest's notes for oversized files that cannot be split because they hold a single record.
_UNSPLITTABLE = "indivisible"
# Sort columns that restore the original file and row order within a bin.
_ROW_ORDER_COLUMNS = ("_number", "_split", "_row")
# Below this mean file size, planning a scan for each file costs more than shuffling its rows.
_BYTES_WORTH_A_SCAN = 256 * 2**10

# Ordered mapping of path to size in bytes for the files to merge into one output file.
Bin = Mapping[str, int]


@dataclass(frozen=True)
class FileSizeConfig:
    """Files under ``smallest`` are merged until they reach ``target``, and text files over ``largest`` are split.

    Each commit rewrites at most ``files_per_step`` files of each kind per output, so a large backlog is compacted
    incrementally, with progress committed after each step.
    """

    smallest: int = 64 * 2**20
    target: int = 128 * 2**20
    largest: int = 256 * 2**20
    files_per_step: int = 10_000

    def __post_init__(self):
        if (
            not 0 < self.smallest <= self.target <= self.largest - self.smallest
            or self.files_per_step < 2
        ):
            raise ValueError(
                "sizes must leave room for a small file on top of the target, and a step needs two files"
            )


class CompactionStats(NamedTuple):
    """Number of files replaced and their total size in bytes."""

    files: int = 0
    bytes: int = 0


def pack_bins(files: Mapping[str, int], sizes: FileSizeConfig) -> list[list[str]]:
    """Pack small files into bins of two or more. All but the last reach the target size, and none exceeds the maximum.

    Input order is preserved so that records from the same period stay together.
    """
    bins, bin_size = [], sizes.target
    for path in [path for path, size in files.items() if size < sizes.smallest][
        : sizes.files_per_step
    ]:
        if bin_size >= sizes.target:
            bins.append([])
            bin_size = 0
        bins[-1].append(path)
        bin_size += files[path]
    return [paths for paths in bins if len(paths) > 1]


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames in order. A balanced union tree keeps query planning cheap for hundreds of inputs."""
    mid = len(dfs) // 2
    return _union_all(dfs[:mid]).union(_union_all(dfs[mid:])) if mid else dfs[0]


def _merge_bins(
    spark: SparkSession,
    bins: list[Bin],
    path: str,
    copy: Callable[[SparkSession, Bin, str], None],
    shuffle: Callable[[SparkSession, list[Bin], str], None],
) -> None:
    """Run a single-task ``copy`` job per bin, except for bins of tiny files, which share one ``shuffle`` job."""
    tiny_file_bins, jobs = [], []
    for bin_id, files in enumerate(bins):
        if sum(files.values()) < len(files) * _BYTES_WORTH_A_SCAN:
            tiny_file_bins.append(files)
        else:
            jobs.append(partial(copy, spark, files, f"{path}/{bin_id:06d}"))
    if tiny_file_bins:
        jobs.append(partial(shuffle, spark, tiny_file_bins, f"{path}/gathered"))
    run_concurrently(spark, jobs, spark.sparkContext.defaultParallelism)


def _in_bins(
    read_files: Callable[[list[str]], DataFrame], bins: Sequence[Collection[str]]
) -> DataFrame:
    """Read the files and repartition to one partition per bin, adding ``_bin`` and the row order columns."""
    paths = [path for paths in bins for path in paths]
    df = read_files(paths)
    # The join key is the last two path segments, which are unique and unaffected by URL encoding.
    bin_lookup = df.sparkSession.createDataFrame(
        pa.table(
            {
                "_file": ["/".join(path.split("/")[-2:]) for path in paths],
                "_bin": pa.array(
                    [bin_id for bin_id, paths in enumerate(bins) for _ in paths],
                    pa.int32(),
                ),
                "_number": range(len(paths)),
            }
        )
    )
    with_metadata = df.select(
        "*",
        substring_index("_metadata.file_path", "/", -2).alias("_file"),
        col("_metadata.file_block_start").alias("_split"),
        monotonically_increasing_id().alias("_row"),
    )
    bin_col = coalesce(
        "_bin", raise_error("a file was read that belongs to no bin")
    ).alias("_bin")
    # The lookup table is safe to broadcast because ``files_per_step`` bounds its size.
    binned = with_metadata.join(broadcast(bin_lookup), "_file", "left").select(
        *df.columns, bin_col, *_ROW_ORDER_COLUMNS
    )
    return binned.repartitionById(len(bins), "_bin")


def _cumulative_window(*order_by: str) -> WindowSpec:
    return (
        Window.partitionBy("_bin")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


@dataclass(frozen=True)
class ParquetFiles:
    """File layout of a Parquet table. Parquet is splittable on read, so large files never need to be rewritten."""

    schema: str

    def merge(self, spark: SparkSession, bins: list[Bin], path: str) -> None:
        _merge_bins(spark, bins, path, self._copy, self._shuffle)

    def _copy(self, spark: SparkSession, files: Bin, path: str) -> None:
        df = _union_all(
            [spark.read.schema(self.schema).parquet(file) for file in files]
        )
        df.coalesce(1).write.option("maxRecordsPerFile", 0).parquet(path)

    def _shuffle(self, spark: SparkSession, bins: list[Bin], path: str) -> None:
        df = _in_bins(
            lambda paths: spark.read.schema(self.schema).parquet(*paths), bins
        )
        df.sortWithinPartitions(*_ROW_ORDER_COLUMNS).drop(
            "_bin", *_ROW_ORDER_COLUMNS
        ).write.option("maxRecordsPerFile", 0).parquet(path)


@dataclass(frozen=True)
class TextFiles:
    """Text files of records delimited by newlines outside ``quote`` characters, with one optional ``header`` each."""

    quote: str | None = None
    header: str | None = None
    compression: str | None = None

    def _lines(self, spark: SparkSession, bins: Sequence[Collection[str]]) -> DataFrame:
        """Read all bins as lines. ``_opens`` is true if a line starts a record or header, false inside a quoted value."""
        lines = _in_bins(lambda paths: spark.read.text(paths, lineSep="\n"), bins)
        text = col("value")
        if self.quote is None:
            return lines.withColumn("_opens", lit(True))
        quote_count = octet_length(text) - octet_length(replace(text, lit(self.quote)))
        return lines.withColumn(
            "_opens",
            (
                F.sum(quote_count).over(_cumulative_window(*_ROW_ORDER_COLUMNS))
                - quote_count
            )
            % 2
            == 0,
        )

    def _is_header(self) -> Column:
        return (
            lit(False)
            if self.header is None
            else col("_opens") & (col("value") == self.header)
        )

    def _write(self, writer: DataFrameWriter, path: str) -> None:
        # Disable any session-level ``maxRecordsPerFile``, which could split a multiline record across files.
        writer.options(**GZIP_OPTIONS, maxRecordsPerFile=0).text(
            path, self.compression, "\n"
        )

    def merge(self, spark: SparkSession, bins: list[Bin], path: str) -> None:
        """Write each bin as one file, keeping only the first header."""
        _merge_bins(spark, bins, path, self._copy, self._shuffle)

    def _copy(self, spark: SparkSession, files: Bin, path: str) -> None:
        # Read each file separately: a single-file scan preserves split order, but a multi-file scan does not.
        dfs = [spark.read.text(file, lineSep="\n") for file in files]
        if self.header is not None:
            # The lower 33 bits of the id are the row index within the partition.
            is_first_line = (col("_metadata.file_block_start") == 0) & (
                monotonically_increasing_id() % 2**33 == 0
            )
            is_data_line = ~(is_first_line & (col("value") == self.header))
            header_df = spark.range(1, numPartitions=1).select(
                lit(self.header).alias("value")
            )
            dfs = [header_df, *(lines.filter(is_data_line) for lines in dfs)]
        self._write(_union_all(dfs).coalesce(1).write, path)

    def _shuffle(self, spark: SparkSession, bins: list[Bin], path: str) -> None:
        is_duplicate_header = self._is_header() & (
            row_number().over(_cumulative_window(*_ROW_ORDER_COLUMNS)) > 1
        )
        lines = (
            self._lines(spark, bins)
            .withColumn("_spare", is_duplicate_header)
            .filter(~col("_spare"))
        )
        self._write(
            lines.sortWithinPartitions("_bin", *_ROW_ORDER_COLUMNS)
            .select("value")
            .write,
            path,
        )

    def split(
        self, spark: SparkSession, files: list[str], largest: int, path: str
    ) -> None:
        """Split files at record boundaries so that no multi-record chunk exceeds ``largest`` bytes.

        Records are bucketed by their midpoint into byte ranges of half that size, which isolates oversized records.
        """
        lines = self._lines(spark, [[file] for file in files]).filter(
            ~self._is_header()
        )
        sorted_lines = sort_array(collect_list(struct(*_ROW_ORDER_COLUMNS, "value")))[
            "value"
        ]
        records = (
            lines.withColumn(
                "_record",
                count_if("_opens").over(_cumulative_window(*_ROW_ORDER_COLUMNS)),
            )
            .groupBy("_bin", "_record")
            .agg(array_join(sorted_lines, "\n").alias("value"))
        )
        header_line = "" if self.header is None else f"{self.header}\n"
        record_size = octet_length("value") + 1
        doubled_midpoint = (
            2 * F.sum(record_size).over(_cumulative_window("_record")) - record_size
        )
        chunk_id = int_div(doubled_midpoint, largest - len(header_line.encode()))
        chunked = records.withColumn(
            "piece", format_string("%06d-%06d", "_bin", chunk_id)
        )
        continues_chunk = lag("piece").over(
            Window.partitionBy("_bin").orderBy("_record")
        ) == col("piece")
        text = when(continues_chunk, col("value")).otherwise(
            concat(lit(header_line), "value")
        )
        with_headers = (
            chunked.withColumn("value", text)
            .sortWithinPartitions("piece", "_record")
            .select("piece", "value")
        )
        self._write(with_headers.write.partitionBy("piece"), path)


FileLayout = ParquetFiles | TextFiles


@contextmanager
def _replace_commits(
    store: ManifestStore, manifests: list[Manifest]
) -> Iterator[tuple[Manifest, Callable[[str], str]]]:
    """Commit one manifest replacing a prefix of the current manifests. Fail if a concurrent compaction commits first."""
    unsplittable = list(manifests[0].notes.get(_UNSPLITTABLE, []))
    compacted = Manifest(
        manifests[-1].packed_name,
        notes=manifests[-1].notes | {_UNSPLITTABLE: unsplittable},
    )
    with store.commit(compacted) as new_path:
        yield compacted, new_path
        if store.last_packed() > manifests[0].name:
            # The concurrent compaction may have replaced files that this manifest still references.
            raise OSError(
                f"another compaction of {store.folder.path} has finished first"
            )


def replace_outputs(
    store: ManifestStore,
    manifests: list[Manifest],
    writers: Mapping[str, Callable[[str], None]],
) -> None:
    """Overwrite each output in ``writers`` within the given ``current`` commits, leaving other outputs unchanged."""
    with _replace_commits(store, manifests) as (compacted, new_path):
        for manifest in manifests:
            for output in manifest.paths.keys() - writers.keys():
                compacted.paths.setdefault(output, []).extend(
                    paths := manifest.paths[output]
                )
                compacted.sizes |= {
                    path: manifest.sizes[path]
                    for path in paths
                    if path in manifest.sizes
                }
        run_concurrently(
            store.folder.spark,
            [partial(write, new_path(output)) for output, write in writers.items()],
        )


def _step(
    store: ManifestStore,
    layouts: Mapping[str, FileLayout],
    sizes: FileSizeConfig,
    max_batch_id: int,
) -> list[int]:
    """Compact the manifests up to ``max_batch_id`` into one commit, and return the sizes of the replaced files."""
    spark = store.folder.spark
    if not (
        manifests := [
            manifest
            for manifest in store.current()
            if manifest.batch_id <= max_batch_id
        ]
    ):
        return []
    unsplittable = manifests[0].notes.get(_UNSPLITTABLE, [])
    rewrites = []
    replaced_sizes = []
    retained_by_output = {}
    for output in {output for manifest in manifests for output in manifest.paths}:
        layout, files = layouts[output], store.files(output, manifests)
        bins = [
            {file: files[file] for file in paths} for paths in pack_bins(files, sizes)
        ]
        oversized_files = [
            file
            for file, size in files.items()
            if isinstance(layout, TextFiles)
            and size > sizes.largest
            and store.inside(file) not in unsplittable
        ][: sizes.files_per_step]
        if bins:
            rewrites.append((output, partial(layout.merge, spark, bins)))
        if oversized_files:
            rewrites.append(
                (output, partial(layout.split, spark, oversized_files, sizes.largest))
            )
        replaced_sizes += [
            files.pop(file) for group in (*bins, oversized_files) for file in group
        ]
        retained_by_output[output] = files
    if rewrites or len(manifests) > 1:
        with _replace_commits(store, manifests) as (compacted, new_path):
            run_concurrently(
                spark,
                [partial(rewrite, new_path(output)) for output, rewrite in rewrites],
            )
            for output, files in retained_by_output.items():
                new_files = {
                    store.inside(file): size
                    for file, size in store.files(output, [compacted]).items()
                }
                retained_files = {
                    store.inside(file): size for file, size in files.items()
                }
                compacted.paths[output] = [*retained_files, *new_files]
                compacted.sizes |= retained_files | new_files
                compacted.notes[_UNSPLITTABLE] += [
                    file for file, size in new_files.items() if size > sizes.largest
                ]
    return replaced_sizes


def compact(
    store: ManifestStore,
    layouts: Mapping[str, FileLayout],
    sizes: FileSizeConfig = FileSizeConfig(),
    max_batch_id: int | None = None,
) -> CompactionStats:
    """Compact a store's batches up to and including ``max_batch_id`` until each output has at most one small file.

    Files within the size limits are not rewritten, and batches committed concurrently are left for the next run.
    Compaction is idempotent. Replaced files remain available to in-flight readers until the store's cleanup
    removes them.
    """
    last_manifest = store.last()
    max_batch_id = (
        (last_manifest.batch_id if last_manifest else -1)
        if max_batch_id is None
        else max_batch_id
    )
    replaced_sizes = []
    while step_sizes := _step(store, layouts, sizes, max_batch_id):
        replaced_sizes += step_sizes
        logger.info(
            "packed %d files of %d bytes in %s",
            len(step_sizes),
            sum(step_sizes),
            store.folder.path,
        )
    return CompactionStats(len(replaced_sizes), sum(replaced_sizes))
