"""Write pages to WARC archives with revisit records, and read archives with tolerance for corrupt data.

I/O goes through Spark's own writer and reader, so any Hadoop path works and a failed task leaves no partial file. Spark
cannot set output file names or read byte ranges, so tasks use Arrow file systems for those two operations.
"""

import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonalog.functions.basics import zero_if_null
from zonalog.llm.warc_format import (
    Gap,
    Record,
    Source,
    gzip_member,
    find_sync_range,
    scan_records,
    serialize_record,
)
from zonalog.operators.joining import join_salted
from zonalog.sources.folders import Folder
from zonalog.workspace import checkpoint

ENTRY_SCHEMA = (
    "file string, start long, end long, problem string, record_type string, record_id string, target_uri string, "
    "page_id long, refers_to_record string, payload_bytes long, payload_digest string, payload binary"
)

_PAGE_HEADER = "Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_BATCH_BYTES = 4 * 2**20

FileSystemResolver = Callable[[str], tuple[FileSystem, str]]


def arrow_location(url: str) -> tuple[FileSystem, str]:
    """Resolve a Spark file URL (local or mounted, HDFS, S3, GCS or Azure) to an Arrow file system and path."""
    if url.startswith("file:"):
        return LocalFileSystem(), unquote(re.sub("^file:/+", "/", url))
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", url))


def _listing(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``url``, ``length`` and ``content`` of the files under a path. Content is read only if it is used."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return files.select(col("_metadata.file_path").alias("url"), "length", "content")


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _serialize_page(page: dict, date: str) -> bytes:
    page_id = page["page_id"]
    digest = page["digest"]
    original_id = page["original"]
    is_revisit = original_id is not None and original_id != page_id
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page_id is not None:
        headers[_PAGE_HEADER] = page_id
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original_id, digest),
        }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    return serialize_record(
        headers, http_headers.encode() + (b"" if is_revisit else page["payload"])
    )


def _files(
    batches: Iterator[pa.RecordBatch], date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pack pages into WARC files with one gzip member per record, and yield each file as a row without its last byte.

    Spark's text writer appends a line separator to every row. Each file ends with an empty gzip member whose last byte
    is zero, so a NUL separator restores the missing byte.
    """

    def build_file(members: list[bytes]) -> pa.RecordBatch:
        headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _record_id(hashlib.sha256(members[0]).hexdigest()),
            "WARC-Date": date,
            "Content-Type": "application/warc-fields",
        }
        warcinfo = gzip_member(
            serialize_record(headers, b"format: WARC File Format 1.1\r\n")
        )
        return pa.record_batch(
            {"content": [b"".join([warcinfo, *members, gzip_member(b"")[:-1]])]}
        )

    members, size = [], 0
    for batch in batches:
        for start in range(0, len(batch), 256):
            for page in batch.slice(start, 256).to_pylist():
                members.append(gzip_member(_serialize_page(page, date)))
                size += len(members[-1])
                if size >= file_bytes:
                    yield build_file(members)
                    members, size = [], 0
    if members:
        yield build_file(members)


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = 16 * 2**20,
    locate: FileSystemResolver | None = arrow_location,
) -> None:
    """Write (page_id, url, html) to a new directory of ``.warc.gz`` files, one record per row.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is written as a
    response and the others as revisits of it. Raises ``FileExistsError`` if the directory exists. Tasks use ``locate``
    to set the file extension; if it is None, files keep Spark's default text file names and only Spark accesses storage.

    Null html is written as an empty payload, a null url as ``about:blank``, and invalid URI characters are escaped.
    A page with a null ID is never the target of a revisit. Duplicate rows produce identical records. URLs and pages are
    never truncated. Other columns are ignored, and empty input writes no records.
    """
    if Folder(pages.sparkSession, path).exists():
        raise FileExistsError(path)
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.length(payload).alias("size"),
        sha2(payload, 256).alias("digest"),
    )
    originals = (
        hashed_pages.where(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    with_originals = join_salted(
        hashed_pages, originals, ["digest"], col("page_id"), "left", sizes=col("copies")
    )
    files = with_originals.mapInArrow(
        lambda batches: _files(batches, date, file_bytes), "content binary"
    )
    writer = files.select(col("content").cast("string")).write
    writer.options(maxRecordsPerFile=1, compression="none").text(path, lineSep="\0")

    def rename_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fs, file_path in map(locate, batch["url"].to_pylist()):
                # On a task retry, some files may already have been renamed.
                if fs.get_file_info(file_path).type != FileType.NotFound:
                    fs.move(file_path, f"{file_path.removesuffix('.txt')}.warc.gz")
            yield batch

    if locate is not None:
        _listing(pages.sparkSession, path).select("url").mapInArrow(
            rename_files, "url string"
        ).count()


def _record_to_dict(record: Record, payloads: bool) -> dict:
    headers = record.headers
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = record.block.partition(b"\r\n\r\n")[2] if is_http else record.block
    page_id = headers.get(_PAGE_HEADER.lower(), "")
    row = {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "target_uri": headers.get("warc-target-uri"),
        "page_id": (
            int(page_id)
            if re.fullmatch("-?[0-9]{1,19}", page_id)
            and -(2**63) <= int(page_id) < 2**63
            else None
        ),
        "refers_to_record": headers.get("warc-refers-to"),
    }
    if headers["warc-type"] == "revisit":
        return row
    row |= {
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
    }
    return row | {"payload": payload} if payloads else row


def _iter_entry_rows(
    url: str, file: Source, entries: Iterable[Record | Gap], payloads: bool
) -> Iterator[dict]:
    for entry in entries:
        if isinstance(entry, Record):
            yield {
                "file": url,
                "start": entry.start,
                "end": entry.end,
                **_record_to_dict(entry, payloads),
            }
            continue
        for start in range(entry.start, entry.end, _BATCH_BYTES):
            chunk = file.read(start, min(_BATCH_BYTES, entry.end - start))
            yield {
                "file": url,
                "start": start,
                "end": start + len(chunk),
                "problem": entry.problem,
                "payload": chunk,
            }


def _iter_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row.get("payload") or b"") + 1024
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, size = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)


@contextmanager
def _open_source(url: str, locate: FileSystemResolver) -> Iterator[Source]:
    fs, file_path = locate(url)
    with fs.open_input_file(file_path) as file:
        size = file.size()
        yield Source(
            lambda start, length: file.read_at(length, start) if start < size else b""
        )


def _repartition_one_per_task(ranges: DataFrame) -> DataFrame:
    return ranges.repartition(max(ranges.count(), 1))


def _compute_splits(
    files: DataFrame, split_bytes: int, locate: FileSystemResolver
) -> DataFrame:
    """Split files into byte ranges (url, first, high) that together yield the same entries as a sequential read.

    Each range speculatively uses its ``first`` valid record as the sync point and records its exit offset in ``leave``.
    A payload containing a nested archive can produce a false sync point, so each one is validated against the exit
    offset of the preceding ranges. Mismatched ranges are rescanned from that offset until all are consistent.
    """

    def find_sync_offsets(
        urls: pa.Array, starts: pa.Array, stops: pa.Array
    ) -> pa.Array:
        offsets = []
        for url, start, stop in zip(
            urls.to_pylist(), starts.to_pylist(), stops.to_pylist()
        ):
            with _open_source(url, locate) as file:
                offsets.append(find_sync_range(file, start, stop))
        return pa.array(offsets, pa.struct({"first": pa.int64(), "leave": pa.int64()}))

    def scan_ranges(ranges: DataFrame) -> DataFrame:
        offsets = arrow_udf(find_sync_offsets, "first long, leave long")(
            "url", "entry", "high"
        )
        return (
            _repartition_one_per_task(ranges)
            .select("url", "high", offsets.alias("found"))
            .select("url", "high", "found.*")
        )

    needs_split = col("length") > split_bytes
    split_starts = explode(
        sequence(lit(0).cast("long"), col("length") - 1, lit(split_bytes).cast("long"))
    )
    initial_splits = files.where(needs_split).withColumn("entry", split_starts)
    ranges = checkpoint(
        scan_ranges(
            initial_splits.withColumn(
                "high", least(col("entry") + split_bytes, "length")
            )
        )
    )
    preceding_ranges = (
        Window.partitionBy("url")
        .orderBy("high")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_aligned = col("first").eqNullSafe(when(col("entry") < col("high"), col("entry")))
    while True:
        with_entry = ranges.withColumn(
            "entry", zero_if_null(F.max("leave").over(preceding_ranges))
        )
        if with_entry.where(~is_aligned).isEmpty():
            break
        ranges = checkpoint(
            with_entry.where(is_aligned)
            .drop("entry")
            .union(scan_ranges(with_entry.where(~is_aligned)))
        )
    unsplit = files.where(~needs_split).select("url", lit(0), "length")
    return ranges.select("url", "first", "high").dropna().union(unsplit)


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    payloads: bool = True,
    whole_bytes: int = 64 * 2**20,
    split_bytes: int = 1536 * 2**20,
    locate: FileSystemResolver = arrow_location,
) -> DataFrame:
    """Read all files under a path, compressed or not, as one row per valid record and one per corrupt range (gap).

    Every row has its ``file`` and its ``start`` and ``end`` byte offsets. A record has a null ``problem``; its size and
    SHA-256 are computed from the payload actually read, and are null for a revisit. A gap has the failed check in
    ``problem`` and its raw bytes in ``payload``, split across consecutive rows if large, so these rows can be saved as
    a quarantine log. Empty files and directories produce no rows.

    The size thresholds affect only how files are read. Spark loads files of up to ``whole_bytes`` in full, and larger
    ones are streamed through ``locate``. Files over ``split_bytes`` are split across tasks, at the cost of a second read.
    """
    schema = to_arrow_schema(StructType.fromDDL(ENTRY_SCHEMA))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for url, content in zip(batch["url"].to_pylist(), batch["content"]):
                file = Source.of(memoryview(content.as_buffer()))
                yield from _iter_entry_rows(url, file, scan_records(file), payloads)

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            with _open_source(split["url"], locate) as file:
                yield from _iter_entry_rows(
                    split["url"],
                    file,
                    scan_records(file, split["first"], split["high"]),
                    payloads,
                )

    files = _listing(spark, path)
    is_small = col("length") <= whole_bytes
    entries = files.where(is_small).mapInArrow(
        lambda batches: _iter_record_batches(read_files(batches), schema), ENTRY_SCHEMA
    )
    large_files = files.where(~is_small).select("url", "length")
    if large_files.isEmpty():
        return entries
    ranges = _repartition_one_per_task(
        _compute_splits(large_files, split_bytes, locate)
    )
    return entries.union(
        ranges.mapInArrow(
            lambda batches: _iter_record_batches(read_ranges(batches), schema),
            ENTRY_SCHEMA,
        )
    )


def resolve_revisits(entries: DataFrame) -> DataFrame:
    """Return responses and revisits, adding the original's payload size, digest and page ID (``refers_to``) to revisits.

    These are null if the original response is missing. ``entries`` is scanned three times, so it should be materialized.
    """
    payload_columns = ["payload_bytes", "payload_digest"]
    revisits = entries.where(col("record_type") == "revisit").drop(
        "payload", *payload_columns
    )
    responses = entries.where(col("record_type") == "response").drop("payload")
    originals = (
        responses.select(
            col("record_id").alias("refers_to_record"),
            col("page_id").alias("refers_to"),
            *payload_columns,
        )
        .join(revisits.groupBy("refers_to_record").count(), "refers_to_record")
        .dropDuplicates(["refers_to_record"])
    )
    resolved = join_salted(
        revisits,
        originals,
        ["refers_to_record"],
        col("record_id"),
        "left",
        sizes=col("count"),
    )
    return responses.unionByName(resolved.drop("count"), allowMissingColumns=True)
