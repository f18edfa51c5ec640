"""Serialize WARC 1.1 records (ISO 28500) and recover the valid records from a corrupt file.

Files and gzip members are read one block at a time, so memory use is bounded by the size of the largest record.
"""

import base64
import hashlib
import math
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION.pattern)
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
# Matches the blank line that terminates a header, or bytes that cannot appear in a valid header.
_HEADER_STOP = re.compile(rb"\r\n\r\n|\x00|\nWARC/1\.")
_MAX_MATCH_BYTES = 16
_BLOCK_BYTES = 2**20
_BLOCKS_KEPT = 8
_BLOCKS_PER_MARK = 64
_STEP_BYTES = 2**14


class Record(NamedTuple):
    """A valid record, with the byte range in the file of the record or its gzip member. Header names are lowercase."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A byte range that is neither a valid record nor a valid gzip member, with the first check that failed in it."""

    start: int
    end: int
    problem: str


class Source:
    """Random-access byte source that reads blocks through ``fetch(offset, length)`` and keeps them in an LRU cache."""

    def __init__(self, fetch: Callable[[int, int], bytes]):
        self._fetch = fetch
        self._kept: dict[int, bytes] = {}

    @classmethod
    def of(cls, data: bytes | memoryview) -> "Source":
        return cls(lambda start, length: bytes(data[start : start + length]))

    def _block(self, index: int) -> bytes:
        block = (
            self._kept.pop(index)
            if index in self._kept
            else self._fetch(index * _BLOCK_BYTES, _BLOCK_BYTES)
        )
        self._kept[index] = block
        if len(self._kept) > _BLOCKS_KEPT:
            del self._kept[next(iter(self._kept))]
        return block

    def read(self, start: int, length: int) -> bytes:
        """Read ``length`` bytes from ``start``, or fewer at EOF."""
        chunks = []
        while length > 0:
            index, offset = divmod(start, _BLOCK_BYTES)
            if not (chunk := self._block(index)[offset : offset + length]):
                break
            chunks.append(chunk)
            start = start + len(chunk)
            length = length - len(chunk)
        return b"".join(chunks)

    def search(self, pattern: re.Pattern, start: int, stop: float = math.inf) -> int:
        """Return the offset of the next match of a short pattern, or the lesser of ``stop`` and EOF if none is found."""
        while start < stop:
            window = self.read(start, _STEP_BYTES + _MAX_MATCH_BYTES)
            if match := pattern.search(window):
                return min(start + match.start(), stop)
            if len(window) < _STEP_BYTES + _MAX_MATCH_BYTES:
                return min(start + len(window), stop)
            start += _STEP_BYTES
        return stop


class _GzipMemberReader:
    """Decompresses one gzip member block by block. When done, sets its ``end`` offset and any error in ``problem``."""

    def __init__(self, file: Source, start: int):
        self.end: int | None = None
        self.problem: str | None = None
        self._file = file
        # Snapshots of the decompressor state, used to seek back to an earlier block.
        self._marks = {0: (zlib.decompressobj(_GZIP_WBITS), start)}
        self._rewind(0)

    def _rewind(self, block_index: int) -> None:
        inflater, self._at = self._marks[block_index]
        self._inflater, self._next_block, self._step, self._has_ended = (
            inflater.copy(),
            block_index,
            _STEP_BYTES,
            False,
        )

    def fetch(self, start: int, length: int) -> bytes:
        block_index = start // length
        if block_index < self._next_block:
            self._rewind(block_index - block_index % _BLOCKS_PER_MARK)
        while not self._has_ended:
            if (
                self._next_block % _BLOCKS_PER_MARK == 0
                and self._next_block not in self._marks
            ):
                self._marks[self._next_block] = self._inflater.copy(), self._at
            block = self._inflate(length)
            self._next_block += 1
            if self._next_block > block_index:
                return block
        return b""

    def _inflate(self, length: int) -> bytes:
        outputs, error = [], None
        while length and not (self._inflater.eof or error):
            chunk = self._file.read(self._at, self._step)
            snapshot = self._inflater.copy()
            try:
                outputs.append(self._inflater.decompress(chunk, length))
            except zlib.error:
                # zlib returns no partial output for a chunk that fails, so retry it byte by byte.
                error = "gzip" if self._step == 1 else None
                self._inflater, self._step = snapshot, 1
                continue
            unconsumed = (
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
            self._at, length = self._at + len(chunk) - len(unconsumed), length - len(
                outputs[-1]
            )
            if not (chunk or outputs[-1] or self._inflater.eof):
                error = "cut-off member"
        if self._inflater.eof or error:
            self._has_ended, self.end, self.problem = True, self._at, error
        return b"".join(outputs)

    def finish(self) -> None:
        if self.end is None:
            self.fetch(2**63, _BLOCK_BYTES)


class _CorruptDataError(Exception):
    pass


def gzip_member(data: bytes, level: int = 4) -> bytes:
    return zlib.compress(data, level, _GZIP_WBITS)


def serialize_record(headers: Mapping[str, str], block: bytes) -> bytes:
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _verify_digest(expected: str, block: bytes) -> None:
    """Verify a block against a hex or base32 digest. Digests with an unsupported algorithm are not checked."""
    algorithm, _, value = expected.lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        actual = hashlib.new(algorithm, block).digest()
        if value != actual.hex() and value.rstrip("=") != base64.b32encode(
            actual
        ).decode().lower().rstrip("="):
            raise _CorruptDataError("block digest")


def _parse_record(source: Source, start: int) -> Record:
    version = _VERSION.match(source.read(start, _MAX_MATCH_BYTES))
    if not version:
        raise _CorruptDataError("version line")
    header_end = source.search(_HEADER_STOP, start)
    if source.read(header_end, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptDataError("header")
    header = source.read(start, header_end - start)[version.end() :]
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    fields = [line.partition(":") for line in unfolded.split("\r\n")]
    headers = {name.lower(): value.strip() for name, _, value in fields}
    # A truncated header that runs into the next record has a duplicate required field or a line without a colon.
    names = [name.lower() for name, _, _ in fields]
    if any(not colon for _, colon, _ in fields) or any(
        names.count(name) != 1 for name in _REQUIRED_HEADERS
    ):
        raise _CorruptDataError("header")
    if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise _CorruptDataError("length")
    block_start = header_end + len(_BLANK_LINE)
    block_end = block_start + int(headers["content-length"])
    if source.read(block_end, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptDataError("length")
    block = source.read(block_start, block_end - block_start)
    _verify_digest(headers.get("warc-block-digest", ""), block)
    return Record(start, block_end + len(_BLANK_LINE), headers, block)


def _iter_records(content: Source) -> Iterator[Record]:
    offset = 0
    while content.read(offset, 1):
        record = _parse_record(content, offset)
        yield record
        offset = record.end


def _read_valid_segment(file: Source, start: int) -> tuple[Iterable[Record], int]:
    """Validate the uncompressed record or entire gzip member at ``start``, and return its records and end offset."""
    if file.read(start, len(_GZIP_MAGIC)) != _GZIP_MAGIC:
        record = _parse_record(file, start)
        return [record], record.end
    member = _GzipMemberReader(file, start)
    buffered = []
    error = None
    content = Source(member.fetch)
    try:
        for record in _iter_records(content):
            if record.end <= _BLOCK_BYTES:
                buffered.append(record)
            else:
                # A member can only be validated at its end, so a large one is decompressed twice rather than buffered.
                buffered = None
    except _CorruptDataError as exc:
        error = str(exc)
    member.finish()
    if member.problem or error:
        raise _CorruptDataError(member.problem or error)
    return _iter_records(content) if buffered is None else buffered, member.end


def _scan_plain_records(
    source: Source, start: int = 0, stop: float = math.inf
) -> Iterator[Record]:
    """Yield the valid uncompressed records that start in a byte range, skipping any bytes between them."""
    while (start := source.search(_VERSION, start, stop)) < stop and source.read(
        start, 1
    ):
        try:
            record = _parse_record(source, start)
        except _CorruptDataError:
            start += 1
            continue
        yield record
        start = record.end


def _recover_member_records(file: Source, start: int) -> Iterator[Record]:
    """Yield the valid records of a corrupt multi-record gzip member, such as a file that was gzipped as a whole."""

    def hash_record(record: Record) -> int:
        return hash((*record.headers.items(), record.block))

    member = _GzipMemberReader(file, start)
    member.finish()
    # Gzip may store data uncompressed. The file-level scan finds those records, so skip them here to avoid duplicates.
    stored_hashes = set(map(hash_record, _scan_plain_records(file, start, member.end)))
    content = Source(member.fetch)
    for record in _scan_plain_records(content):
        # Without a valid member checksum, a record is trusted only if another record immediately follows it.
        is_trusted = not member.problem or _VERSION.match(
            content.read(record.end, _MAX_MATCH_BYTES)
        )
        if is_trusted and hash_record(record) not in stored_hashes:
            yield record._replace(start=start)


def _iter_segments(
    file: Source, start: int, stop: float
) -> Iterator[tuple[int, int, Iterable[Record] | str]]:
    """Yield (start, end, records) for valid segments, and (start, end, error) up to the next candidate record start."""
    while start < stop and file.read(start, 1):
        try:
            result, end = _read_valid_segment(file, start)
        except _CorruptDataError as exc:
            result, end = str(exc), file.search(_RECORD_START, start + 1, stop)
        yield start, end, result
        start = end


def scan_records(
    file: Source, start: int = 0, stop: float = math.inf
) -> Iterator[Record | Gap]:
    """Yield the records and gaps of a file in order, until a valid segment starts at or after ``stop``.

    Gzip members and uncompressed records may be mixed, with no size limit on them or their headers. After a failed
    check, the scan resumes at the next byte and resyncs on the next gzip member or version line that passes all
    checks, so only the corrupt records are lost. The skipped bytes are reported as one gap. If a corrupt member holds
    several records, those that can still be decompressed and validated follow its gap and share the gap's end offset.
    """
    gap, corrupt_member_offsets = None, []

    def flush_gap() -> Iterator[Record | Gap]:
        yield gap
        for member_offset in corrupt_member_offsets:
            yield from (
                record._replace(end=gap.end)
                for record in _recover_member_records(file, member_offset)
            )

    for offset, end, result in _iter_segments(file, start, math.inf):
        if isinstance(result, str):
            gap = gap._replace(end=end) if gap else Gap(offset, end, result)
            if file.read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
                corrupt_member_offsets.append(offset)
            continue
        if offset >= stop:
            break
        if gap:
            yield from flush_gap()
        gap, corrupt_member_offsets = None, []
        yield from (record._replace(start=offset, end=end) for record in result)
    if gap:
        yield from flush_gap()


def find_sync_range(
    file: Source, start: int, stop: int
) -> tuple[int | None, int | None]:
    """Return the offset of the first valid segment in a range, and where ``scan_records`` from there would end.

    A range that starts at 0 is always read from 0, valid or not. Otherwise, both offsets are None if no valid
    segment starts in the range.
    """
    valid_offsets = (
        offset
        for offset, _, result in _iter_segments(file, start, stop)
        if not isinstance(result, str)
    )
    sync_start = sync_end = next(valid_offsets, None) if start else 0
    for offset, end, result in (
        () if sync_start is None else _iter_segments(file, sync_start, math.inf)
    ):
        if offset >= stop and not isinstance(result, str):
            break
        sync_end = end
    return sync_start, sync_end
