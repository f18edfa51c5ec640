import gzip
import hashlib
import random
import tracemalloc
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import create_df, random_prose
from zonalog.llm import queries, warc_format
from zonalog.llm.warc import read_warc, write_warc
from zonalog.llm.warc_format import Gap, Record, Source, gzip_member, serialize_record

PAGE_SCHEMA = "page_id long, url string, html string"


def salvage_bytes(data):
    return warc_format.scan_records(Source.of(data))


def make_record(record_id, block):
    headers = {
        "WARC-Type": "resource",
        "WARC-Date": "2020-01-01T00:00:00Z",
        "WARC-Record-ID": f"<urn:test:{record_id}>",
    }
    return serialize_record(headers, block)


def make_records(count):
    rng = random.Random(11)
    return [
        make_record(record_id, random_prose(rng, 5).encode())
        for record_id in range(count)
    ]


def test_round_trip_with_revisits(spark, tmp_path):
    nested_record = make_records(1)[0].decode()
    htmls = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        "é" * 50,
        nested_record,
        "\r\n\r\n\0😀",
        "long " * 400_000,
    ]
    rows = [(20 - n, f"https://example.com/{n}", html) for n, html in enumerate(htmls)]
    rows.append(
        (30, "https://example.com/" + "long/" * 250_000, "a page with a long address")
    )
    create_df(spark, rows, PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    expected = {
        (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *(("revisit", 14) if page_id in (15, 16) else ("response", None)),
        )
        for page_id, payload in (
            (page_id, (html or "").encode()) for page_id, _, html in rows
        )
    }
    assert Counter(
        map(tuple, queries.archived_pages(spark, str(tmp_path)).collect())
    ) == Counter(expected)


def test_writes_standard_gzip_and_preserves_edge_case_rows(spark, tmp_path):
    rng = random.Random(12)
    rows = [(n, f"http://example.com/{n}", random_prose(rng, 30)) for n in range(40)]
    rows += [
        (None, None, "no id"),
        (41, "http://example.com/a b\r\nX: é", "odd"),
        (42, "", "twice"),
        (42, "", "twice"),
    ]
    pages_df = create_df(
        spark, [(*row, "mine") for row in rows], f"{PAGE_SCHEMA}, digest string"
    ).coalesce(1)
    write_warc(pages_df, str(tmp_path / "out"), file_bytes=8000)
    files = list((tmp_path / "out").glob("part-*"))
    assert len(files) > 2 and all(file.name.endswith(".warc.gz") for file in files)
    assert all(
        gzip.decompress(file.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo"
        )
        for file in files
    )

    result_rows = (
        read_warc(spark, str(tmp_path / "out"))
        .filter("problem is not null or record_type != 'warcinfo'")
        .collect()
    )
    assert Counter(
        (row.page_id, row.payload.decode()) for row in result_rows
    ) == Counter((n, html) for n, _, html in rows)
    assert {"about:blank", "http://example.com/a%20b%0D%0AX:%20%C3%A9"} < {
        row.target_uri for row in result_rows
    }
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path / "out"))


@pytest.mark.parametrize("pack", [gzip_member, bytes])
def test_recovers_all_uncorrupted_records(pack):
    """Deliberately corrupt the archives by deleting, overwriting and inserting bytes at random."""
    rng = random.Random(13)
    packed_records = list(map(pack, make_records(8)))
    blocks = [entry.block for entry in salvage_bytes(b"".join(packed_records))]
    for _ in range(500):
        corrupted_records, corrupted_indices = list(packed_records), rng.sample(
            range(8), 2
        )
        for i in corrupted_indices:
            start = rng.randrange(len(packed_records[i]))
            garbage = rng.choice(
                [b"", rng.randbytes(9), b"\x1f\x8b\x08", b"WARC/1.1\r\n"]
            )
            corrupted_records[i] = (
                packed_records[i][:start]
                + garbage
                + packed_records[i][start + rng.choice([1, 30, 9999]) :]
            )
        data = b"".join(corrupted_records)
        entries = list(salvage_bytes(data))
        assert [entry.start for entry in entries] == [
            0,
            *(entry.end for entry in entries[:-1]),
        ]
        assert entries[-1].end == len(data)
        recovered = {entry.block for entry in entries if isinstance(entry, Record)}
        assert (
            {block for i, block in enumerate(blocks) if i not in corrupted_indices}
            <= recovered
            <= set(blocks)
        )


def recovered_blocks(data):
    return [entry.block for entry in salvage_bytes(data) if isinstance(entry, Record)]


@pytest.mark.parametrize("level", [0, 6])
def test_single_member_gzip_skips_only_the_corrupt_record(level):
    """The fourth record is deliberately truncated. At level 0 the records are also visible without decompression."""
    records = make_records(8)
    blocks = recovered_blocks(b"".join(records))
    data = gzip_member(b"".join([*records[:3], records[3][:-40], *records[4:]]), level)
    assert recovered_blocks(data) == blocks[:3] + blocks[4:]
    assert next(salvage_bytes(data)).problem == "length"


@pytest.mark.parametrize("following", [0, 2])
def test_single_member_gzip_recovers_records_before_truncation(following):
    """The file is deliberately truncated, and valid gzip members may follow the truncation point."""
    records = make_records(40)
    blocks = recovered_blocks(b"".join(records))
    compressed = gzip_member(b"".join(records))
    for truncate_at in range(len(compressed) // 4, len(compressed), 97):
        decompressed = zlib.decompressobj(16 + zlib.MAX_WBITS).decompress(
            compressed[:truncate_at]
        )
        n_intact = decompressed.count(b"WARC/1.1\r\n") - 1
        data = compressed[:truncate_at] + b"".join(
            map(gzip_member, records[:following])
        )
        recovered = recovered_blocks(data)
        assert n_intact > 0 and recovered[:n_intact] == blocks[:n_intact]
        assert recovered[len(recovered) - following :] == blocks[:following]
        assert len(recovered) <= n_intact + 1 + following and set(recovered) <= set(
            blocks
        )
        assert next(salvage_bytes(data))[:2] == (0, truncate_at)


def test_large_gzip_member_is_fully_read_with_bounded_memory():
    record = make_record(0, b"same " * 2**18)
    compressor = zlib.compressobj(1, wbits=31)
    data = b"".join(
        [*(compressor.compress(record) for _ in range(420)), compressor.flush()]
    )
    assert 420 * len(record) > 2**29
    tracemalloc.start()
    try:
        assert [
            entry[:2] for entry in salvage_bytes(data) if isinstance(entry, Record)
        ] == [(0, len(data))] * 420
        assert tracemalloc.get_traced_memory()[1] < 2**25
    finally:
        tracemalloc.stop()


def test_gzip_member_with_invalid_content_is_reported_as_gap():
    gzip_bomb = gzip_member(b"\0" * 10**7)
    valid_member = gzip_member(make_records(1)[0])
    first, second = salvage_bytes(gzip_bomb + valid_member)
    assert first == Gap(0, len(gzip_bomb), "version line") and isinstance(
        second, Record
    )


def make_adversarial_archive():
    """Build a synthetic archive to mislead a reader that starts mid-file: nested archives, corruption and a wrong Content-Length."""
    records = make_records(60)
    nested_record = make_record(
        99, b"".join([*records[:9], *map(gzip_member, records[9:18])])
    )
    bad_length_record = records[18].replace(
        b"Content-Length: ", b"Content-Length: 99999999"
    )
    return b"".join(
        [
            b"junk" * 400,
            *records[19:25],
            nested_record,
            *map(gzip_member, records[25:35]),
            records[35][:-50],
            b"\0" * 2500,
            gzip_member(
                b"".join([*records[36:45], bad_length_record, *records[45:50]])
            ),
            gzip_member(nested_record, 0),
            gzip_member(b"".join(records[50:59])),
            gzip_member(records[59])[:-9],
        ]
    )


def test_result_is_independent_of_block_size(monkeypatch):
    expected = list(salvage_bytes(make_adversarial_archive()))
    assert sum(isinstance(entry, Record) for entry in expected) == 41
    for name, size in {
        "_BLOCK_BYTES": 61,
        "_BLOCKS_KEPT": 2,
        "_BLOCKS_PER_MARK": 5,
        "_STEP_BYTES": 23,
    }.items():
        monkeypatch.setattr(warc_format, name, size)
    assert list(salvage_bytes(make_adversarial_archive())) == expected


def test_split_read_matches_whole_file_read(spark, tmp_path):
    (tmp_path / "a b%.warc.gz").write_bytes(make_adversarial_archive())
    (tmp_path / "short.warc").write_bytes(make_records(1)[0])
    whole_file_rows = read_warc(spark, str(tmp_path)).collect()
    split_df = read_warc(
        spark, str(tmp_path), whole_bytes=100, split_bytes=1500
    ).select("*", spark_partition_id())
    split_rows = split_df.collect()
    assert Counter(tuple(row[:-1]) for row in split_rows) == Counter(
        map(tuple, whole_file_rows)
    )
    assert len({row[-1] for row in split_rows}) > 4


def test_gaps_are_reported_with_raw_bytes(spark, tmp_path):
    first_member, second_member = map(gzip_member, make_records(2))
    (tmp_path / "torn.warc.gz").write_bytes(b"junk" + first_member + second_member[:-5])
    (tmp_path / "empty.warc").write_bytes(b"")
    result_rows = read_warc(spark, str(tmp_path)).orderBy("start").collect()
    assert [(row.problem, row.start) for row in result_rows] == [
        ("version line", 0),
        (None, 4),
        ("cut-off member", 4 + len(first_member)),
    ]
    assert (result_rows[0].payload, result_rows[2].payload) == (
        b"junk",
        second_member[:-5],
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_df(spark, [], PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []
