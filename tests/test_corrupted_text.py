"""Fuzz tests comparing Spark and pure-Python parsing on thousands of randomly corrupted synthetic records."""

import json
import random

import pytest

from tests import brute_force, odd_tables
from tests.support import assert_same_rows, create_df, select_fields
from zonalog.operators import archive_lines
from zonalog.operators.decoding import filter_accepted, decode, normalize, validate
from zonalog.schema import FIELD_NAMES, MESSAGE_SCHEMA
from zonalog.sources.tables import SCHEMAS
from zonalog.vocabulary import ZONE_TOPICS

JSON_FUZZ_TOKENS = [
    *'"\\,:{}[]\n\t -+.e01\x00',
    "NaN",
    "null",
    "true",
    "\\u00",
    '", "edad": ',
]
DELIMITED_FUZZ_TOKENS = [*"\"', \r\n-.e0x", ", ", '""', "''", "None", "NULL", ");"]


def corrupt_texts(rng, texts, fuzz_tokens, count):
    for text in rng.choices(texts, k=count):
        for _ in range(rng.choice([1, 1, 2, 3])):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", *fuzz_tokens])
                + text[index + rng.choice([0, 0, 1, 1, 8]) :]
            )
        yield text


def test_corrupted_payloads(spark):
    rng = random.Random(3)
    records = [
        select_fields(
            odd_tables.make_person(rng, person_id), *rng.sample(FIELD_NAMES, 5)
        )
        for person_id in range(200)
    ]
    texts = [
        json.dumps(record, ensure_ascii=False).replace("'", "") for record in records
    ]
    metadata = {
        "msg_key": None,
        "topic": ZONE_TOPICS[0],
        "msg_partition": 0,
        "msg_time": odd_tables.START,
    }
    rows = [
        {**metadata, "msg_offset": offset, "msg_value": text.encode()}
        for offset, text in enumerate(corrupt_texts(rng, texts, JSON_FUZZ_TOKENS, 6000))
    ]
    messages_df = create_df(spark, rows, MESSAGE_SCHEMA)
    for result_df, expected, columns in (
        (decode(messages_df), brute_force.decode_zone_messages(rows), FIELD_NAMES),
        (validate(messages_df, ()), brute_force.checked(rows), ["reason"]),
        (
            filter_accepted(normalize(messages_df)),
            brute_force.build_archive_records(rows),
            FIELD_NAMES,
        ),
    ):
        assert_same_rows(
            result_df.select("msg_offset", *columns),
            [select_fields(row, "msg_offset", *columns) for row in expected],
        )


@pytest.mark.parametrize("file_format", ["csv", "sql"])
def test_corrupted_archive_lines(spark, file_format):
    rng = random.Random(4)
    texts = [
        odd_tables.format_archive_line(
            odd_tables.make_person(rng, person_id), file_format
        )
        for person_id in range(200)
    ]
    lines = [
        {
            "archive_label": "a",
            "subscriber": "b",
            "file_format": file_format,
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate(
            corrupt_texts(rng, texts, DELIMITED_FUZZ_TOKENS, 4000)
        )
    ]
    loaded_df = archive_lines.load(
        create_df(spark, lines, SCHEMAS["archive_lines"]), file_format
    )
    assert_same_rows(
        loaded_df.drop("file_format", "line_text"),
        brute_force.load_archive_lines(lines, file_format),
    )
