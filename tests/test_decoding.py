"""Tests for lenient and strict parsing of individual payloads. All payloads, including corrupted ones, are synthetic."""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.odd_tables import EDGE_CASE_PAYLOADS, START
from tests.support import as_dicts, assert_same_rows, create_df, select_fields
from zonalog.operators.decoding import (
    filter_accepted,
    decode,
    in_topics,
    normalize,
    validate,
)
from zonalog.operators.repairing import repair_type_errors
from zonalog.schema import FIELD_NAMES, MESSAGE_SCHEMA, NON_TEXT_FIELDS
from zonalog.vocabulary import ZONE_TOPICS

TOPIC = ZONE_TOPICS[2]


def make_message_rows(payloads):
    return [
        {
            "msg_key": None,
            "msg_value": value,
            "topic": TOPIC,
            "msg_partition": 0,
            "msg_offset": offset,
            "msg_time": START,
        }
        for offset, value in enumerate(payloads)
    ]


def read(spark, parser, *payloads):
    return as_dicts(
        parser(create_df(spark, make_message_rows(payloads), MESSAGE_SCHEMA)).orderBy(
            "msg_offset"
        )
    )


def test_rejection_reason_is_first_failed_check(spark):
    expected_reasons = {
        None: "no_value",
        b"": "no_value",
        b"{\xff}": "bad_utf8",
        b'{"id_persona":': "bad_json",
        b"{'id_persona': 1}": "bad_json",
        b'{"ingreso_mensual": NaN}': "bad_json",
        b"{} x": "bad_json",
        b"[1]": "not_object",
        b"null": "not_object",
        b'{"edad": "30"}': "wrong_type",
        b'{"activo": 1}': "wrong_type",
        b'{"id_persona": 3000000000}': "wrong_type",
        b"{}": None,
        b'{"edad": "x", "edad": 3}': None,
        b'{"nombre": 7}': None,
    }
    assert [row["reason"] for row in read(spark, validate, *expected_reasons)] == list(
        expected_reasons.values()
    )


def test_defaults_fill_missing_keys_but_not_explicit_nulls(spark):
    empty_row, explicit_null_row = read(
        spark,
        lambda df: normalize(df, label="mine"),
        b"{}",
        b'{"edad": null, "demo_id": "other"}',
    )
    assert select_fields(
        empty_row,
        "id_persona",
        "demo_id",
        "zona",
        "nombre",
        "ingreso_mensual",
        "activo",
    ) == {
        "id_persona": 0,
        "demo_id": "mine",
        "zona": TOPIC,
        "nombre": "",
        "ingreso_mensual": 0.0,
        "activo": False,
    }
    assert select_fields(explicit_null_row, "edad", "demo_id", "antiguedad_anos") == {
        "edad": None,
        "demo_id": "other",
        "antiguedad_anos": 0,
    }


def test_decode_nulls_only_fields_with_type_mismatch(spark):
    (row,) = read(
        spark,
        decode,
        b"{'id_persona': 9, 'edad': 30, 'edad': '31', 'ingreso_mensual': 'NaN', 'zona': 7} x",
    )
    assert select_fields(row, "id_persona", "edad", "ingreso_mensual", "zona") == {
        "id_persona": 9,
        "edad": None,
        "ingreso_mensual": None,
        "zona": "7",
    }


@pytest.mark.parametrize(
    "fields", [["estado"], ["edad"], ["ingreso_mensual", "ciudad"]]
)
def test_parsing_field_subset_matches_full_parse(spark, fields):
    messages_df = create_df(
        spark, make_message_rows(EDGE_CASE_PAYLOADS), MESSAGE_SCHEMA
    )
    for parser in (decode, validate, normalize):
        assert_same_rows(
            parser(messages_df, fields).select("msg_offset", *fields),
            parser(messages_df).select("msg_offset", *fields),
        )


def test_topic_filter_matches_exact_names_and_keeps_duplicates(spark):
    topics = [TOPIC, TOPIC, TOPIC.upper(), TOPIC + " ", "datos-usuarios-zona6"]
    assert (
        in_topics(
            create_df(spark, [(topic,) for topic in topics], "topic string")
        ).count()
        == 2
    )


def test_repaired_messages_pass_validation_and_preserve_original_text(spark):
    payload = b' {"edad": "30", "nota": 1.50, "activo": 1, "nombre": "Ana"}\n'
    (repaired,) = read(spark, lambda df: repair_type_errors(validate(df, ())), payload)
    assert repaired["repaired_value"].startswith(payload.rstrip()[:-1])
    (revalidated,) = read(spark, validate, repaired["repaired_value"])
    assert select_fields(revalidated, "reason", "edad", "activo", "nombre") == {
        "reason": None,
        "edad": 30,
        "activo": True,
        "nombre": "Ana",
    }


_TEXT = st.text(st.characters(codec="utf-8", exclude_characters="'"), max_size=5)
_VALUES = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(2**32), 2**32),
    st.sampled_from([0.5, -1.25, [], {"a": 1}]),
    _TEXT,
)
_MEMBERS = st.lists(
    st.tuples(st.sampled_from([*NON_TEXT_FIELDS, "estado", "otro"]), _VALUES),
    max_size=5,
)


@st.composite
def damaged_payloads(draw):
    members = ", ".join(
        f'"{key}": {json.dumps(value, ensure_ascii=False)}'
        for key, value in draw(_MEMBERS)
    )
    text = f"{{{members}}}"
    split_index = draw(st.integers(0, len(text)))
    return draw(
        st.sampled_from(
            [
                text,
                text,
                text[:split_index],
                text + text[split_index:],
                text[:split_index] + text,
            ]
        )
    ).encode()


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(payloads=st.lists(damaged_payloads(), min_size=60, max_size=60))
def test_truncated_and_concatenated_payloads_match_brute_force(spark, payloads):
    rows = make_message_rows(payloads)
    messages_df = create_df(spark, rows, MESSAGE_SCHEMA)
    columns = ("msg_offset", *FIELD_NAMES)
    assert_same_rows(
        decode(messages_df).select(*columns),
        [
            select_fields(row, *columns)
            for row in brute_force.decode_zone_messages(rows)
        ],
    )
    assert_same_rows(
        filter_accepted(normalize(messages_df)).select(*columns),
        [
            select_fields(row, *columns)
            for row in brute_force.build_archive_records(rows)
        ],
    )
    assert [row["reason"] for row in read(spark, validate, *payloads)] == [
        row["reason"] for row in brute_force.checked(rows)
    ]
