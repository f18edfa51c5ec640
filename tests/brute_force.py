"""Unoptimized pure-Python reference parsers for messages and archive lines, used to verify Spark results."""

import json
import re
from decimal import ROUND_HALF_UP, Decimal
from functools import cache

from tests.support import select_fields
from zonalog.schema import FIELDS_BY_NAME, FIELD_NAMES, NON_TEXT_FIELDS
from zonalog.vocabulary import DEFAULT_LABEL, ZONE_TOPICS

NULL_RECORD = dict.fromkeys(FIELD_NAMES)
_STRING_LITERAL_RE = re.compile(r""""(?:[^"\\]|\\.)*"|'((?:[^'\\]|\\.)*)\'""", re.S)


def _reject_constant(constant):
    raise ValueError(constant)


def matches_field_type(name, value):
    field_type = FIELDS_BY_NAME[name].type
    if field_type == "int":
        return type(value) is int and -(2**31) <= value < 2**31
    return (
        type(value) in {"double": (int, float, Decimal), "boolean": (bool,)}[field_type]
    )


def _cast_field(name, value):
    if value is None:
        return None
    if FIELDS_BY_NAME[name].is_text:
        return (
            value
            if isinstance(value, str)
            else json.dumps(
                value, ensure_ascii=False, separators=(",", ":"), default=float
            )
        )
    if not matches_field_type(name, value):
        return None
    return float(value) if FIELDS_BY_NAME[name].type == "double" else value


@cache
def lenient(value):
    """Parse a payload into the 16 schema fields using the analytics jobs' lenient rules."""

    def to_double_quoted(match):
        return (
            match[0]
            if match[1] is None
            else '"' + match[1].replace("\\'", "'").replace('"', '\\"') + '"'
        )

    text = _STRING_LITERAL_RE.sub(
        to_double_quoted, (value or b"").decode(errors="replace")
    ).lstrip(" \t\r\n")
    try:
        payload, _ = json.JSONDecoder().raw_decode(text)
    except ValueError:
        return NULL_RECORD
    return (
        {name: _cast_field(name, payload.get(name)) for name in FIELD_NAMES}
        if isinstance(payload, dict)
        else NULL_RECORD
    )


@cache
def strict(value):
    """Validate a payload and return its rejection reason (None if valid) and parsed JSON object (None if not one)."""
    if not value:
        return "no_value", None
    try:
        payload = json.loads(
            value.decode(), parse_constant=_reject_constant, parse_float=Decimal
        )
    except UnicodeDecodeError:
        return "bad_utf8", None
    except ValueError:
        return "bad_json", None
    if not isinstance(payload, dict):
        return "not_object", None
    has_valid_types = all(
        payload.get(name) is None or matches_field_type(name, payload[name])
        for name in NON_TEXT_FIELDS
    )
    return None if has_valid_types else "wrong_type", payload


def filter_zone_messages(messages):
    return [message for message in messages if message["topic"] in ZONE_TOPICS]


def decode_zone_messages(messages):
    return [
        {**message, **lenient(message["msg_value"])}
        for message in filter_zone_messages(messages)
    ]


def checked(messages):
    return [
        {**message, **dict(zip(("reason", "members"), strict(message["msg_value"])))}
        for message in filter_zone_messages(messages)
    ]


def build_archive_records(messages, label=DEFAULT_LABEL):
    records = []
    for message in checked(messages):
        if message["reason"] is None:
            defaults = {
                name: "" if FIELDS_BY_NAME[name].is_text else 0 for name in FIELD_NAMES
            }
            defaults.update(
                demo_id=label,
                topic_destino=message["topic"],
                zona=message["topic"],
                activo=False,
            )
            payload = {**defaults, **message["members"]}
            records.append(
                {
                    **message,
                    **{name: _cast_field(name, payload[name]) for name in FIELD_NAMES},
                }
            )
    return records


def income_in_cents(record):
    """Round an archived record's income to two decimal places, using the exact decimal value from the payload."""
    raw_income = record["members"].get("ingreso_mensual", 0)
    if raw_income is None or abs(raw_income) >= 10**9:
        return raw_income
    return Decimal(raw_income).quantize(Decimal("0.01"), ROUND_HALF_UP)


def find_schema_violations(record):
    violations = [
        (name, "too_long", len(record[name]))
        for name in FIELD_NAMES
        if FIELDS_BY_NAME[name].is_text
        and len(record[name] or "") > FIELDS_BY_NAME[name].max_length
    ]
    return violations + [("ingreso_mensual", "overflow", None)] * (
        abs(income_in_cents(record) or 0) >= 10**8
    )


def chronology(message):
    return (
        message["msg_time"],
        message["topic"],
        message["msg_partition"],
        message["msg_offset"],
    )


def _split_quoted_fields(text, quote, separator):
    """Tokenize delimited text into (is_quoted, content) pairs. Raise ValueError if it is malformed."""
    fields, pos = [], 0
    while True:
        if text.startswith(quote, pos):
            end = text.index(quote, pos + 1)
            while text.startswith(quote, end + 1):
                end = text.index(quote, end + 2)
            fields.append((True, text[pos + 1 : end].replace(quote * 2, quote)))
            pos = end + 1
        else:
            end = (text + separator).index(separator, pos)
            if set(text[pos:end]) & {quote, ",", "\r", "\n"}:
                raise ValueError(text)
            fields.append((False, text[pos:end]))
            pos = end
        if pos == len(text):
            return fields
        if not text.startswith(separator, pos):
            raise ValueError(text)
        pos += len(separator)


def _parse_number(name, text):
    if (
        FIELDS_BY_NAME[name].type == "int"
        and re.fullmatch("-?[0-9]+", text)
        and matches_field_type(name, int(text))
    ):
        return int(text)
    if FIELDS_BY_NAME[name].type == "double" and re.fullmatch(
        r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?", text
    ):
        return float(text)
    raise ValueError(text)


def _parse_json_line(text):
    reason, payload = strict(text.encode())
    if reason:
        raise ValueError(reason)
    return {name: _cast_field(name, payload.get(name)) for name in FIELD_NAMES}


def _parse_csv_line(text):
    record = {}
    for name, (_, content) in zip(
        FIELD_NAMES, _split_quoted_fields(text, '"', ","), strict=True
    ):
        if FIELDS_BY_NAME[name].is_text or content == "":
            record[name] = content if FIELDS_BY_NAME[name].is_text else None
        else:
            record[name] = (
                {"true": True, "false": False}[content.lower()]
                if name == "activo"
                else _parse_number(name, content)
            )
    return record


def _parse_sql_line(text):
    insert_prefix = f"INSERT INTO personas_demo ({', '.join(FIELD_NAMES)}) VALUES ("
    if not (text.startswith(insert_prefix) and text.endswith(");")):
        raise ValueError(text)
    record = {}
    for name, (is_quoted, content) in zip(
        FIELD_NAMES,
        _split_quoted_fields(text[len(insert_prefix) : -2], "'", ", "),
        strict=True,
    ):
        if FIELDS_BY_NAME[name].is_text:
            record[name] = content if is_quoted else {"NULL": None}[content]
        elif is_quoted:
            raise ValueError(content)
        elif name == "activo":
            record[name] = {"1": True, "0": False}[content]
        else:
            record[name] = (
                None if content in ("None", "NULL") else _parse_number(name, content)
            )
    return record


def load_archive_lines(lines, file_format):
    parse = {"json": _parse_json_line, "csv": _parse_csv_line, "sql": _parse_sql_line}[
        file_format
    ]
    rows = []
    for line in lines:
        text = line["line_text"]
        is_boilerplate = {
            "json": False,
            "csv": text == ",".join(FIELD_NAMES),
            "sql": text.startswith(("--", "CREATE TABLE")),
        }
        if (
            line["file_format"] != file_format
            or not text
            or is_boilerplate[file_format]
        ):
            continue
        try:
            parsed = {"is_valid": True, **parse(text)}
        except (ValueError, KeyError):
            parsed = {"is_valid": False, **NULL_RECORD}
        rows.append(
            {**select_fields(line, "archive_label", "subscriber", "line_no"), **parsed}
        )
    return rows


def build_records_by_format(messages, label=DEFAULT_LABEL):
    """Return the archived records after a round trip through each format: CSV loses null strings, SQL null booleans."""
    rows = []
    for message in build_archive_records(messages, label):
        record = {name: message[name] for name in FIELD_NAMES}
        text_fields = {
            name: record[name] or ""
            for name in FIELD_NAMES
            if FIELDS_BY_NAME[name].is_text
        }
        overrides_by_format = {
            "json": {},
            "csv": text_fields,
            "sql": {"activo": bool(record["activo"])},
        }
        rows += [
            {"file_format": file_format, **record, **overrides}
            for file_format, overrides in overrides_by_format.items()
        ]
    return rows


def journal(*sessions):
    """Build the expected journal rows for the given sessions, each a list of message batches."""
    rows, batch_no = [], 0
    for session_no, batches in enumerate(sessions, 1):
        session_received = 0
        for batch in map(checked, batches):
            batch_no = batch_no + 1
            session_received = session_received + len(batch)
            for topic, partition in {
                (row["topic"], row["msg_partition"]) for row in batch
            }:
                partition_rows = [
                    row
                    for row in batch
                    if (row["topic"], row["msg_partition"]) == (topic, partition)
                ]
                offsets = [row["msg_offset"] for row in partition_rows]
                rejected_count = sum(bool(row["reason"]) for row in partition_rows)
                rows.append(
                    {
                        "batch_no": batch_no,
                        "topic": topic,
                        "msg_partition": partition,
                        "session_no": session_no,
                        "first_offset": min(offsets),
                        "last_offset": max(offsets),
                        "received": len(partition_rows),
                        "archived": len(partition_rows) - rejected_count,
                        "rejected": rejected_count,
                        "session_received": session_received,
                    }
                )
    return rows


def classify_lines_for_erasure(lines, label):
    """Return each line's outcome when ``label`` is erased: ``kept``, ``erased`` or ``set_aside`` (quarantined)."""
    outcomes = []
    for line in lines:
        outcomes.append("kept")
        for parsed in (
            load_archive_lines([line], line["file_format"])
            if line["file_format"] in ("json", "csv", "sql")
            else []
        ):
            if parsed["is_valid"] and parsed["demo_id"] == label:
                outcomes[-1] = "erased"
            elif not parsed["is_valid"] and label in line["line_text"]:
                outcomes[-1] = "set_aside"
    return outcomes
