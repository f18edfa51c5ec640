"""Small test tables of edge-case rows. All people, payloads and corrupted text are synthetic."""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonalog.schema import FIELDS_BY_NAME, FIELD_NAMES
from zonalog.sources.tables import SCHEMAS, table_path
from zonalog.vocabulary import EDUCATION_LEVELS, OCCUPATIONS, STATES, ZONE_TOPICS

# Two hours before the spring-forward DST transition in the test session's time zone.
START = datetime(2025, 3, 9, 0, 0, 0)
LABELS = ["presentacion_1", "censo", "Censo", "ñandú", "", "007"]
INSERT_PREFIX = f"INSERT INTO personas_demo ({', '.join(FIELD_NAMES)}) VALUES ("

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "None",
    "NULL",
    " padded ",
    "O'Farrill",
    "''",
    'Villa "Nueva"',
    '"',
    '""',
    "San Juan, del Río",
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\rlf\r\nend\r",
    "\n",
    "tab\t",
    "🌮 𝔘",
    " \u0085",
    "#hash",
    "a;b);",
    "nul\x00l",
    "﻿mark",
    "x');\nINSERT",
    "{brace}",
    "é" * 100,
]

EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b" ",
    b"{}",
    b" \n{ }\t\r\n",
    b"null",
    b"7",
    b'"text"',
    b"true",
    b"[]",
    b"[1, 2]",
    b'[{"id_persona": 1}]',
    b'[{"a": 1, "a": 2}]',
    b"plain words",
    b"{",
    b'{"id_persona":',
    b'{"id_persona": 4, "estado": "Jal',
    b"7 8",
    b"[1] x",
    b'{"id_persona": 8} x',
    b'{"id_persona": 8}{}',
    b'{"id_persona": 8},{"id_persona": 9}',
    b'{"id_persona": 8}]}',
    b'{"id_persona": 8}, "x": 1',
    b'{"id_persona": 8}],"items":[1,2',
    b'{"id_persona": 8,}',
    b"{id_persona: 8}",
    b"{'id_persona': 11, 'estado': 'CDMX'}",
    b'{"id_persona": 12, "estado": "a\nb"}',
    b'{"id_persona": 012}',
    b'{"id_persona": 13, "nombre": "\\q"}',
    b'\xef\xbb\xbf{"id_persona": 14}',
    b"{\xff}",
    b'{"id_persona": 15, "estado": "Yucat\xe1n"}',
    b'{"id_persona": 16 /* note */}',
    b'{"id_persona": 18, "zona": "zona3", "estado": {"Jalisco"}',
    b'{"zona": "zona3", "estado": "Puebla\t}',
    b'{"demo_id": "censo\t, "id_persona": 19}',
    b'{"id_persona": 1, "edad": null, "zona": null, "activo": null, "ingreso_mensual": null}',
    b'{"ID_PERSONA": 3, "Estado": "CDMX"}',
    b'{"id_persona": 4, "id_persona": 5}',
    b'{"\\u0069d_persona": 17}',
    b'{"id_persona": 4, "edad": 30, "edad": "x"}',
    b'{"id_persona": 4, "edad": "x", "edad": 31}',
    b'{"id_persona": 4, "estado": "a", "estado": null, "extra": null, "extra": 1}',
    b'{"id_persona": 6, "nombre": 7, "apellido": true, "ciudad": {"a": [1, "}"]}, "genero": 1.5, "zona": []}',
    b'{"id_persona": 7, "origen": {"edad": "x", "estado": "CDMX"}, "_corrupt_record": "x", "": 0}',
    b'{"id_persona": 7, "ciudad": "cierra } aqu\xc3\xad", "estado": "Quer\\u00e9taro \\ud83c\\udf2e"}',
    b'{"id_persona": "9", "edad": "30", "antiguedad_anos": "-007", "ingreso_mensual": "-12.50", "activo": "TRUE"}',
    b' {"id_persona": 9, "edad": "30", "nota": 1.50}\n',
    b'{"id_persona": 9, "edad": " 30"}',
    b'{"id_persona": 9, "edad": ""}',
    b'{"id_persona": 9, "edad": "30\\n"}',
    b'{"id_persona": 9, "edad": "3000000000", "activo": 1}',
    b'{"id_persona": 9, "edad": 30.0}',
    b'{"id_persona": 9, "edad": 3e1}',
    b'{"id_persona": 9, "edad": true}',
    b'{"id_persona": 9, "edad": [30], "estado": "Puebla"}',
    b'{"id_persona": 9, "edad": {"a": 1, "a": 2}, "estado": "Puebla"}',
    b'{"id_persona": 10, "activo": 0}',
    b'{"id_persona": 10, "activo": 2}',
    b'{"id_persona": 10, "activo": "1"}',
    b'{"id_persona": 10, "activo": 1.0}',
    b'{"id_persona": 2147483647}',
    b'{"id_persona": -2147483648}',
    b'{"id_persona": 2147483648, "estado": "CDMX", "ingreso_mensual": 5}',
    b'{"id_persona": 99999999999999999999999}',
    b'{"id_persona": -0}',
    b'{"id_persona": 20, "ingreso_mensual": NaN}',
    b'{"id_persona": 20, "ingreso_mensual": -Infinity}',
    b'{"id_persona": 20, "ingreso_mensual": "NaN"}',
    b'{"id_persona": 20, "ingreso_mensual": "Infinity"}',
    b'{"id_persona": 20, "ingreso_mensual": "$1,000.00"}',
    b'{"id_persona": 20, "ingreso_mensual": "1e3"}',
    b'{"id_persona": 20, "otro": NaN}',
    b'{"id_persona": 21, "ingreso_mensual": 1e999}',
    b'{"id_persona": 921, "ingreso_mensual": 1.005}',
    b'{"id_persona": 922, "ingreso_mensual": -2.675}',
    b'{"id_persona": 923, "ingreso_mensual": 100.00499999999999999999}',
    b'{"id_persona": 924, "ingreso_mensual": 99999999.995}',
    b'{"id_persona": 925, "ingreso_mensual": 99999999.994}',
    b'{"id_persona": 926, "ingreso_mensual": 12345678.9012}',
    b'{"id_persona": 927, "ingreso_mensual": 25e-6}',
    b'{"id_persona": 928, "ingreso_mensual": 1234}',
    b'{"id_persona": 929, "ingreso_mensual": 123456789012345678901234567890, "estado": "enorme"}',
    json.dumps(
        {
            "id_persona": 930,
            "genero": "x" * 11,
            "ciudad": "🌮" * 101,
            "nombre": "🌮" * 100,
        }
    ).encode(),
    json.dumps(
        {"id_persona": 931, "ciudad": f"x);\n{INSERT_PREFIX}1, 'y');\n" + '"' * 30_000}
    ).encode(),
]


def make_person(rng, person_id):
    def maybe_replace(value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.15 else value

    zone = (person_id - 1) % 5 + 1
    registered_at = START + timedelta(
        days=rng.choice([0, 1, 6, 7, 8, 30]), minutes=rng.randrange(300)
    )
    return {
        "id_persona": person_id,
        "demo_id": maybe_replace(rng.choice(LABELS[:2]), None, *LABELS),
        "topic_destino": maybe_replace(
            f"datos-usuarios-zona{zone}", None, ZONE_TOPICS[0], "otro"
        ),
        "zona": maybe_replace(
            f"zona{zone}",
            None,
            "",
            " ZONA2",
            "datos-usuarios-zona4",
            "zona6",
            "ｚ",
            "🌮",
        ),
        "nombre": maybe_replace(
            rng.choice(["Ana", "ANA ", "Íñigo", "ÍÑIGO", "Inigo", "Luz", "Leo"]),
            *EDGE_CASE_STRINGS,
        ),
        "apellido": maybe_replace(
            rng.choice(["Núñez", "núñez", "Nñúez", "Peña", "Ríos", "Rios"]),
            *EDGE_CASE_STRINGS,
        ),
        "edad": maybe_replace(rng.randint(18, 65), None, 0, -3, 17, 66, 18, 65),
        "genero": maybe_replace(rng.choice("MF"), None, "", "m", "F ", "X"),
        "ciudad": maybe_replace(
            rng.choice(["León", "LEÓN", "Mérida"]), *EDGE_CASE_STRINGS
        ),
        "estado": maybe_replace(
            rng.choice(STATES[:3]),
            None,
            "",
            " QUERÉTARO",
            "Querétaro",
            "Nuevo  León\t",
            *STATES,
        ),
        "ocupacion": maybe_replace(
            rng.choice(OCCUPATIONS[:3]), None, "", "DISEÑADOR", "Otro"
        ),
        "nivel_estudios": maybe_replace(
            rng.choice(EDUCATION_LEVELS), None, "maestría", "None"
        ),
        "ingreso_mensual": maybe_replace(
            rng.randint(800_000, 2_000_000) / 100,
            None,
            0.0,
            -5.5,
            8000.0,
            65000.0,
            65000.01,
            12000.0,
            12000.0,
            9e7,
        ),
        "antiguedad_anos": maybe_replace(rng.randint(1, 15), None, 0, 16),
        "activo": maybe_replace(rng.random() < 0.6, None),
        "fecha_registro": maybe_replace(
            f"{registered_at:%Y-%m-%d %H:%M:%S}",
            None,
            "",
            "2025-02-30 10:00:00",
            "0000-01-01 00:00:00",
            "0001-01-01 00:00:00",
            "1582-10-10 12:00:00",
            "2025-03-09 24:00:00",
            "2025-03-09 23:59:60",
            "2025-03-09T02:30:00",
            "2025-03-09",
            "2025-03-09 02:30:00\n",
            "2024-02-29 02:30:00",
        ),
    }


def _log(rng):
    """Generate messages and their producer send-log rows. Offsets and IDs span the operators' chunk boundaries."""
    topics = [*ZONE_TOPICS, "datos-usuarios-zona6", "Datos-Usuarios-Zona1"]
    offsets = {
        (topic, partition): rng.choice([0, 65_500, 2**31 - 20])
        for topic in topics
        for partition in range(2)
    }
    messages, sends, current_time = [], {}, START

    def append_message(topic, partition, key, value, msg_time):
        offsets[topic, partition] += rng.choices([1, 2, 40, 200_000], [90, 6, 3, 1])[0]
        messages.append(
            {
                "msg_key": key,
                "msg_value": value,
                "topic": topic,
                "msg_partition": partition,
                "msg_offset": offsets[topic, partition],
                "msg_time": msg_time,
            }
        )

    for i in range(1500):
        current_time += timedelta(
            microseconds=rng.choices(
                [0, 1, 7_000_000, 120 * 10**6, 600 * 10**6], [20, 5, 70, 4, 1]
            )[0]
        )
        person_id = rng.choice(
            [
                1,
                rng.randint(-2, 160),
                rng.randint(995, 1005),
                rng.choice([2000, 65_536, 65_537]),
            ]
        )
        record = make_person(rng, person_id)
        if person_id == 1 and rng.random() < 0.8:
            record.update(
                demo_id=LABELS[0],
                estado="CDMX",
                ciudad=None,
                ocupacion="Medico",
                ingreso_mensual=9e3,
            )
        record = {name: value for name, value in record.items() if rng.random() > 0.01}
        value = json.dumps(record, ensure_ascii=rng.random() < 0.2).encode()
        topic = (
            rng.choice(topics)
            if rng.random() < 0.1
            else ZONE_TOPICS[(person_id - 1) % 5]
        )
        if i % 9 == 0:
            value, topic = (
                EDGE_CASE_PAYLOADS[i // 9 % len(EDGE_CASE_PAYLOADS)],
                ZONE_TOPICS[0],
            )
        key = (
            rng.choice([None, b"", b"\xff", b"01"])
            if rng.random() < 0.06
            else str(person_id).encode()
        )
        msg_time = current_time - timedelta(
            microseconds=rng.choices(
                [0, 600 * 10**6, 600 * 10**6 + 1, 4 * 10**9], [92, 3, 3, 2]
            )[0]
        )
        partition = rng.randrange(2)
        append_message(topic, partition, key, value, msg_time)
        sent_at = msg_time - timedelta(
            microseconds=rng.choices(
                [0, -1, 120 * 10**6, 120 * 10**6 + 1], [85, 5, 5, 5]
            )[0]
        )
        run_id = rng.choice([1, 1, 2, 3, 99])
        sends.setdefault(
            (run_id, person_id),
            {
                "run_id": run_id,
                "id_persona": person_id,
                "topic": topic,
                "sent_at": sent_at,
                "answered_at": rng.choice(
                    [
                        None,
                        *[sent_at + timedelta(microseconds=rng.randint(-9, 900_000))]
                        * 9,
                    ]
                ),
                "ack_partition": rng.choice([None, *[partition] * 19]),
                "ack_offset": rng.choice(
                    [
                        None,
                        5,
                        offsets[topic, partition] - 1,
                        *[offsets[topic, partition]] * 17,
                    ]
                ),
                "send_error": rng.choice(["", "timed out", *[None] * 18]),
            },
        )
        if rng.random() < 0.08:
            duplicate = rng.choice(messages)
            append_message(
                duplicate["topic"],
                rng.randrange(2),
                duplicate["msg_key"],
                duplicate["msg_value"],
                duplicate["msg_time"],
            )
    offsets["keyless", 0] = 0
    append_message("keyless", 0, None, None, START)
    rng.shuffle(messages)
    return messages, [*sends.values(), *rng.choices(list(sends.values()), k=60)]


def _make_commits(rng, messages):
    commits = []
    for group_id in ("grupo-a", "grupo-A", "grupo-late"):
        committed_at = START + timedelta(minutes=50)
        for message in rng.sample(messages, 6 if group_id == "grupo-late" else 90):
            committed_at += timedelta(
                microseconds=rng.choices(
                    [0, 10**7, 1800 * 10**6, 1800 * 10**6 + 1], [40, 54, 3, 3]
                )[0]
            )
            commits.append(
                {
                    "group_id": group_id,
                    "topic": rng.choice(["deleted", *[message["topic"]] * 19]),
                    "msg_partition": message["msg_partition"],
                    "committed_at": committed_at,
                    "next_offset": message["msg_offset"]
                    + rng.choice([0, 0, 1, 1, -70_000, 10**7]),
                }
            )
    return commits + rng.choices(commits, k=20)


def format_archive_line(record, file_format):
    if file_format == "json":
        return json.dumps(record, ensure_ascii=False)
    if file_format == "csv":
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record.values())
        return buffer.getvalue()[:-2]
    values = {**record, "activo": int(bool(record["activo"]))}
    literals = (
        (
            "'" + str(value).replace("'", "''") + "'"
            if FIELDS_BY_NAME[name].is_text
            else value
        )
        for name, value in values.items()
    )
    return INSERT_PREFIX + ", ".join(map(str, literals)) + ");"


def _make_archive_lines(rng):
    valid_csv = "1,a,b,c,d,e,30,M,f,g,h,i,10.5,3,True,j"
    valid_sql = (
        INSERT_PREFIX
        + "1, 'a', 'b', 'c', 'd', 'e', 30, 'M', 'f', 'g', 'h', 'i', 10.5, 3, 1, 'j');"
    )
    integer_cases = [
        "-007",
        "+1",
        " 1",
        "1.0",
        "2147483648",
        "",
        "None",
        "NULL",
        "'30'",
        '"30"',
        '"30\n"',
        "٣",
    ]
    decimal_cases = ["1e400", "-1E+3", "1.", ".5", "NaN", "None", "1" * 40, '"1,5"']
    texts = [
        'a"b',
        '"a"b',
        '"a""',
        '""',
        "a\nb",
        '"a\r\nb"',
        "NULL",
        "None",
        "'a'b'",
        "'a''",
        "''",
        "'a, b'",
        "'",
    ]
    edge_case_lines = {
        "json": [
            "",
            *(value.decode(errors="replace") for value in EDGE_CASE_PAYLOADS if value),
        ],
        "csv": [
            "",
            ",".join(FIELD_NAMES),
            "," * 15,
            valid_csv + ",",
            valid_csv + "\n",
            valid_csv[:-2],
        ]
        + [valid_csv.replace("30", text) for text in integer_cases]
        + [valid_csv.replace("10.5", text) for text in decimal_cases]
        + [valid_csv.replace(",f,", f",{text},") for text in texts]
        + [
            valid_csv.replace("True", text)
            for text in ("FALSE", "1", "", '"true"', "yes")
        ],
        "sql": [
            "",
            "-- note",
            "CREATE TABLE x (\n);",
            INSERT_PREFIX + ");",
            valid_sql + " ",
            valid_sql.lower(),
            valid_sql[:-1],
        ]
        + [valid_sql.replace("30", text) for text in integer_cases]
        + [valid_sql.replace("10.5", text) for text in decimal_cases]
        + [valid_sql.replace("'f'", text) for text in texts]
        + [valid_sql.replace(", 30", ",30"), valid_sql.replace("'j'", "'j', ")]
        + [
            valid_sql.replace("3, 1,", f"3, {text},")
            for text in ("0", "2", "True", "NULL")
        ],
    }
    lines = []
    for label, subscribers in (
        ("censo", ["a", "b", "B"]),
        ("", ["a"]),
        ("007", ["a"]),
        ("a/b=c: ñ", ["a", "b"]),
    ):
        records = [
            make_person(rng, rng.choice([1, i]))
            | ({"id_persona": None} if i == 3 else {})
            for i in range(25)
        ]
        for subscriber in subscribers:
            for file_format in ("json", "csv", "sql")[: 2 if subscriber == "B" else 3]:
                texts = [
                    format_archive_line(record, file_format)
                    for record in records
                    for _ in range(rng.choices([0, 1, 2], [1, 8, 1])[0])
                ]
                texts += [texts[0][:40] + texts[1], texts[2] + texts[3], texts[4][:-3]]
                texts += (
                    edge_case_lines[file_format]
                    if (label, subscriber) == ("censo", "a")
                    else []
                )
                lines += [
                    {
                        "archive_label": label,
                        "subscriber": subscriber,
                        "file_format": file_format,
                        "line_no": line_no,
                        "line_text": text,
                    }
                    for line_no, text in enumerate(texts, 1)
                ]
    return lines


def build_tables(seed=7):
    rng = random.Random(seed)
    messages, sends = _log(rng)

    people = [
        make_person(
            rng, rng.choice([1, rng.randint(-1, 400), rng.randint(1, 400), 2**40])
        )
        for _ in range(1600)
    ]
    people += [
        {
            **people[0],
            "ciudad": text,
            "nombre": text,
            "fecha_registro": text and text[:30],
        }
        for text in EDGE_CASE_STRINGS
    ]
    people += [{**row, "id_persona": None} for row in people[:9]] + [
        dict.fromkeys(FIELD_NAMES)
    ] * 2
    people += rng.choices(people, k=120)
    outbox = [
        *people[-300:],
        *(
            {**people[1], "ingreso_mensual": float(text)}
            for text in ("nan", "inf", "-inf")
        ),
    ]
    outbox += [
        {**people[2], "id_persona": person_id}
        for person_id in (-(2**63), 2**63 - 1, 2**31, -(2**31))
    ]

    def with_decimal_income(row):
        income = row["ingreso_mensual"]
        return {
            **row,
            "ingreso_mensual": None if income is None else Decimal(f"{income:.2f}"),
        }

    runs = [
        (1, "presentacion_1", 120),
        (2, "presentacion_1", 2100),
        (3, "censo", 50),
        (4, "silent", 7),
        (5, "", 0),
        (6, "007", -4),
    ]
    subscriber_starts = [
        (" Tablero\t", 100),
        ("tablero", 20),
        ("AUDITORÍA ", 150),
        ("auditoría", 160),
        ("../a*b", 10**5),
    ]
    return {
        "zone_messages": messages,
        "send_log": sends,
        "producer_runs": [
            dict(
                zip(("run_id", "demo_id", "total_registros"), run),
                started_at=START + timedelta(hours=2),
            )
            for run in runs
        ],
        "person_outbox": outbox,
        "personas_demo": list(map(with_decimal_income, people)),
        "subscribers": [
            {
                "subscriber_id": subscriber_id,
                "demo_id": LABELS[subscriber_id // 2],
                "consumer_name": name,
                "joined_at": START + timedelta(minutes=minutes),
            }
            for subscriber_id, (name, minutes) in enumerate(subscriber_starts)
        ],
        "offset_commits": _make_commits(rng, messages),
        "archive_lines": _make_archive_lines(rng),
    }


def write_table(path, table_name, rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path, row_group_size=400)


def write(data_dir, tables):
    """Write every table to the data directory as Parquet. Tables missing from `tables` are written empty."""
    for table_name in SCHEMAS:
        write_table(
            table_path(str(data_dir), table_name),
            table_name,
            tables.get(table_name, []),
        )
