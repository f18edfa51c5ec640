"""Schemas for the person record and its message envelope.

This is the single source of truth for the record. Spark schemas, the CSV header, the SQL table and the archive
defaults are all derived from it. Field names are Spanish because they are part of the wire format.
"""

from collections.abc import Iterable
from typing import NamedTuple


class Field(NamedTuple):
    name: str
    type: str
    max_length: int | None = None

    @property
    def is_text(self) -> bool:
        return self.type == "string"


# Field name, data type in the message payload and, for strings, the SQL column length.
PERSON_FIELDS = (
    Field("id_persona", "int"),
    Field("demo_id", "string", 100),
    Field("topic_destino", "string", 100),
    Field("zona", "string", 100),
    Field("nombre", "string", 100),
    Field("apellido", "string", 100),
    Field("edad", "int"),
    Field("genero", "string", 10),
    Field("ciudad", "string", 100),
    Field("estado", "string", 100),
    Field("ocupacion", "string", 100),
    Field("nivel_estudios", "string", 100),
    Field("ingreso_mensual", "double"),
    Field("antiguedad_anos", "int"),
    Field("activo", "boolean"),
    Field("fecha_registro", "string", 30),
)
FIELDS_BY_NAME = {field.name: field for field in PERSON_FIELDS}
FIELD_NAMES = tuple(FIELDS_BY_NAME)
TEXT_FIELDS = tuple(field.name for field in PERSON_FIELDS if field.is_text)
NON_TEXT_FIELDS = tuple(field.name for field in PERSON_FIELDS if not field.is_text)

# Ids restart in every run, so a person is identified by the composite key of run label and id.
PERSON_KEY = ("demo_id", "id_persona")
MONEY_TYPE = "decimal(10,2)"

PARTITION_COLUMNS = ("topic", "msg_partition")
POSITION_COLUMNS = (*PARTITION_COLUMNS, "msg_offset")
# Messages for the same person are ordered by producer timestamp, with log position as the tiebreaker.
MESSAGE_ORDER_COLUMNS = ("msg_time", *POSITION_COLUMNS)

MESSAGE_SCHEMA = (
    "msg_key binary, msg_value binary, topic string, msg_partition int, msg_offset bigint, "
    "msg_time timestamp_ntz"
)
HEADERS_SCHEMA = "headers array<struct<key: string, value: binary>>"


def person_schema(names: Iterable[str] = FIELD_NAMES, **type_overrides: str) -> str:
    """Return a DDL schema for the given fields, using the payload types unless overridden in ``type_overrides``."""
    return ", ".join(
        f"{name} {type_overrides.get(name, FIELDS_BY_NAME[name].type)}"
        for name in names
    )


# Stored tables use a wider id type than messages, and store income as a decimal with cent precision.
STORED_PERSON_SCHEMA = person_schema(id_persona="bigint", ingreso_mensual=MONEY_TYPE)
