"""SQL script serialization of person records, for databases with standard string literals (no backslash escapes)."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, replace, when

from zonalog.functions.literals import format_amount
from zonalog.schema import FIELD_NAMES, MONEY_TYPE, PERSON_FIELDS, Field

TABLE_NAME = "personas_demo"
INSERT_PREFIX = f"INSERT INTO {TABLE_NAME} ({', '.join(FIELD_NAMES)}) VALUES ("
INSERT_SUFFIX = ");"


def _column_type(field: Field, id_type: str) -> str:
    if field.name == "id_persona":
        return id_type
    if field.is_text:
        return f"VARCHAR({field.max_length})"
    return (MONEY_TYPE if field.type == "double" else field.type).upper()


def create_table_ddl(id_type: str = "INT") -> str:
    """Return the CREATE TABLE statement. Ids are 32-bit in messages, but stored tables need BIGINT."""
    column_defs = ",\n".join(
        f"    {field.name} {_column_type(field, id_type)}" for field in PERSON_FIELDS
    )
    return f"CREATE TABLE IF NOT EXISTS {TABLE_NAME} (\n{column_defs}\n);\n"


def _sql_literal(field: Field) -> Column:
    value = col(field.name)
    if field.type == "boolean":
        return when(value, "1").otherwise("0")
    if field.is_text:
        literal = concat(lit("'"), replace(value, lit("'"), lit("''")), lit("'"))
    elif field.type == "double":
        literal = format_amount(value)
    else:
        literal = value.cast("string")
    return coalesce(literal, lit("NULL"))


def insert_statement() -> Column:
    """Format a record as an INSERT statement. Booleans are written as 1 or 0, so a null boolean is stored as false."""
    return concat(
        lit(INSERT_PREFIX),
        concat_ws(", ", *map(_sql_literal, PERSON_FIELDS)),
        lit(INSERT_SUFFIX),
    )
