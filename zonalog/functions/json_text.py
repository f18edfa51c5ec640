"""JSON parsing and serialization for person records.

``from_json`` with the record schema is fast and correct for typical input. However, it cannot report which field had
a type mismatch, keeps an earlier value when the last duplicate of a key has the wrong type, accepts the string "NaN"
as a number, continues past some syntax errors and ignores any text after the object. ``needs_reparse`` and
``may_have_trailing_text`` flag the few affected inputs, and the other functions validate and reparse them.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from zonalog.functions.basics import all_of, evaluate_once
from zonalog.functions.money import finite_or_null
from zonalog.functions.text import trim_bytes
from zonalog.schema import FIELDS_BY_NAME, FIELD_NAMES, person_schema

LENIENT_JSON_OPTIONS = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "true"}
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_CORRUPT_RECORD_COL = "_corrupt_record"
# Prefixes of the ``schema_of_variant`` result for the JSON literals that each Spark type accepts.
_LITERAL_TYPE_PREFIXES = {
    "int": ("BIG",),
    "double": ("BIG", "DEC", "DOU"),
    "boolean": ("BOO",),
}


def _with_corrupt_field(json_options: Mapping[str, str]) -> dict[str, str]:
    return {**json_options, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COL}


def parse_fields(
    text: Column,
    names: Sequence[str],
    json_options: Mapping[str, str],
    **type_overrides: str,
) -> Column:
    """Parse the named fields into a struct, with a corrupt-record field that is set on parse errors."""
    schema = ", ".join(
        filter(
            None,
            [person_schema(names, **type_overrides), f"{_CORRUPT_RECORD_COL} string"],
        )
    )
    return from_json(text, schema, _with_corrupt_field(json_options))


def is_corrupt_record(parsed: Column) -> Column:
    return parsed[_CORRUPT_RECORD_COL].isNotNull()


def needs_reparse(parsed: Column, names: Sequence[str]) -> Column:
    """Return whether a ``parse_fields`` result may be incorrect and must be reparsed."""
    is_suspect = parsed.isNull() | is_corrupt_record(parsed)
    if "ingreso_mensual" in names:
        income = parsed["ingreso_mensual"]
        is_suspect |= income.isNotNull() & finite_or_null(income).isNull()
    return is_suspect


def may_have_trailing_text(text: Column) -> Column:
    """Return whether a closing brace occurs before the last byte. If not, the object has no trailing text."""
    return trim_bytes(text, 0, 1).contains("}")


def parse_literals(
    text: Column, names: Sequence[str], json_options: Mapping[str, str]
) -> Column:
    """Parse the named fields into a struct of variants, preserving each literal's JSON type."""
    return parse_fields(text, names, json_options, **dict.fromkeys(names, "variant"))


def literal_value(literal: Column, field_name: str) -> Column:
    """Cast a variant literal to the field's type, returning null on a type mismatch or an out-of-range value."""
    spark_type = FIELDS_BY_NAME[field_name].type
    type_prefix = substring(schema_of_variant(literal), 1, 3)
    return when(
        type_prefix.isin(*_LITERAL_TYPE_PREFIXES[spark_type]),
        literal.try_cast(spark_type),
    )


def has_type_mismatch(literal: Column, field_name: str) -> Column:
    """Return whether a literal is present and non-null but is not a valid value of the field's type."""
    return (
        literal.isNotNull()
        & ~is_variant_null(literal)
        & literal_value(literal, field_name).isNull()
    )


def _parse_single_value(text: Column, spark_type: str) -> Column:
    """Parse text that must be exactly one strict JSON value, ignoring whitespace, into a one-element array.

    The parser stops after the first value, so the text is wrapped in an array between two sentinels. Both end up at
    the expected indexes only if the text is a single value. The sentinel holds a hash of the text, so the text
    cannot contain it.
    """
    text_hash = xxhash64(text).cast("string")
    sentinel = concat(lit('{"seal":'), text_hash, lit("}"))
    wrapped = concat(
        lit('{"items":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )
    parsed = from_json(
        wrapped,
        f"items array<{spark_type}>, {_CORRUPT_RECORD_COL} string",
        _with_corrupt_field(STRICT_JSON_OPTIONS),
    )

    def extract_value(result: Column) -> Column:
        items = result["items"]
        has_sentinels = all_of(
            get(items, index).cast("string").contains(text_hash) for index in (0, 2)
        )
        return when(
            ~is_corrupt_record(result) & (array_size(items) == 3) & has_sentinels,
            F.slice(items, 2, 1),
        )

    return evaluate_once(parsed, extract_value)


def is_single_json_value(text: Column) -> Column:
    return _parse_single_value(text, "string").isNotNull()


def object_members(text: Column) -> Column:
    """Parse one strict JSON object into a string map of its top-level keys, keeping duplicates; null otherwise."""
    map_type = "map<string, string>"
    # Parse errors can only be detected for struct fields, so wrap the object in a struct.
    wrapped = concat(lit('{"members":'), text, lit("}"))
    parsed = from_json(
        wrapped,
        f"members {map_type}, {_CORRUPT_RECORD_COL} string",
        _with_corrupt_field(STRICT_JSON_OPTIONS),
    )
    fast_path_members = evaluate_once(
        parsed, lambda result: when(~is_corrupt_record(result), result["members"])
    )
    use_fast_path = (
        text.startswith("{") & text.endswith("}") & ~may_have_trailing_text(text)
    )
    return when(use_fast_path, fast_path_members).otherwise(
        get(_parse_single_value(text, map_type), 0)
    )


def starts_with_object(text: Column, json_options: Mapping[str, str]) -> Column:
    """Return whether text starts with a complete JSON object. With no fields requested, the parser skips no errors."""
    return evaluate_once(
        parse_fields(text, (), json_options),
        lambda parsed: parsed.isNotNull() & ~is_corrupt_record(parsed),
    )


def record_json(names: Sequence[str] = FIELD_NAMES) -> Column:
    """Serialize the named columns as a single-line JSON object, keeping nulls and leaving non-ASCII text unescaped."""
    text = to_json(struct(*names), {"ignoreNullFields": "false"})
    if "ingreso_mensual" not in names:
        return text
    # A number that overflows a double is parsed as infinity, which Spark would serialize as a string.
    with_numeric_infinity = regexp_replace(
        text, '("ingreso_mensual":)"(-?)Infinity"', "$1$21e999"
    )
    return when(
        F.abs("ingreso_mensual").cast("double") == float("inf"), with_numeric_infinity
    ).otherwise(text)
