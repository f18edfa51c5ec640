"""Repair of messages whose numeric or boolean fields were sent with the wrong JSON type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    substr,
    to_json,
    when,
)

from zonalog.functions import json_text
from zonalog.functions.basics import all_of
from zonalog.functions.literals import (
    BOOLEAN_PATTERN,
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    cast_if_matches,
)
from zonalog.operators.decoding import (
    WRONG_TYPE,
    with_columns_evaluated_once,
    payload_text,
)
from zonalog.schema import FIELDS_BY_NAME, NON_TEXT_FIELDS

_QUOTED_FORMS = {
    "int": INTEGER_PATTERN,
    "double": DECIMAL_PATTERN,
    "boolean": BOOLEAN_PATTERN,
}


def _coerce_literal(literal: Column, field_name: str) -> Column:
    """Cast a quoted number or boolean, or 1 or 0 for ``activo``, to the field's type. Return null otherwise."""
    spark_type = FIELDS_BY_NAME[field_name].type
    variant_type = schema_of_variant(literal)
    text = literal.try_cast("string")
    unquoted = when(
        variant_type == "STRING",
        cast_if_matches(text, _QUOTED_FORMS[spark_type], spark_type),
    )
    return (
        unquoted.when(
            variant_type == "BIGINT", cast_if_matches(text, "[01]", spark_type)
        )
        if field_name == "activo"
        else unquoted
    )


def repair_type_errors(quarantine: DataFrame) -> DataFrame:
    """Attempt to repair messages that were quarantined for a type mismatch.

    Add the numeric and boolean fields, a ``repaired`` flag that is true if every mismatched field could be
    coerced, and ``repaired_value`` for repaired messages. That value is the original JSON object with the coerced
    fields appended. All other content is preserved byte for byte, and the result passes validation because the
    last occurrence of a duplicate key takes precedence.
    """
    parsed = json_text.parse_literals(
        payload_text(), NON_TEXT_FIELDS, json_text.STRICT_JSON_OPTIONS
    )
    type_errors_df = quarantine.filter(col("reason") == WRONG_TYPE).withColumn(
        "_literals", parsed
    )
    literals = {name: col(f"_literals.{name}") for name in NON_TEXT_FIELDS}
    is_mismatched = {
        name: json_text.has_type_mismatch(literal, name)
        for name, literal in literals.items()
    }
    coerced_values = {
        name: when(is_mismatched[name], _coerce_literal(literal, name))
        for name, literal in literals.items()
    }

    all_coerced = all_of(
        ~is_mismatched[name] | coerced_values[name].isNotNull()
        for name in NON_TEXT_FIELDS
    )
    corrections = to_json(
        struct(*(value.alias(name) for name, value in coerced_values.items())),
        {"ignoreNullFields": "true"},
    )
    columns = {
        "repaired": all_coerced & ~json_text.is_corrupt_record(col("_literals")),
        **{
            name: coalesce(
                json_text.literal_value(literals[name], name), coerced_values[name]
            )
            for name in NON_TEXT_FIELDS
        },
        "_corrections": corrections,
    }
    payload_prefix = regexp_replace(payload_text(), r"\}[ \t\r\n]*\z", ",")
    repaired_value = concat(payload_prefix, substr("_corrections", lit(2))).cast(
        "binary"
    )
    return (
        with_columns_evaluated_once(type_errors_df, columns)
        .withColumn("repaired_value", when(col("repaired"), repaired_value))
        .drop("_literals", "_corrections")
    )


def get_unrepaired_messages(
    quarantine: DataFrame, repair_attempts: DataFrame
) -> DataFrame:
    """Return messages that ``repair_type_errors`` could not repair, plus those quarantined for other reasons."""
    failed_repairs = repair_attempts.filter(~col("repaired")).select(
        *quarantine.columns
    )
    return quarantine.filter(col("reason") != WRONG_TYPE).union(failed_repairs)
