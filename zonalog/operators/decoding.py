"""Message decoding in two modes: lenient for analytics, strict for archives.

Lenient mode keeps every message and sets fields that cannot be parsed as their type to null. Strict mode either
rejects a message with a reason, or accepts it in full and fills in defaults for missing keys. Parsing is the main
cost of most jobs, so each function takes the fields that its caller needs and skips the rest.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    inline,
    is_valid_utf8,
    isnull,
    json_object_keys,
    lit,
    octet_length,
    struct,
    when,
)

from zonalog.functions import json_text
from zonalog.functions.basics import any_of, evaluate_once
from zonalog.schema import FIELDS_BY_NAME, FIELD_NAMES, NON_TEXT_FIELDS
from zonalog.vocabulary import DEFAULT_LABEL, ZONE_TOPICS

NO_VALUE = "no_value"
BAD_UTF8 = "bad_utf8"
BAD_JSON = "bad_json"
NOT_OBJECT = "not_object"
WRONG_TYPE = "wrong_type"


def payload_text() -> Column:
    return col("msg_value").cast("string")


def value_bytes() -> Column:
    return octet_length("msg_value")


def in_topics(messages: DataFrame, topics: Sequence[str] = ZONE_TOPICS) -> DataFrame:
    """Filter messages to the given topics, keeping duplicates."""
    return messages.filter(col("topic").isin(*topics))


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns so that each is evaluated only once.

    Predicate pushdown inlines projected expressions into the filter, which would reparse the text for every
    reference. Spark cannot push such a filter below a generator.
    """
    struct_df = df.withColumn(
        "_values", struct(*(value.alias(name) for name, value in columns.items()))
    )
    return struct_df.select(*df.columns, inline(array("_values")))


def decode(messages: DataFrame, fields: Sequence[str] = FIELD_NAMES) -> DataFrame:
    """Parse each message value leniently and add the requested fields as columns.

    Single quotes, unquoted NaN and trailing text are tolerated. Missing or mistyped fields are null, and all
    fields are null if the value contains no complete object. For duplicate keys, the last value is used.
    """
    text = payload_text()
    json_options = json_text.LENIENT_JSON_OPTIONS
    parsed_fields = {name: col(f"_parsed.{name}") for name in fields}
    non_text_fields = [name for name in fields if name in NON_TEXT_FIELDS]

    def merge_reparsed_fields(literals: Column) -> Column:
        reparsed_fields = {
            name: json_text.literal_value(literals[name], name)
            for name in non_text_fields
        }
        return struct(
            *(
                value.alias(name)
                for name, value in (parsed_fields | reparsed_fields).items()
            )
        )

    record = when(
        ~json_text.needs_reparse(col("_parsed"), fields),
        struct(*parsed_fields.values()),
    ).when(
        json_text.starts_with_object(text, json_options),
        evaluate_once(
            json_text.parse_literals(text, non_text_fields, json_options),
            merge_reparsed_fields,
        ),
    )
    parsed_df = messages.withColumn(
        "_parsed", json_text.parse_fields(text, fields, json_options)
    )
    return with_columns_evaluated_once(parsed_df, {"_record": record}).select(
        *messages.columns, "_record.*"
    )


def _with_validated_fields(
    df: DataFrame, text: Column, fields: Sequence[str], record: Column
) -> DataFrame:
    """Add ``reason`` and, where it is null, the fields of ``record``, a struct built from ``_parsed``."""
    json_options = json_text.STRICT_JSON_OPTIONS
    fields_to_parse = [
        name for name in FIELD_NAMES if name in fields or name in NON_TEXT_FIELDS
    ]

    def has_type_error(literals: Column) -> Column:
        has_mismatch = any_of(
            json_text.has_type_mismatch(literals[name], name)
            for name in NON_TEXT_FIELDS
        )
        return has_mismatch | json_text.is_corrupt_record(literals)

    needs_full_validation = json_text.needs_reparse(
        col("_parsed"), fields_to_parse
    ) | json_text.may_have_trailing_text(text)
    reason = (
        when(text.isNull() | (text == ""), NO_VALUE)
        .when(~is_valid_utf8(text), BAD_UTF8)
        .when(~needs_full_validation, None)
        .when(~json_text.is_single_json_value(text), BAD_JSON)
        .when(~json_text.starts_with_object(text, json_options), NOT_OBJECT)
        .when(
            evaluate_once(
                json_text.parse_literals(text, NON_TEXT_FIELDS, json_options),
                has_type_error,
            ),
            WRONG_TYPE,
        )
    )
    validated_df = df.withColumn(
        "_parsed", json_text.parse_fields(text, fields_to_parse, json_options)
    ).withColumn("_reason", reason)
    columns = {"reason": col("_reason")}
    if fields:
        columns["_record"] = when(isnull("_reason"), record)
    return with_columns_evaluated_once(validated_df, columns).select(
        *df.columns, "reason", *(f"_record.{name}" for name in fields)
    )


def validate(
    messages: DataFrame, fields: Sequence[str] = FIELD_NAMES, text: Column | None = None
) -> DataFrame:
    """Parse each message value (or ``text``) strictly and add ``reason`` and the requested fields.

    ``reason`` is null if the value is exactly one standard UTF-8 JSON object whose numeric and boolean fields have
    the right types. Otherwise it names the first failed check. The fields of a rejected message are null.
    """
    return _with_validated_fields(
        messages, payload_text() if text is None else text, fields, col("_parsed")
    )


def _default_value(name: str, label: str | None) -> Column:
    if name == "demo_id":
        return lit(label)
    if name in ("topic_destino", "zona"):
        return col("topic")
    return (
        lit("")
        if FIELDS_BY_NAME[name].is_text
        else lit(0).cast(FIELDS_BY_NAME[name].type)
    )


def normalize(
    messages: DataFrame,
    fields: Sequence[str] = FIELD_NAMES,
    label: str | None = DEFAULT_LABEL,
) -> DataFrame:
    """Validate messages and fill in defaults for the missing keys of accepted ones.

    The defaults are ``label`` for demo_id, the message's topic for topic_destino and zona, and otherwise 0,
    false or an empty string. Explicit nulls are preserved.
    """
    parsed_fields = {name: col(f"_parsed.{name}") for name in fields}

    def fill_defaults(keys: Column) -> Column:
        return struct(
            *(
                when(array_contains(keys, name), value)
                .otherwise(_default_value(name, label))
                .alias(name)
                for name, value in parsed_fields.items()
            )
        )

    # Listing the keys requires a second parse, so only do it for messages with a null field.
    has_null = any_of(value.isNull() for value in parsed_fields.values())
    record = when(
        has_null, evaluate_once(json_object_keys(payload_text()), fill_defaults)
    ).otherwise(struct(*parsed_fields.values()))
    return _with_validated_fields(messages, payload_text(), fields, record)


def is_key_missing(name: str) -> Column:
    """Check whether a validated message was accepted without the given key. An explicit null counts as present."""
    is_absent = ~array_contains(json_object_keys(payload_text()), name)
    return when(col(name).isNotNull() | col("reason").isNotNull(), False).otherwise(
        is_absent
    )


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(col("reason").isNull()).drop("reason")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(col("reason").isNotNull())
