"""Upserts from the log into the relational person table, whose column types are narrower than the message schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    octet_length,
    struct,
    when,
)

from zonalog.functions import json_text
from zonalog.functions.basics import any_of
from zonalog.operators.decoding import normalize, payload_text
from zonalog.operators.joining import broadcast_if_small
from zonalog.operators.ordered import get_latest_per_key
from zonalog.schema import (
    MESSAGE_ORDER_COLUMNS,
    FIELDS_BY_NAME,
    FIELD_NAMES,
    MONEY_TYPE,
    PERSON_KEY,
    POSITION_COLUMNS,
    TEXT_FIELDS,
)

_INCOME_COLUMN = "ingreso_mensual"


def has_valid_person_key() -> Column:
    """Check that a record has a non-null ``demo_id`` and an ``id_persona`` above the archive default of 0."""
    return col("demo_id").isNotNull() & coalesce(col("id_persona") > 0, lit(False))


def _with_stored_income(records: DataFrame) -> DataFrame:
    """Add ``stored_income``: the income rounded to cents (half away from zero), or null on overflow.

    Incomes with more than two decimal places are re-parsed from the payload as decimals, because conversion to
    double may already have rounded them to an exact half cent.
    """
    income = col(_INCOME_COLUMN)
    rounded_income = income.try_cast(MONEY_TYPE)
    income_literal = json_text.parse_literals(
        payload_text(), [_INCOME_COLUMN], json_text.STRICT_JSON_OPTIONS
    )[_INCOME_COLUMN]
    stored_income = when(
        income.isNull() | (rounded_income == income), rounded_income
    ).otherwise(income_literal.try_cast(MONEY_TYPE))
    return records.withColumn("stored_income", stored_income)


def _overflow_conditions() -> dict[str, Column]:
    def exceeds_max_length(name: str) -> Column:
        # The cheap byte-length check short-circuits the character count for nearly all values.
        return (octet_length(name) > FIELDS_BY_NAME[name].max_length) & (
            F.length(name) > FIELDS_BY_NAME[name].max_length
        )

    income_overflows = col(_INCOME_COLUMN).isNotNull() & col("stored_income").isNull()
    return {
        **{name: exceeds_max_length(name) for name in TEXT_FIELDS},
        _INCOME_COLUMN: income_overflows,
    }


def find_oversized_fields(messages: DataFrame) -> DataFrame:
    """Return the fields of archived records that exceed the table's text length or income limits."""

    def build_violation(name: str) -> Column:
        problem, length = (
            ("overflow", lit(None).cast("int"))
            if name == _INCOME_COLUMN
            else ("too_long", F.length(name))
        )
        return struct(
            lit(name).alias("field_name"),
            lit(problem).alias("problem"),
            length.alias("text_length"),
        )

    violations = array_compact(
        array(
            *(
                when(condition, build_violation(name))
                for name, condition in _overflow_conditions().items()
            )
        )
    )
    return _with_stored_income(normalize(messages)).select(
        *POSITION_COLUMNS, inline(violations)
    )


def prepare_upserts(messages: DataFrame) -> DataFrame:
    """Return the latest valid change per person, cast to the table's types, along with all rejected messages.

    ``set_aside`` is null for valid changes. For rejected messages it holds the validation failure reason,
    'no_key' or 'does_not_fit', and the raw key and value are retained.
    """
    is_oversized = any_of(_overflow_conditions().values())
    rejection_reason = coalesce(
        "reason",
        when(~has_valid_person_key(), "no_key").when(is_oversized, "does_not_fit"),
    )
    validated_df = _with_stored_income(normalize(messages)).withColumn(
        "set_aside", rejection_reason
    )
    is_rejected = col("set_aside").isNotNull()
    changes = validated_df.withColumns(
        {
            "id_persona": col("id_persona").cast("long"),
            _INCOME_COLUMN: col("stored_income"),
            **{name: when(is_rejected, col(name)) for name in ("msg_key", "msg_value")},
        }
    )
    # Rejected rows get a unique grouping key to survive deduplication, so one pass yields valid and rejected rows.
    rejected_row_key = when(is_rejected, struct(*POSITION_COLUMNS)).alias("alone")
    columns = (
        *MESSAGE_ORDER_COLUMNS,
        "set_aside",
        "msg_key",
        "msg_value",
        *FIELD_NAMES,
    )
    return get_latest_per_key(
        changes.select(*columns, rejected_row_key),
        (*PERSON_KEY, "alone"),
        MESSAGE_ORDER_COLUMNS,
    ).drop("alone")


def merge(target: DataFrame, upserts: DataFrame) -> DataFrame:
    """Upsert records into ``target`` by person key and label every output row with ``merge_action``.

    An upsert replaces all target rows with the same key. ``upserts`` is read several times and should be materialized.
    """
    join_keys = list(PERSON_KEY)
    # Join the wide rows against only the keys present on both sides, which are usually few.
    matched_keys = broadcast_if_small(
        target.select(*join_keys)
        .distinct()
        .join(upserts, join_keys, "left_semi")
        .withColumn("is_shared", lit(True))
    )
    unchanged_df = target.join(matched_keys, join_keys, "left_anti").withColumn(
        "merge_action", lit("kept")
    )
    action = when(col("is_shared"), "updated").otherwise("inserted")
    upserted_df = upserts.join(matched_keys, join_keys, "left").withColumn(
        "merge_action", action
    )
    return unchanged_df.select(*FIELD_NAMES, "merge_action").unionByName(
        upserted_df.select(*FIELD_NAMES, "merge_action")
    )
