"""Data quality checks and cleaning for the person table, which enforces no keys or constraints."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lit,
    map_from_arrays,
    struct,
    when,
)

from zonalog.functions.basics import array_of, digest, zero_if_null
from zonalog.functions.money import income_bucket
from zonalog.functions.text import canonicalize_value
from zonalog.functions.times import parse_timestamp
from zonalog.operators.joining import join_lookup
from zonalog.operators.quantiles import exact_quantiles
from zonalog.schema import FIELD_NAMES, PERSON_KEY
from zonalog.vocabulary import CATEGORIES, RANGES, ZONE_BY_TOPIC, ZONE_TOPICS, ZONES
from zonalog.workspace import checkpoint


def in_range(name: str) -> Column:
    """Check that a numeric field is within the range a producer can emit."""
    return col(name).between(*RANGES[name])


def _domain_rules() -> dict[str, Column]:
    """Return a validity condition for each checked field. A condition evaluates to null when its field is null."""
    registered_at = col("fecha_registro")
    return {
        "id_persona": col("id_persona") >= 1,
        "topic_destino": col("topic_destino").isin(*ZONE_TOPICS),
        "zona": col("zona").isin(*ZONES),
        **{name: col(name).isin(*values) for name, values in CATEGORIES.items()},
        **{name: in_range(name) for name in RANGES},
        "fecha_registro": when(
            registered_at.isNotNull(), parse_timestamp(registered_at).isNotNull()
        ),
    }


def find_domain_violations(people: DataFrame) -> DataFrame:
    """Return the rows that violate a domain rule, with their ``failed_fields``. Nulls count as violations."""
    rules = _domain_rules()
    checks = {name: coalesce(rule, lit(False)) for name, rule in rules.items()}
    failed_fields = array_compact(
        array(*(when(~is_valid, name) for name, is_valid in checks.items()))
    )
    return people.filter(array_contains(array(*checks.values()), False)).withColumn(
        "failed_fields", failed_fields
    )


def domain_report(violations: DataFrame, total_rows: int) -> DataFrame:
    """Count null, valid and invalid values per checked field, given the violations in a table of ``total_rows`` rows."""
    field_names = list(_domain_rules())
    values_by_field = map_from_arrays(
        array_of(field_names),
        array(*(col(name).cast("string") for name in field_names)),
    )
    failures = (
        violations.select("*", explode("failed_fields").alias("field_name"))
        .groupBy("field_name", values_by_field[col("field_name")].alias("value"))
        .agg(count("*").alias("rows"))
    )
    checked_fields = violations.sparkSession.range(1).select(
        explode(array_of(field_names)).alias("field_name")
    )
    null_count = zero_if_null(F.sum(when(col("value").isNull(), col("rows"))))
    failure_count = zero_if_null(F.sum("rows"))
    return (
        failures.unionByName(checked_fields, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            null_count.alias("null_values"),
            (total_rows - failure_count).alias("valid_values"),
            (failure_count - null_count).alias("invalid_values"),
            count("value").alias("distinct_invalid"),
        )
    )


def id_reuse(people: DataFrame) -> DataFrame:
    """Classify each duplicate key as a replay (identical rows), revision (same name) or collision (different names)."""
    keyed_df = people.dropna(subset=list(PERSON_KEY))
    variants = keyed_df.groupBy(
        *PERSON_KEY, "nombre", "apellido", *digest(FIELD_NAMES)
    ).agg(count("*").alias("copies"))
    key_stats = variants.groupBy(*PERSON_KEY).agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("variants"),
        count_distinct(struct("nombre", "apellido")).alias("distinct_names"),
    )
    has_single_variant = col("variants") == 1
    has_single_name = col("distinct_names") == 1
    duplicate_kind = (
        when(has_single_variant, "replay")
        .when(has_single_name, "revision")
        .otherwise("collision")
    )
    return key_stats.filter(col("row_count") > 1).withColumn("kind", duplicate_kind)


def standardize(people: DataFrame) -> DataFrame:
    """Deduplicate rows, canonicalize categories and parse the registration timestamp.

    Unknown categories and non-positive placeholder numbers are set to null.
    """
    return people.distinct().withColumns(
        {
            "zona": canonicalize_value(col("zona"), ZONES, synonyms=ZONE_BY_TOPIC),
            **{
                name: canonicalize_value(col(name), values)
                for name, values in CATEGORIES.items()
            },
            **{name: when(col(name) > 0, col(name)) for name in RANGES},
            "registered_at": parse_timestamp(col("fecha_registro")),
        }
    )


def run_drift(people: DataFrame) -> DataFrame:
    """Return, per ``demo_id`` and categorical field, the total variation distance from the overall distribution.

    Half the sum of the absolute differences in share equals the sum of the positive differences, so values
    that never occur for a ``demo_id`` need no rows.
    """
    unpivot_columns = ("field_name", "value")
    counts = checkpoint(
        people.unpivot("demo_id", list(CATEGORIES), *unpivot_columns)
        .groupBy("demo_id", *unpivot_columns)
        .agg(count("*").alias("rows"))
    )
    total_rows = (counts.agg(F.sum("rows")).first()[0] or 0) // len(CATEGORIES)
    overall_shares = counts.groupBy(*unpivot_columns).agg(
        (F.sum("rows") / total_rows).alias("overall_share")
    )

    row_count = F.sum("rows").over(Window.partitionBy("demo_id", "field_name"))
    shares = join_lookup(counts, overall_shares, unpivot_columns).withColumn(
        "row_count", row_count
    )
    excess_share = greatest(
        col("rows") / col("row_count") - col("overall_share"), lit(0.0)
    )
    return shares.groupBy("demo_id", "field_name", "row_count").agg(
        F.sum(excess_share).alias("distance")
    )


def income_outliers(people: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return rows whose income is more than ``iqr_multiplier`` IQRs below Q1 or above Q3 for their state and occupation."""
    group_keys = ("estado", "ocupacion")
    income = col("ingreso_mensual")
    q1 = col("q1")
    q3 = col("q3")
    quartiles = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    bounds = exact_quantiles(
        people, group_keys, "ingreso_mensual", income_bucket(income), quartiles
    ).select(
        *group_keys,
        q1,
        q3,
        (q1 - iqr_multiplier * (q3 - q1)).alias("floor"),
        (q3 + iqr_multiplier * (q3 - q1)).alias("ceiling")
    )
    side = when(income < col("floor"), "low").when(income > col("ceiling"), "high")
    joined_df = join_lookup(people.filter(income.isNotNull()), bounds, group_keys)
    return joined_df.select(
        *PERSON_KEY, *group_keys, income, q1, q3, side.alias("side")
    ).filter(col("side").isNotNull())
