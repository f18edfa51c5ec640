"""Demographic reports on the person table. Strings are grouped exactly as stored, and nulls form their own group."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    covar_pop,
    desc,
    greatest,
    grouping_id,
    least,
    lit,
    pmod,
    row_number,
    sqrt,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from zonalog.functions.basics import DIGEST_COLUMNS, all_of, digest
from zonalog.functions.money import to_cents, income_bucket, mean_amount
from zonalog.functions.times import parse_timestamp
from zonalog.operators.joining import join_lookup, join_null_safe
from zonalog.operators.quantiles import exact_quantiles
from zonalog.schema import FIELD_NAMES, PERSON_KEY

_AGE_BANDS = ((18, 24), (25, 34), (35, 44), (45, 54), (55, 65))
_EARNER_BUCKETS_PER_PLACE = 32


def _income() -> Column:
    return col("ingreso_mensual")


def income_cube(people: DataFrame) -> DataFrame:
    """Compute headcounts and mean income for every combination of zone, state and occupation, with all subtotals.

    ``rolled_up`` is the grouping ID: a bitmask of 4, 2 and 1 for the respective dimensions that are rolled up.
    Rows are pre-aggregated because cubing them directly would multiply them by eight.
    """
    dimensions = ("zona", "estado", "ocupacion")
    counts = {
        "records": F.count("*"),
        "total_personas": F.count("id_persona"),
        "active_records": count_if("activo"),
    }
    preaggregated_df = people.groupBy(*dimensions).agg(
        *(count.alias(name) for name, count in counts.items()),
        F.sum(to_cents(_income())).alias("cents"),
        F.count(_income()).alias("incomes"),
    )
    cube_df = preaggregated_df.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *(F.sum(name).alias(name) for name in counts),
        (try_divide(F.sum("cents"), F.sum("incomes")) / 100).alias("promedio_ingreso"),
    )
    return cube_df.select("rolled_up", *dimensions, *counts, "promedio_ingreso")


def income_percentiles(people: DataFrame) -> DataFrame:
    """Compute the minimum, maximum and exact percentiles of positive incomes per state, without interpolation."""
    quantiles = {
        "lowest": Fraction(0),
        **{f"p{n}": Fraction(n, 100) for n in (10, 50, 90, 99)},
        "highest": Fraction(1),
    }
    earners_df = people.filter(_income() > 0)
    quantiles_df = exact_quantiles(
        earners_df, ["estado"], "ingreso_mensual", income_bucket(_income()), quantiles
    )
    return quantiles_df.withColumnRenamed("values", "incomes")


def top_earners(people: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top N active earners per state, ranked by each person's maximum income in that state.

    A first pass computes the maximum income per hash bucket of people. Buckets hold disjoint sets of people, so the
    Nth highest maximum is a lower bound for rank N, and only rows at or above it are shuffled.
    """
    active_df = people.filter("activo").dropna(subset=[*PERSON_KEY, "ingreso_mensual"])
    bucket = pmod(F.hash(*PERSON_KEY), lit(top_n * _EARNER_BUCKETS_PER_PLACE))
    bucket_rank = row_number().over(Window.partitionBy("estado").orderBy(desc("floor")))
    lower_bounds_df = (
        active_df.groupBy("estado", bucket)
        .agg(F.max(_income()).alias("floor"))
        .withColumn("place", bucket_rank)
        .filter(col("place") == top_n)
        .select("estado", "floor")
    )
    candidates_df = join_lookup(active_df, lower_bounds_df, ["estado"], "left").filter(
        col("floor").isNull() | (_income() >= col("floor"))
    )
    max_income_df = candidates_df.groupBy("estado", *PERSON_KEY).agg(
        F.max(_income()).alias("ingreso_mensual")
    )
    rank = row_number().over(
        Window.partitionBy("estado").orderBy(_income().desc(), *PERSON_KEY)
    )
    return max_income_df.select(
        "estado", rank.alias("place"), *PERSON_KEY, _income()
    ).filter(col("place") <= top_n)


def age_gender_profile(people: DataFrame) -> DataFrame:
    """Count each zone's records by age band and gender, with the band's share of the zone and its active share."""
    band_labels = (
        when(col("edad").between(low, high), f"{low}-{high}")
        for low, high in _AGE_BANDS
    )
    counts_df = people.groupBy(
        "zona", coalesce(*band_labels, lit("other")).alias("age_band")
    ).agg(
        F.count("*").alias("rows"),
        count_if(col("genero") == "M").alias("men"),
        count_if(col("genero") == "F").alias("women"),
        try_divide(count_if("activo"), F.count("activo")).alias("active_share"),
    )
    return counts_df.select(
        "zona",
        "age_band",
        "men",
        "women",
        (col("rows") - col("men") - col("women")).alias("unstated"),
        (col("rows") / F.sum("rows").over(Window.partitionBy("zona"))).alias(
            "zone_share"
        ),
        "active_share",
    )


def income_gap_by_gender(people: DataFrame) -> DataFrame:
    """Compare women's and men's mean positive income by occupation and education level."""
    is_man = col("genero") == "M"
    is_woman = col("genero") == "F"
    stats_df = (
        people.filter((is_man | is_woman) & (_income() > 0))
        .groupBy("ocupacion", "nivel_estudios")
        .agg(
            count_if(is_man).alias("men"),
            count_if(is_woman).alias("women"),
            mean_amount(when(is_man, _income())).alias("men_mean"),
            mean_amount(when(is_woman, _income())).alias("women_mean"),
        )
    )
    return stats_df.withColumn("income_ratio", col("women_mean") / col("men_mean"))


def income_correlations(people: DataFrame) -> DataFrame:
    """Compute, per occupation, the correlation of income with age and tenure, and its regression slope on tenure.

    Rows with a null or non-positive input, such as a default zero, are excluded. Statistics that are undefined
    because of zero variance are null.
    """
    income = _income().cast("double")
    age = col("edad")
    tenure = col("antiguedad_anos")

    def has_variance(value: Column) -> Column:
        return F.min(value) < F.max(value)

    def correlate_with_income(other: Column) -> Column:
        stddev_product = sqrt(var_pop(income) * var_pop(other))
        clamped_corr = greatest(
            least(try_divide(covar_pop(income, other), stddev_product), lit(1.0)),
            lit(-1.0),
        )
        return when(has_variance(income) & has_variance(other), clamped_corr)

    slope = when(
        has_variance(income), try_divide(covar_pop(income, tenure), var_pop(tenure))
    ).otherwise(0.0)
    return (
        people.filter(all_of(value > 0 for value in (_income(), age, tenure)))
        .groupBy("ocupacion")
        .agg(
            F.count("*").alias("records"),
            correlate_with_income(age).alias("corr_age"),
            correlate_with_income(tenure).alias("corr_tenure"),
            when(has_variance(tenure), slope).alias("income_per_year"),
        )
    )


def daily_registrations(people: DataFrame) -> DataFrame:
    """Count distinct rows with a valid registration time per zone and day, with rolling 7-day and running totals."""
    reg_date = parse_timestamp(col("fecha_registro")).cast("date").alias("reg_date")
    deduplicated_df = people.select("zona", reg_date, *digest(FIELD_NAMES)).distinct()
    daily_counts_df = deduplicated_df.groupBy("zona", "reg_date").agg(
        F.count("reg_date").alias("registrations")
    )
    date_window = Window.partitionBy("zona").orderBy(unix_date("reg_date"))
    return daily_counts_df.filter(col("registrations") > 0).withColumns(
        {
            "last_7_days": F.sum("registrations").over(
                date_window.rangeBetween(-6, Window.currentRow)
            ),
            "running_total": F.sum("registrations").over(date_window),
        }
    )


def stratified_sample(
    people: DataFrame, rows_per_state: int = 100, seed: int = 0
) -> DataFrame:
    """Sample up to ``rows_per_state`` distinct rows per state, each with its sampling weight.

    The rows with the lowest seeded content hash are selected, so the sample does not depend on input order or
    partitioning. Only hashes are shuffled to find them, and each task emits only its own lowest hashes, so a
    large state is never collected in one task. A second scan then retrieves the full rows.
    """
    hashed_df = people.select(*FIELD_NAMES, *digest(FIELD_NAMES, seed))
    distinct_hashes_df = hashed_df.select("estado", *DIGEST_COLUMNS).distinct()
    hash_rank = row_number().over(Window.partitionBy("estado").orderBy(*DIGEST_COLUMNS))
    sampled_hashes_df = distinct_hashes_df.withColumn("draw", hash_rank).filter(
        col("draw") <= rows_per_state
    )
    stratum_sizes_df = distinct_hashes_df.groupBy("estado").agg(
        F.count("*").alias("stratum_rows")
    )
    sample_lookup_df = join_null_safe(
        sampled_hashes_df, stratum_sizes_df, ["estado"]
    ).select(*DIGEST_COLUMNS, "stratum_rows")
    weight = col("stratum_rows") / least("stratum_rows", lit(rows_per_state))
    return (
        join_lookup(hashed_df, sample_lookup_df, DIGEST_COLUMNS)
        .select(*FIELD_NAMES, "stratum_rows", weight.alias("weight"))
        .distinct()
    )
