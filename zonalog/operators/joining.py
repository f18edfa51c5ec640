"""Join and union helpers, including joins against lookup tables whose size is only known at runtime."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from zonalog.functions.basics import all_of, ceil_div, zero_if_null
from zonalog.workspace import checkpoint

BROADCAST_LIMIT_SETTING = "spark.zonalog.broadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 2**20
_ROW_OVERHEAD_BYTES = 64
HOT_KEY_SETTING = "spark.zonalog.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 200_000


def _estimated_size_bytes(df: DataFrame) -> Column:
    value_bytes = (
        zero_if_null(octet_length(col(name).cast("string"))) for name in df.columns
    )
    return zero_if_null(F.sum(sum(value_bytes, _ROW_OVERHEAD_BYTES)))


def _can_broadcast(df: DataFrame, size_bytes: int) -> bool:
    return size_bytes <= int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a join's smaller side and hint a broadcast if it is within the size limit, else a sort-merge join."""
    checkpointed_df = checkpoint(df)
    size_bytes = checkpointed_df.agg(_estimated_size_bytes(checkpointed_df)).first()[0]
    return (
        broadcast(checkpointed_df)
        if _can_broadcast(checkpointed_df, size_bytes)
        else checkpointed_df.hint("merge")
    )


def join_null_safe(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns of ``df``."""
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame with a lookup table, by broadcast if the lookup is small, else by shuffle.

    Adaptive query execution splits a skewed partition only if no operator before or after the join shares its
    partitioning. The checkpoint prevents that upstream, and the null-safe join keys prevent it downstream.
    """
    return join_null_safe(df, broadcast_if_small(lookup_df), keys, how)


def join_semi(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep the rows whose key appears in ``keys_df``, which is scanned twice and may contain duplicates.

    A small key set is broadcast as is. A large one is deduplicated first, so that no task gets all copies of a key.
    """
    size_bytes = keys_df.agg(_estimated_size_bytes(keys_df)).first()[0]
    return df.join(
        (
            broadcast(keys_df)
            if _can_broadcast(keys_df, size_bytes)
            else keys_df.distinct()
        ),
        keys_df.columns,
        "semi",
    )


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_source: Column,
    how: str = "inner",
    *,
    sizes: Column | None = None,
    census: DataFrame | None = None,
) -> DataFrame:
    """Join with a large lookup, salting hot keys to limit each task to about ``spark.zonalog.hotKeyRows`` rows per key.

    A hot key's rows are salted by a hash of ``salt_source``, which must vary among them, and only the lookup rows of
    hot keys are replicated. ``how`` must be inner or left. Keys are counted first, so ``df`` is scanned twice, unless
    the lookup has one row per key and supplies the row counts as ``sizes``. Such a lookup is broadcast if it is small.
    If ``df`` is expensive, pass a cheaper ``census`` DataFrame to count instead, with each key at least as frequent.
    """
    hot_key_threshold = get_hot_key_threshold(df.sparkSession)
    if sizes is None:
        census = df if census is None else census
        salt_counts_df = census.groupBy(*keys).agg(
            ceil_div(count("*"), hot_key_threshold).alias("_salts")
        )
    else:
        lookup_df = checkpoint(lookup_df)
        size_bytes, max_rows_per_key = lookup_df.agg(
            _estimated_size_bytes(lookup_df), zero_if_null(F.max(sizes))
        ).first()
        if _can_broadcast(lookup_df, size_bytes):
            return df.join(broadcast(lookup_df), list(keys), how)
        if max_rows_per_key <= hot_key_threshold:
            return df.join(lookup_df, list(keys), how)
        salt_counts_df = lookup_df.select(
            *keys, ceil_div(sizes, hot_key_threshold).alias("_salts")
        )
    hot_keys_df = broadcast_if_small(salt_counts_df.filter(col("_salts") > 1))
    num_salts = coalesce("_salts", lit(1))
    salted_df = join_null_safe(df, hot_keys_df, keys, "left").withColumn(
        "_salt", pmod(xxhash64(salt_source), num_salts)
    )
    replicated_df = join_null_safe(lookup_df, hot_keys_df, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
