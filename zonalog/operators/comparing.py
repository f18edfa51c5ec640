"""Compare two large multisets (bags) of strings that are expected to be equal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, greatest, lit, pmod

from zonalog.functions.basics import DIGEST_COLUMNS, digest, zero_if_null
from zonalog.operators.joining import union_by_name
from zonalog.workspace import settled, stage

_NUM_BUCKETS = 4096


@settled
def compare_bags(expected: DataFrame, found: DataFrame, bag: str) -> DataFrame:
    """Count ``expected``, ``found``, ``missing`` and ``surplus`` rows per value of the low-cardinality ``bag`` column.

    Rows are compared by a 128-bit hash of their ``value``, ignoring order and counting duplicates. The first pass
    only sums the hashes into a fixed number of buckets, so equal bags shuffle very little data. The second pass
    compares individual hashes, but only in the buckets whose counts or checksums differ.
    """
    hash_high, hash_low = map(col, DIGEST_COLUMNS)
    sign = col("sign")
    sides = (
        df.select(bag, *digest(["value"]), lit(weight).alias("sign"))
        for df, weight in ((expected, 1), (found, -1))
    )
    signed = union_by_name(*sides).withColumn(
        "bucket", pmod(hash_high, lit(_NUM_BUCKETS))
    )
    checksums = stage(
        signed.groupBy(bag, "bucket").agg(
            count_if(sign > 0).alias("expected"),
            count_if(sign < 0).alias("found"),
            F.sum(hash_low.cast("decimal(19,0)") * sign).alias("balance"),
        )
    )
    counts = checksums.withColumn("lack", lit(0).cast("long"))
    mismatched_buckets = checksums.filter(
        (col("expected") != col("found")) | (col("balance") != 0)
    ).select(bag, "bucket")
    if not mismatched_buckets.isEmpty():
        # Safe to broadcast because the number of buckets is fixed.
        candidates = signed.join(broadcast(mismatched_buckets), [bag, "bucket"], "semi")
        counts = union_by_name(
            counts,
            candidates.groupBy(bag, *DIGEST_COLUMNS).agg(F.sum(sign).alias("lack")),
        )
    return counts.groupBy(bag).agg(
        *(zero_if_null(F.sum(name)).alias(name) for name in ("expected", "found")),
        F.sum(greatest(col("lack"), lit(0))).alias("missing"),
        F.sum(greatest(-col("lack"), lit(0))).alias("surplus"),
    )
