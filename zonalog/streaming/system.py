"""End-to-end pipeline: publish records, then archive and analyze the published messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, lit

from zonalog.functions.basics import map_of, zero_if_null
from zonalog.operators.joining import union_by_name
from zonalog.sources.logs import EARLIEST, MessageLog
from zonalog.streaming.analytics import ZONE_RESULT, LiveAnalytics
from zonalog.streaming.archiver import Archive, Subscriber
from zonalog.streaming.producer import publish
from zonalog.streaming.running import await_queries


def publish_archive_analyze(
    records: DataFrame, log: MessageLog, folder: str, subscriber: Subscriber
) -> DataFrame:
    """Run the producer, archiver and live analytics on an empty log, and return their record counts per zone topic.

    The archiver and the live analytics consume the log independently and concurrently. ``sent`` should equal
    ``archived`` plus ``rejected``, and ``counted`` should equal ``archived``.
    """
    spark = records.sparkSession
    sent_counts = publish(records, log, f"{folder}/unroutable").sent_by_topic
    archive = Archive(spark, f"{folder}/archives", subscriber)
    analytics = LiveAnalytics.subscribe(log, f"{folder}/live", start=EARLIEST)
    await_queries(archive.subscribe(log, EARLIEST), *analytics.start())

    counts_df = union_by_name(
        spark.range(1).select(explode(map_of(sent_counts)).alias("topic", "sent")),
        archive.records().select("topic", lit(1).alias("archived"), "ingreso_mensual"),
        archive.quarantine().select("topic", lit(1).alias("rejected")),
        analytics.tables[ZONE_RESULT]
        .read()
        .select(
            col("topic_destino").alias("topic"), col("total_registros").alias("counted")
        ),
    )
    return (
        counts_df.filter(col("topic").isin(*sent_counts))
        .groupBy("topic")
        .agg(
            *(
                zero_if_null(F.sum(name)).alias(name)
                for name in ("sent", "archived", "rejected", "counted")
            ),
            avg("ingreso_mensual").alias("archived_mean_income"),
        )
    )
