"""Generate and publish producer runs in committed steps, so progress is visible and a killed job can resume."""

import logging
import threading
import time
from collections import Counter
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    timestamp_seconds,
    try_element_at,
    when,
)

from zonalog.functions.basics import array_of, ceil_div, int_div
from zonalog.functions.id_sets import count_ids, id_bitset_agg, id_word_index
from zonalog.functions.times import to_utc_ntz
from zonalog.operators.encoding import encode
from zonalog.operators.generating import generate_people, expand_runs_to_ids
from zonalog.operators.joining import join_lookup, union_by_name
from zonalog.operators.ordered import number_chunk, sum_of, with_running_totals
from zonalog.operators.sending import REPORT_INTERVAL
from zonalog.sources.folders import Folder, read_parquet
from zonalog.sources.logs import MessageLog
from zonalog.sources.manifests import Manifest, ManifestStore, batch_name
from zonalog.sources.tables import SCHEMAS
from zonalog.streaming.producer import PublishError, PublishReport
from zonalog.vocabulary import DEFAULT_LABEL, DEFAULT_RECORD_COUNT, ZONE_TOPICS, ZONES
from zonalog.workspace import run_concurrently

logger = logging.getLogger(__name__)

STEP_SETTING = "spark.zonalog.stepRecords"
_DEFAULT_STEP_RECORDS = 100_000_000
_PLAN = "plan"
_PROGRESS = "progress"
_RUNNING_TOTALS = "running_totals"
_PLAN_SCHEMA = (
    f"{SCHEMAS['producer_runs']}, reached_id bigint, starts_at bigint, ends_at bigint"
)
_PROGRESS_SCHEMA = "step bigint, run_id bigint, sent_up_to bigint, topic string, in_step bigint, sent bigint"
_RUNNING_TOTALS_SCHEMA = ", ".join(
    f"{name} bigint" for name in ("run_id", "id_persona", *ZONES)
)


def build_run_headers() -> Column:
    """Build the message headers that carry the run id, since different runs may share a label and record ids."""
    value = col("run_id").cast("string").cast("binary")
    return array(struct(lit("run_id").alias("key"), value.alias("value"))).alias(
        "headers"
    )


def extract_run_id() -> Column:
    """Parse the last ``run_id`` header, or return null. Other producers may send repeated or malformed headers."""
    run_id_headers = F.filter("headers", lambda header: header["key"] == "run_id")
    return (
        try_element_at(run_id_headers, lit(-1))["value"]
        .cast("string")
        .try_cast("long")
        .alias("run_id")
    )


def create_run(
    spark: SparkSession,
    label: str = DEFAULT_LABEL,
    count: int = DEFAULT_RECORD_COUNT,
    run_id: int | None = None,
) -> DataFrame:
    """Define a run of ``count`` records starting now. ``run_id`` seeds the data and defaults to epoch milliseconds."""
    now = time.time()
    return spark.range(1).select(
        lit(int(now * 1000) if run_id is None else run_id).cast("long").alias("run_id"),
        lit(label).alias("demo_id"),
        lit(count).cast("long").alias("total_registros"),
        to_utc_ntz(timestamp_seconds(lit(int(now)))).alias("started_at"),
    )


def _assign_run_ranges(runs: DataFrame) -> DataFrame:
    """Assign each run a global offset range ``[starts_at, ends_at)`` from the cumulative count of remaining ids."""
    reached_id = (
        greatest("reached_id", lit(0)) if "reached_id" in runs.columns else lit(0)
    )
    runs = runs.withColumn("reached_id", reached_id.cast("long"))
    remaining = greatest("total_registros", "reached_id") - col("reached_id")
    cumulative_df = with_running_totals(
        runs,
        [],
        ["run_id"],
        number_chunk(col("run_id")),
        {"ends_at": sum_of(remaining)},
    )
    return cumulative_df.withColumn("starts_at", col("ends_at") - remaining)


def _slice_runs(plan_df: DataFrame, start: int, end: int) -> DataFrame:
    """Clip the runs to the global offset range ``[start, end)``. ``began_after`` keeps the original ``reached_id``."""

    def offset_to_id(offset: Column) -> Column:
        return col("reached_id") + offset - col("starts_at")

    slice_start = greatest("starts_at", lit(start))
    slice_end = least("ends_at", lit(end))
    return plan_df.filter(slice_start < slice_end).withColumns(
        {
            "began_after": col("reached_id"),
            "reached_id": offset_to_id(slice_start),
            "total_registros": offset_to_id(slice_end),
        }
    )


def _compute_step_progress(run_slices: DataFrame, step: int) -> DataFrame:
    """Compute sent counts per run and topic from the id bounds, since ids are contiguous and routed round-robin."""

    def count_up_to(id_column: str) -> Column:
        return ceil_div(
            greatest(col(id_column) - col("turn"), lit(0)), len(ZONE_TOPICS)
        )

    return run_slices.select(
        "*", posexplode(array_of(ZONE_TOPICS)).alias("turn", "topic")
    ).select(
        lit(step).cast("long").alias("step"),
        "run_id",
        col("total_registros").alias("sent_up_to"),
        "topic",
        (count_up_to("total_registros") - count_up_to("reached_id")).alias("in_step"),
        (count_up_to("total_registros") - count_up_to("began_after")).alias("sent"),
    )


def _running_totals(run_slices: DataFrame, record_count: int) -> DataFrame:
    """Compute per-zone running totals at each report interval, where a run's ids are split evenly across zones."""
    report_bounds = {
        name: int_div(col(name), REPORT_INTERVAL)
        for name in ("reached_id", "total_registros")
    }
    reports = expand_runs_to_ids(
        run_slices.withColumns(report_bounds), record_count // REPORT_INTERVAL
    )
    sent_count = col("id_persona") * REPORT_INTERVAL
    return reports.select(
        "run_id",
        sent_count.alias("id_persona"),
        *(int_div(sent_count, len(ZONES)).alias(z) for z in ZONES),
    )


class RunPublisher:
    """Publishes the records of producer runs, persisting its plan and cursor in ``folder``.

    The remaining ids of all runs form one global sequence, and each step sends the next ``step_records`` of them, so
    one huge run and thousands of small ones are chunked the same way. A step's totals and the cursor are committed
    atomically, and only after the log has accepted its messages. Random values depend only on the seed, the run and
    the id, so step boundaries and restarts do not affect the records.

    If the job crashes between a send and its commit, an atomic log deduplicates the retried step.
    Kafka receives it twice.
    """

    def __init__(self, spark: SparkSession, log: MessageLog, folder: str):
        self._spark = spark
        self.log = log
        self._plans, self._steps = (
            ManifestStore(Folder(spark, folder) / name) for name in (_PLAN, "steps")
        )
        self._stopping = threading.Event()

    def plan(
        self, runs: DataFrame, seed: int = 0, step_records: int | None = None
    ) -> bool:
        """Persist the publish plan: for each run, the ids above its ``reached_id`` (default 0) up to its total.

        Run ids must be unique. A null or negative ``reached_id`` is treated as 0. ``step_records`` defaults to
        ``spark.zonalog.stepRecords``. If the folder already has a plan, it is kept regardless of the arguments and
        this returns False.
        """
        if step_records is None:
            step_records = int(
                self._spark.conf.get(STEP_SETTING, str(_DEFAULT_STEP_RECORDS))
            )
        if step_records < 1:
            raise ValueError("a step needs at least one record")
        if self._plans.find(_PLAN):
            return False
        manifest = Manifest(_PLAN)
        observation = Observation()
        with self._plans.commit(manifest) as new_path:
            _assign_run_ranges(runs).observe(
                observation, F.max("ends_at").alias("records")
            ).write.parquet(new_path(""))
            manifest.notes.update(
                records=observation.get["records"] or 0,
                seed=seed,
                step_records=step_records,
            )
        return True

    def request_stop(self) -> None:
        """Ask ``publish`` to return after the current step. Safe to call from a signal handler."""
        self._stopping.set()

    def remaining(self) -> int:
        """Return the number of planned records after the cursor."""
        last_step = self._steps.last()
        return self._plan().notes["records"] - (
            last_step.notes["cursor"] if last_step else 0
        )

    def publish(
        self, on_progress: Callable[[DataFrame], None] | None = None
    ) -> PublishReport:
        """Send all records after the cursor, calling ``on_progress`` with the new ``progress`` rows after each step.

        Return the counts sent by this call. Raise ``PublishError`` if a step fails; earlier steps stay committed.
        """
        start_time = time.monotonic()
        sent_counts = Counter(dict.fromkeys(ZONE_TOPICS, 0))
        plan, last_step = self._plan(), self._steps.last()
        step_offsets = range(0, plan.notes["records"], plan.notes["step_records"])
        for step in range(
            last_step.batch_id + 1 if last_step else 0, len(step_offsets)
        ):
            if self._stopping.is_set():
                break
            start = step_offsets[step]
            end = min(step_offsets[step] + step_offsets.step, step_offsets.stop)
            run_slices = _slice_runs(self.runs(), start, end)
            try:
                messages = encode(
                    generate_people(run_slices, plan.notes["seed"], end - start),
                    build_run_headers(),
                )
                self.log.append(messages, token=f"{plan.paths[''][0]}-{step}")
            except Exception as error:
                sent_counts.update(
                    dict(
                        _compute_step_progress(run_slices, step)
                        .groupBy("topic")
                        .sum("in_step")
                        .collect()
                    )
                )
                failed_count = end - start if self.log.is_atomic else None
                raise PublishError(
                    PublishReport(
                        dict(sent_counts), failed_count, time.monotonic() - start_time
                    )
                ) from error
            manifest = self._commit(run_slices, step, start, end)
            sent_counts.update(manifest.notes["sent"])
            logger.info(
                "sent %d of %d records; in this session: %s",
                end,
                step_offsets.stop,
                dict(sent_counts),
            )
            if on_progress is not None:
                on_progress(
                    read_parquet(
                        self._spark,
                        self._steps.paths(_PROGRESS, [manifest]),
                        _PROGRESS_SCHEMA,
                    )
                )
        report = PublishReport(dict(sent_counts), 0, time.monotonic() - start_time)
        logger.info("%s", report)
        return report

    def _commit(
        self, run_slices: DataFrame, step: int, start: int, end: int
    ) -> Manifest:
        manifest = Manifest(batch_name(step))
        observation = Observation()
        topic_totals = (
            F.sum(when(col("topic") == topic, col("in_step"))).alias(topic)
            for topic in ZONE_TOPICS
        )
        tables = {
            _PROGRESS: _compute_step_progress(run_slices, step).observe(
                observation, *topic_totals
            ),
            _RUNNING_TOTALS: _running_totals(run_slices, end - start).coalesce(1),
        }
        with self._steps.commit(manifest) as new_path:
            run_concurrently(
                self._spark,
                [
                    partial(df.write.parquet, new_path(name))
                    for name, df in tables.items()
                ],
            )
            manifest.notes.update(cursor=end, sent=observation.get)
        return manifest

    def _plan(self) -> Manifest:
        if (plan := self._plans.find(_PLAN)) is None:
            raise FileNotFoundError(
                f"no runs have been planned in {self._plans.folder.path}"
            )
        return plan

    def runs(self) -> DataFrame:
        """Return the planned runs."""
        return read_parquet(
            self._spark, self._plans.paths(manifests=[self._plan()]), _PLAN_SCHEMA
        )

    def progress(self) -> DataFrame:
        """Return the run's last sent id (``sent_up_to``) and the cumulative ``sent`` count per step, run and topic."""
        return read_parquet(self._spark, self._steps.paths(_PROGRESS), _PROGRESS_SCHEMA)

    def running_totals(self) -> DataFrame:
        """Return each run's per-zone running totals at every 1,000th id sent."""
        return read_parquet(
            self._spark, self._steps.paths(_RUNNING_TOTALS), _RUNNING_TOTALS_SCHEMA
        )

    def reconcile(self) -> DataFrame:
        """Reconcile the log's message counts per run and topic with the latest ``reported`` totals.

        Only ids above the run's ``reached_id`` are counted. ``published``, ``distinct_ids`` and ``reported`` should match.
        """
        person_id = col("id_persona")
        group_keys = ["run_id", "topic"]
        message_keys = self.log.read().select(
            extract_run_id(),
            "topic",
            col("msg_key").cast("string").try_cast("long").alias("id_persona"),
        )
        planned_df = join_lookup(
            message_keys, self.runs().select("run_id", "reached_id"), ["run_id"]
        )
        bitsets_df = (
            planned_df.filter(person_id > col("reached_id"))
            .groupBy(*group_keys, id_word_index(person_id).alias("word"))
            .agg(
                F.count("*").alias("published"),
                id_bitset_agg(person_id).alias("ids"),
                F.min(person_id).alias("first_id"),
                F.max(person_id).alias("last_id"),
            )
        )
        totals_df = (
            union_by_name(bitsets_df, self.progress())
            .groupBy(*group_keys)
            .agg(
                F.sum("published").alias("published"),
                count_ids("ids").alias("distinct_ids"),
                F.max("sent").alias("reported"),
                F.min("first_id").alias("first_id"),
                F.max("last_id").alias("last_id"),
            )
        )
        run_topics = self.runs().select(
            "run_id",
            explode(array_of(ZONE_TOPICS)).alias("topic"),
            "demo_id",
            "reached_id",
        )
        return run_topics.join(totals_df, group_keys, "left").fillna(
            0, ["published", "distinct_ids", "reported"]
        )


def produce(
    spark: SparkSession,
    log: MessageLog,
    folder: str,
    label: str = DEFAULT_LABEL,
    count: int = DEFAULT_RECORD_COUNT,
    seed: int | None = None,
) -> tuple[PublishReport, DataFrame]:
    """Generate and publish one run, or resume the run already started in ``folder``.

    Return the report and the per-zone running totals at every 1,000th id. Pass a seed for reproducible records.
    """
    publisher = RunPublisher(spark, log, folder)
    publisher.plan(create_run(spark, label, count, seed))
    return publisher.publish(), publisher.running_totals()
