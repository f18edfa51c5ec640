"""Command-line interface: ``python -m zonalog <command>``."""

import argparse
import getpass
import logging
import math
import os
import signal
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from zonalog.operators.sending import REPORT_INTERVAL, with_max_sent_id
from zonalog.operators.subscriptions import get_end_offsets
from zonalog.plans import archives, catalog
from zonalog.session import start_session
from zonalog.sources.logs import EARLIEST, LATEST, MessageLog, open_log
from zonalog.sources.tables import SCHEMAS, read_table
from zonalog.streaming import monitors, producer, runs, scrubbing, system
from zonalog.streaming.analytics import LiveAnalytics
from zonalog.streaming.archiver import WRITERS, Archive, Subscriber, Upkeep
from zonalog.streaming.running import deferred_interrupt, await_queries
from zonalog.streaming.subscribers import SharedArchiver
from zonalog.vocabulary import DEFAULT_LABEL, DEFAULT_RECORD_COUNT, ZONE_TOPICS
from zonalog.workspace import new_shared_path

logger = logging.getLogger(__name__)

_REPORTS_PER_RUN = 10
_MONITORS = {
    monitor.__name__: monitor
    for monitor in (
        monitors.ingest_progress,
        monitors.zone_throughput,
        monitors.sliding_income,
        monitors.current_people,
        monitors.current_income,
        monitors.run_sessions,
        monitors.reject_alerts,
        monitors.distinct_people,
        monitors.income_quantiles,
    )
}


def _log(spark: SparkSession, options: argparse.Namespace) -> MessageLog:
    return open_log(spark, options.log, dict(options.log_option))


def _output(spark: SparkSession, options: argparse.Namespace) -> str:
    output_dir = options.output or new_shared_path(spark, options.command)
    logger.info("writing to %s", output_dir)
    return output_dir


def _records(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return spark.read.schema(SCHEMAS["person_outbox"]).parquet(options.records)


def _publish_runs(
    runs_df: DataFrame, step_records: int | None, options: argparse.Namespace
) -> runs.RunPublisher:
    def show_progress(progress_df: DataFrame) -> None:
        totals_df = (
            progress_df.groupBy("run_id", "sent_up_to")
            .pivot("topic", list(ZONE_TOPICS))
            .max("sent")
        )
        totals_df.orderBy("run_id").show(options.rows, truncate=False)

    spark = runs_df.sparkSession
    publisher = runs.RunPublisher(spark, _log(spark, options), _output(spark, options))
    if not publisher.plan(runs_df, step_records=step_records):
        logger.info(
            "carrying on with what was planned there: %d records are left",
            publisher.remaining(),
        )
    with deferred_interrupt(publisher.request_stop):
        print(publisher.publish(show_progress))
    return publisher


def _produce(spark: SparkSession, options: argparse.Namespace) -> None:
    step = (
        options.step
        or max(math.ceil(options.count / _REPORTS_PER_RUN / REPORT_INTERVAL), 1)
        * REPORT_INTERVAL
    )
    publisher = _publish_runs(
        runs.create_run(spark, options.label, options.count, options.seed),
        step,
        options,
    )
    publisher.running_totals().orderBy("id_persona").drop("run_id").show(
        options.rows, truncate=False
    )


def _finish_runs(spark: SparkSession, options: argparse.Namespace) -> None:
    runs_df = with_max_sent_id(
        *(
            read_table(spark, options.data, name)
            for name in ("producer_runs", "send_log")
        )
    )
    reconciled_df = _publish_runs(runs_df, options.step, options).reconcile()
    reconciled_df.filter("published > 0 OR reported > 0").orderBy(
        "run_id", "topic"
    ).show(options.rows, truncate=False)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    print(
        producer.publish(
            _records(spark, options),
            _log(spark, options),
            f"{_output(spark, options)}/unroutable",
        )
    )


def _open_archive(
    spark: SparkSession, options: argparse.Namespace, **settings
) -> Archive:
    return Archive(
        spark, options.output, Subscriber(options.label, options.subscriber), **settings
    )


def _archive_settings(options: argparse.Namespace) -> dict:
    return {
        "compression": options.compression,
        "upkeep": Upkeep(options.compact_every or None),
    }


def _archive(spark: SparkSession, options: argparse.Namespace) -> None:
    archive = _open_archive(spark, options, **_archive_settings(options))
    logger.info(
        "archiving as %s in %s", archive.subscriber.group_id, archive.folder.path
    )
    try:
        await_queries(
            archive.subscribe(
                _log(spark, options), options.start, follow=not options.once
            )
        )
    finally:
        print(archive.report())


def _archive_all(spark: SparkSession, options: argparse.Namespace) -> None:
    subscribers = [Subscriber(options.label, name) for name in options.subscribers]
    archiver = SharedArchiver(
        spark, options.output, subscribers, **_archive_settings(options)
    )
    try:
        archiver.run(_log(spark, options), options.start, follow=not options.once)
    finally:
        for subscriber, archive in archiver.archives.items():
            print(subscriber.name, archive.report())


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    archive = _open_archive(spark, options, compression=options.compression)
    stats = archive.compact()
    print(
        f"replaced {stats.files} files of {stats.bytes} bytes; {len(archive.obsolete())} are obsolete"
    )


def _scrub(spark: SparkSession, options: argparse.Namespace) -> None:
    archive = _open_archive(spark, options, compression=options.compression)
    if not archive.ledger.store.names():
        (archive,) = SharedArchiver(
            spark, options.output, [archive.subscriber], options.compression
        ).archives.values()
    report_df = (scrubbing.restore if options.restore else scrubbing.scrub)(
        archive
    ).orderBy("output")
    report_df.show(truncate=False)
    if corrupt_outputs := ", ".join(
        row.output for row in report_df.collect() if not row.is_sound
    ):
        if not options.restore:
            raise SystemExit(f"damaged: {corrupt_outputs}; run again with --restore")
        print(f"restored from the ledger: {corrupt_outputs}")


def _files(spark: SparkSession, options: argparse.Namespace) -> None:
    archive = _open_archive(spark, options)
    for path in (
        archive.obsolete()
        if options.which == "obsolete"
        else archive.files(options.which)
    ):
        print(path)


def _journal(spark: SparkSession, options: argparse.Namespace) -> None:
    archive = _open_archive(spark, options)
    for df in (archive.journal(), archive.throughput()):
        df.orderBy(df["batch_no"].desc(), *df.columns[1:3]).show(
            options.rows, truncate=False
        )


def _erase(spark: SparkSession, options: argparse.Namespace) -> None:
    report_df = archives.erase_run_label(
        spark, options.data, _output(spark, options), options.label
    )
    report_df.orderBy(report_df["erased"].desc(), *report_df.columns[:4]).show(
        options.rows, truncate=False
    )


def _analyze(spark: SparkSession, options: argparse.Namespace) -> None:
    analytics = LiveAnalytics.subscribe(
        _log(spark, options), _output(spark, options), options.topics, options.start
    )
    await_queries(*analytics.start(follow=not options.once))


def _monitor(spark: SparkSession, options: argparse.Namespace) -> None:
    output_dir = _output(spark, options)
    table = _MONITORS[options.name](
        _log(spark, options).stream(options.topics, options.start, output_dir),
        output_dir,
    )
    await_queries(
        table.start(
            follow=not options.once,
            watch=lambda df: df.show(options.rows, truncate=False),
        )
    )


def _offsets(spark: SparkSession, options: argparse.Namespace) -> None:
    offsets_df = get_end_offsets(_log(spark, options).read(options.topics))
    offsets_df.orderBy("topic", "msg_partition").show(options.rows, truncate=False)


def _run_all(spark: SparkSession, options: argparse.Namespace) -> None:
    subscriber = Subscriber(options.label, options.subscriber)
    counts_df = system.publish_archive_analyze(
        _records(spark, options),
        _log(spark, options),
        _output(spark, options),
        subscriber,
    )
    counts_df.orderBy("topic").show(truncate=False)


def _job(spark: SparkSession, options: argparse.Namespace) -> None:
    output_args = (
        [_output(spark, options)] if catalog.writes_output(options.name) else []
    )
    result_df = catalog.JOBS[options.name](spark, options.data, *output_args)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.rows, truncate=False)


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _build_option_groups() -> dict[str, argparse.ArgumentParser]:
    """Build parent parsers for the options shared by several commands."""
    group_names = (
        "session",
        "log",
        "output",
        "label",
        "subscriber",
        "records",
        "topics",
        "stream",
        "data",
        "archives",
        "codec",
        "upkeep",
    )
    groups = {name: argparse.ArgumentParser(add_help=False) for name in group_names}
    kv_kwargs = {
        "type": _setting,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }
    label = os.environ.get("DEMO_ID", DEFAULT_LABEL)
    subscriber = os.environ.get("CONSUMER_NAME") or getpass.getuser()

    groups["session"].add_argument(
        "--local", type=int, metavar="CORES", help="run here, not under spark-submit"
    )
    groups["session"].add_argument("--conf", **kv_kwargs, help="a Spark setting")
    groups["session"].add_argument(
        "--rows", type=int, default=100, help="rows of a result to print (default: 100)"
    )
    groups["log"].add_argument(
        "--log", required=True, help="kafka://host:port[,host:port...] or a folder"
    )
    groups["log"].add_argument(
        "--log-option", **kv_kwargs, help="an option for Spark's Kafka or file source"
    )
    groups["output"].add_argument(
        "--output",
        help="folder to write to; a stream resumes from it (default: a new one)",
    )
    groups["label"].add_argument(
        "--label", default=label, help="run label (default: %(default)s)"
    )
    groups["subscriber"].add_argument(
        "--subscriber", default=subscriber, help="name (default: %(default)s)"
    )
    groups["records"].add_argument(
        "--records",
        required=True,
        help="Parquet table of records without topic and zone",
    )
    groups["topics"].add_argument(
        "--topics",
        nargs="+",
        default=ZONE_TOPICS,
        help="(default: the five zone topics)",
    )
    groups["stream"].add_argument(
        "--start", choices=(LATEST, EARLIEST), default=LATEST, help="for a new reader"
    )
    groups["stream"].add_argument(
        "--once", action="store_true", help="stop after catching up instead of waiting"
    )
    groups["data"].add_argument(
        "--data", required=True, help="folder that holds the tables"
    )
    groups["archives"].add_argument(
        "--output", required=True, help="folder that holds all subscribers' archives"
    )
    groups["codec"].add_argument(
        "--compression",
        help="codec for the three formats, or none (default: gzip if large)",
    )
    groups["upkeep"].add_argument(
        "--compact-every",
        type=int,
        default=Upkeep.every,
        metavar="BATCHES",
        help="0 for never (default: %(default)s)",
    )
    return groups


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="zonalog", description="Publish, archive and analyse person records."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    groups = _build_option_groups()

    def add_command(
        name: str, handler: Callable, help_text: str, *group_names: str
    ) -> argparse.ArgumentParser:
        parents = [groups[group] for group in (*group_names, "session")]
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    reader_groups = ("log", "topics", "stream", "output")
    archiver_groups = ("log", "stream", "archives", "codec", "upkeep", "label")
    single_archive_groups = ("archives", "label", "subscriber")
    count = os.environ.get("TOTAL_REGISTROS", DEFAULT_RECORD_COUNT)

    produce = add_command(
        "produce",
        _produce,
        "generate a run of records and publish it",
        "log",
        "label",
        "output",
    )
    produce.add_argument(
        "--count",
        type=int,
        default=count,
        help="records to generate (default: %(default)s)",
    )
    produce.add_argument(
        "--seed", type=int, help="makes the run repeatable (default: from the clock)"
    )
    produce.add_argument(
        "--step",
        type=int,
        help="records to send between two reports (default: a tenth of all)",
    )
    add_command(
        "finish-runs",
        _finish_runs,
        "publish the remaining ids of the runs that stopped early",
        "data",
        "log",
        "output",
    ).add_argument(
        "--step",
        type=int,
        help=f"records to send between two reports (default: {runs.STEP_SETTING})",
    )
    add_command(
        "publish",
        _publish,
        "route and publish stored records",
        "records",
        "log",
        "output",
    )
    add_command(
        "archive",
        _archive,
        "archive as JSON Lines, CSV and SQL",
        *archiver_groups,
        "subscriber",
    )
    add_command(
        "archive-all",
        _archive_all,
        "archive for several subscribers, parsing each message once",
        *archiver_groups,
    ).add_argument("--subscribers", nargs="+", required=True, metavar="NAME")
    add_command(
        "compact",
        _compact,
        "pack an archive's small files into large ones",
        *single_archive_groups,
        "codec",
    )
    add_command(
        "scrub",
        _scrub,
        "check an archive's files against its ledger",
        *single_archive_groups,
        "codec",
    ).add_argument(
        "--restore",
        action="store_true",
        help="write damaged formats anew instead of failing",
    )
    add_command(
        "files",
        _files,
        "list the files of one format of an archive, or those that may be deleted",
        *single_archive_groups,
    ).add_argument("which", choices=(*WRITERS, "obsolete"))
    add_command(
        "journal",
        _journal,
        "show what an archive's latest batches saved, and how fast",
        *single_archive_groups,
    )
    add_command(
        "analyze",
        _analyze,
        "show records per zone and mean income per state, live",
        *reader_groups,
    )
    add_command(
        "monitor",
        _monitor,
        "keep and show one of the other live tables",
        *reader_groups,
    ).add_argument("name", choices=_MONITORS)
    add_command(
        "offsets",
        _offsets,
        "list the log's partitions and where each ends",
        "log",
        "topics",
    )
    add_command(
        "run-all",
        _run_all,
        "publish, archive and count",
        "records",
        "log",
        "label",
        "subscriber",
        "output",
    )
    add_command(
        "erase",
        _erase,
        "copy the person table and the archives without one run label",
        "data",
        "output",
    ).add_argument("label", help="the run label to erase")
    job = add_command(
        "job", _job, "run a named job over a data folder", "data", "output"
    )
    job.add_argument(
        "name", choices=catalog.JOBS, metavar="name", help="see the jobs command"
    )
    job.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new Parquet table instead of printing it",
    )
    subparsers.add_parser("jobs", help="list the named jobs")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name in catalog.JOBS:
            print(f"{name:28} {catalog.get_job_description(name)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("zonalog").setLevel(logging.INFO)
    if spark is None:
        spark = start_session(
            f"zonalog {options.command}", options.local, dict(options.conf)
        )
        # PySpark's SIGINT handler cancels all jobs, which would fail a running batch instead of stopping it cleanly.
        signal.signal(signal.SIGINT, signal.default_int_handler)
        # Silence Py4J, which would log every batch error a second time, as well as the interrupt that stops a query.
        logging.getLogger("py4j").setLevel(logging.CRITICAL)
    try:
        options.run(spark, options)
    except KeyboardInterrupt:
        logger.info(
            "stopped; run the same command with the same output folder to resume"
        )
        return 130
    return 0
