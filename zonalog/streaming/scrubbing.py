"""Verify a long-lived archive against its ledger, and restore missing or corrupted data.

Over the years, files get deleted by retention policies, truncated during copies, or edited by hand. The ledger remains
the source of truth, so the expected lines are serialized from it again and compared with those in the files. Archived
lines are never parsed, so even malformed ones can be checked.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, split, struct, to_json

from zonalog.operators.comparing import compare_bags
from zonalog.operators.decoding import filter_accepted
from zonalog.operators.joining import union_by_name
from zonalog.sources import formats
from zonalog.sources.manifests import Manifest
from zonalog.streaming.archiver import (
    QUARANTINE,
    WRITERS,
    Archive,
    get_quarantined_messages,
)

# Count unreadable data as missing instead of failing the job.
_LENIENT_READ_OPTIONS = {
    "ignoreCorruptFiles": "true",
    "ignoreMissingFiles": "true",
    "recursiveFileLookup": "true",
}


def _to_json_lines(df: DataFrame) -> DataFrame:
    options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    return df.select(to_json(struct(*df.columns), options).alias("value"))


def _expected_lines(entries: DataFrame, output: str) -> DataFrame:
    if output == QUARANTINE:
        return _to_json_lines(get_quarantined_messages(entries))
    return filter_accepted(entries).select(
        explode(split(formats.SERIALIZERS[output](), "\n")).alias("value")
    )


def _read_stored_lines(
    archive: Archive, manifests: list[Manifest], output: str
) -> DataFrame:
    spark, store = archive.folder.spark, archive.store
    paths = [
        path
        for path in store.paths(output, manifests)
        if (store.folder / store.inside(path)).exists()
    ]
    if not paths:
        return spark.range(0).select(lit("").alias("value"))
    reader = spark.read.options(**_LENIENT_READ_OPTIONS)
    if output == QUARANTINE:
        return _to_json_lines(
            reader.schema(archive.layouts[output].schema).parquet(*paths)
        )
    return reader.text(paths, lineSep="\n")


def _with_output_name(archive: Archive, output: str, lines: DataFrame) -> DataFrame:
    # Drop header lines: their count depends on the number of files, which the ledger does not record.
    if output in WRITERS and (header := archive.layouts[output].header):
        lines = lines.filter(col("value") != header)
    return lines.withColumn("output", lit(output))


def scrub(archive: Archive) -> DataFrame:
    """Compare the three formats and the quarantine with the ledger. Read-only, and safe to run alongside a writer.

    Return one row per ``output`` with any expected or stored lines, holding the ``expected``, ``found``, ``missing``
    and ``surplus`` line counts and an ``is_sound`` flag. A modified line counts as both missing and surplus. A value
    with a line break counts as two lines, and a quarantined message as one. Headers and line order are not checked.
    Raise an error if the ledger itself has lost entries, since it can no longer serve as the reference.
    """
    outputs = (*WRITERS, QUARANTINE)
    while True:
        last_compacted, manifests = archive.store.last_packed(), archive.store.current()
        entries = archive.entries_behind(manifests)
        expected_df = union_by_name(
            *(
                _with_output_name(archive, output, _expected_lines(entries, output))
                for output in outputs
            )
        )
        actual_df = union_by_name(
            *(
                _with_output_name(
                    archive, output, _read_stored_lines(archive, manifests, output)
                )
                for output in outputs
            )
        )
        report = compare_bags(expected_df, actual_df, "output")
        report = report.withColumn("is_sound", col("missing") + col("surplus") == 0)
        # Retry on a mismatch if a compaction ran concurrently, since the files it replaced would appear missing.
        if (
            last_compacted == archive.store.last_packed()
            or report.filter(~col("is_sound")).isEmpty()
        ):
            return report


def restore(archive: Archive) -> DataFrame:
    """Scrub an archive, rebuild each corrupted output from the ledger, and return the pre-repair scrub report."""
    report = scrub(archive)
    if corrupted_outputs := [
        row.output for row in report.filter(~col("is_sound")).collect()
    ]:
        archive.rewrite(corrupted_outputs)
    return report
