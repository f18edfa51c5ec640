"""Two streaming aggregations: record count per zone and mean income per state."""

import sys
import threading
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number

from zonalog.operators import totals
from zonalog.operators.joining import union_by_name
from zonalog.sources.logs import LATEST, MessageLog
from zonalog.streaming.live_table import LiveTable
from zonalog.streaming.running import RunningQuery
from zonalog.vocabulary import ZONE_TOPICS

ZONE_RESULT = "conteo_por_zona"
STATE_RESULT = "ingresos_por_estado"
_COMMON_COLUMNS = ("zona", "topic_destino", "estado", "total", "promedio_ingreso")
# Prevents the console output of the two queries from interleaving.
_console_lock = threading.Lock()


class _ResultSpec(NamedTuple):
    aggregate: Callable[[DataFrame], DataFrame]
    count_column: str
    order: Callable[[], list[Column]]
    rows_shown: int


_RESULT_SPECS = {
    ZONE_RESULT: _ResultSpec(
        totals.count_by_zone, "total_registros", totals.zone_order, 20
    ),
    STATE_RESULT: _ResultSpec(
        totals.income_by_state, "total_personas", totals.income_order, 10
    ),
}


def print_result(name: str, batch_id: int, leading_rows: DataFrame) -> None:
    """Print a result's top rows to the console without truncating values."""
    with _console_lock:
        print(f"{name}, batch {batch_id}")
        leading_rows.show(_RESULT_SPECS[name].rows_shown, truncate=False)
        sys.stdout.flush()


class LiveAnalytics:
    """Runs both aggregations over one message stream, each with its own state and checkpoint under ``folder``.

    After each micro-batch, ``show`` is called with the result name, the batch ID and the top rows. The row limit only
    affects the display: all groups keep accumulating. ``display_history`` is complete only with ``keep_history``.
    """

    def __init__(
        self,
        messages: DataFrame,
        folder: str,
        show: Callable[[str, int, DataFrame], None] | None = print_result,
        keep_history: bool = False,
    ):
        def show_top_rows(table: LiveTable, batch_id: int) -> None:
            show(table.name, batch_id, self.leading_rows(table.name))

        options = {"after_batch": show and show_top_rows, "keep_history": keep_history}
        self.tables = {
            name: LiveTable(
                name, spec.aggregate(messages), f"{folder}/{name}", **options
            )
            for name, spec in _RESULT_SPECS.items()
        }

    @classmethod
    def subscribe(
        cls,
        log: MessageLog,
        folder: str,
        topics: Sequence[str] = ZONE_TOPICS,
        start: str = LATEST,
    ) -> "LiveAnalytics":
        """Create both aggregations over the given topics of a log, reading only new messages by default."""
        return cls(log.stream(topics, start, folder), folder)

    def start(self, follow: bool = False) -> list[RunningQuery]:
        """Start or resume both queries. Pass them to ``await_queries`` to surface a failure in either."""
        with ExitStack() as cleanup_stack:
            queries = []
            for table in self.tables.values():
                queries.append(table.start(follow))
                cleanup_stack.callback(queries[-1].stop)
            # Both queries started successfully, so cancel the stop callbacks.
            cleanup_stack.pop_all()
        return queries

    def leading_rows(self, name: str) -> DataFrame:
        spec = _RESULT_SPECS[name]
        return self.tables[name].read().orderBy(*spec.order()).limit(spec.rows_shown)

    def all_groups(self) -> DataFrame:
        """Return all groups from both results in a single DataFrame."""
        return _union_results(
            {name: table.read() for name, table in self.tables.items()}
        )

    def display(self) -> DataFrame:
        """Return the current top rows of both results, with their rank in ``place``."""
        return _union_results(
            {
                name: _rank_top_rows(self.leading_rows(name), name)
                for name in self.tables
            },
            "place",
        )

    def display_history(self) -> DataFrame:
        """Return the top rows of both results after each batch, with ``batch_id`` and their rank in ``place``."""
        ranked_dfs = {
            name: _rank_top_rows(table.history(), name, "batch_id")
            for name, table in self.tables.items()
        }
        return _union_results(ranked_dfs, "batch_id", "place")


def _rank_top_rows(df: DataFrame, name: str, *version_cols: str) -> DataFrame:
    """Rank and keep the top N rows of each version of a result. Only those few rows reach the ranking task."""
    spec = _RESULT_SPECS[name]
    rank = row_number().over(
        Window.partitionBy(lit(name), *version_cols).orderBy(*spec.order())
    )
    return df.withColumn("place", rank).filter(col("place") <= spec.rows_shown)


def _union_results(results: dict[str, DataFrame], *leading_cols: str) -> DataFrame:
    """Union the results by column name, filling missing columns with nulls."""
    labeled_dfs = (
        df.withColumnRenamed(_RESULT_SPECS[name].count_column, "total").withColumn(
            "result_name", lit(name)
        )
        for name, df in results.items()
    )
    return union_by_name(*labeled_dfs).select(
        "result_name", *leading_cols, *_COMMON_COLUMNS
    )
