"""Monitor the bar feed and report whether and when each day became complete."""

import sys
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, expr, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, TimestampNTZType

from panelkeeper.functions.dates import in_dates
from panelkeeper.operators.frames import broadcast_join_days, union_by_name
from panelkeeper.operators.ledger import filter_active_entries
from panelkeeper.operators.universe import Universe
from panelkeeper.plans.control import DayTable
from panelkeeper.schemas import BAR_FEED, KEY_COLUMNS, build_schema
from panelkeeper.scope import Scope
from panelkeeper.sources.feeds import Feeds
from panelkeeper.sources.warehouse import Warehouse
from panelkeeper.sources.year_table import YearTable, collect_dates
from panelkeeper.streaming import runner
from panelkeeper.streaming.cell_state import CellState
from panelkeeper.streaming.runner import Pace

_COUNT_COLUMNS = ("expected", "delivered", "explained", "missing")
_STATUS_SCHEMA = build_schema(
    "date",
    *_COUNT_COLUMNS,
    "completed_at",
    "ledger_digest",
    ledger_digest=LongType(),
    completed_at=TimestampNTZType(),
    **dict.fromkeys(_COUNT_COLUMNS, LongType()),
)
_ARRIVALS_SCHEMA = build_schema(*KEY_COLUMNS, "received_at")


def day_status(
    universe: Universe, arrivals_df: DataFrame, absences_df: DataFrame
) -> DataFrame:
    """Count the expected, delivered, explained and missing cells per day.

    A day's completion time is the latest first-arrival time among cells with no ledger entry.
    """
    combined_df = union_by_name(
        [arrivals_df, absences_df.select(*KEY_COLUMNS, lit(True).alias("is_booked"))]
    )
    cells_df = (
        universe.restrict(combined_df)
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.min("received_at").alias("first_arrival"),
            F.max("is_booked").alias("is_booked"),
        )
    )
    return (
        union_by_name(
            [cells_df, universe.cells().select("date", lit(True).alias("is_expected"))]
        )
        .groupBy("date")
        .agg(
            count("is_expected").alias("expected"),
            count("first_arrival").alias("delivered"),
            expr("count_if(is_booked AND first_arrival IS NULL) AS explained"),
            expr("max(first_arrival) FILTER (WHERE is_booked IS NULL) AS last_needed"),
        )
        .withColumn("missing", expr("expected - delivered - explained"))
        .selectExpr(
            "date",
            *_COUNT_COLUMNS,
            "if(missing = 0, last_needed, NULL) AS completed_at",
        )
    )


@dataclass(frozen=True)
class CompletenessStream:
    """Maintains a status table with one row for each day in ``scope`` that has expected cells.

    The warehouse is only read, to look up active absences. The state holds each cell's first
    arrival time, so results do not depend on batch boundaries or order. If ``clock`` is set, it
    supplies each batch's as-of time, so a running stream picks up new days and expired entries.
    """

    feeds: Feeds
    warehouse: Warehouse
    scope: Scope
    folder: str
    clock: Callable[[], datetime] | None = None

    def start(self, trigger_config: Pace = Pace()) -> StreamingQuery:
        """Refresh the status from the calendar and ledger, then start or resume the stream."""
        self._refresh(set(), before_batch=sys.maxsize)
        bars_df = runner.with_streaming_feeds(
            self.feeds, trigger_config, BAR_FEED
        ).bars()
        return runner.start(
            bars_df.select(*_ARRIVALS_SCHEMA.names),
            self.apply,
            self.folder,
            trigger_config,
        )

    def status(self) -> DataFrame:
        """Return the current status of every day."""
        return self._status.read().drop("ledger_digest")

    def apply(self, bars_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch's first arrival times into the state and refresh the status."""
        dates = collect_dates(bars_df)
        state = self._arrivals(dates, batch_id)
        arrivals_by_key = bars_df.unionByName(
            state.rows.filter(in_dates(dates))
        ).groupBy(*KEY_COLUMNS)
        state.update(arrivals_by_key.agg(F.min("received_at").alias("received_at")))
        self._refresh(dates, batch_id + 1)

    def _refresh(self, updated_dates: set[date], before_batch: int) -> None:
        """Recompute days that are new, have new bars, or whose active ledger entries changed."""
        scope = replace(self.scope, as_of=self.clock()) if self.clock else self.scope
        universe = self.feeds.universe(scope)
        absences_df = filter_active_entries(
            self.warehouse.no_data.read(universe.start, universe.end), scope
        )
        digest = bit_xor(xxhash64("symbol")).alias("ledger_digest")
        days_df = broadcast_join_days(
            universe.days, absences_df.groupBy("date").agg(digest), "left"
        ).fillna(0)
        current_df = self._status.read().filter(~in_dates(updated_dates))
        stale_days = DayTable.of(days_df.join(current_df, days_df.columns, "left_anti"))
        if stale_days.rows:
            arrivals_df = self._arrivals(stale_days.all_dates, before_batch).rows
            counts_df = day_status(
                universe.on(stale_days.frame), arrivals_df, absences_df
            )
            status = DayTable.of(broadcast_join_days(counts_df, stale_days.frame))
            self._status.upsert(status.frame, dict.fromkeys(status.all_dates, 1))

    def _arrivals(self, dates: set[date], batch_id: int) -> CellState:
        state_path = f"{self.folder}/arrivals"
        return CellState.before(
            self.feeds.spark, state_path, _ARRIVALS_SCHEMA, batch_id, dates
        )

    @property
    def _status(self) -> YearTable:
        return YearTable(
            self.feeds.spark, f"{self.folder}/status", _STATUS_SCHEMA, key=("date",)
        )
