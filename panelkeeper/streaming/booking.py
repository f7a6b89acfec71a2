"""Run the cell-level bar sync as a stream, once each time the feeds pass a daily cutoff."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import least
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from panelkeeper.functions.dates import timestamp_ntz_literal
from panelkeeper.operators.frames import union_by_name
from panelkeeper.plans.bar_sync import apply_outcomes, decide_outcomes
from panelkeeper.plans.gap_summary import GapSummary
from panelkeeper.plans.ledger_upkeep import expire_absences
from panelkeeper.schemas import (
    BAR_FEED,
    BAR_OUTCOMES_SCHEMA,
    STATUS_FEED,
    STOCK,
    build_schema,
)
from panelkeeper.scope import HISTORY_START, Policy, Scope, exchange_time
from panelkeeper.sources.feeds import Feeds
from panelkeeper.sources.files import (
    list_child_names,
    exists,
    make_folder,
    read_or_empty,
)
from panelkeeper.sources.warehouse import Warehouse
from panelkeeper.sources.year_table import collect_dates
from panelkeeper.streaming import runner
from panelkeeper.streaming.batch_log import BatchLog
from panelkeeper.streaming.runner import Pace

_WATCHED_FEEDS = (BAR_FEED, STATUS_FEED)
_FEED_PROGRESS_SCHEMA = build_schema("feed", "received_at")
_JOURNAL_SCHEMA = build_schema(
    *BAR_OUTCOMES_SCHEMA.names, "evening", evening=DateType()
)


@dataclass(frozen=True)
class BookingStream:
    """Runs the end-of-day close for each trading day from ``first_evening``, after settlement.

    A close is a bar sync from ``history_start`` as of the day's settlement time, using only rows
    received by then. It reopens expired absences and stores late bars; the remaining gaps on earlier
    days are explained, retried or recorded in the ledger.

    Each feed's files must land in receive-time order. Stream progress is the receive time of the
    slower feed's latest valid row, so results do not depend on micro-batch boundaries. Progress is
    capped at ``clock`` to guard against future-dated rows.
    """

    warehouse: Warehouse
    feeds: Feeds
    first_evening: date
    folder: str
    history_start: date = HISTORY_START
    policy: Policy = Policy()
    clock: Callable[[], datetime] = exchange_time

    def start(self, trigger_config: Pace = Pace()) -> StreamingQuery:
        """Start or resume the stream."""
        streams = runner.with_streaming_feeds(
            self.feeds, trigger_config, *_WATCHED_FEEDS
        )
        arrivals_df = union_by_name([streams.bars(), streams.status()]).selectExpr(
            "source AS feed", "received_at"
        )
        return runner.start(arrivals_df, self.apply, self.folder, trigger_config)

    def journal(self) -> DataFrame:
        """Return the outcome of every cell missing at each close, dated by ``evening``."""
        outcomes_df = read_or_empty(
            self.feeds.spark, f"{self.folder}/journal", _JOURNAL_SCHEMA
        )
        return outcomes_df.select("evening", *BAR_OUTCOMES_SCHEMA.names)

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Update feed progress from one batch and close the days that both feeds have passed."""
        progress_log = BatchLog(
            self.feeds.spark, f"{self.folder}/clocks", _FEED_PROGRESS_SCHEMA
        )
        latest_time = least(
            F.max("received_at"),
            timestamp_ntz_literal(self.clock() + timedelta.resolution),
        )
        progress_df = (
            rows.union(progress_log.of(batch_id - 1))
            .groupBy("feed")
            .agg(latest_time.alias("received_at"))
        )
        saved_df = progress_log.write(batch_id, progress_df)
        feed_count, min_received_at = saved_df.selectExpr(
            "count(*)", "min(received_at)"
        ).first()
        if feed_count == len(_WATCHED_FEEDS):
            self.close_through(min_received_at - timedelta.resolution)

    def close_through(self, as_of: datetime) -> None:
        """Close all pending trading days up to ``as_of``.

        Call this while the stream is stopped to advance past an idle feed.
        """
        closed_dates = list_child_names(self.feeds.spark, f"{self.folder}/closed")
        start_date = (
            date.fromisoformat(closed_dates[-1]) + timedelta(days=1)
            if closed_dates
            else self.first_evening
        )
        pending_days_df = self.feeds.universe(
            Scope(as_of, start_date, policy=self.policy)
        ).days
        for evening in sorted(collect_dates(pending_days_df)):
            self._close(evening)

    def _close(self, evening: date) -> None:
        """Persist outcomes before applying them so a replayed batch cannot double-count failures."""
        spark = self.feeds.spark
        as_of = datetime.combine(evening, self.policy.settlement)
        scope = Scope(as_of, self.history_start, policy=self.policy)
        outcomes_path = f"{self.folder}/journal/evening={evening}"
        marker_path = f"{self.folder}/decided/{evening}"
        summary = None
        if not exists(spark, marker_path):
            summary = GapSummary(self.warehouse, self.feeds.universe(scope))
            self._decide(scope, summary).write.mode("overwrite").parquet(outcomes_path)
            make_folder(spark, marker_path)
        apply_outcomes(
            self.warehouse,
            read_or_empty(spark, outcomes_path, BAR_OUTCOMES_SCHEMA),
            scope,
            summary,
        )
        if summary:
            summary.save()
        make_folder(spark, f"{self.folder}/closed/{evening}")

    def _decide(self, scope: Scope, summary: GapSummary) -> DataFrame:
        feeds = self.feeds.received_by(scope.as_of)
        expire_absences(self.warehouse, scope, summary.forget)
        days = summary.plan([STOCK])
        return decide_outcomes(
            self.warehouse, feeds, feeds.universe(scope), days, scope
        )
