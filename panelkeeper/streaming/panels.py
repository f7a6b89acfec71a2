"""Incrementally update the three family tables and their coverage from the bar and metric feeds."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.streaming import StreamingQuery

from panelkeeper.functions.dates import in_dates
from panelkeeper.operators import precedence
from panelkeeper.operators.frames import (
    sort_merge_join,
    with_membership_flag,
    filter_by_days,
    union_by_name,
)
from panelkeeper.plans.control import DayTable
from panelkeeper.schemas import (
    BAR_FEED,
    FAMILIES,
    FAMILY_COLUMNS,
    FAMILY_SOURCES,
    KEY_COLUMNS,
    METRIC_FEED,
    ROSTER_FEED,
)
from panelkeeper.scope import HISTORY_START
from panelkeeper.session import run_concurrently
from panelkeeper.sources.feeds import Feeds
from panelkeeper.sources.key_ranges import day_sizes
from panelkeeper.sources.scratch import staged
from panelkeeper.sources.warehouse import Warehouse
from panelkeeper.sources.year_table import collect_dates
from panelkeeper.streaming import runner
from panelkeeper.streaming.runner import Pace


@dataclass(frozen=True)
class PanelStream:
    """Upserts new, late and corrected records for the trading days in a date range.

    The stream itself is stateless. Conflicts are resolved by each source's highest ``seq``, which
    the warehouse tracks alongside the store, so results do not depend on lateness, batch boundaries
    or batch order. That tracking table buffers values only while their key is not in any roster.
    The roster feed is also streamed, and flushes buffered values to the store when it arrives.
    Values whose key never appears in a roster are archived by
    :func:`~panelkeeper.plans.eviction.evict_overdue`.

    A family's first record for a day creates rows for that day's entire roster. Only new or changed
    rows are written, and coverage is added only for keys that are not yet covered.
    """

    warehouse: Warehouse
    feeds: Feeds
    folder: str
    first_day: date = HISTORY_START
    last_day: date | None = None

    def start(self, trigger_config: Pace = Pace()) -> StreamingQuery:
        """Start or resume the stream."""
        feeds = self.feeds.between(self.first_day, self.last_day)
        streams = runner.with_streaming_feeds(
            feeds, trigger_config, BAR_FEED, METRIC_FEED, ROSTER_FEED
        )
        roster_df = streams.roster().select(*KEY_COLUMNS, "source")
        records_df = filter_by_days(
            union_by_name([streams.bars(), streams.metrics(), roster_df]),
            feeds.calendar(),
        )
        return runner.start(records_df, self.apply, self.folder, trigger_config)

    def apply(self, records_df: DataFrame, batch_id: int) -> None:
        """Upsert the batch's records that take precedence, reading only the affected days.

        Their ``seq`` is committed last, so a batch replayed after a failure upserts them again.
        """
        spark = self.warehouse.spark
        state_table = self.warehouse.latest_deliveries
        with staged(spark, precedence.latest_by_source(records_df)) as incoming_df:
            affected_days = DayTable.of(incoming_df.select("date").distinct())
            roster_df = filter_by_days(
                self.feeds.around(affected_days.all_dates).roster(), affected_days.frame
            )
            state_df = filter_by_days(
                state_table.read_around(affected_days.all_dates), affected_days.frame
            )
            with staged(
                spark,
                precedence.merge_latest_deliveries(state_df, incoming_df, roster_df),
            ) as merged_df:
                cells_df = precedence.cells_to_store(merged_df)
                family_days = DayTable.of(_delivered_families(cells_df))
                state_updates_df = precedence.changed_delivery_state(merged_df)
                upsert_tasks = (
                    partial(self._put, family, cells_df, family_days)
                    for family in FAMILIES
                )
                sizes, *_ = run_concurrently(
                    spark, [partial(day_sizes, state_updates_df), *upsert_tasks]
                )
                state_table.upsert(state_updates_df, sizes)

    def readmit(self, archive_path: str) -> None:
        """Reprocess archived records whose keys are now in a roster, unless they are superseded."""
        evicted_df = self.warehouse.spark.read.parquet(archive_path)
        roster_keys_df = (
            self.feeds.around(collect_dates(evicted_df))
            .roster()
            .select(*KEY_COLUMNS)
            .distinct()
        )
        self.apply(sort_merge_join(evicted_df, roster_keys_df, "left_semi"), batch_id=0)

    def _put(self, family: str, cells_df: DataFrame, family_days: DayTable) -> None:
        """Upsert a family's rows and coverage, keeping stored values where a source has no record."""
        store = self.warehouse.store(family)
        coverage = self.warehouse.coverage(family)
        dates = family_days.dates(family) | collect_dates(
            store.read_on(family_days.all_dates - family_days.dates(family))
        )
        family_struct = struct(*FAMILY_COLUMNS[family])
        existing_df = store.read_on(dates).select(
            *KEY_COLUMNS, family_struct.alias("stored")
        )
        merge_exprs = {
            column: expr(f"if(has_{source}, {column}, stored.{column})")
            for source, columns in FAMILY_SOURCES[family].items()
            for column in columns
        }
        df = sort_merge_join(
            cells_df.filter(in_dates(dates)), existing_df, "left"
        ).withColumns(merge_exprs)
        updates_df = (
            with_membership_flag(df, coverage.read_on(dates), "is_covered")
            .withColumn("is_stored", family_struct.eqNullSafe(col("stored")))
            .select(*store.schema.names, "is_stored", "is_covered")
            .filter("NOT (is_stored AND is_covered)")
        )
        with staged(self.warehouse.spark, updates_df) as df:
            count_exprs = (
                "count_if(NOT is_stored) AS to_store",
                "count_if(NOT is_covered) AS to_cover",
            )
            daily_counts = DayTable.of(df.groupBy("date").agg(*map(expr, count_exprs)))
            store.upsert(df.filter("NOT is_stored"), daily_counts.sizes("to_store"))
            coverage.upsert(df.filter("NOT is_covered"), daily_counts.sizes("to_cover"))


def _delivered_families(cells_df: DataFrame) -> DataFrame:
    """Flag, per day and family, whether a record was received for any roster key."""
    flags = (
        expr(
            f"bool_or({' OR '.join(f'has_{source}' for source in sources)}) AS {family}"
        )
        for family, sources in FAMILY_SOURCES.items()
    )
    return cells_df.groupBy("date").agg(*flags)
