"""Prefetch feed data so that a job that syncs in several batches scans the feeds only once.

Feeds are stored in arrival order, and a few late rows or malformed timestamps in a file prevent
data skipping on its statistics. Fetching a few days then decodes as many rows as a full scan. The
first batch therefore also aligns the days of later batches, and stages them in a scratch table
that can be read efficiently by date.
"""

from contextlib import ExitStack
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from panelkeeper.functions.dates import get_covering_ranges, in_dates, in_date_ranges
from panelkeeper.operators import align
from panelkeeper.operators.frames import filter_by_days
from panelkeeper.plans.control import DayTable
from panelkeeper.sources.feeds import Feeds
from panelkeeper.sources.scratch import staged
from panelkeeper.sources.year_table import collect_dates

# A batch decodes only the Parquet pages containing its days, over-reading at most two per file.
_ROWS_PER_PAGE = 4_000


@dataclass(frozen=True)
class AlignedDays:
    """The ``dates`` that have a roster, and ``rows`` with all families' values per roster key.

    Attributes:
        is_saved: whether the rows are materialised in a table, making them cheap and safe to reread.
    """

    dates: set[date]
    rows: DataFrame
    is_saved: bool = False

    @classmethod
    def of(cls, feeds: Feeds, days: DayTable) -> "AlignedDays":
        """Read the vendor data for ``days`` and align it to the roster.

        Days without a roster remain in the plan indefinitely, so the roster is checked first and
        the large feeds are scanned only for the days that have one.
        """
        dates = days.all_dates & collect_dates(feeds.around(days.all_dates).roster())
        feeds = feeds.around(dates)
        roster_days = days.frame.filter(in_dates(dates))
        feed_dfs = feeds.roster(), feeds.bars(), feeds.metrics()
        return cls(
            dates,
            align.align_families(*(filter_by_days(df, roster_days) for df in feed_dfs)),
        )

    def on(self, days: DayTable) -> "AlignedDays":
        """Return a copy filtered to ``days``."""
        dates = self.dates & days.all_dates
        range_filter = in_date_ranges(get_covering_ranges(dates, most=1))
        return replace(
            self,
            dates=dates,
            rows=filter_by_days(self.rows.filter(range_filter), days.frame),
        )


class ReadAheadCache(ExitStack):
    """Caches the aligned rows of upcoming days for the duration of a ``with`` block."""

    def __init__(self) -> None:
        super().__init__()
        self._feeds: Feeds | None = None
        self._fetched: set[date] = set()
        self._kept: AlignedDays | None = None

    def take(self, feeds: Feeds, days: DayTable, backlog: DayTable) -> AlignedDays:
        """Return the aligned rows for ``days``, prefetching all of ``backlog`` on a cache miss."""
        if feeds is not self._feeds or not days.all_dates <= self._fetched:
            aligned = AlignedDays.of(feeds, backlog)
            if days.all_dates == backlog.all_dates:
                return aligned
            sorted_df = aligned.rows.sortWithinPartitions("date")
            write_options = {"parquet.page.row.count.limit": _ROWS_PER_PAGE}
            staged_df = self.enter_context(
                staged(feeds.spark, sorted_df, **write_options)
            )
            self._feeds, self._fetched = feeds, backlog.all_dates
            self._kept = AlignedDays(aligned.dates, staged_df, is_saved=True)
        return self._kept.on(days)
