"""Shared sync components: day planning, run limits, stop requests and the run report."""

from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property
from threading import Event

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from panelkeeper.operators.frames import create_literal_df, union_by_name
from panelkeeper.operators.gaps import incomplete_days
from panelkeeper.operators.universe import Universe
from panelkeeper.sources.warehouse import Warehouse
from panelkeeper.sources.year_table import YearTable


@dataclass
class SyncReport:
    """Metrics for one sync run.

    Attributes:
        checked_days: the number of days planned, from ``first_day`` to ``last_day``.
        filled_rows: the number of rows stored.
        no_data: the number of absences recorded with a confirmed reason.
        failed: the number of cells that the vendor failed to return.
        stopped: whether a stop request ended the run early.
        days: one row of counts for each finished day.
    """

    checked_days: int
    first_day: date | None
    last_day: date | None
    filled_rows: int = 0
    no_data: int = 0
    failed: int = 0
    stopped: bool = False
    days: list[Row] = field(default_factory=list, repr=False)

    def total(self, count_col: str) -> int:
        """Return the sum of ``count_col`` over all finished days."""
        return sum(day[count_col] for day in self.days)


@dataclass(frozen=True)
class Control:
    """Run limits, stop signal and progress callback for a sync.

    Attributes:
        max_days: sync only the earliest N days with gaps; 0 or less means all.
        batch_days: commit after every N days; 0 or less means once, at the end.
            Smaller batches lose less work in a crash and stop sooner, but rewrite year partitions
            more often. A panel sync's first batch also reads the feeds for the later batches.
        stop: set it to end the run before its next write. The next run finishes the work.
        on_progress: called with ``planned``, ``stored`` or ``recorded`` and the report so far.
    """

    max_days: int = 0
    batch_days: int = 0
    stop: Event = field(default_factory=Event)
    on_progress: Callable[[str, SyncReport], None] = lambda phase, report: None


@dataclass(frozen=True)
class DayTable:
    """A result with one row per day, collected to the driver.

    The calendar bounds it to a few thousand rows. Collecting snapshots the result before its
    source tables change, and tells a job which dates to read and which year partitions to rewrite.
    """

    spark: SparkSession
    schema: StructType
    rows: Sequence[Row]

    @classmethod
    def of(cls, days: DataFrame) -> "DayTable":
        """Collect ``days`` and sort the rows by date."""
        return cls(
            days.sparkSession,
            days.schema,
            sorted(days.collect(), key=lambda row: row.date),
        )

    @cached_property
    def frame(self) -> DataFrame:
        """The rows as a literal DataFrame."""
        return create_literal_df(
            self.spark, (row.asDict() for row in self.rows), self.schema
        )

    @property
    def span(self) -> tuple[date | None, date | None]:
        """The first and the last date."""
        return (self.rows[0].date, self.rows[-1].date) if self.rows else (None, None)

    @property
    def all_dates(self) -> set[date]:
        """The dates of all rows."""
        return {row.date for row in self.rows}

    def dates(self, *count_cols: str) -> set[date]:
        """Return the dates on which any of ``count_cols`` is positive."""
        return set(self.sizes(*count_cols))

    def sizes(self, *count_cols: str) -> dict[date, int]:
        """Return the sum of ``count_cols`` per date, omitting dates where it is zero."""
        totals = (
            (row.date, sum(row[column] or 0 for column in count_cols))
            for row in self.rows
        )
        return {day: size for day, size in totals if size}

    def batches(self, size: int) -> Iterator["DayTable"]:
        """Yield consecutive batches of ``size`` days; 0 or less puts all days in one batch."""
        size = size if size > 0 else max(len(self.rows), 1)
        for offset in range(0, len(self.rows), size):
            yield DayTable(self.spark, self.schema, self.rows[offset : offset + size])


def plan_days(
    warehouse: Warehouse,
    universe: Universe,
    datasets: Sequence[str],
    dates: Collection[date] | None = None,
) -> DayTable:
    """Return the days on which any of ``datasets`` has gaps, given the saved coverage and ledger.

    If the universe's ``dates`` are given, the years and months between them are pruned from reads.
    """

    def read(table: YearTable) -> DataFrame:
        return (
            table.read_around(dates)
            if dates
            else table.read(universe.start, universe.end)
        )

    covered = (
        read(warehouse.coverage(d)).withColumn("dataset", lit(d)) for d in datasets
    )
    return DayTable.of(
        incomplete_days(
            universe, union_by_name(covered), read(warehouse.no_data), datasets
        )
    )
