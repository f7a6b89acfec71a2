"""Cell-level sync: fetch only missing stock bars, and record the rest as absent or retry them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from panelkeeper.functions.dates import timestamp_ntz_literal
from panelkeeper.operators import absences
from panelkeeper.operators.gaps import build_coverage_cell_sets
from panelkeeper.operators.universe import Universe
from panelkeeper.plans.control import Control, DayTable, SyncReport
from panelkeeper.plans.gap_summary import GapSummary
from panelkeeper.plans.ledger_upkeep import expire_absences
from panelkeeper.schemas import BAR_OUTCOMES_SCHEMA, STOCK
from panelkeeper.scope import Scope
from panelkeeper.session import run_concurrently
from panelkeeper.sources.feeds import Feeds
from panelkeeper.sources.files import read_or_empty
from panelkeeper.sources.scratch import staged
from panelkeeper.sources.warehouse import Warehouse


def sync_bars(
    warehouse: Warehouse,
    feeds: Feeds,
    scope: Scope,
    control: Control | None = None,
    journal: str | None = None,
) -> SyncReport:
    """Fetch the stock cells that are neither covered nor recorded as absent; apply the outcomes.

    Bars are stored as received, without padding. If a ``journal`` directory is given, the outcome
    of every requested cell is appended to it.
    """
    control = control or Control()
    universe = feeds.universe(scope)
    summary = GapSummary(warehouse, universe)
    expire_absences(warehouse, scope, summary.forget)
    plan = summary.plan([STOCK], control.max_days)
    report = SyncReport(len(plan.rows), *plan.span)
    control.on_progress("planned", report)

    for batch in plan.batches(control.batch_days):
        if control.stop.is_set():
            report.stopped = True
            return report
        batch_outcomes = decide_outcomes(warehouse, feeds, universe, batch, scope)
        with staged(warehouse.spark, batch_outcomes) as outcomes:
            report.days += apply_outcomes(warehouse, outcomes, scope, summary).rows
            if journal:
                outcomes.write.mode("append").parquet(journal)
        report.filled_rows = report.total("filled")
        report.no_data = report.total("booked")
        report.failed = report.total("failed")
        control.on_progress("recorded", report)
    summary.save()
    return report


def settle_bars(
    warehouse: Warehouse,
    feeds: Feeds,
    scope: Scope,
    control: Control | None = None,
    journal: str | None = None,
) -> list[SyncReport]:
    """Repeat the sync until a run has no filled cells, new absences or failures.

    Every failure consumes a retry attempt, so each past gap ends up filled or recorded as absent.
    """
    reports = [sync_bars(warehouse, feeds, scope, control, journal)]
    while (
        reports[-1].total("missing") > reports[-1].total("pending")
        and not reports[-1].stopped
    ):
        reports.append(sync_bars(warehouse, feeds, scope, control, journal))
    return reports


def read_journal(spark: SparkSession, journal: str) -> DataFrame:
    """Read the outcomes that syncs have appended to ``journal``."""
    return read_or_empty(spark, journal, BAR_OUTCOMES_SCHEMA)


def decide_outcomes(
    warehouse: Warehouse, feeds: Feeds, universe: Universe, days: DayTable, scope: Scope
) -> DataFrame:
    """Classify each missing stock cell on the planned ``days``, without writing anything."""
    dates = days.all_dates
    coverage = (
        warehouse.coverage(STOCK).read_on(dates).withColumn("dataset", lit(STOCK))
    )
    no_data = warehouse.no_data.read_on(dates)
    suspects = warehouse.suspects.read_on(dates)
    feeds = feeds.around(dates)
    cell_sets = build_coverage_cell_sets(
        universe.on(days.frame), coverage, no_data, [STOCK]
    )
    return absences.classify_bar_outcomes(
        cell_sets, feeds.bars(), feeds.status(), suspects, scope
    )


def apply_outcomes(
    warehouse: Warehouse,
    outcomes: DataFrame,
    scope: Scope,
    summary: GapSummary | None = None,
) -> DayTable:
    """Write materialized outcomes to the stock store, its coverage and both ledgers.

    Outcomes carry attempt totals rather than increments, so applying them is idempotent.
    Returns their daily counts, and records those in the ``summary`` they were planned from.
    """
    day_counts = DayTable.of(absences.count_outcomes_by_day(outcomes))
    filled = outcomes.filter("outcome = 'filled'")
    store_bars = partial(warehouse.put, STOCK, filled, day_counts.sizes("filled"))

    def update_ledgers() -> None:
        # Write to no_data before deleting from suspects, so a crash cannot lose attempt counts.
        confirmed = outcomes.filter("outcome IN ('booked', 'promoted')")
        warehouse.book(confirmed, scope.as_of, day_counts.sizes("booked", "promoted"))
        failures = outcomes.filter("attempts IS NOT NULL").withColumns(
            {"status": lit("retry"), "last_seen": timestamp_ntz_literal(scope.as_of)}
        )
        warehouse.suspects.apply_changes(
            failures,
            expr("outcome = 'promoted'"),
            day_counts.sizes("suspect"),
            day_counts.sizes("promoted"),
        )

    run_concurrently(warehouse.spark, [store_bars, update_ledgers])
    if summary:
        still_missing = {day.date: day.pending + day.suspect for day in day_counts.rows}
        summary.record(
            [STOCK], still_missing, booked=day_counts.dates("booked", "promoted")
        )
    return day_counts
