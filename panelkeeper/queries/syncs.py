"""Queries that run the panel sync and the bar sync in common operational scenarios."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelkeeper.functions.dates import in_dates
from panelkeeper.operators import absences, align, gaps
from panelkeeper.operators.days import running_total
from panelkeeper.operators.frames import (
    create_literal_df,
    with_membership_flag,
    build_membership_flags,
)
from panelkeeper.plans import bar_sync, panel_sync
from panelkeeper.plans.control import Control, DayTable, SyncReport
from panelkeeper.plans.gap_summary import GapSummary, read_summary
from panelkeeper.plans.ledger_upkeep import expire_absences
from panelkeeper.plans.recovery import recover
from panelkeeper.queries.inputs import DEFAULT_SCOPE, QueryInputs
from panelkeeper.schemas import FAMILIES, KEY_COLUMNS, STOCK, SUSPECTS_SCHEMA
from panelkeeper.scope import Scope
from panelkeeper.session import checkpoint
from panelkeeper.sources.scratch import new_scratch_path
from panelkeeper.sources.year_table import collect_dates


def sync_panels(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Run one panel sync with no day limit and return the three families."""
    inputs = QueryInputs(spark, data_dir, scope)
    warehouse = inputs.working_copy()
    panel_sync.sync_panels(warehouse, inputs.feeds, scope)
    return warehouse.stacked(FAMILIES)


def load_panels_from_empty(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Run an initial full load and join the families; ``booked`` flags recorded absences."""
    inputs = QueryInputs(spark, data_dir, scope)
    warehouse = inputs.empty_warehouse()
    panel_sync.sync_panels(warehouse, inputs.feeds, scope)
    wide_df = align.merge_families(
        {family: warehouse.read(family) for family in FAMILIES}
    )
    wide_df = wide_df.drop(*(f"in_{family}" for family in FAMILIES))
    return with_membership_flag(wide_df, warehouse.no_data.read(), "booked")


def sync_panels_daily(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    first_day: date = date(2026, 1, 27),
) -> DataFrame:
    """Sync and return each day from ``first_day``, using only data received by its settlement."""
    inputs = QueryInputs(spark, data_dir, scope)
    warehouse = inputs.working_copy()
    days = sorted(
        collect_dates(inputs.feeds.universe(replace(scope, start=first_day)).days)
    )
    for day in days:
        cutoff = datetime.combine(day, scope.policy.settlement)
        day_scope = replace(scope, as_of=cutoff, start=day, end=day)
        panel_sync.sync_panels(warehouse, inputs.feeds.received_by(cutoff), day_scope)
    return warehouse.stacked(FAMILIES).filter(in_dates(days))


def sync_panels_resume(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    first_run_days: int = 10,
) -> DataFrame:
    """Return the coverage after a limited run, a run interrupted between writes, and a full run."""
    inputs = QueryInputs(spark, data_dir, scope)
    warehouse = inputs.working_copy()
    stop_event = Event()

    def stop_after_store_phase(phase: str, report: SyncReport) -> None:
        if phase == "stored":
            stop_event.set()

    interrupt_control = Control(stop=stop_event, on_progress=stop_after_store_phase)
    for control in (Control(max_days=first_run_days), interrupt_control, Control()):
        panel_sync.sync_panels(warehouse, inputs.feeds, scope, control)

    key_sets = {
        "covered": warehouse.covered_keys(FAMILIES),
        "stored": warehouse.stored_keys(FAMILIES),
        "was_covered": inputs.snapshot.coverage,
    }
    return (
        build_membership_flags(key_sets, ("dataset", *KEY_COLUMNS))
        .filter("covered")
        .selectExpr("dataset", *KEY_COLUMNS, "stored", "NOT was_covered AS is_new")
    )


def backfill_until_complete(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    max_days: int = 120,
) -> DataFrame:
    """Backfill in batches of ``max_days`` until no fillable gaps remain; return one row per run."""
    inputs = QueryInputs(spark, data_dir, scope)
    reports = panel_sync.backfill_panels(
        inputs.working_copy(), inputs.feeds, scope, Control(max_days=max_days)
    )
    run_rows = (
        {"run_no": run_no, "skipped_days": report.total("skipped"), **vars(report)}
        for run_no, report in enumerate(reports, start=1)
    )
    schema = (
        "run_no int, checked_days bigint, skipped_days bigint, filled_rows bigint,"
        " first_day date, last_day date"
    )
    return create_literal_df(spark, run_rows, schema)


def gaps_after_sync(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Run a panel sync and return its gap summary: missing key counts per day and family."""
    inputs = QueryInputs(spark, data_dir, scope)
    warehouse = inputs.working_copy()
    panel_sync.sync_panels(warehouse, inputs.feeds, scope)
    summary_df = read_summary(warehouse)
    return summary_df.selectExpr(
        "date", "dataset AS family", "missing AS missing_cells"
    )


def next_sync_plan(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    days_later: int = 31,
) -> DataFrame:
    """Run a panel sync, then plan the next one from its gap summary and the changed days."""
    inputs = QueryInputs(spark, data_dir, scope)
    warehouse = inputs.working_copy()
    panel_sync.sync_panels(warehouse, inputs.feeds, scope)
    next_scope = replace(scope, as_of=scope.as_of + timedelta(days_later))
    summary = GapSummary(warehouse, inputs.feeds.universe(next_scope))
    expire_absences(warehouse, next_scope, summary.forget)
    return summary.plan(FAMILIES).frame


def rebuild_then_sync(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Repair the sync metadata, then sync; return one row per day and family needing a backfill."""
    inputs = QueryInputs(spark, data_dir, scope)
    return recover(inputs.working_copy(), inputs.feeds, scope)


def sync_panels_day_report(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Dry-run a panel sync and return a per-day report."""
    inputs = QueryInputs(spark, data_dir, scope)
    plan = DayTable.of(gaps.incomplete_days(*inputs.bookkeeping, FAMILIES))
    cells_df = panel_sync.fetch_cells(
        inputs.feeds, inputs.universe, inputs.blocked, plan
    )
    return align.build_day_log(plan.frame, cells_df).select(
        "date",
        "families",
        "skipped",
        *(f"{family}_rows" for family in FAMILIES),
        "boundary_count",
        running_total("written_rows").alias("filled_rows"),
    )


def boundary_keys(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the keys that a panel sync would record as absent, without writing them."""
    return _new_absences(QueryInputs(spark, data_dir, scope)).select(*KEY_COLUMNS)


def book_boundaries(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Apply a panel sync's ledger updates and return the ledger, without writing the families."""
    inputs = QueryInputs(spark, data_dir, scope)
    warehouse = inputs.working_copy()
    expire_absences(warehouse, scope)
    warehouse.no_data.upsert(_new_absences(inputs))
    return warehouse.no_data.read()


def sync_bars(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Run one bar sync and return the outcome of every requested key."""
    inputs = QueryInputs(spark, data_dir, scope)
    journal_path = new_scratch_path(spark, "journal")
    bar_sync.sync_bars(inputs.working_copy(), inputs.feeds, scope, journal=journal_path)
    return bar_sync.read_journal(spark, journal_path)


def sync_bars_until_settled(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Sync bars until every past gap is filled or confirmed absent; return one row per run."""
    inputs = QueryInputs(spark, data_dir, scope)
    reports = bar_sync.settle_bars(inputs.working_copy(), inputs.feeds, scope)
    metrics = ("missing", "filled", "pending", "booked", "failed", "promoted")
    run_rows = (
        {"run_no": run_no, **{metric: report.total(metric) for metric in metrics}}
        for run_no, report in enumerate(reports, start=1)
    )
    return create_literal_df(
        spark, run_rows, "run_no int, " + ", ".join(f"{m} bigint" for m in metrics)
    )


def sync_bars_day_report(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Dry-run a bar sync and return per-day outcome counts with running totals."""
    inputs = QueryInputs(spark, data_dir, scope)
    coverage_sets = gaps.build_coverage_cell_sets(*inputs.bookkeeping, [STOCK])
    feeds = inputs.feeds_in_scope
    # Previous attempts only affect whether a failure is promoted, which this report does not show.
    empty_suspects_df = create_literal_df(spark, [], SUSPECTS_SCHEMA)
    outcomes_df = absences.classify_bar_outcomes(
        coverage_sets, feeds.bars(), feeds.status(), empty_suspects_df, scope
    )
    return absences.count_outcomes_by_day(outcomes_df).select(
        "date",
        "missing",
        "filled",
        "booked",
        col("failed").alias("retry"),
        "pending",
        running_total("filled").alias("filled_total"),
        running_total("failed").alias("retry_total"),
    )


def _new_absences(inputs: QueryInputs) -> DataFrame:
    """Return the ledger entries that a panel sync would add, reading the feeds only once."""
    plan = DayTable.of(gaps.incomplete_days(*inputs.bookkeeping, FAMILIES))
    fetched_df = panel_sync.fetch_cells(
        inputs.feeds, inputs.universe, inputs.blocked, plan
    )
    cells_df = checkpoint(align.select_keys_and_flags(fetched_df))
    day_log = DayTable.of(align.build_day_log(plan.frame, cells_df))
    return align.entries(cells_df, day_log.frame, inputs.scope.as_of).filter(
        "reason IS NOT NULL"
    )
