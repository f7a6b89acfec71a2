"""The main sync job: fill every incomplete day of the three families, aligned to the roster's keys.

All planned days are fetched in a single scan of the feeds, so a run rewrites each year partition
once rather than once per day. The batches of a run, and the runs of a backfill, share that scan.
"""

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from functools import partial

from pyspark.sql import DataFrame

from panelkeeper.functions.dates import in_dates
from panelkeeper.operators import align
from panelkeeper.operators.universe import Universe
from panelkeeper.plans.bookkeeping import apply_pending_batches, pending_batch
from panelkeeper.plans.control import Control, DayTable, SyncReport
from panelkeeper.plans.gap_summary import GapSummary
from panelkeeper.plans.ledger_upkeep import expire_absences
from panelkeeper.plans.read_ahead import AlignedDays, ReadAheadCache
from panelkeeper.schemas import FAMILIES
from panelkeeper.scope import Scope
from panelkeeper.session import run_concurrently
from panelkeeper.sources.feeds import Feeds
from panelkeeper.sources.scratch import staged
from panelkeeper.sources.warehouse import Warehouse


def sync_panels(
    warehouse: Warehouse,
    feeds: Feeds,
    scope: Scope,
    control: Control | None = None,
    ahead: ReadAheadCache | None = None,
) -> SyncReport:
    """Find the incomplete (day, family) pairs, fill them, and record coverage and absences.

    Rows are written before their day is marked complete. A run that is stopped or crashes in
    between leaves the day incomplete, and the next run upserts the same rows again. If it crashes
    while recording coverage and absences, the next run applies the pending batch first.

    The report's ``no_data`` and ``failed`` are equal because absences are recorded immediately.
    Runs that share the same feeds and the same ``ahead`` cache scan the feeds only once in total.
    """
    control = control or Control()
    apply_pending_batches(warehouse)
    universe = feeds.universe(scope)
    summary = GapSummary(warehouse, universe)
    expire_absences(warehouse, scope, summary.forget)
    plan = summary.plan(FAMILIES, control.max_days)
    backlog = summary.plan(FAMILIES) if ahead else plan
    report = SyncReport(len(plan.rows), *plan.span)
    control.on_progress("planned", report)

    with nullcontext(ahead) if ahead else ReadAheadCache() as cache:
        for days in plan.batches(control.batch_days):
            if control.stop.is_set():
                break
            aligned = cache.take(feeds, days, backlog)
            known_absences = warehouse.no_data.read_on(days.all_dates)
            fetched_cells = fetch_cells(feeds, universe, known_absences, days, aligned)
            with _saved(fetched_cells, aligned, days) as (cells, rows), pending_batch(
                warehouse
            ) as batch:
                log = DayTable.of(align.build_day_log(days.frame, cells))
                if has_rows := bool(log.dates("written_rows")):
                    save_task = partial(
                        batch.save, align.entries(cells, log.frame, scope.as_of)
                    )
                    upsert_tasks = (
                        partial(_upsert_family_rows, warehouse, rows, log, family)
                        for family in FAMILIES
                    )
                    run_concurrently(warehouse.spark, [save_task, *upsert_tasks])
                control.on_progress("stored", report)
                if control.stop.is_set():
                    break
                if has_rows:
                    batch.apply(log)
            # On days with a roster, every expected cell is now either covered or recorded as absent.
            missing_counts = dict.fromkeys(log.dates("written_rows"), 0)
            summary.record(FAMILIES, missing_counts, booked=log.dates("boundary_count"))
            report.days += log.rows
            report.filled_rows = report.total("written_rows")
            report.no_data = report.failed = report.total("boundary_count")
            control.on_progress("recorded", report)

    report.stopped = len(report.days) < report.checked_days
    if not report.stopped:
        summary.save()
    return report


def backfill_panels(
    warehouse: Warehouse, feeds: Feeds, scope: Scope, control: Control
) -> list[SyncReport]:
    """Run day-limited syncs repeatedly until one writes no rows.

    Any run that writes rows completes at least one day, so the loop terminates even if some days
    have no roster and can never be filled.

    Each run plans from the persisted state and commits its own results. The first run reads the
    feeds for all incomplete days, so, like a single unlimited run, a backfill sees the feeds as of
    its start.
    """
    with ReadAheadCache() as cache:
        reports = [sync_panels(warehouse, feeds, scope, control, cache)]
        while reports[-1].filled_rows and not reports[-1].stopped:
            reports.append(sync_panels(warehouse, feeds, scope, control, cache))
    return reports


def fetch_cells(
    feeds: Feeds,
    universe: Universe,
    known_absences: DataFrame,
    days: DayTable,
    aligned: AlignedDays | None = None,
) -> DataFrame:
    """Fetch vendor data for the planned ``days``, with one row per roster key or omitted cell.

    The feeds are not read if ``aligned`` is provided for these days.
    """
    aligned = aligned or AlignedDays.of(feeds, days)
    roster_days = days.frame.filter(in_dates(aligned.dates))
    return align.build_sync_cells(
        roster_days, aligned.rows, universe.on(roster_days).cells(), known_absences
    )


@contextmanager
def _saved(
    cells: DataFrame, aligned: AlignedDays, days: DayTable
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Stage ``cells`` and yield (cells to record, cells to write), reusing already staged values."""
    with staged(
        days.spark, align.select_keys_and_flags(cells) if aligned.is_saved else cells
    ) as staged_df:
        yield staged_df, (
            align.build_roster_cells(days.frame, aligned.rows)
            if aligned.is_saved
            else staged_df
        )


def _upsert_family_rows(
    warehouse: Warehouse, cells: DataFrame, log: DayTable, family: str
) -> None:
    rows = align.select_family_rows(cells, log.frame, family)
    warehouse.store(family).upsert(rows, log.sizes(f"{family}_rows"))
