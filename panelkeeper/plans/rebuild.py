"""Repair warehouse metadata. Coverage is only an index, so it can always be rebuilt from the data."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial
from threading import Event

from pyspark.sql import Row

from panelkeeper.operators import coverage
from panelkeeper.operators.universe import Universe
from panelkeeper.plans.ledger_upkeep import AuditReport, audit_ledger
from panelkeeper.schemas import FAMILIES
from panelkeeper.scope import Policy
from panelkeeper.session import run_concurrently
from panelkeeper.sources.key_ranges import day_sizes
from panelkeeper.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RebuildReport:
    """The result of a coverage rebuild.

    Attributes:
        years: the years with stored rows.
        covered_rows: the number of stored keys, which equals the size of the rebuilt coverage.
        drift_added: the number of stored keys missing from coverage; 0 unless ``compare`` is set.
        drift_removed: the number of covered keys that are not stored, in years that have data;
            0 unless ``compare`` is set.
        stale_years: each ``dataset/year`` that had coverage but no data.
        audit: the result of the ledger audit; empty if the audit was skipped.
        stopped: whether a stop request ended the run early.
        finished: the ``dataset``, ``year`` and counts of each rebuilt year, in order.
    """

    years: tuple[int, ...]
    covered_rows: int
    is_empty: bool
    drift_added: int
    drift_removed: int
    stale_years: tuple[str, ...]
    audit: AuditReport
    stopped: bool
    finished: tuple[Row, ...] = field(repr=False)


def rebuild_and_audit(
    warehouse: Warehouse,
    universe: Universe | None,
    policy: Policy = Policy(),
    *,
    datasets: Sequence[str] = FAMILIES,
    dry_run: bool = False,
    compare: bool = False,
    batch_years: int = 0,
    stop: Event | None = None,
    on_progress: Callable[[int, int], None] = lambda finished, total: None,
) -> RebuildReport:
    """Rebuild the coverage of ``datasets`` from their stored keys, and audit the absence ledger.

    The audit checks the days of ``universe`` and is skipped if that is ``None``. ``compare`` also
    counts the drift, which requires a join of all keys. A dry run reports without writing.

    Year partitions are written in dataset order, ``batch_years`` at a time, or all at once if that
    is 0. ``on_progress`` receives the finished and total counts before the first batch and after
    each one, and ``stop`` is checked at the same points. A stopped run still removes stale years,
    but does not purge the ledger.
    """
    spark, stop = warehouse.spark, stop or Event()
    stored_keys = warehouse.stored_keys(datasets)
    covered_keys = warehouse.covered_keys(datasets)
    count_by_year = coverage.drift_by_year if compare else coverage.size_by_year
    year_stats = count_by_year(stored_keys, covered_keys).collect()
    year_stats.sort(key=lambda row: (datasets.index(row.dataset), row.year))
    populated_years = [row for row in year_stats if row.stored]
    stale_years = [row for row in year_stats if not row.stored]

    finished = []
    batch_size = batch_years if batch_years > 0 else len(populated_years)
    on_progress(0, len(populated_years))
    while len(finished) < len(populated_years) and not (dry_run or stop.is_set()):
        batch = populated_years[len(finished) :][:batch_size]
        run_concurrently(
            spark, (partial(rebuild_years, warehouse, name, batch) for name in datasets)
        )
        finished += batch
        on_progress(len(finished), len(populated_years))
    stopped = stop.is_set() and len(finished) < len(populated_years)

    def run_audit() -> AuditReport:
        report_only = dry_run or stopped
        return (
            audit_ledger(warehouse, universe, policy, report_only)
            if universe
            else AuditReport()
        )

    cleanup_tasks = [
        partial(rebuild_years, warehouse, name, stale_years) for name in datasets
    ]
    audit_report, *_ = run_concurrently(
        spark, [run_audit] if dry_run else [run_audit, *cleanup_tasks]
    )

    return RebuildReport(
        years=tuple(sorted({row.year for row in populated_years})),
        covered_rows=sum(row.stored for row in populated_years),
        is_empty=not populated_years,
        drift_added=sum(row.added for row in populated_years) if compare else 0,
        drift_removed=sum(row.removed for row in populated_years) if compare else 0,
        stale_years=tuple(sorted(f"{row.dataset}/{row.year}" for row in stale_years)),
        audit=audit_report,
        stopped=stopped,
        finished=tuple(finished),
    )


def rebuild_years(warehouse: Warehouse, dataset: str, years: Sequence[Row]) -> None:
    """Overwrite coverage with the stored keys for the ``years`` that belong to ``dataset``.

    Each row of ``years`` has a ``dataset``, a ``year`` and a ``stored`` key count.
    """
    dataset_years = [row for row in years if row.dataset == dataset]
    if populated_years := {row.year for row in dataset_years if row.stored}:
        stored_df = warehouse.store(dataset).read_years(populated_years)
        warehouse.coverage(dataset).overwrite(stored_df, day_sizes(stored_df))
    warehouse.coverage(dataset).clear(
        [row.year for row in dataset_years if not row.stored]
    )
