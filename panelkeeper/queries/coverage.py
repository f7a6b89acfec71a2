"""Queries that summarise, validate and rebuild the coverage index."""

from functools import partial
from itertools import accumulate
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from panelkeeper.operators import coverage
from panelkeeper.operators.frames import create_literal_df
from panelkeeper.plans import rebuild
from panelkeeper.queries.inputs import DEFAULT_SCOPE, QueryInputs
from panelkeeper.schemas import DATASETS
from panelkeeper.scope import Scope


def coverage_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the covered symbols per dataset and day."""
    return coverage.symbols_by_date(QueryInputs(spark, data_dir).snapshot.coverage)


def coverage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years, date range and size of each family and asset class."""
    snapshot = QueryInputs(spark, data_dir).snapshot
    return coverage.dataset_stats(snapshot.stored_keys(), snapshot.coverage, DATASETS)


def coverage_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that differ between the coverage index and the stored data."""
    snapshot = QueryInputs(spark, data_dir).snapshot
    return coverage.find_coverage_drift(snapshot.stored_keys(), snapshot.coverage)


def stale_coverage_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years that have coverage but no data, and so look complete to a gap scan."""
    snapshot = QueryInputs(spark, data_dir).snapshot
    year_stats = coverage.size_by_year(snapshot.stored_keys(), snapshot.coverage)
    return year_stats.filter("stored = 0").select("dataset", "year")


def key_alignment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that violate the invariant that all three families have the same keys."""
    return coverage.misaligned_keys(QueryInputs(spark, data_dir).snapshot.stored_keys())


def coverage_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coverage of every family and asset class, rebuilt from the stored data."""
    warehouse = QueryInputs(spark, data_dir).working_copy()
    rebuild.rebuild_and_audit(warehouse, universe=None, datasets=DATASETS)
    return warehouse.covered_keys(DATASETS)


def rebuild_and_audit(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Rebuild the families' coverage, audit the ledger, and report both in one row."""
    inputs = QueryInputs(spark, data_dir, scope)
    report = rebuild.rebuild_and_audit(
        inputs.working_copy(), inputs.universe, scope.policy, compare=True
    )
    row = {
        **vars(report),
        "years": ",".join(map(str, report.years)),
        "stale_years": ",".join(report.stale_years),
        "flagged_days": ",".join(day.isoformat() for day in report.audit.flagged_days),
        "removed_rows": report.audit.removed_rows,
    }
    schema = (
        "years string, covered_rows bigint, is_empty boolean, drift_added bigint,"
        " drift_removed bigint, stale_years string, flagged_days string, removed_rows bigint"
    )
    return create_literal_df(spark, [row], schema)


def rebuild_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a rebuild halfway, rerun it, and return the years that each run completed."""
    warehouse = QueryInputs(spark, data_dir).working_copy()
    stop = Event()

    def stop_halfway(finished: int, total: int) -> None:
        if finished >= total // 2:
            stop.set()

    run_rebuild = partial(
        rebuild.rebuild_and_audit, warehouse, universe=None, compare=True
    )
    reports = (
        run_rebuild(batch_years=1, stop=stop, on_progress=stop_halfway),
        run_rebuild(),
    )
    log_rows = (
        {
            "run_no": run_no,
            "family": row.dataset,
            "year": row.year,
            "covered_rows": row.stored,
            "total_rows": total_rows,
            "drift_added": row.added,
            "drift_removed": row.removed,
        }
        for run_no, report in enumerate(reports, start=1)
        for row, total_rows in zip(
            report.finished, accumulate(r.stored for r in report.finished)
        )
    )
    schema = (
        "run_no int, family string, year int, covered_rows bigint, total_rows bigint,"
        " drift_added bigint, drift_removed bigint"
    )
    return create_literal_df(spark, log_rows, schema)
