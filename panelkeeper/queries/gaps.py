"""Read-only queries that use the warehouse metadata to find missing data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelkeeper.operators import gaps
from panelkeeper.operators.days import consecutive_runs
from panelkeeper.operators.history import freshness
from panelkeeper.queries.inputs import DEFAULT_SCOPE, QueryInputs
from panelkeeper.schemas import FAMILIES, KEY_COLUMNS, STOCK
from panelkeeper.scope import Scope


def day_completeness(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count the expected cells that are covered, known absent or missing, per day and dataset."""
    counts = gaps.completeness(
        *QueryInputs(spark, data_dir, scope).bookkeeping, (*FAMILIES, STOCK)
    )
    return counts.withColumn("is_complete", col("missing") == 0)


def completeness_rollup(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Roll up completeness by family, year and board, with subtotals."""
    return gaps.completeness_rollup(*QueryInputs(spark, data_dir, scope).bookkeeping)


def missing_cells(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the keys of expected stock bars that are neither covered nor known to be absent."""
    return gaps.missing_cells(
        *QueryInputs(spark, data_dir, scope).bookkeeping, STOCK
    ).select(*KEY_COLUMNS)


def missing_families(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(as_of=datetime(2026, 1, 30, 17, 0)),
) -> DataFrame:
    """Return the incomplete families of each settled day. Today is excluded until it settles."""
    inputs = QueryInputs(spark, data_dir, scope)
    incomplete_df = gaps.incomplete_dataset_days(*inputs.bookkeeping, FAMILIES)
    return incomplete_df.withColumnsRenamed(
        {"dataset": "family", "missing": "missing_cells"}
    )


def missing_summary(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Summarise stock coverage and its remaining gaps in one row."""
    return gaps.gap_summary(*QueryInputs(spark, data_dir, scope).bookkeeping, STOCK)


def warehouse_overview(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the dashboard metrics: family coverage and the remaining sync backlog."""
    return gaps.family_overview(*QueryInputs(spark, data_dir, scope).bookkeeping)


def backfill_budget(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    max_days: int = 100,
) -> DataFrame:
    """Plan a limited run: one request for each of the first ``max_days`` days with stock gaps."""
    universe, coverage, known_absences = QueryInputs(spark, data_dir, scope).bookkeeping
    days = gaps.incomplete_days(universe, coverage, known_absences, [STOCK], max_days)
    return gaps.build_daily_requests(
        gaps.missing_cells(universe.on(days), coverage, known_absences, STOCK)
    )


def gap_ranges(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Group missing stock bars into date ranges per symbol, so fetching them takes fewer calls."""
    inputs = QueryInputs(spark, data_dir, scope)
    missing_df = gaps.missing_cells(*inputs.bookkeeping, STOCK)
    return consecutive_runs(missing_df, inputs.universe.days, by=["symbol"])


def symbol_freshness(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the length and staleness of each A-share's actual price history."""
    inputs = QueryInputs(spark, data_dir, scope)
    return freshness(inputs.snapshot.rows("bar"), inputs.universe)
