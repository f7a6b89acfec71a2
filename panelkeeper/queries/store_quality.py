"""Read-only data quality checks on the stored datasets."""

from pyspark.sql import DataFrame, SparkSession

from panelkeeper.models.bar_outliers import compute_outlier_scores
from panelkeeper.operators import store_quality
from panelkeeper.operators.estimates import valuation_quantiles
from panelkeeper.operators.frames import union_by_name
from panelkeeper.queries.inputs import DEFAULT_SCOPE, QueryInputs
from panelkeeper.schemas import FAMILIES, STOCK
from panelkeeper.scope import Scope


def delivery_acceptance(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Run the seven acceptance checks that a warehouse must pass before handover."""
    inputs = QueryInputs(spark, data_dir, scope)
    snapshot = inputs.snapshot
    return store_quality.acceptance_report(
        snapshot.rows("bar"),
        snapshot.stored_keys(),
        snapshot.coverage,
        snapshot.no_data,
        inputs.universe,
        scope,
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each stored numeric column by year: nulls, non-positive values, min and max."""
    return store_quality.column_profile(QueryInputs(spark, data_dir).snapshot.store)


def bar_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored bars that violate price, price limit or suspension rules."""
    return store_quality.find_bar_rule_violations(
        QueryInputs(spark, data_dir).snapshot.rows("bar")
    )


def market_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find market values and turnover rates inconsistent with price, volume and share counts."""
    snapshot = QueryInputs(spark, data_dir).snapshot
    return store_quality.market_value_mismatches(
        snapshot.rows("bar"), snapshot.rows("mv_basic")
    )


def layout_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that would be lost or changed if the older stock store were retired."""
    snapshot = QueryInputs(spark, data_dir).snapshot
    return store_quality.compare_stock_to_bar_family(
        snapshot.rows(STOCK), snapshot.rows("bar")
    )


def store_feed_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each stored column against the vendor's latest deliveries, by year."""
    inputs = QueryInputs(spark, data_dir)
    return union_by_name(
        store_quality.reconcile_with_feed(
            stored_df, inputs.feeds.for_family(family), family
        )
        for family, stored_df in inputs.snapshot.rows_by_dataset(FAMILIES).items()
    )


def approx_valuation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each valuation ratio's quantiles per year and board, as plausibility bounds."""
    return valuation_quantiles(QueryInputs(spark, data_dir).snapshot.rows("valuation"))


def bar_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier score for each stock bar relative to its board."""
    return compute_outlier_scores(QueryInputs(spark, data_dir).snapshot.rows(STOCK))
