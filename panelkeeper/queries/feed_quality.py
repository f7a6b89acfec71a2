"""Read-only data quality checks on the vendor feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import dayofmonth

from panelkeeper.models import gap_clusters, suspensions
from panelkeeper.operators import estimates, feed_quality
from panelkeeper.operators.frames import union_by_name
from panelkeeper.operators.ingest import filter_valid_rows
from panelkeeper.queries.inputs import DEFAULT_SCOPE, QueryInputs
from panelkeeper.schemas import BAR_COLUMNS, ENDPOINT_COLUMNS, METRIC_FEED
from panelkeeper.scope import Scope


def feed_day_health(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count delivered and on-time cells per day and source, to detect outages and late data."""
    inputs = QueryInputs(spark, data_dir, scope)
    feeds = inputs.feeds_in_scope
    arrivals = feed_quality.arrivals(
        [feeds.roster(), feeds.bars(), feeds.status(), feeds.metrics()]
    )
    sources = ("roster", "bar", "status", *ENDPOINT_COLUMNS)
    return feed_quality.daily_feed_completeness(
        arrivals, inputs.universe, sources, scope.policy
    )


def roster_universe_diff(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the differences between the daily roster and the universe implied by listing dates."""
    inputs = QueryInputs(spark, data_dir, scope)
    return feed_quality.roster_differences(
        inputs.feeds_in_scope.roster(), inputs.universe
    )


def feed_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that the vendor revised after their first delivery."""
    feeds = QueryInputs(spark, data_dir).feeds
    deliveries = union_by_name([feeds.bars(), feeds.metrics()])
    return feed_quality.find_revised_fields(
        deliveries, {"bar": BAR_COLUMNS, **ENDPOINT_COLUMNS}
    )


def dividend_factor_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile dividends with adjustment factor changes to find gaps on either side."""
    feeds = QueryInputs(spark, data_dir).feeds
    return feed_quality.match_factors_to_dividends(
        feeds.roster(), feeds.events("dividend")
    )


def suspension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells where the roster, status lookup and bars disagree about a suspension."""
    feeds = QueryInputs(spark, data_dir).feeds
    return feed_quality.suspension_conflicts(
        feeds.roster(), feeds.status(), feeds.bars()
    )


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct cells and symbols delivered by each endpoint, per year and in total."""
    raw_df = QueryInputs(spark, data_dir).feeds.raw(METRIC_FEED)
    return estimates.estimate_cardinality(
        filter_valid_rows(raw_df, METRIC_FEED.stamp), by="endpoint"
    )


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery lag quantiles per source, to assess the settlement time."""
    feeds = QueryInputs(spark, data_dir).feeds
    return estimates.delivery_lag_quantiles(
        feed_quality.arrivals([feeds.bars(), feeds.metrics()])
    )


def approx_resent_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot symbols that account for a disproportionate share of the metric feed."""
    return estimates.find_hot_symbols(
        QueryInputs(spark, data_dir).feeds.raw(METRIC_FEED)
    )


def suspension_classifier(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Train a classifier to distinguish suspensions from lost bars, and score the holdout set.

    Every third day of the month is held out, so no day appears in both training and holdout sets.
    """
    examples = _absence_cases(QueryInputs(spark, data_dir, scope))
    return suspensions.score_held_out(examples, is_held_out=dayofmonth("date") % 3 == 0)


def unknown_absence_scores(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Predict the suspension probability of each missing bar not explained by the status lookup."""
    return suspensions.score_unlabelled(
        _absence_cases(QueryInputs(spark, data_dir, scope))
    )


def gap_profile_clusters(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Cluster A-shares by how often they are missing from the roster, bar and valuation feeds."""
    inputs = QueryInputs(spark, data_dir, scope)
    feeds = inputs.feeds_in_scope
    arrivals = feed_quality.arrivals(
        [feeds.roster(), feeds.bars(), feeds.metrics("valuation")]
    )
    profiles = gap_clusters.build_gap_profiles(
        arrivals, inputs.universe, ("roster", "bar", "valuation")
    )
    return gap_clusters.cluster_profiles(profiles)


def _absence_cases(inputs: QueryInputs) -> DataFrame:
    features = suspensions.build_absence_features(
        inputs.feeds_in_scope.bars(), inputs.past_universe
    )
    return suspensions.add_suspension_labels(features, inputs.feeds_in_scope.status())
