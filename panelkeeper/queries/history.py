"""Derived tables for downstream consumers of the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from panelkeeper.operators import code_changes, history
from panelkeeper.queries.inputs import DEFAULT_SCOPE, QueryInputs
from panelkeeper.schemas import FAMILIES
from panelkeeper.scope import Scope


def prev_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar with the previous trading day's close."""
    inputs = QueryInputs(spark, data_dir)
    return history.previous_closes(inputs.snapshot.rows("bar"), inputs.feeds.calendar())


def adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closes adjusted for dividends and bonus shares, with close-to-close growth."""
    return history.adjusted_closes(QueryInputs(spark, data_dir).snapshot.rows("bar"))


def market_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price limit hits, suspensions and ex-rights days in the stored bars."""
    return history.market_events(QueryInputs(spark, data_dir).snapshot.rows("bar"))


def status_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspension and special treatment (ST) intervals with start and end dates."""
    feeds = QueryInputs(spark, data_dir).feeds
    return history.status_intervals(feeds.roster(), feeds.calendar())


def valuation_as_of(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Forward-fill the latest stored valuation to every expected cell, without look-ahead."""
    inputs = QueryInputs(spark, data_dir, scope)
    return history.valuations_as_of(
        inputs.universe.cells(), inputs.snapshot.rows("valuation")
    )


def share_count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's share counts as versions with validity dates (SCD Type 2)."""
    return history.share_count_versions(
        QueryInputs(spark, data_dir).snapshot.rows("mv_basic")
    )


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the daily bars to monthly bars."""
    inputs = QueryInputs(spark, data_dir)
    return history.monthly_bars(inputs.snapshot.rows("bar"), inputs.feeds.calendar())


def board_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily cross-sectional statistics by board, computed from all three families."""
    return history.daily_board_stats(
        *map(QueryInputs(spark, data_dir).snapshot.rows, FAMILIES)
    )


def code_change_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the former codes of renamed companies, so their price histories can be linked."""
    feeds = QueryInputs(spark, data_dir).feeds
    return code_changes.code_change_chains(feeds.bars(), feeds.calendar())


def renamed_company_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full price history of each renamed company under its current symbol."""
    feeds = QueryInputs(spark, data_dir).feeds
    return code_changes.continuous_bars(feeds.bars(), feeds.calendar())
