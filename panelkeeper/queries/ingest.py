"""Queries that parse raw vendor tables into typed, aligned rows."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from panelkeeper.operators import align
from panelkeeper.operators.deliveries import keep_first, keep_last
from panelkeeper.operators.frames import filter_deliveries_by_symbols, filter_by_days
from panelkeeper.operators.universe import filter_listed_on
from panelkeeper.plans.export import quarantine_rejected_rows
from panelkeeper.queries.inputs import DEFAULT_SCOPE, QueryInputs
from panelkeeper.schemas import (
    BAR_COLUMNS,
    FAMILY_COLUMNS,
    FAMILY_SOURCES,
    KEY_COLUMNS,
    RATIO_COLUMNS,
    ROSTER_COLUMNS,
)
from panelkeeper.scope import HISTORY_START, Scope
from panelkeeper.sources.scratch import new_scratch_path


def ingest_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all securities with parsed listing dates, board and an A-share flag."""
    return QueryInputs(spark, data_dir).feeds.instruments()


def asset_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all A-shares, including delisted ones, with their listing dates and board."""
    return QueryInputs(spark, data_dir).feeds.assets()


def ingest_calendar(
    spark: SparkSession,
    data_dir: str,
    start: date | None = HISTORY_START,
    end: date | None = date(2026, 12, 31),
    as_of: datetime = DEFAULT_SCOPE.as_of,
) -> DataFrame:
    """Return the trading days in a range, flagging those whose data is final at ``as_of``."""
    calendar_df = QueryInputs(spark, data_dir).feeds.calendar(start, end)
    return calendar_df.withColumn("settled", col("date") <= Scope(as_of).last_day)


def universe_on_date(
    spark: SparkSession, data_dir: str, day: date = date(2025, 12, 31)
) -> DataFrame:
    """Return the A-shares listed on ``day``, free of survivorship bias."""
    return filter_listed_on(QueryInputs(spark, data_dir).feeds.assets(), day)


def expected_grid(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the expected keys: one per trading day and A-share listed on that day."""
    return QueryInputs(spark, data_dir, scope).universe.cells()


def ingest_bars(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return all typed bar deliveries for known A-shares within the scope's date range."""
    feeds = QueryInputs(spark, data_dir, scope).feeds_in_scope
    # Safe to broadcast: the asset master has at most 40,000 rows, regardless of instrument count.
    return feeds.bars(broadcast(feeds.assets())).select(
        "seq", *KEY_COLUMNS, *BAR_COLUMNS
    )


def ingest_daily_base(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each trading day's latest roster with limits and flags, including suspended shares."""
    inputs = QueryInputs(spark, data_dir, scope)
    roster_df = filter_by_days(inputs.feeds_in_scope.roster(), inputs.universe.days)
    return keep_last(roster_df, ("pre_close", *ROSTER_COLUMNS))


def ingest_valuation(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return all typed valuation deliveries for known securities within the scope's date range."""
    feeds = QueryInputs(spark, data_dir, scope).feeds_in_scope
    df = feeds.metrics("valuation").select("seq", *KEY_COLUMNS, *RATIO_COLUMNS)
    instruments_df = feeds.instruments()
    return (
        df
        if instruments_df.isEmpty()
        else filter_deliveries_by_symbols(df, instruments_df)
    )


def ingest_mv_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the market values and share counts of all known securities into one daily table."""
    feeds = QueryInputs(spark, data_dir).feeds
    return align.merge_mv_basic(feeds.for_family("mv_basic"), feeds.instruments())


def ingest_dividends(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the dividend events of all known securities, preserving all vendor columns."""
    feeds = QueryInputs(spark, data_dir, scope).feeds_in_scope
    return feeds.events("dividend", feeds.instruments())


def first_delivered_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bars to the first delivery per key, giving a point-in-time view."""
    return keep_first(QueryInputs(spark, data_dir).feeds.bars(), ("seq", *BAR_COLUMNS))


def last_delivered_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bars to the latest delivery per key, which reflects all corrections."""
    return keep_last(QueryInputs(spark, data_dir).feeds.bars(), ("seq", *BAR_COLUMNS))


def bars_on_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every roster key with its limits and flags, joined to its bar if it traded."""
    feeds = QueryInputs(spark, data_dir).feeds
    roster_df = keep_last(feeds.roster(), ROSTER_COLUMNS)
    aligned_df = align.align_deliveries(roster_df, feeds.bars(), FAMILY_SOURCES["bar"])
    return aligned_df.select(*KEY_COLUMNS, *FAMILY_COLUMNS["bar"])


def align_valuation_to_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each roster key to its first valuation; ``returned`` is false for null-padded rows."""
    feeds = QueryInputs(spark, data_dir).feeds
    keys_df = feeds.roster().select(*KEY_COLUMNS).distinct()
    aligned_df = align.align_deliveries(
        keys_df, feeds.metrics("valuation"), FAMILY_SOURCES["valuation"]
    )
    return aligned_df.selectExpr(
        *KEY_COLUMNS, "has_valuation AS returned", *RATIO_COLUMNS
    )


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine deliveries with an invalid symbol or date across all five feeds."""
    return quarantine_rejected_rows(
        QueryInputs(spark, data_dir).feeds, new_scratch_path(spark, "quarantine")
    )
