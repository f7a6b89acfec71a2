"""Parse raw vendor tables into typed rows and report why invalid rows are rejected."""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, isnotnull, lit, when

from panelkeeper.functions.dates import DateRange, parse_exchange_date
from panelkeeper.functions.symbols import board, is_a_share, is_valid_symbol
from panelkeeper.operators.frames import broadcast_join_days, nan_to_null
from panelkeeper.schemas import Feed

# The vendor's sentinel delisting date for securities that are still listed.
STILL_LISTED_DATE = date(2038, 1, 1)
ALL_DATES = ((None, None),)


def with_parsed_date(raw: DataFrame, timestamp_col: str) -> DataFrame:
    """Add a ``date`` column parsed from ``timestamp_col``, or null if it cannot be parsed.

    Exploding a one-element array makes Spark parse each timestamp once. A plain column expression
    would be inlined into every downstream filter on ``date``, doubling the cost of a feed scan.
    """
    return raw.withColumn("date", explode(array(parse_exchange_date(timestamp_col))))


def filter_valid_rows(
    raw: DataFrame, timestamp_col: str, ranges: Sequence[DateRange] = ALL_DATES
) -> DataFrame:
    """Keep rows with a symbol and a date in ``ranges``, replacing ``timestamp_col`` with ``date``.

    ISO dates sort lexicographically, so the range predicates are applied to the raw timestamp and
    pushed down to the file scan.
    """

    def build_range_predicate(start: date | None, end: date | None) -> str:
        lower = f"{timestamp_col} >= '{start}'" if start else "true"
        upper = (
            f"{timestamp_col} < '{end + timedelta(days=1)}'"
            if end and end < date.max
            else "true"
        )
        return f"{lower} AND {upper}"

    predicate = isnotnull("symbol") & expr(
        " OR ".join(starmap(build_range_predicate, ranges)) or "false"
    )
    parsed = with_parsed_date(raw.filter(predicate), timestamp_col)
    return nan_to_null(parsed.filter("date IS NOT NULL").drop(timestamp_col))


def find_rejected_rows(raw: DataFrame, feed: Feed, calendar: DataFrame) -> DataFrame:
    """Return distinct deliveries with an invalid symbol or date, with their first failed check."""
    trading_days = calendar.select("date", lit(True).alias("is_trading_day"))
    rejection_reason = (
        when(col("symbol").isNull(), "no_symbol")
        .when(col("date").isNull(), "bad_date")
        .when(~is_valid_symbol(), "bad_symbol")
        .when(col("is_trading_day").isNull(), "not_trading_day")
    )
    return (
        broadcast_join_days(with_parsed_date(raw, feed.stamp), trading_days, "left")
        .select(
            lit(feed.name).alias("feed"),
            "seq",
            rejection_reason.alias("problem"),
            "symbol",
            col(feed.stamp).alias("stamp"),
        )
        .filter("problem IS NOT NULL")
        .distinct()
    )


def parse_instruments(raw: DataFrame) -> DataFrame:
    """Return all securities, including delisted ones, with parsed dates, A-share flag and board."""
    delisted_date = parse_exchange_date("delisted_date")
    return raw.select(
        "symbol",
        "sec_name",
        parse_exchange_date("listed_date").alias("listed_date"),
        delisted_date.alias("delisted_date"),
        delisted_date.eqNullSafe(STILL_LISTED_DATE).alias("still_listed"),
        is_a_share().alias("is_a_share"),
        board().alias("board"),
    )


def asset_master(instruments: DataFrame) -> DataFrame:
    """Filter parsed instruments to A-shares: one row per symbol, so at most 40,000 rows."""
    return instruments.filter("is_a_share").select(
        "symbol", "sec_name", "listed_date", "delisted_date", "board"
    )
