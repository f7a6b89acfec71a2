"""Track companies across ticker code changes, which split their price history in the feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, max_by

from panelkeeper.functions.symbols import is_a_share
from panelkeeper.functions.values import unpivot_measures
from panelkeeper.operators.days import with_day_numbers
from panelkeeper.operators.deliveries import keep_last
from panelkeeper.operators.frames import broadcast_join_days, filter_by_days
from panelkeeper.schemas import BAR_COLUMNS
from panelkeeper.session import checkpoint


def code_change_chains(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Map each symbol involved in a code change to its current symbol and the number of hops to it.

    One symbol succeeds another if it starts on the trading day after the other ends, and its first
    previous close equals the other's last close. The feed is scanned once; all later steps work on
    one row per A-share.
    """
    date_ranges = checkpoint(_symbol_date_ranges(bars, calendar))
    chains = _resolve_chains(_successor_links(date_ranges))
    return chains.join(date_ranges, "symbol").select(
        "symbol", "current_symbol", "hops", "first_day", "last_day"
    )


def continuous_bars(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the last-delivered bars of renamed companies under their current ``symbol``.

    ``traded_as`` holds the code that each bar originally traded under.
    """
    chains = code_change_chains(bars, calendar).select("symbol", "current_symbol")
    renamed_bars = filter_by_days(bars, calendar).join(broadcast(chains), "symbol")
    return keep_last(renamed_bars, ("current_symbol", *BAR_COLUMNS)).selectExpr(
        "date", "current_symbol AS symbol", "symbol AS traded_as", *BAR_COLUMNS
    )


def _symbol_date_ranges(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Summarize the first and last bar of each A-share, using the earliest delivery of each."""
    return (
        broadcast_join_days(bars.filter(is_a_share()), with_day_numbers(calendar))
        .groupBy("symbol")
        .agg(
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
            F.min("day_no").alias("first_no"),
            F.max("day_no").alias("last_no"),
            expr("min_by(pre_close, struct(day_no, seq)) AS first_pre_close"),
            expr("min_by(close, struct(-day_no, seq)) AS last_close"),
        )
    )


def _successor_links(date_ranges: DataFrame) -> DataFrame:
    """Return the transitions at which exactly one symbol ends and exactly one starts.

    Grouping by day and price, instead of joining ends to starts, avoids generating ambiguous pairs.
    """
    measures_by_side = {
        "end": {"day_no": col("last_no") + 1, "price": col("last_close")},
        "start": {"day_no": col("first_no"), "price": col("first_pre_close")},
    }
    return (
        date_ranges.select("symbol", unpivot_measures("side", measures_by_side))
        .filter("price IS NOT NULL")
        .groupBy("day_no", "price")
        .agg(
            expr("max(symbol) FILTER (WHERE side = 'end') AS old"),
            expr("max(symbol) FILTER (WHERE side = 'start') AS new"),
            count("*").alias("symbols"),
        )
        .filter("symbols = 2 AND old IS NOT NULL AND new IS NOT NULL")
    )


def _resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve every linked symbol to the last symbol in its chain by pointer jumping.

    Each iteration replaces a pointer with its target's pointer, so the iteration count is
    logarithmic in the length of the longest chain. Links point forward in time, so there are no
    cycles.
    """
    pointers = checkpoint(
        links.selectExpr("stack(2, old, 1, new, 0) AS (symbol, hops)", "new")
        .groupBy("symbol")
        .agg(max_by("new", "hops").alias("current_symbol"), F.max("hops").alias("hops"))
    )
    max_hops = 1
    while not pointers.filter(col("hops") == max_hops).isEmpty():
        next_pointers = pointers.selectExpr(
            "symbol AS current_symbol",
            "current_symbol AS next_symbol",
            "hops AS further",
        )
        pointers = checkpoint(
            pointers.join(broadcast(next_pointers), "current_symbol").selectExpr(
                "symbol", "next_symbol AS current_symbol", "hops + further AS hops"
            )
        )
        max_hops *= 2
    return pointers
