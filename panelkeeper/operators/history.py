"""Time series derived from the stored families.

Stored keys are unique, so a window partitioned by symbol has one row per date. Duplicate vendor
deliveries therefore cannot skew a partition.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    last,
    lead,
    lit,
    max_by,
    median,
    min_by,
    struct,
    trunc,
    try_divide,
    when,
)

from panelkeeper.functions.symbols import board, is_a_share
from panelkeeper.functions.values import any_not_null, unpivot_measures
from panelkeeper.operators.days import consecutive_runs, previous_trading_days
from panelkeeper.operators.deliveries import keep_last
from panelkeeper.operators.frames import (
    sort_merge_join,
    broadcast_join_days,
    union_by_name,
)
from panelkeeper.operators.universe import Universe
from panelkeeper.schemas import FLAG_COLUMNS, KEY_COLUMNS, PRICE_COLUMNS, RATIO_COLUMNS


def previous_closes(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each bar's close with the unadjusted close of the previous trading day.

    The bar family does not store the previous close. After a suspension or a gap, ``prev_close``
    is null rather than forward-filled from an older close.
    """
    trading_day_close = when(col("is_trading_day"), struct("date", "close"))
    return (
        broadcast_join_days(bars, previous_trading_days(bars, calendar))
        .withColumn("earlier", _last_non_null(trading_day_close, rows_back=1))
        .selectExpr(
            *KEY_COLUMNS,
            "close",
            "previous_day",
            "if(earlier.date = previous_day, earlier.close, NULL) AS prev_close",
        )
    )


def adjusted_closes(bars: DataFrame) -> DataFrame:
    """Compute closes adjusted for dividends and bonus shares.

    ``back_close`` uses the price basis of a symbol's first day and ``forward_close`` that of its
    last day. Missing or invalid adjustment factors are forward-filled.
    """
    full_window = _symbol_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        bars.select(
            *KEY_COLUMNS,
            "close",
            coalesce(_last_non_null(_valid_adj_factor()), lit(1.0)).alias("factor"),
        )
        .filter("close > 0")
        .withColumn("back_close", expr("close * factor"))
        .withColumns(
            {
                "forward_close": col("back_close") / last("factor").over(full_window),
                "growth": try_divide(
                    "back_close", lag("back_close").over(_symbol_window())
                ),
            }
        )
    )


def market_events(bars: DataFrame) -> DataFrame:
    """Detect price limit hits, suspensions and ex-rights days in the stored bars."""
    event_rules = {
        "limit_up": ("close = upper_limit", "close"),
        "limit_down": ("close = lower_limit", "close"),
        "suspension": ("is_suspended", "CAST(NULL AS DOUBLE)"),
        "ex_rights": ("factor != old_factor", "factor / old_factor"),
    }
    measures = {
        kind: {"occurred": expr(condition), "event_value": expr(value)}
        for kind, (condition, value) in event_rules.items()
    }
    return (
        bars.withColumns(
            {
                "factor": _valid_adj_factor(),
                "old_factor": _last_non_null(_valid_adj_factor(), rows_back=1),
            }
        )
        .select(*KEY_COLUMNS, unpivot_measures("kind", measures))
        .filter("occurred")
        .drop("occurred")
    )


def status_intervals(roster: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return runs of consecutive trading days flagged as suspended or ST in the latest roster."""
    measures = {
        "suspended": {"flag": col("is_suspended")},
        "st": {"flag": col("is_st")},
    }
    flagged = (
        keep_last(roster, FLAG_COLUMNS)
        .select(*KEY_COLUMNS, unpivot_measures("kind", measures))
        .filter("flag")
    )
    return consecutive_runs(flagged, calendar, by=["symbol", "kind"])


def valuations_as_of(cells: DataFrame, valuation: DataFrame) -> DataFrame:
    """Join each cell to its symbol's latest non-empty valuation on or before its date.

    This is an as-of join: cells and valuations are unioned and sorted by date per symbol, with
    valuations first on ties, and the last valuation is forward-filled.
    """
    quotes = valuation.filter(any_not_null(RATIO_COLUMNS)).select(
        *KEY_COLUMNS,
        struct("date", *RATIO_COLUMNS).alias("quote"),
        lit(False).alias("is_cell"),
    )
    timeline = union_by_name(
        [quotes, cells.select(*KEY_COLUMNS, lit(True).alias("is_cell"))]
    )
    return (
        timeline.withColumn(
            "source", _last_non_null(col("quote"), then_by=("is_cell",))
        )
        .filter("is_cell")
        .selectExpr(
            *KEY_COLUMNS,
            "source.date AS source_date",
            "datediff(date, source.date) AS age_days",
            *(f"source.{ratio}" for ratio in RATIO_COLUMNS),
        )
    )


def share_count_versions(mv_basic: DataFrame) -> DataFrame:
    """Collapse daily share counts into SCD Type 2 versions, each valid until the next starts."""
    share_counts = struct("ttl_shr", "circ_shr")
    version_window = Window.partitionBy("symbol").orderBy("version_no")
    return (
        mv_basic.filter("ttl_shr IS NOT NULL AND circ_shr IS NOT NULL")
        .withColumn(
            "is_change",
            ~share_counts.eqNullSafe(lag(share_counts).over(_symbol_window())),
        )
        .withColumn(
            "version_no", count_if("is_change").over(_symbol_window()).cast("int")
        )
        .groupBy("symbol", "version_no", "ttl_shr", "circ_shr")
        .agg(F.min("date").alias("valid_from"), count("*").alias("observed_days"))
        .withColumn("valid_to", lead("valid_from").over(version_window))
        .select(
            "symbol",
            "version_no",
            "valid_from",
            "valid_to",
            "ttl_shr",
            "circ_shr",
            "observed_days",
        )
    )


def monthly_bars(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Resample bars with no null prices to months, with counts of traded and total trading days."""
    month = trunc("date", "month").alias("month")
    month_days = calendar.groupBy(month).agg(count("*").alias("month_days"))
    return (
        bars.dropna(subset=list(PRICE_COLUMNS))
        .groupBy("symbol", month)
        .agg(
            min_by("open", "date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "date").alias("close"),
            F.sum("volume").alias("volume"),
            F.sum("amount").alias("amount"),
            count("*").alias("traded_days"),
        )
        .join(broadcast(month_days), "month", "left")
        .fillna(0, ["month_days"])
        .select(
            "symbol",
            "month",
            *PRICE_COLUMNS,
            "volume",
            "amount",
            "traded_days",
            "month_days",
        )
    )


def daily_board_stats(
    bars: DataFrame, mv_basic: DataFrame, valuation: DataFrame
) -> DataFrame:
    """Aggregate A-share statistics by date and board.

    The median is exact. That is safe because a board has at most 20,000 codes.
    """
    profitable = valuation.filter("pe_ttm > 0")
    shares = sort_merge_join(
        sort_merge_join(bars.filter(is_a_share()), mv_basic, "left"), profitable, "left"
    )
    return shares.groupBy("date", board().alias("board")).agg(
        count("*").alias("stocks"),
        count_if("is_suspended").alias("suspended"),
        count_if("is_st").alias("special_treatment"),
        F.sum("amount").alias("amount"),
        F.sum("tot_mv").alias("tot_mv"),
        median("pe_ttm").alias("median_pe"),
    )


def freshness(bars: DataFrame, universe: Universe) -> DataFrame:
    """Count, per A-share, the expected days with a close and those since the last close."""
    # One row per A-share, so this is small enough to broadcast.
    price_stats = (
        universe.restrict(bars.filter("close IS NOT NULL"))
        .groupBy("symbol")
        .agg(
            count("*").alias("priced_days"),
            F.max("date").alias("last_priced_day"),
            max_by("close", "date").alias("last_close"),
        )
    )
    return (
        universe.cells()
        .join(broadcast(price_stats), "symbol", "left")
        .groupBy("symbol")
        .agg(
            count("*").alias("expected_days"),
            coalesce(F.max("priced_days"), lit(0)).alias("priced_days"),
            F.max("last_priced_day").alias("last_priced_day"),
            F.max("last_close").alias("last_close"),
            expr(
                "count_if(last_priced_day IS NULL OR date > last_priced_day) AS days_behind"
            ),
        )
    )


def _symbol_window(then_by: tuple[str, ...] = ()) -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("date", *then_by)


def _last_non_null(
    value: Column, rows_back: int = 0, then_by: tuple[str, ...] = ()
) -> Column:
    """Return the symbol's latest non-null ``value`` from at least ``rows_back`` rows earlier."""
    lookback_window = _symbol_window(then_by).rowsBetween(
        Window.unboundedPreceding, -rows_back
    )
    return last(value, ignorenulls=True).over(lookback_window)


def _valid_adj_factor() -> Column:
    return expr("if(adj_factor > 0, adj_factor, NULL)")
