"""Read-only data quality checks on vendor deliveries: outages, revisions and inconsistencies."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    any_value,
    arrays_zip,
    broadcast,
    col,
    count,
    expr,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    when,
)

from panelkeeper.functions.dates import combine_date_time
from panelkeeper.functions.symbols import is_a_share
from panelkeeper.functions.values import is_true, unpivot_measures
from panelkeeper.operators.deliveries import ColumnsBySource, keep_last
from panelkeeper.operators.frames import sort_merge_join, filter_by_days, union_by_name
from panelkeeper.operators.masks import CellSets
from panelkeeper.operators.universe import Universe
from panelkeeper.schemas import KEY_COLUMNS
from panelkeeper.scope import Policy


def arrivals(feeds: Iterable[DataFrame]) -> DataFrame:
    """Union the deliveries of several feeds, keeping only the source, key and arrival time."""
    return union_by_name(
        df.select("source", *KEY_COLUMNS, "received_at") for df in feeds
    )


def daily_feed_completeness(
    arrivals_df: DataFrame, universe: Universe, sources: Sequence[str], policy: Policy
) -> DataFrame:
    """Count, per day and source, the expected cells delivered in total and by settlement time."""
    is_on_time = col("received_at") <= combine_date_time("date", policy.settlement)
    set_predicates, counts_by_source = {}, {}
    for source in sources:
        set_predicates[f"from_{source}"] = f"source = '{source}'"
        set_predicates[f"timely_{source}"] = f"source = '{source}' AND is_on_time"
        counts_by_source[source] = {
            "expected": CellSets.size("listed"),
            "delivered": CellSets.size(f"from_{source}"),
            "on_time": CellSets.size(f"timely_{source}"),
        }
    masks = CellSets.of(
        universe, arrivals_df.withColumn("is_on_time", is_on_time), set_predicates
    ).masks
    daily_counts = masks.groupBy("date").agg(
        unpivot_measures("source", counts_by_source)
    )
    return daily_counts.withColumn("is_outage", col("delivered") == 0)


def roster_differences(roster: DataFrame, universe: Universe) -> DataFrame:
    """Return the keys that are expected or on the roster but not both, for days with a roster."""
    roster_keys = filter_by_days(roster, universe.days).select(*KEY_COLUMNS)
    expected_cells = universe.on(roster_keys.select("date").distinct()).cells()
    known_symbols = universe.assets.select("symbol", lit(True).alias("is_known"))
    kind = (
        when(col("is_expected"), "absent_from_roster")
        .when(~is_a_share(), "not_a_share")
        .when(col("is_known"), "outside_listing")
        .otherwise("unknown_instrument")
    )
    return (
        sort_merge_join(
            roster_keys.distinct().withColumn("on_roster", lit(True)),
            expected_cells.select(*KEY_COLUMNS, lit(True).alias("is_expected")),
            "full",
        )
        .filter("on_roster IS NULL OR is_expected IS NULL")
        .join(broadcast(known_symbols), "symbol", "left")
        .select(*KEY_COLUMNS, kind.alias("kind"))
    )


def find_revised_fields(
    deliveries: DataFrame, columns_by_source: ColumnsBySource
) -> DataFrame:
    """Return each field that differs between the first and last delivery, per source and key.

    These are the values that depend on whether a load keeps the first or the last delivery.
    """

    def build_source_case_sql(template: str) -> str:
        when_clauses = (
            f"WHEN '{source}' THEN array({', '.join(map(template.format, columns))})"
            for source, columns in columns_by_source.items()
        )
        return f"CASE source {' '.join(when_clauses)} END"

    revisions = (
        deliveries.groupBy(*KEY_COLUMNS, "source", "seq")
        .agg(any_value(expr(build_source_case_sql("{}"))).alias("values"))
        .groupBy(*KEY_COLUMNS, "source")
        .agg(
            min_by("values", "seq").alias("old_value"),
            max_by("values", "seq").alias("new_value"),
            count("*").alias("deliveries"),
        )
        .filter("old_value != new_value")
        .withColumn("field", expr(build_source_case_sql("'{}'")))
    )
    exploded_fields = inline(arrays_zip("field", "old_value", "new_value"))
    return revisions.select(
        "source", *KEY_COLUMNS, exploded_fields, "deliveries"
    ).filter("NOT old_value <=> new_value")


def match_factors_to_dividends(roster: DataFrame, dividends: DataFrame) -> DataFrame:
    """Match each interval between a symbol's adjustment factors to the dividend days within it.

    Factors and dividend days are unioned and ordered per symbol, so that a running count of
    dividend days replaces a range join. Each window partition has at most two rows per date.
    """
    factors = keep_last(roster, ["adj_factor"]).filter("adj_factor > 0")
    dividend_keys = (
        dividends.select(*KEY_COLUMNS).distinct().withColumn("is_dividend", lit(True))
    )
    symbol_window = Window.partitionBy("symbol").orderBy("date")
    factor_intervals = (
        union_by_name([factors, dividend_keys])
        .withColumn("so_far", count("is_dividend").over(symbol_window))
        .filter("adj_factor IS NOT NULL")
        .withColumns(
            {
                "previous_date": lag("date").over(symbol_window),
                "previous_factor": lag("adj_factor").over(symbol_window),
                "dividend_days": col("so_far") - lag("so_far").over(symbol_window),
            }
        )
    )
    is_adjusted = expr("adj_factor != previous_factor")
    has_dividend = expr("dividend_days > 0")
    match_status = (
        when(~is_adjusted, "no_adjustment")
        .when(has_dividend, "matched")
        .otherwise("no_dividend")
    )
    return factor_intervals.filter(is_adjusted | has_dividend).select(
        *KEY_COLUMNS,
        "previous_date",
        expr("adj_factor / previous_factor AS factor_ratio"),
        "dividend_days",
        match_status.alias("verdict"),
    )


def suspension_conflicts(
    roster: DataFrame, status: DataFrame, bars: DataFrame
) -> DataFrame:
    """Return the keys that one feed reports as suspended and another reports as trading."""
    reported_flags = union_by_name(
        df.selectExpr(*KEY_COLUMNS, "source", "seq", f"{flag_sql} AS claim")
        for df, flag_sql in (
            (roster, "is_suspended"),
            (status, "CASE is_suspended WHEN 1 THEN true WHEN 0 THEN false END"),
            (bars, "volume > 0"),
        )
    )
    latest_flag_sql = "max_by(claim, seq) FILTER (WHERE source = '{}')".format
    return (
        reported_flags.groupBy(*KEY_COLUMNS)
        .agg(
            expr(latest_flag_sql("roster")).alias("roster_suspended"),
            expr(latest_flag_sql("status")).alias("status_suspended"),
            is_true(expr(latest_flag_sql("bar"))).alias("traded"),
        )
        .filter("roster_suspended OR status_suspended")
        .filter("traded OR roster_suspended != status_suspended")
    )
