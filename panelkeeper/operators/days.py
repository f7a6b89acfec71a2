"""Operators on the trading calendar and on reports that have one row per day.

These tables hold a few thousand rows regardless of warehouse size, so they are the only ones in
the library that may be sorted in a single partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    lit,
    posexplode,
    sort_array,
    when,
)

from panelkeeper.operators.frames import broadcast_join_days


def with_day_numbers(days: DataFrame) -> DataFrame:
    """Return each distinct ``date`` with its 1-based index, ``day_no``."""
    sorted_dates = days.agg(sort_array(collect_set("date")).alias("dates"))
    indexed_dates = sorted_dates.select(posexplode("dates").alias("position", "date"))
    return indexed_dates.select("date", (col("position") + 1).alias("day_no"))


def earliest_days(days: DataFrame, max_days: int) -> DataFrame:
    """Return the first ``max_days`` rows by date. Zero or less means no limit."""
    return days.orderBy("date").limit(max_days) if max_days > 0 else days


def running_total(daily_value: Column | str) -> Column:
    """Return the cumulative sum of a daily value up to and including the row's date."""
    return F.sum(daily_value).over(Window.orderBy("date"))


def previous_trading_days(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return ``is_trading_day`` and ``previous_day`` for each date in ``df`` or the calendar."""
    input_dates = df.select("date", lit(False).alias("is_trading_day"))
    trading_dates = calendar.select("date", lit(True).alias("is_trading_day"))
    preceding_window = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    previous_day = F.max(when(col("is_trading_day"), col("date"))).over(
        preceding_window
    )
    return (
        input_dates.union(trading_dates)
        .groupBy("date")
        .agg(bool_or("is_trading_day").alias("is_trading_day"))
        .withColumn("previous_day", previous_day)
    )


def consecutive_runs(
    cells: DataFrame, calendar: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Group cells into runs of consecutive trading days (gaps and islands).

    Holidays do not break a run. ``cells`` must be unique per ``by`` and date, so that the calendar
    bounds the size of each window partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy("day_no"))
    return (
        broadcast_join_days(cells, with_day_numbers(calendar))
        .withColumn("run", col("day_no") - row_number)
        .groupBy(*by, "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("day_count"),
        )
        .drop("run")
    )
