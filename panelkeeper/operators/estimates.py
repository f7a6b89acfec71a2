"""Approximate statistics from mergeable sketches.

Memory per group is fixed, regardless of data size or skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
    year,
)

from panelkeeper.functions.dates import seconds_since_midnight
from panelkeeper.functions.symbols import board
from panelkeeper.functions.values import unpivot_measures
from panelkeeper.schemas import KEY_COLUMNS, RATIO_COLUMNS

# 2**15 HyperLogLog registers give a standard error of about 0.6%.
_DISTINCT_PRECISION = 15


def estimate_cardinality(df: DataFrame, by: str) -> DataFrame:
    """Return exact row counts and approximate distinct key and symbol counts per ``by`` and year.

    Each group also gets an ``all`` total. It merges the yearly sketches, so the input is read once.
    """
    yearly_sketches = df.groupBy(by, year("date").alias("year")).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64(*KEY_COLUMNS), _DISTINCT_PRECISION).alias("cells"),
        hll_sketch_agg(xxhash64("symbol"), _DISTINCT_PRECISION).alias("symbols"),
    )
    return (
        yearly_sketches.withColumn(
            "year", explode(array(format_string("%04d", "year"), lit("all")))
        )
        .groupBy(by, "year")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("cells")).alias("cells"),
            hll_sketch_estimate(hll_union_agg("symbols")).alias("symbols"),
        )
    )


def valuation_quantiles(valuation: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate p01, p50 and p99 of each ratio per year and board, with rank error ``1 / accuracy``."""
    measures_by_ratio = {
        ratio: {
            "value_count": count(ratio),
            "q": expr(
                f"percentile_approx({ratio}, array(0.01, 0.5, 0.99), {accuracy:d})"
            ),
        }
        for ratio in RATIO_COLUMNS
    }
    return (
        valuation.groupBy(year("date").alias("year"), board().alias("board"))
        .agg(unpivot_measures("field", measures_by_ratio))
        .filter("value_count > 0")
        .selectExpr("* EXCEPT (q)", "q[0] AS p01", "q[1] AS p50", "q[2] AS p99")
    )


def delivery_lag_quantiles(arrivals_df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate per-source quantiles of the seconds from the start of a cell's date to first arrival."""
    lag_seconds = seconds_since_midnight("date", "first_arrival")
    return (
        arrivals_df.groupBy("source", *KEY_COLUMNS)
        .agg(F.min("received_at").alias("first_arrival"))
        .select("source", lag_seconds.alias("lag"))
        .groupBy("source")
        .agg(
            count("*").alias("cells"),
            percentile_approx("lag", [0.5, 0.99, 0.999], accuracy).alias("q"),
        )
        .selectExpr("source", "cells", "q[0] AS p50", "q[1] AS p99", "q[2] AS p999")
    )


def find_hot_symbols(df: DataFrame, min_fraction: float = 0.015) -> DataFrame:
    """Find the symbols estimated to account for more than ``min_fraction`` of rows, in one pass.

    The frequent-items sketch tracks 100 times as many symbols as can qualify, which keeps the
    estimation error below 4% of the threshold.
    """
    max_candidates = int(1 / min_fraction) + 1
    return (
        df.filter("symbol IS NOT NULL")
        .selectExpr(
            f"approx_top_k(symbol, {max_candidates}, {100 * max_candidates}) AS top",
            "count(*) AS total_rows",
        )
        .selectExpr("inline(top) AS (symbol, estimated_rows)", "total_rows")
        .filter(col("estimated_rows") > min_fraction * col("total_rows"))
    )
