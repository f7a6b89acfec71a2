"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

from panelkeeper.queries import feed_quality, store_quality
from tests.market import collect_sorted_rows
from tests.sql_check import select


def is_within_rank_error(
    estimate: float, sorted_values: list[float], quantile: float, error: float
) -> bool:
    """Check that ``estimate`` is in ``sorted_values`` and within the rank error of ``quantile``."""
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = error * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_approx_distinct_counts(spark, data_dir):
    exact = select(
        data_dir,
        "SELECT endpoint, coalesce(y, 'all'), count(*), count(DISTINCT (date, symbol)),"
        " count(DISTINCT symbol) FROM (SELECT *, year(date)::TEXT AS y FROM metrics)"
        " GROUP BY endpoint, ROLLUP (y)",
    )
    estimated = collect_sorted_rows(
        feed_quality.approx_feed_cardinality(spark, data_dir)
    )
    for actual, expected in zip(estimated, exact, strict=True):
        assert actual[:3] == expected[:3]
        assert all(
            abs(a - b) <= max(2, 0.05 * b) for a, b in zip(actual[3:], expected[3:])
        )


def test_approx_valuation_quantiles(spark, data_dir):
    exact = select(
        data_dir,
        "SELECT year(date), board, field, count(*), list(value ORDER BY value)"
        " FROM (FROM store JOIN symbols USING (symbol) WHERE dataset = 'valuation')"
        " UNPIVOT (value FOR field IN (COLUMNS('_ttm|_mrq'))) GROUP BY ALL",
    )
    estimated = collect_sorted_rows(
        store_quality.approx_valuation_quantiles(spark, data_dir)
    )
    for actual, (*group, values) in zip(estimated, exact, strict=True):
        assert list(actual[:4]) == group
        assert all(
            is_within_rank_error(v, values, q, 0.005)
            for v, q in zip(actual[4:], (0.01, 0.5, 0.99))
        )


def test_approx_delivery_lag(spark, data_dir):
    exact = select(
        data_dir,
        "SELECT endpoint, count(*), list(lag ORDER BY lag) FROM ("
        " SELECT endpoint, floor(epoch(min(received_at)) - epoch(date)) AS lag"
        " FROM (SELECT 'bar' AS endpoint, * FROM bars UNION ALL BY NAME FROM metrics)"
        " WHERE endpoint IN ('bar', 'mktvalue', 'basic', 'valuation')"
        " GROUP BY endpoint, date, symbol) GROUP BY ALL",
    )
    estimated = collect_sorted_rows(feed_quality.approx_delivery_lag(spark, data_dir))
    for actual, (*group, lags) in zip(estimated, exact, strict=True):
        assert list(actual[:2]) == group
        assert all(
            is_within_rank_error(v, lags, q, 0.0005)
            for v, q in zip(actual[2:], (0.5, 0.99, 0.999))
        )


def test_approx_heavy_hitter_symbols(spark, data_dir):
    exact = dict(
        select(data_dir, "SELECT symbol, count(symbol) FROM metric_feed GROUP BY ALL")
    )
    total = sum(exact.values())
    heavy_hitters = collect_sorted_rows(
        feed_quality.approx_resent_symbols(spark, data_dir)
    )
    assert heavy_hitters
    assert {s for s, row_count in exact.items() if row_count > 0.02 * total} <= {
        row[0] for row in heavy_hitters
    }
    for symbol, estimate, total_rows in heavy_hitters:
        assert total_rows == total
        assert exact[symbol] >= 0.01 * total
        assert abs(estimate - exact[symbol]) <= 0.005 * total
