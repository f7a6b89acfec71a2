"""Tests for the physical plan properties that jobs need in order to scale."""

from datetime import date
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from panelkeeper import Feeds
from panelkeeper.functions.dates import get_covering_ranges
from panelkeeper.operators import align
from panelkeeper.operators.deliveries import keep_last
from panelkeeper.operators.frames import (
    filter_deliveries_by_symbols,
    build_join_prefilter,
)
from panelkeeper.operators.ledger import sample_for_recheck
from panelkeeper.operators.masks import CellSets
from panelkeeper.plans.bar_sync import decide_outcomes
from panelkeeper.plans.control import plan_days
from panelkeeper.plans.panel_sync import fetch_cells
from panelkeeper.queries import (
    feed_quality,
    gaps,
    history,
    ingest,
    ledgers,
    store_quality,
    syncs,
)
from panelkeeper.schemas import FAMILIES
from panelkeeper.sources.snapshot import Snapshot
from tests.market import (
    DAYS,
    FRIDAY,
    SCOPE,
    TUESDAY,
    A,
    B,
    Market,
    frame,
    collect_sorted_rows,
)

JOIN_HEAVY_QUERIES = [
    ingest.expected_grid,
    gaps.missing_summary,
    gaps.warehouse_overview,
    syncs.sync_panels_day_report,
    syncs.sync_bars_day_report,
    ledgers.classify_unreturned,
    store_quality.delivery_acceptance,
    store_quality.bar_outlier_scores,
    feed_quality.dividend_factor_check,
    history.valuation_as_of,
    history.prev_close,
]


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", JOIN_HEAVY_QUERIES)
def test_join_heavy_queries_avoid_nested_loop_joins_and_python_udfs(
    spark, odd_dir, plan_of, query
):
    plan = plan_of(query(spark, odd_dir))
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "EvalPython", "InPandas")
    )


def test_feed_scan_pushes_down_date_range_and_prunes_columns(spark, odd_dir, plan_of):
    bars_df = Feeds(spark, odd_dir).between(FRIDAY, TUESDAY).bars()
    plan = plan_of(bars_df.where(col("date") != FRIDAY).select("date", "close"))
    assert "GreaterThanOrEqual(bob,2023-12-29), LessThan(bob,2024-01-03)" in plan
    assert "ReadSchema: struct<symbol:string,bob:string,close:double>" in plan
    assert plan.count("try_cast(") == 1


def test_deduplication_and_sampling_reduce_rows_before_shuffle(spark, odd_dir, plan_of):
    assert "partial_max_by" in plan_of(
        keep_last(Feeds(spark, odd_dir).bars(), ["close"])
    )
    assert "20, Partial" in plan_of(
        sample_for_recheck(Snapshot(spark, odd_dir).no_data, 20, seed=1)
    )


def test_join_keys_are_broadcast_only_within_limit(spark, plan_of):
    df = frame(
        spark, "date symbol", (FRIDAY, A), (FRIDAY, A), (FRIDAY, B), (TUESDAY, A)
    )
    keys_df = frame(spark, "date symbol", (FRIDAY, A), (TUESDAY, B))
    assert collect_sorted_rows(build_join_prefilter(keys_df, limit=2)(df)) == [
        (FRIDAY, A),
        (FRIDAY, A),
    ]
    unfiltered_df = build_join_prefilter(keys_df, limit=1)(df)
    assert unfiltered_df.count() == 4 and "Broadcast" not in plan_of(unfiltered_df)


def test_cell_bitmasks_match_python_sets_and_stay_compact(spark):
    prefixes = ("SHSE.60", "SHSE.68", "SZSE.00", "SZSE.30")
    share_symbols = [
        f"{prefix}{code:04}" for prefix in prefixes for code in range(10_000)
    ]
    listed_symbols = [symbol for i, symbol in enumerate(share_symbols) if i % 7]
    market = Market(DAYS[:2])
    market.list_shares(listed_symbols)
    non_share_symbols = [f"SHSE.00{code:04}" for code in range(10_000)]
    rng = Random(3)
    symbols = rng.choices(share_symbols + non_share_symbols, k=60_000)
    rows = [(rng.choice(DAYS), symbol, rng.choice("xy")) for symbol in symbols]
    x_keys, y_keys = ({row[:2] for row in rows if row[2] == name} for name in "xy")
    expected_keys = {
        (day, symbol) for day in DAYS[:2] for symbol in listed_symbols
    } & x_keys - y_keys

    df = frame(spark, "date symbol dataset", *rows)
    conditions = {name: f"dataset = '{name}'" for name in "xy"}
    cell_sets = CellSets.of(market.feeds(spark).universe(SCOPE), df, conditions)

    assert cell_sets.masks.count() == 2 * 628
    assert collect_sorted_rows(cell_sets.cells("x & ~y"), "date symbol") == sorted(
        expected_keys
    )
    assert collect_sorted_rows(cell_sets.keep(df, "x & ~y")) == sorted(
        row for row in rows if row[:2] in expected_keys
    )


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic a large job."""
    settings = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(f"spark.sql.{name}", value)
    yield
    for name in settings:
        spark.conf.unset(f"spark.sql.{name}")


def test_covering_ranges_span_weekends_and_split_at_largest_gaps():
    day_in_2018 = date(2018, 2, 14)
    day_in_july = date(2023, 7, 3)
    days = [TUESDAY, day_in_2018, FRIDAY, day_in_july]
    assert get_covering_ranges(days) == [
        (day_in_2018, day_in_2018),
        (day_in_july, day_in_july),
        (FRIDAY, TUESDAY),
    ]
    assert get_covering_ranges(days, most=2) == [
        (day_in_2018, day_in_2018),
        (day_in_july, TUESDAY),
    ]
    assert get_covering_ranges([]) == []


def test_sync_scans_only_planned_days(spark, warehouse, tmp_path, plan_of):
    market = Market.healthy(days=[TUESDAY])
    market.add("trading_days", date=date(2018, 2, 14))
    feeds = Feeds(spark, market.write(tmp_path))
    universe = feeds.universe(SCOPE)
    blocked_df = warehouse.no_data.read()
    planned_days = plan_days(warehouse, universe, FAMILIES)

    fetch_plan = plan_of(fetch_cells(feeds, universe, blocked_df, planned_days))
    assert (
        "GreaterThanOrEqual(bob,2024-01-02)" in fetch_plan
        and "2018-02" not in fetch_plan
    )
    empty_fetch_plan = plan_of(
        fetch_cells(feeds, universe, blocked_df, next(planned_days.batches(1)))
    )
    assert "bob" not in empty_fetch_plan and "endpoint" not in empty_fetch_plan
    bar_sync_plan = plan_of(
        decide_outcomes(warehouse, feeds, universe, planned_days, SCOPE)
    )
    assert (
        "LessThan(bob,2018-02-15)),And(GreaterThanOrEqual(bob,2024-01-02)"
        in bar_sync_plan
    )


def test_skewed_symbol_is_salted_across_partitions(spark, as_on_a_cluster):
    rows = [(seq, A if seq % 4 else "BC"[seq % 8 // 4]) for seq in range(400)]
    symbols_df = frame(spark, "symbol", (A,), (A,), ("B",))
    filtered_df = filter_deliveries_by_symbols(
        frame(spark, "seq symbol", *rows), symbols_df, rows_per_salt=5
    )
    actual = collect_sorted_rows(filtered_df.withColumn("task", spark_partition_id()))
    assert [row[:2] for row in actual] == [row for row in rows if row[1] != "C"]
    assert len({partition_id for _, symbol, partition_id in actual if symbol == A}) == 8


def test_market_values_are_aggregated_before_symbol_join(
    spark, odd_dir, plan_of, as_on_a_cluster, monkeypatch
):
    plans = []
    monkeypatch.setattr(align, "checkpoint", lambda df: plans.append(plan_of(df)) or df)
    ingest.ingest_mv_basic(spark, odd_dir)
    (plan,) = plans
    assert plan.count("metric_feed.parquet") == 1
    assert plan.index("partial_min_by") < plan.index("hashpartitioning(symbol")


def test_large_tables_are_scanned_once(spark, odd_dir, plan_of):
    assert (
        plan_of(store_quality.column_profile(spark, odd_dir)).count(
            "panel_store.parquet"
        )
        == 1
    )
    assert "_feed.parquet" not in plan_of(syncs.boundary_keys(spark, odd_dir))
