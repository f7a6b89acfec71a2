"""Tests that a batched panel sync reads no more feed rows than a single-batch sync."""

from datetime import timedelta
from pathlib import Path

import pytest

from panelkeeper import Control, Warehouse, backfill_panels, sync_panels
from panelkeeper.schemas import FAMILIES
from panelkeeper.sources import scratch
from tests.market import (
    DAYS,
    FRIDAY,
    SCOPE,
    TUESDAY,
    WEDNESDAY,
    A,
    B,
    C,
    Market,
    collect_sorted_rows,
)

MISSING_ROSTER_DATE = FRIDAY - timedelta(days=1)


def snapshot_warehouse(warehouse: Warehouse) -> list[list[tuple]]:
    tables = (
        warehouse.stacked(FAMILIES),
        warehouse.covered_keys(FAMILIES),
        warehouse.no_data.read(),
    )
    return [collect_sorted_rows(table) for table in tables]


def count_rows_read_by_feed(
    job, warehouse: Warehouse, control: Control
) -> dict[str, int]:
    """Run ``job`` on market data with gaps and corrections, and count the rows read per feed."""
    market = Market.healthy(days=[MISSING_ROSTER_DATE, *DAYS])
    market.withhold("roster", MISSING_ROSTER_DATE)
    market.withhold("roster", WEDNESDAY, B)
    market.withhold("mktvalue", FRIDAY, C)
    market.withhold("mktvalue", TUESDAY)
    market.deliver("roster", TUESDAY, A, is_suspended=True)
    market.deliver("bar", WEDNESDAY, A, close=99.0)
    feeds = market.feeds(warehouse.spark)
    sc = warehouse.spark.sparkContext
    row_counters = {
        name: sc.accumulator(0) for name in ("roster_feed", "bar_feed", "metric_feed")
    }

    def with_row_counter(df, counter):
        def count_rows(batches):
            for batch in batches:
                counter.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema)

    feed_dfs = {
        name: with_row_counter(feeds.frames[name], counter)
        for name, counter in row_counters.items()
    }
    job(warehouse, feeds.with_frames(**feed_dfs), SCOPE, control)
    return {name: counter.value for name, counter in row_counters.items()}


@pytest.fixture(scope="module")
def unlimited(spark, tmp_path_factory):
    baseline_warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("whole")))
    return count_rows_read_by_feed(
        sync_panels, baseline_warehouse, Control()
    ), snapshot_warehouse(baseline_warehouse)


@pytest.mark.parametrize(
    ("job", "control"),
    [
        (backfill_panels, Control(max_days=2)),
        (backfill_panels, Control(max_days=3, batch_days=1)),
        (sync_panels, Control(batch_days=1)),
    ],
)
def test_batched_run_reads_and_stores_same_rows_as_unlimited_run(
    warehouse, unlimited, job, control
):
    expected_row_counts, expected_tables = unlimited
    assert all(expected_row_counts.values())
    assert count_rows_read_by_feed(job, warehouse, control) == expected_row_counts
    assert snapshot_warehouse(warehouse) == expected_tables


def test_backfill_fills_gap_that_appears_mid_run(spark, warehouse, market):
    feeds = market.feeds(spark)
    sync_panels(warehouse, feeds, SCOPE, Control(max_days=1))
    late_symbol = "SHSE.600040"
    stale_instruments_df = feeds.frames["instruments"]
    market.list_shares([late_symbol], listed=FRIDAY, delisted=FRIDAY)
    market.deliver("roster", FRIDAY, late_symbol)
    corrected_feeds = market.feeds(spark)
    feeds = corrected_feeds.with_frames(instruments=stale_instruments_df)

    def update_instruments(phase, report):
        if phase == "recorded":
            feeds.frames["instruments"] = corrected_feeds.frames["instruments"]

    control = Control(max_days=1, on_progress=update_instruments)
    reports = backfill_panels(warehouse, feeds, SCOPE, control)

    runs = [(report.first_day, report.filled_rows) for report in reports]
    assert runs == [(TUESDAY, 9), (FRIDAY, 12), (WEDNESDAY, 9), (None, 0)]
    assert collect_sorted_rows(
        warehouse.read("bar", symbols=[late_symbol]), "date"
    ) == [(FRIDAY,)]


def test_failed_backfill_keeps_completed_runs_and_removes_scratch_files(
    spark, warehouse, market, tmp_path: Path, monkeypatch
):
    def fail_after_storing_tuesday(phase, report):
        if (phase, report.first_day) == ("stored", TUESDAY):
            raise ConnectionError("failure made up for the test")

    shared_dir = tmp_path / "shared"
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(shared_dir))
    with pytest.raises(ConnectionError):
        backfill_panels(
            warehouse,
            market.feeds(spark),
            SCOPE,
            Control(1, on_progress=fail_after_storing_tuesday),
        )

    assert set(collect_sorted_rows(warehouse.covered_keys(FAMILIES), "date")) == {
        (FRIDAY,)
    }
    assert list(shared_dir.iterdir()) == []
