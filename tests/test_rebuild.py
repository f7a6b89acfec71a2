"""Tests for rebuilding the coverage index from stored data."""

from threading import Event

import pytest

from panelkeeper import rebuild_and_audit
from panelkeeper.operators.frames import conform_to_schema
from panelkeeper.schemas import FAMILIES, dataset_schema
from tests.market import (
    FRIDAY,
    SCOPE,
    TUESDAY,
    A,
    B,
    C,
    get_file_mtimes,
    frame,
    collect_sorted_rows,
)


@pytest.fixture
def drifted(spark, warehouse):
    """Return a warehouse with bars for A and B, coverage for B and C, and a stale coverage year."""
    bars_df = frame(spark, "date symbol", (TUESDAY, A), (TUESDAY, B))
    warehouse.store("bar").upsert(conform_to_schema(bars_df, dataset_schema("bar")))
    warehouse.coverage("bar").upsert(
        frame(spark, "date symbol", (TUESDAY, B), (TUESDAY, C))
    )
    warehouse.coverage("valuation").upsert(frame(spark, "date symbol", (FRIDAY, A)))
    return warehouse


def test_rebuild_reports_and_repairs_drift(spark, drifted, market):
    universe = market.feeds(spark).universe(SCOPE)
    report = rebuild_and_audit(drifted, universe, compare=True)
    assert (report.years, report.covered_rows, report.is_empty) == ((2024,), 2, False)
    assert (report.drift_added, report.drift_removed) == (1, 1)
    assert report.stale_years == ("valuation/2023",)
    assert collect_sorted_rows(drifted.covered_keys(FAMILIES)) == [
        ("bar", TUESDAY, A),
        ("bar", TUESDAY, B),
    ]

    rerun_report = rebuild_and_audit(drifted, universe, compare=True)
    assert (
        rerun_report.drift_added,
        rerun_report.drift_removed,
        rerun_report.stale_years,
    ) == (0, 0, ())


def test_dry_run_does_not_modify_files(drifted):
    mtimes_before = get_file_mtimes(drifted.root)
    report = rebuild_and_audit(drifted, None, dry_run=True)
    assert (report.stale_years, report.drift_added) == (("valuation/2023",), 0)
    assert get_file_mtimes(drifted.root) == mtimes_before


@pytest.mark.parametrize("done", [0, 1])
def test_stopped_rebuild_keeps_finished_years_and_removes_stale_years(
    spark, drifted, done
):
    prior_year_df = frame(spark, "date symbol", (FRIDAY, C))
    drifted.store("bar").upsert(conform_to_schema(prior_year_df, dataset_schema("bar")))
    stop = Event()
    store_mtimes = get_file_mtimes(f"{drifted.root}/store")

    report = rebuild_and_audit(
        drifted,
        None,
        batch_years=1,
        stop=stop,
        on_progress=lambda n, _: n == done and stop.set(),
    )

    assert report.stopped and [year.year for year in report.finished] == [2023][:done]
    unchanged_keys = [("bar", TUESDAY, B), ("bar", TUESDAY, C)]
    assert (
        collect_sorted_rows(drifted.covered_keys(FAMILIES))
        == [("bar", FRIDAY, C)][:done] + unchanged_keys
    )
    assert not rebuild_and_audit(drifted, None, batch_years=1).stopped
    assert collect_sorted_rows(drifted.covered_keys(FAMILIES)) == collect_sorted_rows(
        drifted.stored_keys(FAMILIES)
    )
    assert get_file_mtimes(f"{drifted.root}/store") == store_mtimes


def test_rebuild_of_empty_warehouse_is_noop(warehouse):
    report = rebuild_and_audit(warehouse, None, compare=True)
    assert (report.is_empty, report.covered_rows, report.stale_years) == (True, 0, ())
    assert get_file_mtimes(warehouse.root) == {}
