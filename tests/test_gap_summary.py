"""Tests that the gap summary yields the same plan as a full scan and recounts only changed days."""

from datetime import date, datetime, timedelta
from pathlib import Path
from shutil import copytree

import pytest
from pyspark.sql.functions import col

from panelkeeper import Scope, Warehouse, rebuild_and_audit, sync_bars, sync_panels
from panelkeeper.plans.control import plan_days
from panelkeeper.plans.gap_summary import GapSummary
from panelkeeper.plans.ledger_upkeep import expire_absences
from panelkeeper.plans.merge import upsert_family
from panelkeeper.schemas import CELLS_SCHEMA, FAMILIES, STOCK
from panelkeeper.sources.year_table import YearTable
from tests.market import (
    FRIDAY,
    NOW,
    SCOPE,
    TUESDAY,
    WEDNESDAY,
    A,
    B,
    C,
    Market,
    get_file_mtimes,
    frame,
    collect_sorted_rows,
    write_rows,
)

SUMMER = date(2022, 7, 1)
THURSDAY = date(2023, 12, 28)
TUESDAY_EVENING_SCOPE = Scope(datetime(2024, 1, 2, 18))


def make_multi_year_market() -> Market:
    """Build a market spanning three years, with one roster missing and another lacking a symbol."""
    market = Market.healthy(days=[SUMMER, THURSDAY, FRIDAY, TUESDAY, WEDNESDAY])
    market.withhold("roster", SUMMER)
    market.withhold("roster", FRIDAY, C)
    return market


@pytest.fixture(scope="module")
def synced_once(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("synced"))
    sync_panels(
        Warehouse(spark, root),
        make_multi_year_market().feeds(spark),
        TUESDAY_EVENING_SCOPE,
    )
    return root


@pytest.fixture
def synced(warehouse, synced_once) -> Warehouse:
    """Return a warehouse that has been synced through Tuesday."""
    copytree(synced_once, warehouse.root)
    return warehouse


@pytest.fixture
def opened(monkeypatch) -> list[str]:
    """Record the coverage input files of every subsequent table scan."""
    scanned_files, original_scan = [], YearTable._scan

    def scan_spy(table, *args):
        df = original_scan(table, *args)
        scanned_files.extend(file for file in df.inputFiles() if "/coverage/" in file)
        return df

    monkeypatch.setattr(YearTable, "_scan", scan_spy)
    return scanned_files


def get_recounted_and_planned_days(
    warehouse, market, scope=TUESDAY_EVENING_SCOPE, datasets=FAMILIES
) -> tuple[set, list]:
    """Return the days a sync would recount and the days it would plan."""
    universe = market.feeds(warehouse.spark).universe(scope)
    summary = GapSummary(warehouse, universe)
    expire_absences(warehouse, scope, summary.forget)
    recounted_days = summary.unknown_days(datasets)
    plan = summary.plan(datasets)
    assert plan.rows == plan_days(warehouse, universe, datasets).rows
    assert summary.plan(datasets, max_days=1).rows == plan.rows[:1]
    return recounted_days, [row.date for row in plan.rows]


def test_noop_sync_scans_no_coverage_and_daily_sync_scans_only_its_year(
    spark, synced, opened
):
    feeds = make_multi_year_market().feeds(spark)
    mtimes_before = get_file_mtimes(synced.root)
    assert sync_panels(synced, feeds, TUESDAY_EVENING_SCOPE).first_day == SUMMER
    assert opened == [] and get_file_mtimes(synced.root) == mtimes_before

    assert sync_panels(synced, feeds, SCOPE).filled_rows == 9
    assert opened and all("year=2024" in file for file in opened)
    assert get_recounted_and_planned_days(synced, make_multi_year_market(), SCOPE) == (
        set(),
        [SUMMER],
    )


def test_expiry_invalidates_only_reopened_days(synced):
    next_year_scope = Scope(NOW + timedelta(days=366), end=TUESDAY)
    assert get_recounted_and_planned_days(
        synced, make_multi_year_market(), next_year_scope
    ) == ({FRIDAY}, [SUMMER, FRIDAY])
    # That run saved no summary, simulating a crash. The next run detects the expiry from the ledger files.
    assert get_recounted_and_planned_days(
        synced, make_multi_year_market(), next_year_scope
    ) == ({THURSDAY, FRIDAY}, [SUMMER, FRIDAY])


def test_updating_existing_row_does_not_invalidate_summary(spark, synced):
    upsert_family(
        synced, "bar", frame(spark, "seq date symbol close", (1, THURSDAY, A, 99.0))
    )
    assert collect_sorted_rows(
        synced.read("bar", THURSDAY, THURSDAY, [A]), "close"
    ) == [(99.0,)]
    assert get_recounted_and_planned_days(synced, make_multi_year_market()) == (
        set(),
        [SUMMER],
    )


def test_coverage_rebuild_invalidates_summary(synced):
    synced.store("bar").delete_where((col("date") == THURSDAY) & (col("symbol") == B))
    rebuild_and_audit(synced, None, datasets=["bar"])
    assert get_recounted_and_planned_days(synced, make_multi_year_market()) == (
        {THURSDAY, FRIDAY, TUESDAY},
        [SUMMER, THURSDAY],
    )


def test_listing_change_invalidates_only_affected_days_even_with_same_symbol_count(
    synced,
):
    market = make_multi_year_market()
    market.tables["instruments"][0]["delisted_date"] = str(THURSDAY)
    market.list_shares(["SHSE.600999"], listed=FRIDAY, delisted="9999-12-31")
    market.list_shares(["SHSE.600998"], listed=TUESDAY, delisted=SUMMER)
    market.list_shares(["SHSE.600997"], delisted=None)
    assert get_recounted_and_planned_days(synced, market) == (
        {FRIDAY, TUESDAY},
        [SUMMER, FRIDAY, TUESDAY],
    )


def test_detects_files_appended_or_replaced_by_external_writers(spark, synced):
    coverage = synced.coverage("bar")
    coverage.upsert(frame(spark, "date symbol", (WEDNESDAY, A)), {WEDNESDAY: 1})
    (file,) = Path(coverage.path, "year=2023").glob("*.parquet")
    write_rows(
        file,
        [{"date": THURSDAY, "symbol": symbol} for symbol in (A, B, C)],
        CELLS_SCHEMA,
    )
    file.with_name(f".{file.name}.crc").unlink()
    assert get_recounted_and_planned_days(synced, make_multi_year_market()) == (
        {THURSDAY, FRIDAY},
        [SUMMER, FRIDAY],
    )


def test_bar_sync_keeps_own_counts_and_invalidates_others_on_days_with_new_absences(
    spark, synced
):
    market = make_multi_year_market()
    market.withhold("bar", SUMMER, A)
    market.deliver("status", SUMMER, A, is_suspended=1)
    market.withhold("bar", TUESDAY, B)
    sync_bars(synced, market.feeds(spark), TUESDAY_EVENING_SCOPE)
    assert get_recounted_and_planned_days(synced, market, datasets=[STOCK]) == (
        set(),
        [TUESDAY],
    )
    assert get_recounted_and_planned_days(synced, market) == ({SUMMER}, [SUMMER])
