"""End-to-end tests for the panel sync against an isolated warehouse."""

from datetime import datetime, timedelta
from threading import Event

import pytest

from panelkeeper import Control, Scope, Warehouse, backfill_panels, sync_panels
from panelkeeper.plans.bookkeeping import apply_pending_batches
from panelkeeper.schemas import FAMILIES
from panelkeeper.sources.year_table import YearTable
from tests.market import (
    DAYS,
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
    collect_sorted_rows,
)

WRITE_TARGETS = [
    "ledger/no_data",
    *(f"{area}/{f}" for area in ("store", "coverage") for f in FAMILIES),
]


def snapshot_warehouse(warehouse: Warehouse) -> list[list[tuple]]:
    family_dfs = map(warehouse.read, FAMILIES)
    tables = [*family_dfs, warehouse.covered_keys(FAMILIES), warehouse.no_data.read()]
    return [collect_sorted_rows(table) for table in tables]


def make_control_stopping_at(stop_phase: str, **limits: int) -> Control:
    stop = Event()
    return Control(
        stop=stop,
        on_progress=lambda phase, _: phase == stop_phase and stop.set(),
        **limits,
    )


def test_initial_load_aligns_all_families_and_rerun_is_noop(spark, warehouse, market):
    report = sync_panels(warehouse, market.feeds(spark), SCOPE)

    assert (report.checked_days, report.filled_rows, report.failed) == (3, 27, 0)
    expected_keys = [
        (family, day, symbol)
        for family in FAMILIES
        for day in DAYS
        for symbol in (A, B, C)
    ]
    assert collect_sorted_rows(warehouse.stored_keys(FAMILIES)) == expected_keys
    assert collect_sorted_rows(warehouse.covered_keys(FAMILIES)) == expected_keys

    mtimes_before = get_file_mtimes(warehouse.root)
    rerun_report = sync_panels(warehouse, market.feeds(spark), SCOPE)
    assert (
        rerun_report.checked_days,
        rerun_report.filled_rows,
        rerun_report.stopped,
    ) == (0, 0, False)
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_missing_keys_are_null_padded_and_recorded_once(spark, warehouse, market):
    market.deliver("roster", FRIDAY, A, is_suspended=True)
    market.withhold("bar", FRIDAY, A)
    market.withhold("valuation", FRIDAY, A)
    market.withhold("mktvalue", FRIDAY, B)
    market.withhold("roster", FRIDAY, C)
    market.deliver("roster", FRIDAY, "SHSE.900001")
    market.deliver("bar", FRIDAY, B, close=99.0)

    report = sync_panels(warehouse, market.feeds(spark), Scope(NOW, end=FRIDAY))

    assert collect_sorted_rows(warehouse.read("bar"), "symbol close is_suspended") == [
        (A, None, True),
        ("SHSE.900001", None, False),
        (B, 20.5, False),
    ]
    assert collect_sorted_rows(
        warehouse.read("mv_basic", symbols=[B]), "tot_mv ttl_shr"
    ) == [(None, None)]
    assert collect_sorted_rows(warehouse.no_data.read()) == [
        (FRIDAY, symbol, "boundary", NOW) for symbol in (A, "SHSE.900001", B, C)
    ]
    assert report.no_data == report.failed == 2 + 3 + 1 + 1


def test_ledger_expiry_retries_uncovered_keys_but_not_padded_keys(
    spark, warehouse, market
):
    complete_feeds = market.feeds(spark)
    market.withhold("roster", FRIDAY, C)
    market.withhold("bar", TUESDAY, C)
    sync_panels(warehouse, market.feeds(spark), SCOPE)

    report = sync_panels(warehouse, complete_feeds, Scope(NOW + timedelta(days=366)))

    assert [day.date for day in report.days] == [FRIDAY]
    assert collect_sorted_rows(
        warehouse.read("bar", FRIDAY, TUESDAY, [C]), "date close"
    ) == [
        (FRIDAY, 20.5),
        (TUESDAY, None),
    ]
    assert warehouse.no_data.read().isEmpty()


def test_current_day_syncs_after_settlement_and_writes_only_its_partition(
    spark, warehouse, market
):
    feeds = market.feeds(spark)
    assert (
        sync_panels(warehouse, feeds, Scope(datetime(2024, 1, 3, 17, 59))).last_day
        == TUESDAY
    )
    mtimes_before = get_file_mtimes(warehouse.root)

    report = sync_panels(warehouse, feeds, Scope(datetime(2024, 1, 3, 18)))

    assert (report.first_day, report.filled_rows) == (WEDNESDAY, 9)
    changed_files = mtimes_before.items() ^ get_file_mtimes(warehouse.root).items()
    assert changed_files and not any("year=2023" in path for path, _ in changed_files)


def test_backfill_terminates_when_a_day_has_no_roster(spark, warehouse, market):
    market.withhold("roster", FRIDAY)
    reports = backfill_panels(
        warehouse, market.feeds(spark), SCOPE, Control(max_days=2)
    )
    assert [(r.checked_days, r.total("skipped"), r.filled_rows) for r in reports] == [
        (2, 1, 9),
        (2, 1, 9),
        (1, 1, 0),
    ]
    assert warehouse.no_data.read().isEmpty()


def test_resuming_after_stops_and_crash_matches_uninterrupted_run(
    spark, warehouse, market, tmp_path
):
    market.withhold("bar", TUESDAY, A)
    market.withhold("roster", WEDNESDAY, B)
    feeds = market.feeds(spark)

    early_stop_report = sync_panels(
        warehouse, feeds, SCOPE, make_control_stopping_at("planned")
    )
    assert early_stop_report.stopped and get_file_mtimes(warehouse.root) == {}

    partial_report = sync_panels(
        warehouse, feeds, SCOPE, make_control_stopping_at("recorded", batch_days=1)
    )
    assert (
        partial_report.stopped,
        partial_report.checked_days,
        partial_report.filled_rows,
    ) == (True, 3, 9)

    def fail_after_store(phase, report):
        if phase == "stored":
            raise ConnectionError

    with pytest.raises(ConnectionError):
        sync_panels(warehouse, feeds, SCOPE, Control(on_progress=fail_after_store))
    assert set(collect_sorted_rows(warehouse.covered_keys(FAMILIES), "date")) == {
        (FRIDAY,)
    }
    assert warehouse.no_data.read().isEmpty()

    assert not sync_panels(warehouse, feeds, SCOPE).stopped
    baseline_warehouse = Warehouse(spark, str(tmp_path / "whole"))
    sync_panels(baseline_warehouse, feeds, SCOPE)
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(baseline_warehouse)


@pytest.fixture(scope="module")
def outage(spark, tmp_path_factory):
    """Return feeds with a one-day valuation outage and the tables a successful sync produces."""
    market = Market.healthy(days=[TUESDAY, WEDNESDAY])
    market.withhold("valuation", TUESDAY)
    market.withhold("roster", WEDNESDAY, B)
    baseline_warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("clean")))
    sync_panels(baseline_warehouse, market.feeds(spark), SCOPE)
    return market.feeds(spark), snapshot_warehouse(baseline_warehouse)


@pytest.mark.parametrize("failing", WRITE_TARGETS)
def test_rerun_recovers_from_any_failed_write(warehouse, outage, failing):
    def upsert_or_fail(table, *args):
        if table.path.endswith(failing):
            raise ConnectionError("failure made up for the test")
        original_upsert(table, *args)

    (feeds, expected), original_upsert = outage, YearTable.upsert
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(YearTable, "upsert", upsert_or_fail)
        sync_panels(warehouse, feeds, SCOPE)
    sync_panels(warehouse, feeds, SCOPE)
    assert snapshot_warehouse(warehouse) == expected

    mtimes_before = get_file_mtimes(warehouse.root)
    apply_pending_batches(warehouse)
    assert get_file_mtimes(warehouse.root) == mtimes_before
