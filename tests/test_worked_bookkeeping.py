"""Tests for coverage, gap, ledger and merge queries against hand-computed results."""

from datetime import datetime
from math import nan

from panelkeeper import Warehouse
from panelkeeper.queries import coverage, gaps, ledgers, storage
from tests.market import FRIDAY, TUESDAY, WEDNESDAY, A, B, C, frame
from tests.worked import (
    STALE_TIMESTAMP,
    NEXT_FRIDAY,
    NEXT_MONDAY,
    SATURDAY,
    THURSDAY,
    WEEK,
)


def add_failed_attempt(case, run_no: int, day, symbol: str) -> None:
    seq = len(case.tables["retry_log"])
    case.add("retry_log", seq=seq, run_no=run_no, date=day, symbol=symbol, attempts=1)


def cache(case, file_name: str, row_no: int, symbol: str, close: float | None) -> None:
    row = {"file_name": file_name, "row_no": row_no, "symbol": symbol, "close": close}
    case.add("legacy_bars", date=datetime(2023, 12, 29), **row)


def test_unexpired_ledger_entries_are_checked_against_listing_bars_and_status(case):
    case.list_shares([A])
    for day, reason in zip(WEEK, ["suspended", "boundary", "anomaly", "suspended"]):
        case.book(day, A, reason)
    case.book(SATURDAY, A, "boundary")
    case.book(NEXT_FRIDAY, A, "suspended", STALE_TIMESTAMP)
    for day, close in zip(WEEK, [1.0, 1.0, nan, None, 1.0]):
        case.deliver("bar", day, A, close=close)
    for day, flag in (WEDNESDAY, 1), (THURSDAY, 0), (THURSDAY, 2):
        case.deliver("status", day, A, is_suspended=flag)
    assert case.run(
        ledgers.ledger_conflicts, "date not_expected bar_available status_differs"
    ) == [
        (FRIDAY, False, True, False),
        (SATURDAY, True, False, False),
        (WEDNESDAY, False, False, True),
    ]


def test_coverage_reports_summary_stats_and_drift_from_store(case):
    for symbol in "b", "É", "C":
        case.cover("bar", symbol, SATURDAY)
    case.cover("etf", A, TUESDAY, WEDNESDAY)
    case.store_days("etf", A, close=[None, 1.0])
    assert case.run(coverage.coverage_by_date)[0] == ("bar", SATURDAY, 3, "C,b,É")
    assert case.run(coverage.coverage_stats) == [
        ("bar", "", 1, SATURDAY, SATURDAY, 3),
        ("etf", "2023,2024", 2, TUESDAY, WEDNESDAY, 2),
        *(
            (name, "", 0, None, None, 0)
            for name in ("index", "mv_basic", "stock", "valuation")
        ),
    ]
    assert case.run(coverage.coverage_drift, "dataset date kind") == [
        *[("bar", SATURDAY, "stale")] * 3,
        ("etf", FRIDAY, "added"),
        ("etf", WEDNESDAY, "removed"),
    ]


def test_upsert_coverage_deduplicates_and_preserves_existing_keys(case):
    case.store_days("bar", A, close=[..., 1.0, 2.0])
    case.cover("bar", A, FRIDAY, FRIDAY, TUESDAY)
    assert case.run(storage.upsert_coverage, "date") == [
        (FRIDAY,),
        (TUESDAY,),
        (WEDNESDAY,),
    ]


def test_key_alignment_flags_keys_present_in_only_some_families(case):
    datasets_by_symbol = {
        A: "bar mv_basic valuation",
        B: "bar valuation stock",
        C: "stock",
    }
    for symbol, datasets in datasets_by_symbol.items():
        for dataset in datasets.split():
            case.store(dataset, FRIDAY, symbol)
    assert case.run(coverage.key_alignment_check) == [(FRIDAY, B, True, False, True)]


def test_coverage_takes_precedence_over_no_data_entries_in_rollup(case):
    case.list_shares([A], delisted=TUESDAY)
    case.list_shares([C], listed=TUESDAY, delisted=WEDNESDAY)
    case.cover("bar", A, FRIDAY, WEDNESDAY)
    case.book(FRIDAY, A, "suspended")
    case.book(TUESDAY, C, "suspended")
    case.book(WEDNESDAY, C, "suspended", STALE_TIMESTAMP)
    assert case.run(gaps.completeness_rollup)[:7] == [
        ("all", "all", "all", 12, 1, 5, 6, 0.5),
        ("bar", "2023", "all", 1, 1, 0, 0, 1.0),
        ("bar", "2023", "main", 1, 1, 0, 0, 1.0),
        ("bar", "2024", "all", 3, 0, 1, 2, 1 / 3),
        ("bar", "2024", "chinext", 2, 0, 1, 1, 0.5),
        ("bar", "2024", "main", 1, 0, 0, 1, 0.0),
        ("bar", "all", "all", 4, 1, 1, 2, 0.5),
    ]


def test_gaps_are_grouped_into_backfill_days_and_per_symbol_ranges(case):
    case.list_shares([B, A])
    case.cover("stock", A, FRIDAY, TUESDAY, WEDNESDAY, NEXT_FRIDAY, NEXT_MONDAY)
    case.cover("bar", B, *WEEK)
    case.book(WEDNESDAY, B, "suspended")
    case.book(NEXT_FRIDAY, B, "anomaly", STALE_TIMESTAMP)
    expected = [(FRIDAY, 1, 1, B), (TUESDAY, 2, 1, B), (THURSDAY, 3, 2, f"{A},{B}")]
    assert case.run(gaps.backfill_budget, max_days=3) == expected
    assert len(case.run(gaps.backfill_budget, max_days=0)) == 5
    assert case.run(gaps.gap_ranges) == [
        (A, THURSDAY, THURSDAY, 1),
        (B, FRIDAY, TUESDAY, 2),
        (B, THURSDAY, NEXT_MONDAY, 3),
    ]


def test_migrate_dry_run_compares_deduplicated_legacy_rows_with_store(case):
    cache(case, "a.parquet", 0, A, 1.0)
    cache(case, "a.parquet", 1, A, nan)
    cache(case, "Z.parquet", 9, A, 2.0)
    cache(case, "Z.parquet", 0, B, None)
    cache(case, "Z.parquet", 1, C, 3.0)
    for ignored_file in "old/z.parquet", "z.PARQUET", "z.parquet.tmp":
        cache(case, ignored_file, 0, A, 4.0)
    case.store("stock", FRIDAY, A)
    case.store("stock", FRIDAY, B, close=5.0)
    assert case.run(storage.migrate_dry_run) == [(2, 5, 3, 1, 1)]


def test_suspect_cleanup_removes_keys_with_coverage_or_unexpired_no_data_entry(case):
    for day in WEEK[:4]:
        add_failed_attempt(case, 0, day, A)
    case.cover("stock", A, FRIDAY)
    case.book(TUESDAY, A, "suspended")
    case.cover("bar", A, WEDNESDAY)
    case.book(THURSDAY, A, "suspended", STALE_TIMESTAMP)
    assert case.run(ledgers.suspect_cleanup, "date attempts") == [
        (WEDNESDAY, 1),
        (THURSDAY, 1),
    ]


def test_upsert_asset_bars_replaces_whole_rows_with_latest_bars_of_stored_symbols(case):
    case.store_days("etf", A, close=[1.0, 2.0], amount=[5.0, 5.0])
    case.store("bar", FRIDAY, B)
    for day, symbol, close in (
        (TUESDAY, A, 3),
        (TUESDAY, A, nan),
        (SATURDAY, A, 4),
        (FRIDAY, B, 5),
    ):
        case.deliver("bar", day, symbol, close=close)
    assert case.run(storage.upsert_asset_bars, "asset date close amount covered") == [
        ("etf", FRIDAY, 1.0, 5.0, False),
        ("etf", SATURDAY, 4.0, None, True),
        ("etf", TUESDAY, None, None, True),
    ]


def test_warehouse_directory_does_not_shadow_sibling_tables(spark, case):
    cache(case, "a.parquet", 0, A, 1.0)
    add_failed_attempt(case, 0, FRIDAY, A)
    add_failed_attempt(case, 1, FRIDAY, A)
    (root := case.folder / "warehouse").mkdir()
    assert case.run(storage.migrate_dry_run) == [(1, 1, 1, 1, 0)]
    assert case.run(ledgers.suspect_accumulate, "attempts") == [(2,)]

    columns = "date symbol attempts status reason last_seen"
    suspects_df = frame(
        spark, columns, (FRIDAY, A, 5, "retry", "anomaly", STALE_TIMESTAMP)
    )
    Warehouse(spark, str(root)).suspects.upsert(suspects_df)
    assert case.run(ledgers.suspect_accumulate, "attempts") == [(6,)]
