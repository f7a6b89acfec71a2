"""Tests for recording, expiring, promoting, auditing and sampling absence ledger entries."""

from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pytest

from panelkeeper import Policy, Scope
from panelkeeper.operators import ledger
from panelkeeper.plans.ledger_upkeep import (
    audit_ledger,
    read_due_entries,
    expire_absences,
    upsert_and_promote_suspects,
)
from panelkeeper.queries.ledgers import ledger_recheck_sample
from tests.market import (
    FRIDAY,
    NOW,
    SCOPE,
    TUESDAY,
    A,
    B,
    C,
    Market,
    get_file_mtimes,
    frame,
    collect_sorted_rows,
    count_scanned_rows,
    write_rows,
)
from tests.sql_check import select

LEDGER_COLUMNS = "date symbol reason last_seen"


def shares(count: int) -> list[str]:
    return [f"SHSE.60{code:04}" for code in range(count)]


def entries(day: date, count: int, reason: str) -> list[tuple]:
    return [(day, symbol, reason, NOW) for symbol in shares(count)]


def test_recording_existing_key_updates_reason_and_timestamp(spark, warehouse):
    initial_df = frame(
        spark, "date symbol reason", (FRIDAY, A, "unknown"), (FRIDAY, B, "unknown")
    )
    later = NOW + timedelta(days=1)
    warehouse.book(initial_df, NOW)
    warehouse.book(frame(spark, "date symbol reason", (FRIDAY, A, "suspended")), later)
    assert collect_sorted_rows(warehouse.no_data.read()) == [
        (FRIDAY, A, "suspended", later),
        (FRIDAY, B, "unknown", NOW),
    ]


def test_entries_expire_strictly_after_review_period_for_their_reason(spark, warehouse):
    retained_rows = [
        (TUESDAY, "1", "anomaly", NOW - timedelta(days=30)),
        (TUESDAY, "2", "suspended", NOW - timedelta(days=365)),
        (TUESDAY, "3", "unknown", None),
    ]
    expired_rows = [
        (TUESDAY, "4", "unknown", NOW - timedelta(days=30, seconds=1)),
        (FRIDAY, "5", "code_change", NOW - timedelta(days=365, seconds=1)),
    ]
    warehouse.no_data.upsert(
        frame(spark, LEDGER_COLUMNS, *retained_rows, *expired_rows)
    )
    assert expire_absences(warehouse, SCOPE) == 2
    assert collect_sorted_rows(warehouse.no_data.read()) == retained_rows
    assert expire_absences(warehouse, SCOPE) == 0


def test_skips_row_groups_without_due_entries(spark, warehouse):
    # Nothing in this year is due, but its minimum last_seen and its reasons are not enough to prune it.
    mixed_rows = [
        (TUESDAY, "1", "suspended", NOW - timedelta(days=364)),
        (TUESDAY, "2", "anomaly", NOW - timedelta(days=30)),
        (TUESDAY, "3", "unknown", None),
    ]
    warehouse.no_data.upsert(
        frame(spark, LEDGER_COLUMNS, *mixed_rows, *entries(FRIDAY, 50, "boundary"))
    )
    assert count_scanned_rows(read_due_entries(warehouse, SCOPE)) == 0

    later_scope = Scope(NOW + timedelta.resolution)
    assert count_scanned_rows(read_due_entries(warehouse, later_scope)) == len(
        mixed_rows
    )
    assert collect_sorted_rows(read_due_entries(warehouse, later_scope)) == [
        mixed_rows[1]
    ]
    custom_policy_scope = Scope(
        NOW, policy=Policy(short_review_days=900, long_review_days=10)
    )
    assert collect_sorted_rows(read_due_entries(warehouse, custom_policy_scope)) == [
        mixed_rows[0]
    ]


def test_entries_expire_in_files_without_data_skipping_columns(warehouse):
    rows = [
        {
            "date": FRIDAY,
            "symbol": symbol,
            "reason": "anomaly",
            "last_seen": NOW - timedelta(age_days),
        }
        for symbol, age_days in ((A, 31), (B, 29))
    ]
    table = warehouse.no_data
    write_rows(Path(table.path, "year=2023/older.parquet"), rows, table.schema)
    assert expire_absences(warehouse, SCOPE) == 1
    assert collect_sorted_rows(table.read(), "symbol") == [(B,)]
    assert count_scanned_rows(read_due_entries(warehouse, SCOPE)) == 0


def test_review_schedule_reports_first_daily_run_after_expiry(spark):
    cutoff = NOW.replace(hour=18) - timedelta(days=30)
    timestamps = [
        None,
        cutoff - timedelta(days=9),
        cutoff - timedelta.resolution,
        cutoff,
    ]
    no_data_df = frame(
        spark,
        LEDGER_COLUMNS,
        *((FRIDAY, A, "anomaly", last_seen) for last_seen in timestamps),
    )
    assert collect_sorted_rows(
        ledger.review_schedule(no_data_df, SCOPE), "review_day entries"
    ) == [
        (None, 1),
        (NOW.date(), 2),
        (NOW.date() + timedelta(days=1), 1),
    ]


def test_ledger_is_writable_after_all_entries_expire(spark, warehouse):
    warehouse.no_data.upsert(
        frame(spark, LEDGER_COLUMNS, *entries(FRIDAY, 2, "boundary"))
    )
    assert expire_absences(warehouse, Scope(NOW + timedelta(days=400))) == 2
    assert warehouse.no_data.read().isEmpty()
    warehouse.book(frame(spark, "date symbol reason", (FRIDAY, A, "boundary")), NOW)
    assert collect_sorted_rows(warehouse.no_data.read(), "symbol") == [(A,)]


def test_sums_attempts_and_promotes_suspect_with_latest_reason(spark, warehouse):
    earlier = NOW - timedelta(days=1)
    columns = "date symbol attempts status reason last_seen"
    unaffected_row = (FRIDAY, C, 1, "retry", "anomaly", earlier)
    warehouse.suspects.upsert(frame(spark, columns, unaffected_row))
    failures_df = frame(
        spark,
        f"seq {columns}",
        (1, FRIDAY, A, 2, "retry", "unknown", earlier),
        (2, FRIDAY, A, 1, "retry", "anomaly", earlier),
        (3, FRIDAY, B, 1, "retry", "anomaly", earlier),
        (4, FRIDAY, B, 1, "retry", None, None),
    )
    upsert_and_promote_suspects(
        warehouse, ledger.aggregate_attempts(failures_df), SCOPE
    )
    assert collect_sorted_rows(warehouse.no_data.read()) == [
        (FRIDAY, A, "anomaly", NOW)
    ]
    assert collect_sorted_rows(warehouse.suspects.read()) == [
        (FRIDAY, B, 2, "retry", "unknown", earlier),
        unaffected_row,
    ]


def test_legacy_suspect_schema_is_upgraded(spark, warehouse):
    legacy_df = frame(spark, "date symbol attempts status", (FRIDAY, A, 2, "retry"))
    assert collect_sorted_rows(
        ledger.union_ledgers(warehouse.no_data.read(), legacy_df)
    ) == [("suspect", FRIDAY, A, 2, "retry", "unknown", None)]


@pytest.mark.parametrize(("listed", "allowed"), [(0, 50), (100, 50), (6_099, 60)])
def test_audit_flags_days_above_max_of_fifty_and_one_percent(spark, listed, allowed):
    market = Market()
    market.list_shares(shares(listed))
    ledger_rows = entries(FRIDAY, allowed, "anomaly") + entries(
        TUESDAY, allowed + 1, "unknown"
    )
    ledger_rows += entries(date(2024, 1, 1), 99, "anomaly") + entries(
        date(2024, 1, 3), 99, "suspended"
    )
    universe = market.feeds(spark).universe(SCOPE)
    assert collect_sorted_rows(
        ledger.audit_days(
            frame(spark, LEDGER_COLUMNS, *ledger_rows), universe, Policy()
        )
    ) == [
        (FRIDAY, listed, allowed, allowed, False),
        (TUESDAY, listed, allowed + 1, allowed, True),
    ]


def test_audit_deletes_only_unexplained_entries_on_flagged_days(
    spark, warehouse, market
):
    retained_rows = [(FRIDAY, C, "suspended", NOW), *entries(TUESDAY, 5, "anomaly")]
    warehouse.no_data.upsert(
        frame(spark, LEDGER_COLUMNS, *entries(FRIDAY, 70, "anomaly"), *retained_rows)
    )
    universe = market.feeds(spark).universe(SCOPE)
    mtimes_before = get_file_mtimes(warehouse.root)

    dry_run_report = audit_ledger(warehouse, universe, Policy(), dry_run=True)
    assert (dry_run_report.flagged_days, dry_run_report.removed_rows) == ((FRIDAY,), 0)
    assert get_file_mtimes(warehouse.root) == mtimes_before

    assert audit_ledger(warehouse, universe, Policy()).removed_rows == 70
    assert collect_sorted_rows(warehouse.no_data.read()) == retained_rows


def test_recheck_sample_draws_up_to_twenty_entries_per_year_and_reason(spark, data_dir):
    sample = collect_sorted_rows(ledger_recheck_sample(spark, data_dir))
    population = select(
        data_dir,
        "SELECT date, symbol, reason, year(date), count(*) OVER (PARTITION BY year(date), reason)"
        " FROM no_data",
    )
    assert len(set(sample)) == len(sample) and set(sample) <= set(population)
    assert Counter(row[2:] for row in sample) == {
        row[2:]: min(row[4], 20) for row in population
    }


def test_recheck_sample_is_deterministic_per_seed_and_uniform_across_symbols(spark):
    ledger_df = frame(spark, LEDGER_COLUMNS, *entries(FRIDAY, 4_000, "boundary"))
    sample = collect_sorted_rows(
        ledger.sample_for_recheck(ledger_df, 400, seed=1), "symbol"
    )
    assert (
        collect_sorted_rows(
            ledger.sample_for_recheck(ledger_df.repartition(5), 400, seed=1), "symbol"
        )
        == sample
    )
    assert (
        collect_sorted_rows(ledger.sample_for_recheck(ledger_df, 400, seed=2), "symbol")
        != sample
    )
    bucket_counts = Counter(symbol[-4] for (symbol,) in sample)
    assert all(70 <= bucket_counts[digit] <= 130 for digit in "0123")
