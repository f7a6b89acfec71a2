"""Tests for absence classification and the cell-level bar sync."""

from datetime import datetime

import pytest

from panelkeeper import Control, Scope, settle_bars, sync_bars
from panelkeeper.operators.absences import classify_undelivered
from panelkeeper.plans.bar_sync import read_journal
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
    collect_sorted_rows,
)

NEW_SYMBOL = "SHSE.688000"


@pytest.mark.parametrize(
    ("absent", "answers", "reasons"),
    [
        (
            [A, B, C],
            [(A, 0), (A, 1), (B, 0)],
            ["suspended", "anomaly", "code_change", "boundary"],
        ),
        ([A, B], [(A, 2), (B, None)], ["code_change", "code_change", "boundary"]),
        ([A], [(NEW_SYMBOL, 1), (B, 1)], ["unknown", "unknown"]),
        ([], [], ["boundary"]),
    ],
    ids=[
        "last status decides",
        "invalid status",
        "lookup failed",
        "nothing to look up",
    ],
)
def test_classifies_absence_reasons(spark, absent, answers, reasons):
    market = Market([FRIDAY])
    market.list_shares(absent)
    market.list_shares([NEW_SYMBOL], listed=FRIDAY)
    for symbol, flag in answers:
        market.deliver("status", FRIDAY, symbol, is_suspended=flag)
    feeds = market.feeds(spark)
    classified_df = classify_undelivered(
        feeds.universe(SCOPE), feeds.bars(), feeds.status()
    )
    assert dict(collect_sorted_rows(classified_df, "symbol reason")) == dict(
        zip([*absent, NEW_SYMBOL], reasons)
    )


def test_sync_records_filled_absent_retry_and_pending_outcomes(
    spark, warehouse, market, tmp_path
):
    market.withhold("bar", TUESDAY, A, B)
    market.deliver("status", TUESDAY, A, is_suspended=1)
    market.deliver("bar", TUESDAY, C, close=99.0)
    market.withhold("bar", WEDNESDAY, C)
    as_of = datetime(2024, 1, 3, 18)
    journal_path = str(tmp_path / "journal")

    report = sync_bars(
        warehouse, market.feeds(spark), Scope(as_of), journal=journal_path
    )

    assert (report.checked_days, report.filled_rows, report.no_data, report.failed) == (
        3,
        6,
        1,
        1,
    )
    assert collect_sorted_rows(
        warehouse.read("stock", TUESDAY, TUESDAY), "symbol close"
    ) == [(C, 99.0)]
    assert collect_sorted_rows(
        warehouse.covered_keys(["stock"])
    ) == collect_sorted_rows(warehouse.stored_keys(["stock"]))
    assert collect_sorted_rows(warehouse.no_data.read()) == [
        (TUESDAY, A, "suspended", as_of)
    ]
    assert collect_sorted_rows(warehouse.suspects.read()) == [
        (TUESDAY, B, 1, "retry", "anomaly", as_of)
    ]
    pending_df = read_journal(spark, journal_path).filter("outcome = 'pending'")
    assert collect_sorted_rows(pending_df, "date symbol") == [(WEDNESDAY, C)]


def test_third_failure_confirms_absence(spark, warehouse, market):
    market.withhold("bar", FRIDAY, A)
    reports = settle_bars(warehouse, market.feeds(spark), SCOPE)
    assert [(r.total("missing"), r.failed, r.total("promoted")) for r in reports] == [
        (9, 1, 0),
        (1, 1, 0),
        (1, 1, 1),
        (0, 0, 0),
    ]
    assert collect_sorted_rows(warehouse.no_data.read()) == [
        (FRIDAY, A, "anomaly", NOW)
    ]
    assert warehouse.suspects.read().isEmpty()


def test_resumed_sync_requests_only_missing_keys(spark, warehouse, market):
    feeds = market.feeds(spark)
    control = Control(
        max_days=2,
        batch_days=1,
        on_progress=lambda _, progress: progress.days and control.stop.set(),
    )
    first = sync_bars(warehouse, feeds, SCOPE, control)
    second = sync_bars(warehouse, feeds, SCOPE)
    assert (first.stopped, first.checked_days, first.filled_rows) == (True, 2, 3)
    assert (second.stopped, second.first_day, second.filled_rows) == (False, TUESDAY, 6)
