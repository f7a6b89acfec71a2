"""Tests for store and feed data quality checks against hand-computed results."""

from datetime import datetime
from math import nan

from panelkeeper.queries import feed_quality, store_quality
from tests.market import FRIDAY, TUESDAY, WEDNESDAY, A, B, C
from tests.worked import NEXT_FRIDAY, SATURDAY, THURSDAY, WEEK


def test_bar_quality_check_flags_each_rule_and_accepts_boundary_values(case):
    valid_bar = {"open": 10.0, "high": 11.0, "low": 9.0, "close": 11.0, "volume": 0.0}
    violations = {
        "non_positive_price": {"low": 0.0},
        "outside_range": {"open": 8.9},
        "beyond_limit": {"upper_limit": 10.9},
        "negative_size": {"amount": -1.0},
        "suspended_with_prices": {"is_suspended": True},
        "incomplete_prices": {"close": nan},
    }
    for rule, overrides in violations.items():
        case.store("bar", FRIDAY, rule, **valid_bar | overrides)
    case.store("bar", FRIDAY, "swapped", **valid_bar | {"high": 9.0, "low": 11.0})
    case.store(
        "bar", FRIDAY, "on its limits", **valid_bar, upper_limit=11.0, lower_limit=9.0
    )
    case.store("bar", FRIDAY, "padded", is_suspended=True, high=nan, upper_limit=11.0)
    swapped_violations = [("swapped", "high_below_low"), ("swapped", "outside_range")]
    expected = sorted([*zip(violations, violations), *swapped_violations])
    assert case.run(store_quality.bar_quality_check, "symbol rule") == expected


def test_market_value_check_allows_one_percent_tolerance(case):
    case.store_days("bar", A, close=[10.0, 0.0, 10.0], volume=[5.0, 5.0, nan])
    case.store_days(
        "mv_basic",
        A,
        ttl_shr=[100.0] * 4,
        circ_shr=[50.0] * 4,
        tot_mv=[1010.0, 1.0, nan, 1.0],
        a_mv=[505.1, 1.0, None, 1.0],
        turnrate=[10.0, 9.0, 1.0, 1.0],
    )
    assert case.run(store_quality.market_value_check) == [
        (FRIDAY, A, "a_mv", 505.1, 500.0),
        (TUESDAY, A, "turnrate", 9.0, 10.0),
    ]


def test_column_profile_reports_numeric_columns_per_dataset_and_year(case):
    case.store_days("mv_basic", A, a_mv=[nan, -2.0, 0.0, 5.0, nan], close=[1.0] * 5)
    case.store("bar", FRIDAY, A)
    case.store("bond", FRIDAY, A)
    profile = case.run(store_quality.column_profile)
    assert len(profile) == 2 * 5 + 10
    assert [row for row in profile if row[2] == "a_mv"] == [
        ("mv_basic", 2023, "a_mv", 1, 1, 0, None, None),
        ("mv_basic", 2024, "a_mv", 4, 1, 2, -2.0, 5.0),
    ]


def test_layout_reconcile_classifies_legacy_bars_as_absent_padded_or_different(case):
    case.store_days(
        "stock", A, close=[1.0, 1.0, 1.0, nan, ...], open=[None, 2.0, 2.0, 2.0, ...]
    )
    case.store_days(
        "bar", A, close=[..., nan, 3.0, None, 9.0], open=[..., None, 2.0, 2.0, 9.0]
    )
    assert case.run(store_quality.layout_reconcile) == [
        (FRIDAY, A, "absent", None, 1.0, None),
        (TUESDAY, A, "padded", "open,close", 1.0, None),
        (WEDNESDAY, A, "different", "close", 1.0, 3.0),
    ]


def test_store_feed_reconcile_classifies_each_value_once_against_its_source_endpoint(
    case,
):
    case.store_days("mv_basic", A, a_mv=[1.0, 1.0, nan, 1.0, None, 1.0])
    case.deliver("mktvalue", TUESDAY, A, a_mv=7.0)
    for day, a_mv in zip(WEEK[1:], [1.0, None, nan, 2.0, 2.0], strict=True):
        case.deliver("mktvalue", day, A, a_mv=a_mv)
    case.deliver("basic", FRIDAY, A)
    case.deliver("mktvalue", FRIDAY, B)
    results = case.run(store_quality.store_feed_reconcile)
    assert [row[1:] for row in results if row[2] == "a_mv"] == [
        (2023, "a_mv", 1, 0, 0, 0, 0),
        (2024, "a_mv", 0, 2, 1, 1, 1),
    ]


def test_feed_health_treats_settlement_cutoff_as_on_time_and_ignores_unknown_symbols(
    case,
):
    case.list_shares([A, B, C], delisted=FRIDAY)
    for symbol, second in (A, 1), (A, 0), (B, 1), ("SHSE.600099", 0):
        case.deliver("bar", FRIDAY, symbol, at=datetime(2023, 12, 29, 18, 0, second))
    case.deliver("status", FRIDAY, A.lower())
    outages = [
        (s, 3, 0, 0, True)
        for s in ("basic", "mktvalue", "roster", "status", "valuation")
    ]
    health = [row[1:] for row in case.run(feed_quality.feed_day_health)]
    assert health == [("bar", 3, 2, 1, False), *outages]


def test_roster_and_universe_are_compared_on_days_with_a_roster(case):
    case.list_shares([A, B])
    case.list_shares([C], listed=None)
    for symbol in B, C, C, f"{A} ", "SHSE.600099":
        case.deliver("roster", FRIDAY, symbol)
    case.deliver("roster", SATURDAY, C)
    assert case.run(feed_quality.roster_universe_diff, "symbol kind") == [
        (A, "absent_from_roster"),
        (f"{A} ", "not_a_share"),
        ("SHSE.600099", "unknown_instrument"),
        (C, "outside_listing"),
    ]


def test_feed_revisions_compare_only_first_and_last_delivery(case):
    case.deliver("bar", FRIDAY, A, close=1.0, low=nan)
    case.deliver("bar", FRIDAY, A, open=99.0)
    case.add("bar_feed", **case.deliver("bar", FRIDAY, A, close=nan, low=None))
    case.deliver("mktvalue", FRIDAY, A)
    case.deliver("basic", FRIDAY, A)
    assert case.run(feed_quality.feed_revisions) == [
        ("bar", FRIDAY, A, "close", 1.0, None, 3)
    ]


def test_dividends_are_matched_to_next_day_with_adjustment_factor(case):
    for day, factor in zip(WEEK, [1.0, nan, 2.0, 2.0, 3.0, 3.0], strict=True):
        case.deliver("roster", day, A, adj_factor=factor)
    for day in FRIDAY, SATURDAY, WEDNESDAY, WEDNESDAY, THURSDAY:
        case.deliver("dividend", day, A)
    assert case.run(feed_quality.dividend_factor_check) == [
        (WEDNESDAY, A, FRIDAY, 2.0, 2, "matched"),
        (THURSDAY, A, WEDNESDAY, 1.0, 1, "no_adjustment"),
        (NEXT_FRIDAY, A, THURSDAY, 1.5, 0, "no_dividend"),
    ]


def test_suspension_conflicts_with_mismatched_flag_or_volume_but_not_unknown_status(
    case,
):
    feed_values = [
        (True, 0, 0.0),
        (True, 2, nan),
        (True, 1, 5.0),
        (False, 1, None),
        (False, 0, 5.0),
    ]
    for day, (roster_flag, status_flag, volume) in zip(WEEK, feed_values):
        case.deliver("status", day, A, is_suspended=1)
        case.deliver("roster", day, A, is_suspended=roster_flag)
        case.deliver("status", day, A, is_suspended=status_flag)
        case.deliver("bar", day, A, volume=volume)
    assert case.run(feed_quality.suspension_conflicts) == [
        (FRIDAY, A, True, False, False),
        (WEDNESDAY, A, True, True, True),
        (THURSDAY, A, False, True, False),
    ]
