"""Tests for derived history tables against hand-computed results."""

from datetime import date
from math import nan

from panelkeeper.queries import history
from tests.market import FRIDAY, TUESDAY, WEDNESDAY, A, B, C
from tests.worked import NEXT_FRIDAY, NEXT_MONDAY, SATURDAY, THURSDAY, WEEK


def test_prev_close_uses_only_previous_trading_day(case):
    case.store_days("bar", A, close=[10.0, nan, 12.0, ..., 14.0])
    assert case.run(history.prev_close, "date previous_day prev_close") == [
        (FRIDAY, None, None),
        (TUESDAY, FRIDAY, 10.0),
        (WEDNESDAY, TUESDAY, None),
        (NEXT_FRIDAY, THURSDAY, None),
    ]


def test_adjusted_prices_forward_fill_last_positive_factor(case):
    closes = [8.0, None, 5.0, 0.0, 5.0, nan]
    factors = [nan, 2.0, 0.0, None, 4.0, 8.0]
    case.store_days("bar", A, close=closes, adj_factor=factors)
    assert case.run(
        history.adjusted_prices, "date factor back_close forward_close growth"
    ) == [
        (FRIDAY, 1.0, 8.0, 2.0, None),
        (WEDNESDAY, 2.0, 10.0, 2.5, 1.25),
        (NEXT_FRIDAY, 4.0, 20.0, 5.0, 2.0),
    ]


def test_market_events_allow_multiple_events_per_bar_and_ignore_nan(case):
    case.store_days(
        "bar",
        A,
        close=[11.0, nan, 9.0, 10.999],
        upper_limit=[11.0, nan, 11.0, 11.0],
        lower_limit=[9.0, nan, 9.0, None],
        adj_factor=[2.0, 0.0, 3.0, 3.0],
        is_suspended=[None, True, False, False],
    )
    assert case.run(history.market_events, "date kind event_value") == [
        (FRIDAY, "limit_up", 11.0),
        (TUESDAY, "suspension", None),
        (WEDNESDAY, "ex_rights", 1.5),
        (WEDNESDAY, "limit_down", 9.0),
    ]


def test_status_intervals_span_holidays_but_split_on_missing_row_or_null_flag(case):
    for day in FRIDAY, SATURDAY, TUESDAY, THURSDAY, NEXT_FRIDAY, NEXT_MONDAY:
        case.deliver("roster", day, A, is_suspended=day != SATURDAY)
    case.deliver("roster", NEXT_FRIDAY, A, is_suspended=None, is_st=True)
    assert case.run(history.status_spells, "kind start_date end_date day_count") == [
        ("st", NEXT_FRIDAY, NEXT_FRIDAY, 1),
        ("suspended", FRIDAY, TUESDAY, 2),
        ("suspended", THURSDAY, THURSDAY, 1),
        ("suspended", NEXT_MONDAY, NEXT_MONDAY, 1),
    ]


def test_valuation_as_of_forward_fills_whole_rows_without_lookahead(case):
    case.list_shares([A], delisted=THURSDAY)
    case.store("valuation", SATURDAY, A, pe_ttm=9.0, pb_mrq=1.0)
    case.store_days("valuation", A, pb_mrq=[..., nan, 2.0, ..., 3.0])
    assert case.run(
        history.valuation_as_of, "date source_date age_days pe_ttm pb_mrq"
    ) == [
        (FRIDAY, None, None, None, None),
        (TUESDAY, SATURDAY, 3, 9.0, 1.0),
        (WEDNESDAY, WEDNESDAY, 0, None, 2.0),
        (THURSDAY, WEDNESDAY, 1, None, 2.0),
    ]


def test_share_count_history_adds_version_for_reverted_counts_and_skips_missing_values(
    case,
):
    case.store_days(
        "mv_basic", A, ttl_shr=[9.0, 8.0, 9.0, 9.0, 9.0], circ_shr=[1, nan, 1, 2, 1]
    )
    columns = "version_no valid_from valid_to circ_shr observed_days"
    assert case.run(history.share_count_history, columns) == [
        (1, FRIDAY, THURSDAY, 1.0, 2),
        (2, THURSDAY, NEXT_FRIDAY, 2.0, 1),
        (3, NEXT_FRIDAY, None, 1.0, 1),
    ]


def test_monthly_bars_aggregate_only_days_with_complete_ohlc(case):
    case.store_days(
        "bar",
        A,
        open=[1.0, 2.0, 3.0, 4.0],
        high=[5.0, 7.0, 6.0, 99.0],
        low=[1.0, 2.0, 1.5, nan],
        close=[2.0, 3.0, 4.0, 5.0],
        volume=[None, 10.0, nan, 50.0],
    )
    columns = "month open high low close volume traded_days month_days"
    assert case.run(history.monthly_bars, columns) == [
        (date(2023, 12, 1), 1.0, 5.0, 1.0, 2.0, None, 1, 1),
        (date(2024, 1, 1), 2.0, 7.0, 1.5, 4.0, 10.0, 2, 5),
    ]


def test_board_daily_summary_uses_median_of_positive_pe_ratios(case):
    for symbol, pe_ttm in (
        (A, 10.0),
        (B, 15.0),
        ("SHSE.600011", -5.0),
        (C, nan),
        ("SHSE.900001", 1),
    ):
        case.store(
            "bar", FRIDAY, symbol, is_suspended=symbol == B or None, amount=pe_ttm
        )
        case.store("valuation", FRIDAY, symbol, pe_ttm=pe_ttm)
    case.store("mv_basic", FRIDAY, A, tot_mv=7.0)
    case.store("mv_basic", TUESDAY, A, tot_mv=8.0)
    assert case.run(history.board_daily_summary) == [
        (FRIDAY, "chinext", 1, 0, 0, None, None, None),
        (FRIDAY, "main", 3, 1, 0, 20.0, 7.0, 12.5),
    ]


def test_code_changes_resolve_five_code_chain_and_skip_ambiguous_or_nan_price_matches(
    case,
):
    codes = [f"SHSE.60100{step}" for step in range(5)]
    for step, code in enumerate(codes):
        case.deliver("bar", WEEK[step], code, pre_close=step, close=step + 1)
    case.deliver("bar", TUESDAY, codes[1], pre_close=50.0, close=60.0)
    case.deliver("bar", FRIDAY, A, close=30.0)
    case.deliver("bar", FRIDAY, "SZSE.000001", close=nan)
    for symbol, pre_close in (B, 30.0), (C, 30.0), ("SZSE.000002", nan):
        case.deliver("bar", TUESDAY, symbol, pre_close=pre_close)

    chain = [
        (code, codes[4], 4 - step, WEEK[step], WEEK[step])
        for step, code in enumerate(codes)
    ]
    assert case.run(history.code_change_chains) == chain
    assert case.run(history.renamed_company_bars, "symbol traded_as close") == [
        (codes[4], code, close)
        for code, close in zip(codes, [1, 60, 3, 4, 5], strict=True)
    ]
