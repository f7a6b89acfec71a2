"""Tests for column expressions and the date range of a run."""

from datetime import UTC, date, datetime, time

import pytest
from pyspark.sql import Column

from panelkeeper import Policy, Scope
from panelkeeper.functions import dates, symbols
from tests.market import frame


def evaluate_expression(spark, column: str, inputs, expression: Column) -> dict:
    return dict(frame(spark, column, *zip(inputs)).select(column, expression).collect())


def test_parse_exchange_date_uses_first_ten_characters(spark):
    day = date(2024, 2, 29)
    # The malformed timestamps are synthetic.
    expected = {
        "2024-02-29": day,
        "2024-02-29 00:00:00+08:00": day,
        "2024-02-29T23:59:59-11:00": day,
        "2024-02-29whatever": day,
        "2023-02-29 00:00:00": None,
        "2024-2-29 00:00:00": None,
        " 2024-02-29": None,
        "2024-02": None,
        "0000-01-01": None,
        "20240229": None,
        "２０２４-02-29": None,
        "": None,
        None: None,
    }
    assert (
        evaluate_expression(spark, "bob", expected, dates.parse_exchange_date("bob"))
        == expected
    )


def test_is_a_share_requires_full_match_in_one_of_four_code_ranges(spark):
    a_shares = ["SHSE.600000", "SHSE.689999", "SZSE.000001", "SZSE.309999"]
    others = ["SHSE.000001", "SZSE.600000", "SHSE.900901", "BJSE.830001", "shse.600000"]
    others += [
        "SHSE.600000 ",
        "SHSE.600000\n",
        "SHSE.6000001",
        "SHSEx600000",
        "SHSE.60٠٠٠٠",
    ]
    results = evaluate_expression(
        spark, "symbol", a_shares + others, symbols.is_a_share()
    )
    assert [symbol for symbol, is_match in results.items() if is_match] == a_shares


def test_board_is_derived_from_code_regardless_of_exchange(spark):
    expected = {
        "SHSE.600000": "main",
        "SHSE.000001": "main",
        "SHSE.688001": "star",
        "x.30": "chinext",
        "SHSE.900901": "other",
        "a.b.600000": "other",
        "600000": "other",
        "": "other",
    }
    assert evaluate_expression(spark, "symbol", expected, symbols.board()) == expected


def test_timestamp_arithmetic_ignores_session_time_zone_dst(spark):
    in_new_york_dst_gap = datetime(2025, 3, 9, 2, 30, 0, 999_999)
    day_before = datetime(2025, 3, 8, 23, 59, 59, 1)
    arrivals = (
        (date(2025, 3, 9), timestamp) for timestamp in (in_new_york_dst_gap, day_before)
    )
    result_df = frame(spark, "date received_at", *arrivals).select(
        dates.truncate_to_hour("received_at"),
        dates.seconds_since_midnight("date", "received_at"),
        dates.combine_date_time("date", time(18)),
    )
    assert result_df.collect() == [
        (datetime(2025, 3, 9, 2), 9000, datetime(2025, 3, 9, 18)),
        (datetime(2025, 3, 8, 23), -1, datetime(2025, 3, 9, 18)),
    ]


@pytest.mark.parametrize("years", [[], [2020], [2023, 2019, 2020]])
def test_in_years_matches_exactly_the_given_years(spark, years):
    days = [
        date(year, *month_day)
        for year in range(2018, 2025)
        for month_day in ((1, 1), (12, 31))
    ]
    results = evaluate_expression(spark, "date", days, dates.in_years(years))
    assert results == {day: day.year in years for day in days}


@pytest.mark.parametrize(
    ("scope", "last_day"),
    [
        (Scope(datetime(2025, 6, 4, 17, 59, 59)), date(2025, 6, 3)),
        (Scope(datetime(2025, 6, 4, 18)), date(2025, 6, 4)),
        (Scope(datetime(2025, 6, 4, 9), end=date(2030, 1, 1)), date(2025, 6, 3)),
        (Scope(datetime(2025, 6, 4, 19), end=date(2025, 5, 1)), date(2025, 5, 1)),
        (
            Scope(datetime(2025, 6, 4, 16), policy=Policy(settlement=time(16))),
            date(2025, 6, 4),
        ),
    ],
)
def test_scope_includes_day_from_its_settlement_time(scope, last_day):
    assert scope.last_day == last_day


def test_scope_rejects_timezone_aware_run_time():
    with pytest.raises(ValueError, match="zone"):
        Scope(datetime(2025, 6, 4, tzinfo=UTC))
