"""Tests for reading vendor feeds and deduplicating repeated deliveries."""

from datetime import date, datetime
from math import nan

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelkeeper import Feeds
from panelkeeper.operators.align import merge_mv_basic
from panelkeeper.operators.deliveries import (
    pivot_first_by_source,
    keep_first,
    keep_last,
)
from panelkeeper.plans.export import quarantine_rejected_rows
from tests.market import (
    FRIDAY,
    SCOPE,
    TUESDAY,
    WEDNESDAY,
    A,
    B,
    C,
    Market,
    frame,
    collect_sorted_rows,
)


def test_universe_includes_listing_and_delisting_dates(spark):
    market = Market()
    market.list_shares([A], listed=TUESDAY)
    market.list_shares([B], delisted=TUESDAY)
    market.list_shares([C], listed=None)
    market.list_shares(["SHSE.600001"], delisted=None)
    market.list_shares(["SHSE.600002"], listed=WEDNESDAY, delisted=FRIDAY)
    market.list_shares(["SHSE.900003"])
    assert collect_sorted_rows(
        market.feeds(spark).universe(SCOPE).cells(), "symbol date is_boundary"
    ) == [
        (A, TUESDAY, True),
        (A, WEDNESDAY, False),
        (B, FRIDAY, False),
        (B, TUESDAY, True),
    ]


def test_drops_invalid_rows_and_converts_nan_to_null(spark):
    market = Market()
    market.deliver("bar", FRIDAY, A, close=nan)
    market.deliver("bar", FRIDAY, None)
    market.deliver("bar", FRIDAY, B, bob=None)
    assert collect_sorted_rows(market.feeds(spark).bars(), "date symbol close") == [
        (FRIDAY, A, None)
    ]


def test_feeds_filter_by_date_arrival_time_and_symbol(spark, market):
    feeds = market.feeds(spark)
    assert collect_sorted_rows(
        feeds.between(TUESDAY, TUESDAY).bars([A]), "date symbol"
    ) == [(TUESDAY, A)]
    early_feeds = feeds.received_by(datetime(2024, 1, 2, 17))
    assert collect_sorted_rows(early_feeds.bars([A]), "date") == [(FRIDAY,), (TUESDAY,)]
    assert feeds.bars([]).isEmpty()


def test_deduplication_keeps_entire_row_including_nulls(spark):
    df = frame(
        spark,
        "seq date symbol open close",
        (9, FRIDAY, A, None, 3.0),
        (1, FRIDAY, A, 1.0, None),
        (5, FRIDAY, A, 2.0, 2.0),
    )
    assert collect_sorted_rows(keep_first(df, ["open", "close"])) == [
        (FRIDAY, A, 1.0, None)
    ]
    assert collect_sorted_rows(keep_last(df, ["open", "close"])) == [
        (FRIDAY, A, None, 3.0)
    ]


def test_pivot_treats_all_null_delivery_as_present(spark):
    market = Market()
    market.deliver("mktvalue", FRIDAY, A, tot_mv=None)
    market.deliver("mktvalue", FRIDAY, A, tot_mv=5.0)
    columns_by_source = {"mktvalue": ["tot_mv"], "basic": ["ttl_shr"]}
    pivoted_df = pivot_first_by_source(market.feeds(spark).metrics(), columns_by_source)
    assert collect_sorted_rows(pivoted_df, "has_mktvalue tot_mv has_basic") == [
        (True, None, False)
    ]


@pytest.mark.parametrize("symbols", [[], [A, B, C]])
def test_unmatched_share_counts_are_kept_only_on_days_without_market_values(
    spark, symbols
):
    market = Market.healthy(days=[FRIDAY, TUESDAY])
    market.withhold("mktvalue", FRIDAY, B)
    market.withhold("basic", FRIDAY, C)
    market.withhold("mktvalue", TUESDAY)
    market.withhold("basic", TUESDAY, B, C)
    merged_df = merge_mv_basic(market.feeds(spark).metrics(), symbols)
    assert collect_sorted_rows(merged_df, "date symbol tot_mv ttl_shr") == [
        (FRIDAY, A, 4100.0, 200.0),
        (FRIDAY, C, 4100.0, None),
        (TUESDAY, A, None, 200.0),
    ]


def test_dividend_feed_merges_schemas_across_files(spark, tmp_path):
    feed_dir = tmp_path / "dividend_feed.parquet"
    feed_dir.mkdir()
    event = {"symbol": [A], "created_at": ["2024-01-02 00:00:00+08:00"]}
    pq.write_table(pa.table({"seq": [1], **event}), feed_dir / "1.parquet")
    pq.write_table(
        pa.table({"seq": [2], **event, "tax.rate": [0.1]}), feed_dir / "2.parquet"
    )
    events_df = Feeds(spark, str(tmp_path)).events("dividend")
    assert events_df.columns == ["seq", "date", "symbol", "tax.rate"]
    assert collect_sorted_rows(events_df) == [
        (1, TUESDAY, A, None),
        (2, TUESDAY, A, 0.1),
    ]


def test_unsupported_event_type_raises(spark, market):
    with pytest.raises(NotImplementedError):
        market.feeds(spark).events("split")


def test_quarantine_deduplicates_rejected_rows_and_partitions_by_feed(
    spark, market, tmp_path
):
    # The malformed timestamps and symbols are synthetic.
    duplicate_row = market.deliver("bar", FRIDAY, None, bob="n/a")
    market.add("bar_feed", **duplicate_row)
    market.deliver("roster", FRIDAY, "bad", trade_date="n/a")
    market.deliver("status", date(2024, 1, 1), f"{A} ")
    market.deliver("dividend", date(2024, 1, 1), A)
    rejected_df = quarantine_rejected_rows(
        market.feeds(spark), str(tmp_path / "rejects")
    )
    assert collect_sorted_rows(rejected_df, "feed problem") == [
        ("bar_feed", "no_symbol"),
        ("dividend_feed", "not_trading_day"),
        ("roster_feed", "bad_date"),
        ("status_feed", "bad_symbol"),
    ]
    assert (tmp_path / "rejects" / "feed=bar_feed").is_dir()
