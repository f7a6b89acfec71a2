"""Tests for the streaming cell-level sync against a pure-Python reference implementation."""

from collections import Counter
from datetime import date, datetime, time, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from panelkeeper import Feeds, Scope, Snapshot, Warehouse
from panelkeeper.queries.streams import stream_absence_booking
from panelkeeper.streaming import booking
from tests.landing import LandingZone
from tests.market import DAYS, TUESDAY, WEDNESDAY, A, Market, collect_sorted_rows
from tests.odd_market import make_edge_case_market
from tests.sql_check import select

RUN_DATES = [date(2026, 1, day) for day in (27, 28, 29, 30)]
COMPARED_COLUMNS = "evening date symbol outcome reason attempts close"


class ReferenceLedgerState:
    """In-memory reference model of a data directory's stock coverage and ledgers."""

    def __init__(self, data_dir: str) -> None:
        def load_by_key(query: str) -> dict:
            return {row[:2]: row[2:] for row in select(data_dir, query)}

        self.expected = load_by_key("SELECT date, symbol, is_boundary FROM expected")
        self.covered = set(
            load_by_key("SELECT date, symbol FROM coverage WHERE dataset = 'stock'")
        )
        self.booked = load_by_key("FROM no_data")
        self.attempts = Counter(
            {key: n for key, (n,) in load_by_key("FROM saved_attempts").items()}
        )
        self.bars = select(
            data_dir, "SELECT seq, received_at, date, symbol, close FROM bars"
        )
        self.flags = select(
            data_dir, "SELECT seq, received_at, date, symbol, flag FROM statuses"
        )

    def close(self, run_date: date) -> list[tuple]:
        now = datetime.combine(run_date, time(18))
        for key, (reason, last_seen) in list(self.booked.items()):
            if last_seen and now - last_seen > timedelta(
                30 if reason in ("anomaly", "unknown") else 365
            ):
                del self.booked[key]
        closes = {
            (day, symbol): close
            for _, received_at, day, symbol, close in self.bars
            if received_at <= now
        }
        flags = {
            (day, symbol): flag
            for _, received_at, day, symbol, flag in self.flags
            if received_at <= now
        }
        unresolved_keys = self.expected.keys() - self.covered - self.booked.keys()
        missing_keys = sorted(key for key in unresolved_keys if key[0] <= run_date)
        lookup_keys = [
            key
            for key in missing_keys
            if key not in closes and not self.expected[key][0]
        ]
        failed_lookup_days = {key[0] for key in lookup_keys} - {
            key[0] for key in lookup_keys if key in flags
        }

        journal = []
        for key in missing_keys:
            if key in closes:
                self.covered.add(key)
                outcome = ("filled", None, None)
            elif key[0] == run_date:
                outcome = ("pending", None, None)
            elif key[0] in failed_lookup_days:
                outcome = self._note(key, "unknown", now)
            elif self.expected[key][0]:
                outcome = self._note(key, "boundary", now)
            else:
                reason = {1: "suspended", 0: "anomaly"}.get(
                    flags.get(key), "code_change"
                )
                outcome = self._note(key, reason, now)
            journal.append((run_date, *key, *outcome, closes.get(key)))
        return journal

    def _note(self, key: tuple, reason: str, now: datetime) -> tuple:
        if reason not in ("anomaly", "unknown"):
            self.booked[key] = (reason, now)
            return "booked", reason, None
        self.attempts[key] += 1
        if self.attempts[key] < 3:
            return "suspect", reason, self.attempts[key]
        self.booked[key] = (reason, now)
        return "promoted", reason, self.attempts.pop(key)


def test_daily_outcomes_match_bar_sync_reference(spark, sample_dir):
    model = ReferenceLedgerState(sample_dir)
    expected = [row for run_date in RUN_DATES for row in model.close(run_date)]
    assert (
        collect_sorted_rows(stream_absence_booking(spark, sample_dir), COMPARED_COLUMNS)
        == expected
    )
    assert {row[3] for row in expected} == {
        "filled",
        "pending",
        "booked",
        "suspect",
        "promoted",
    }


def test_replayed_batch_does_not_double_count_failures(spark, odd_dir, tmp_path):
    def split_at_cutoff(rows):
        cutoff = datetime(2026, 1, 29, 17, 30)
        return [
            [r for r in rows if (r["received_at"] > cutoff) == is_late]
            for is_late in (False, True)
        ]

    def apply_and_crash(*args):
        apply_outcomes(*args)
        raise ConnectionError("crash made up for the test")

    apply_outcomes = booking.apply_outcomes
    landing = LandingZone(make_edge_case_market(seed=7), tmp_path / "landing")
    write_next_batch = landing.in_parts(split_at_cutoff, "bar_feed", "status_feed")
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), copy_of=Snapshot(spark, odd_dir)
    )
    feeds = Feeds(spark, str(landing.folder))
    state_dir = str(tmp_path / "state")
    future_time = datetime(2030, 1, 1)
    stream = booking.BookingStream(
        warehouse, feeds, RUN_DATES[2], state_dir, clock=lambda: future_time
    )

    write_next_batch()
    stream.start().awaitTermination()
    assert stream.journal().isEmpty()
    write_next_batch()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(booking, "apply_outcomes", apply_and_crash)
        with pytest.raises(StreamingQueryException, match="crash made up"):
            stream.start().awaitTermination()
    stream.start().awaitTermination()

    model = ReferenceLedgerState(odd_dir)
    expected = [
        row for day in (*RUN_DATES[2:], date(2026, 2, 2)) for row in model.close(day)
    ]
    assert collect_sorted_rows(stream.journal(), COMPARED_COLUMNS) == expected
    assert {
        row[:2]: row[2:] for row in collect_sorted_rows(warehouse.no_data.read())
    } == model.booked
    assert {
        row[:2]: row[2] for row in collect_sorted_rows(warehouse.suspects.read())
    } == model.attempts


def test_future_timestamp_does_not_finalize_future_run_dates(spark, tmp_path):
    market = Market.healthy(days=[*DAYS, date(2024, 1, 4)])
    for source in "bar", "status":
        market.deliver(source, TUESDAY, A, at=datetime(2099, 1, 1))
    scope = Scope(datetime(2024, 1, 3, 18))
    journal_df = stream_absence_booking(
        spark, market.write(tmp_path), scope, first_evening=WEDNESDAY
    )
    assert set(collect_sorted_rows(journal_df, "evening")) == {(WEDNESDAY,)}


def test_watermarks_persist_across_batches_and_ignore_invalid_rows(
    spark, warehouse, market, tmp_path
):
    landing = LandingZone(market, tmp_path / "landing")
    after_cutoff = datetime(2024, 1, 3, 19)
    feeds = Feeds(spark, str(landing.folder))
    stream = booking.BookingStream(warehouse, feeds, WEDNESDAY, str(tmp_path / "state"))
    market.deliver("bar", TUESDAY, A, at=after_cutoff)
    for symbol, expected_run_dates in (None, set()), (A, {(WEDNESDAY,)}):
        market.deliver("status", TUESDAY, symbol, at=after_cutoff)
        landing.land_new()
        stream.start().awaitTermination()
        assert (
            set(collect_sorted_rows(stream.journal(), "evening")) == expected_run_dates
        )
