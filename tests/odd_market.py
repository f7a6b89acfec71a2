"""Random market data with edge cases and dirty records. All values, even malformed ones, are synthetic."""

from datetime import date, datetime, time, timedelta
from itertools import product
from math import nan
from random import Random

from pyspark.sql.types import StructType

from panelkeeper import schemas
from tests.market import FEED_BY_SOURCE, Market

NOW = datetime(2026, 1, 30, 18, 0)
STOCK_SYMBOLS = [
    f"{prefix}{code:04}"
    for prefix in ("SHSE.60", "SHSE.68", "SZSE.00", "SZSE.30")
    for code in (0, 31, 32, 63, 64, 9999)
]
NON_STOCK_SYMBOLS = [
    "SHSE.000063",
    "SHSE.900001",
    "shse.600000",
    "SHSE.600000 ",
    "SHSE.600000\n",
    "无点",
]
MALFORMED_TIMESTAMPS = [
    None,
    "",
    "NaT",
    "2026-02-30 00:00",
    "2026-1-5 00:00",
    "20260105",
    " 2026-01-05",
]
REASONS = ["suspended", "boundary", "code_change", "anomaly", "unknown", "Anomaly"]
# Ages on both sides of each expiry threshold, when evaluated at 17:00 and at 18:00.
AGES = [
    timedelta(days=days, seconds=seconds)
    for days in (1, 30, 32, 365)
    for seconds in (0, 1, 3600, 3601)
]
CALENDAR = [
    date(2015, 12, 31),
    date(2016, 1, 4),
    date(2018, 1, 10),
    date(2025, 3, 7),
    date(2025, 12, 30),
    date(2025, 12, 31),
    *(date(2026, 1, day) for day in (5, 6, 15, 16, 26, 27, 28, 29, 30)),
    date(2026, 2, 2),
]
DATES = [*CALENDAR, date(2014, 6, 1), date(2026, 1, 17), date(2027, 1, 1)]


def make_edge_case_market(seed: int) -> Market:
    rng = Random(seed)
    market = Market(CALENDAR)
    _populate_instruments(market, rng)
    _populate_feeds(market, rng)
    _add_symbol_changes(market)
    _populate_store(market, rng)
    _populate_ledgers(market, rng)
    _populate_legacy_cache(market, rng)
    for rows in market.tables.values():
        rng.shuffle(rows)
    return market


def _make_random_values(rng: Random, schema: StructType) -> dict[str, object]:
    """Generate low-cardinality values so that ties, all-null rows and price limit hits occur."""
    numbers = rng.choice(
        [[None, nan], [1.0, 2.0, 4.5], [None, nan, 0.0, -1.0, 1.0, 2.0], [2.0]]
    )
    flags = [True, False, False, None]
    statuses = [0, 0, 1, 1, 2, None]
    choices = {"double": numbers, "boolean": flags, "int": statuses}
    dtypes = ((field.name, field.dataType.simpleString()) for field in schema)
    return {
        name: rng.choice(choices[dtype]) for name, dtype in dtypes if dtype in choices
    }


def _populate_instruments(market: Market, rng: Random) -> None:
    market.list_shares(NON_STOCK_SYMBOLS[:4])
    for symbol in STOCK_SYMBOLS[:-2]:
        listed = rng.choice(
            [*["2001-01-01T00:00:00Z"] * 12, *CALENDAR[3:9], None, "soon"]
        )
        delisted = rng.choice(
            [*["2038-01-01 00:00:00+08:00"] * 12, *CALENDAR[5:12], None]
        )
        market.list_shares([symbol], listed, delisted)
    for row in market.tables["instruments"]:
        row["sec_name"] = rng.choice([None, " padded ", "平安", "Plain"])


def _populate_feeds(market: Market, rng: Random) -> None:
    sources = (
        "roster",
        "bar",
        "status",
        "dividend",
        *schemas.ENDPOINT_COLUMNS,
        "retired_endpoint",
    )
    # A 50.5-hour delay from 7 March 2025 falls in New York's daylight saving time gap.
    delays = [
        timedelta(hours=hours)
        for hours in (-0.0001, 16, 17, 17, 18, 18.001, 50.5, 9000)
    ]
    for source, day in product(sources, DATES):
        feed = FEED_BY_SOURCE.get(source, schemas.METRIC_FEED)
        if rng.random() < (0.6 if source == "dividend" else 0.15):
            continue
        for symbol in [*STOCK_SYMBOLS, *NON_STOCK_SYMBOLS, None]:
            for _ in range(rng.choice([0, 1, 1, 1, 2, 4])):
                received_at = datetime.combine(day, time()) + rng.choice(delays)
                row = market.deliver(
                    source,
                    day,
                    symbol,
                    received_at,
                    **_make_random_values(rng, feed.schema),
                )
                row["seq"] += rng.randrange(1000) * 10**15
                timestamp_variants = [
                    row[feed.stamp],
                    str(day),
                    f"{day}T23:59:59-11:00",
                    f"{day}?",
                ]
                row[feed.stamp] = rng.choice(
                    MALFORMED_TIMESTAMPS if rng.random() < 0.04 else timestamp_variants
                )
                if rng.random() < 0.1:
                    market.add(feed.name, **row)


def _add_symbol_changes(market: Market) -> None:
    """Add a chain of six successive symbols and an ambiguous symbol change with two successors."""
    for step, day in enumerate(CALENDAR[3:9]):
        market.deliver(
            "bar", day, f"SHSE.60100{step}", pre_close=70.0 + step, close=71.0 + step
        )
    market.deliver("bar", CALENDAR[4], "SZSE.001000", close=55.0)
    for symbol in ("SZSE.001001", "SZSE.001002"):
        market.deliver("bar", CALENDAR[5], symbol, pre_close=55.0)


def _populate_store(market: Market, rng: Random) -> None:
    for dataset, day in product((*schemas.DATASETS[:-1], "bond"), DATES):
        store_rate, coverage_rate = rng.choice(
            [(1, 1), (1, 1), (0.9, 0.9), (0.9, 1), (0, 0), (0, 1)]
        )
        for symbol in [*STOCK_SYMBOLS, *NON_STOCK_SYMBOLS]:
            key = {"dataset": dataset, "date": day, "symbol": symbol}
            if rng.random() < store_rate:
                market.add(
                    "panel_store",
                    **key,
                    **_make_random_values(rng, schemas.FLAT_STORE_SCHEMA),
                )
            if rng.random() < coverage_rate:
                market.tables["coverage"] += [key] * rng.choice([1, 1, 1, 2])


def _populate_ledgers(market: Market, rng: Random) -> None:
    def sample_last_seen() -> datetime | None:
        return rng.choice([None, *(NOW - age for age in AGES)])

    keys = [
        {"date": day, "symbol": symbol}
        for day, symbol in product(DATES, STOCK_SYMBOLS + NON_STOCK_SYMBOLS)
    ]
    for key in rng.sample(keys, 90):
        market.add(
            "no_data", **key, reason=rng.choice(REASONS), last_seen=sample_last_seen()
        )
    for day, symbol_index in product((date(2026, 1, 15), date(2026, 1, 17)), range(55)):
        key = {"date": day, "symbol": f"X.{symbol_index}"}
        market.add("no_data", **key, reason="unknown", last_seen=sample_last_seen())

    failing_keys = rng.sample(keys, 200)
    for seq in range(700):
        market.add(
            "retry_log",
            **rng.choice(failing_keys),
            seq=seq,
            run_no=rng.choice([0, 0, 1, 2, 3, 5, 8]),
            attempts=rng.choice([1, 1, 1, 2]),
            status="retry",
            reason=rng.choice([None, "anomaly", "unknown"]),
            last_seen=sample_last_seen(),
        )


def _populate_legacy_cache(market: Market, rng: Random) -> None:
    file_names = (
        "a.parquet",
        "B.parquet",
        "é.parquet",
        "old/z.parquet",
        "z.parquet.tmp",
        "z.PARQUET",
    )
    for file_name, row_no in product(file_names, range(40)):
        market.add(
            "legacy_bars",
            file_name=file_name,
            row_no=row_no,
            symbol=rng.choice([*STOCK_SYMBOLS[:3], NON_STOCK_SYMBOLS[-1]]),
            date=datetime.combine(rng.choice(DATES), time(rng.choice([0, 23]))),
            **_make_random_values(rng, schemas.LEGACY_BARS_SCHEMA),
        )
