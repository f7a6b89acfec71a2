"""Tests that symbol filters return only matching rows and skip most others at scan time."""

from datetime import timedelta

import pytest

from panelkeeper import Warehouse
from panelkeeper.plans import merge
from tests.market import TUESDAY, frame, collect_sorted_rows, count_scanned_rows

DAYS, SYMBOLS = 10, 5000


def symbols(*codes: int) -> list[str]:
    return [f"SHSE.{600_000 + code}" for code in codes]


def expected(*codes: int) -> list[tuple]:
    days = (TUESDAY + timedelta(offset) for offset in range(DAYS))
    return [
        (day, *symbols(code), float(code)) for day in days for code in sorted(codes)
    ]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    batch_df = spark.range(DAYS * SYMBOLS).selectExpr(
        "id AS seq",
        f"DATE'{TUESDAY}' + CAST(id div {SYMBOLS} AS INT) AS date",
        f"'SHSE.' || (600000 + id % {SYMBOLS}) AS symbol",
        f"id % {SYMBOLS} AS close",
    )
    merge.upsert_family(warehouse, "bar", batch_df)
    return warehouse


@pytest.fixture(params=["list", "table"])
def read(request, spark, store):
    def read_symbols(symbol_list: list):
        symbols_df = frame(spark, "symbol", *((symbol,) for symbol in symbol_list))
        return store.read(
            "bar", symbols=symbols_df if request.param == "table" else symbol_list
        )

    return read_symbols


def test_short_symbol_list_is_pushed_down_and_skips_most_pages(read, capsys):
    df = read([*symbols(4999, 7, 2500, 7), None])
    df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "In(symbol, [SHSE.600007,SHSE.602500,SHSE.604999])" in plan
        and "Join" not in plan
    )
    assert count_scanned_rows(df) < DAYS * SYMBOLS / 7
    assert collect_sorted_rows(df, "date symbol close") == expected(7, 2500, 4999)


def test_medium_symbol_list_skips_pages_between_symbols(read):
    codes = [*range(20), *range(4000, 4020)]
    assert count_scanned_rows(read(symbols(*codes))) < DAYS * SYMBOLS / 7
    assert collect_sorted_rows(read(symbols(*codes)), "date symbol close") == expected(
        *codes
    )


def test_long_symbol_list_pushes_down_min_max_bounds(read):
    codes = range(1000, 1600, 3)
    assert count_scanned_rows(read(symbols(*codes))) < DAYS * SYMBOLS / 4
    assert collect_sorted_rows(read(symbols(*codes)), "date symbol close") == expected(
        *codes
    )


def test_empty_filter_returns_all_rows_and_unknown_symbols_return_none(read):
    assert read([]).count() == DAYS * SYMBOLS
    assert read(["shse.600007", "it's"]).isEmpty() and read([None] * 200).isEmpty()
