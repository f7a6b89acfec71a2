"""Tests for evicting records with no roster match from panel stream state and restoring them."""

import json
from datetime import date, timedelta

import pytest
from pyspark.errors import AnalysisException

from panelkeeper import Feeds
from panelkeeper.cli import main
from panelkeeper.operators.precedence import pending_deliveries
from panelkeeper.plans.eviction import evict_overdue, overdue_keys
from panelkeeper.streaming.panels import PanelStream
from tests.landing import LandingZone
from tests.market import (
    NOW,
    SCOPE,
    A,
    B,
    C,
    Market,
    get_file_mtimes,
    collect_sorted_rows,
    count_scanned_rows,
    write_rows,
)

OLDEST_RETAINED_DATE = NOW.date() - timedelta(days=365)
EXPIRED_DATE = OLDEST_RETAINED_DATE - timedelta(days=1)
UNLISTED_SYMBOL = "SHSE.000001"


def waiting(warehouse) -> list[tuple[date, str]]:
    return collect_sorted_rows(
        pending_deliveries(warehouse.latest_deliveries.read()), "date symbol"
    )


def test_evicts_only_overdue_values_and_rerun_scans_no_rows(warehouse, tmp_path):
    state_table = warehouse.latest_deliveries
    bar_fields = {"bar_seq": 7, "bar": {"close": 2.0}}
    rows = [
        {"date": EXPIRED_DATE, "symbol": A, **bar_fields, "basic_seq": 8, "basic": {}},
        {"date": EXPIRED_DATE, "symbol": B, "bar_seq": 9},
        {"date": NOW.date(), "symbol": A, **bar_fields},
    ]
    # Omit the probe column to simulate files written by an earlier version.
    for file_index, row in enumerate(rows):
        partition_dir = tmp_path / state_table.path / f"year={row['date'].year}"
        write_rows(partition_dir / f"{file_index}.parquet", [row], state_table.schema)
    mtimes_before = get_file_mtimes(warehouse.root)
    with pytest.raises(AnalysisException, match="already exists"):
        evict_overdue(warehouse, SCOPE, str(tmp_path))
    assert get_file_mtimes(warehouse.root) == mtimes_before

    evicted_df = evict_overdue(warehouse, SCOPE, str(tmp_path / "first"))

    assert collect_sorted_rows(evicted_df, "source seq close") == [
        ("bar", 7, 2.0),
        ("basic", 8, None),
    ]
    assert waiting(warehouse) == [(NOW.date(), A)]
    assert collect_sorted_rows(
        state_table.read(end=EXPIRED_DATE), "bar_seq basic_seq"
    ) == [(7, 8), (9, None)]
    assert count_scanned_rows(overdue_keys(warehouse, SCOPE)) == 0
    mtimes_before = get_file_mtimes(warehouse.root)
    assert evict_overdue(warehouse, SCOPE, str(tmp_path / "second")).isEmpty()
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_readmit_restores_evicted_values_for_late_roster(
    spark, warehouse, tmp_path, capsys
):
    market = Market.healthy(
        symbols=["SHSE.600999"], days=[EXPIRED_DATE, OLDEST_RETAINED_DATE]
    )
    for symbol in A, B, C, UNLISTED_SYMBOL:
        market.deliver("bar", EXPIRED_DATE, symbol, close=1.0)
    market.deliver("bar", OLDEST_RETAINED_DATE, A)
    landing = LandingZone(market, tmp_path / "feeds")
    state_dir = tmp_path / "s"
    archive_dir = tmp_path / "a"
    PanelStream(
        warehouse, Feeds(spark, landing.land_new()), str(state_dir)
    ).start().awaitTermination()
    main(
        f"evict --warehouse {warehouse.root} --as-of {NOW.isoformat()} --output {archive_dir}".split()
    )
    assert json.loads(capsys.readouterr().out) == {"evicted": 4}

    for symbol in A, B, C:
        market.deliver("roster", EXPIRED_DATE, symbol)
    market.deliver("bar", EXPIRED_DATE, B, close=2.0, seq=0)
    market.deliver("bar", EXPIRED_DATE, C, close=3.0)
    path_args = (
        f"--warehouse {warehouse.root} --feeds {landing.land_new()} --state {state_dir}"
    )
    main(f"stream panels {path_args}".split())
    read_kwargs = {"dataset": "bar", "symbols": [A, B, C]}
    assert collect_sorted_rows(warehouse.read(**read_kwargs), "symbol close") == [
        (A, None),
        (B, None),
        (C, 3.0),
    ]

    main(f"stream panels {path_args} --readmit {archive_dir}".split())
    assert collect_sorted_rows(warehouse.read(**read_kwargs), "symbol close") == [
        (A, 1.0),
        (B, 1.0),
        (C, 3.0),
    ]
    assert waiting(warehouse) == [(OLDEST_RETAINED_DATE, A)]


def test_evict_and_readmit_are_noops_on_empty_warehouse(warehouse, market, tmp_path):
    archive_dir = str(tmp_path / "archive")
    assert evict_overdue(warehouse, SCOPE, archive_dir).isEmpty()
    PanelStream(warehouse, market.feeds(warehouse.spark), str(tmp_path / "s")).readmit(
        archive_dir
    )
    assert get_file_mtimes(warehouse.root) == {}
