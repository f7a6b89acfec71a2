"""Tests that a changeset contains exactly the differences and syncs a replica with its source."""

from datetime import date, timedelta
from math import nan
from pathlib import Path

import pytest

from panelkeeper import Warehouse
from panelkeeper.operators.differences import find_differing_days
from panelkeeper.plans.replication import (
    apply_changeset,
    summarise_changeset,
    write_changeset,
)
from panelkeeper.schemas import FAMILIES
from panelkeeper.sources.year_table import YearTable
from tests.market import (
    FRIDAY,
    NOW,
    TUESDAY,
    WEDNESDAY,
    A,
    B,
    C,
    get_file_mtimes,
    frame,
    collect_sorted_rows,
    write_rows,
)

UNCHANGED = date(2021, 6, 1)
DROPPED = date(2022, 6, 1)


def write_year_partitions(table: YearTable, columns: str, *rows: tuple) -> None:
    for year in {row[0].year for row in rows}:
        records = [
            dict(zip(columns.split(), row)) for row in rows if row[0].year == year
        ]
        write_rows(Path(table.path, f"year={year}/0.parquet"), records, table.schema)


@pytest.fixture
def source(spark, tmp_path) -> Warehouse:
    source = Warehouse(spark, str(tmp_path / "source"))
    bars = [
        (UNCHANGED, A, 1.0),
        (FRIDAY, A, None, 2.0, True),
        (FRIDAY, B, nan, 3.0),
        (TUESDAY, C),
    ]
    write_year_partitions(source.store("bar"), "date symbol open close is_st", *bars)
    ledger_rows = (FRIDAY, A, "boundary", NOW), (FRIDAY, B, "unknown", None)
    write_year_partitions(source.no_data, "date symbol reason last_seen", *ledger_rows)
    return source


@pytest.fixture
def copy(warehouse) -> Warehouse:
    bars = [
        (UNCHANGED, A, 1.0),
        (DROPPED, A),
        (FRIDAY, A, 1.0, 2.5),
        (FRIDAY, B, None, 3.0),
    ]
    write_year_partitions(warehouse.store("bar"), "date symbol open close", *bars)
    write_year_partitions(warehouse.coverage("bar"), "date symbol", *bars)
    write_year_partitions(warehouse.coverage("valuation"), "date symbol", (FRIDAY, A))
    stale_last_seen = NOW - timedelta(days=400)
    ledger_rows = (
        (FRIDAY, A, "boundary", stale_last_seen),
        (FRIDAY, B, "unknown"),
        (TUESDAY, A, "anomaly"),
    )
    write_year_partitions(
        warehouse.no_data, "date symbol reason last_seen", *ledger_rows
    )
    return warehouse


def test_changeset_lists_all_differences_without_modifying_source_or_replica(
    source, copy, tmp_path
):
    mtimes_before = get_file_mtimes(tmp_path)
    changeset_df = write_changeset(source, copy, f"{tmp_path}/package")
    assert collect_sorted_rows(
        changeset_df, "dataset date symbol change fields erased close"
    ) == [
        ("bar", DROPPED, A, "delete", None, None, None),
        ("bar", FRIDAY, A, "update", "close,is_st,open", 1, 2.0),
        ("bar", TUESDAY, C, "insert", None, None, None),
        ("no_data", FRIDAY, A, "update", "last_seen", 0, None),
        ("no_data", TUESDAY, A, "delete", None, None, None),
    ]
    assert collect_sorted_rows(summarise_changeset(changeset_df))[:2] == [
        ("bar", "delete", 1, 0),
        ("bar", "insert", 1, 0),
    ]
    assert get_file_mtimes(source.root) | get_file_mtimes(copy.root) == mtimes_before
    with pytest.raises(FileExistsError):
        write_changeset(source, copy, f"{tmp_path}/package")


def test_apply_changeset_syncs_replica_and_is_idempotent(source, copy, tmp_path):
    unchanged_files = {
        item for item in get_file_mtimes(copy.root).items() if "year=2021" in item[0]
    }
    write_changeset(source, copy, f"{tmp_path}/package")
    for attempt in range(2):
        apply_changeset(copy, f"{tmp_path}/package")
        assert write_changeset(source, copy, f"{tmp_path}/rest{attempt}").isEmpty()
        assert collect_sorted_rows(copy.covered_keys(FAMILIES)) == collect_sorted_rows(
            source.stored_keys(FAMILIES)
        )
    assert (
        len(unchanged_files) == 2
        and unchanged_files < get_file_mtimes(copy.root).items()
    )

    mtimes_before = get_file_mtimes(copy.root)
    apply_changeset(copy, f"{tmp_path}/rest1")
    assert get_file_mtimes(copy.root) == mtimes_before


def test_find_differing_days_detects_values_swapped_between_columns_or_rows(spark):
    def make_bars(*rows):
        return frame(spark, "date symbol open close", (WEDNESDAY, A, 0.0, None), *rows)

    source_df = make_bars(
        (FRIDAY, A, 1.0, None), (TUESDAY, A, 1.0, 1.0), (TUESDAY, B, 2.0, 2.0)
    )
    replica_df = make_bars(
        (FRIDAY, A, None, 1.0), (TUESDAY, B, 1.0, 1.0), (TUESDAY, A, 2.0, 2.0)
    )
    assert collect_sorted_rows(find_differing_days(source_df, replica_df)) == [
        (FRIDAY,),
        (TUESDAY,),
    ]
