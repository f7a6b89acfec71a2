"""Tests that upserting a few days rewrites only the year partitions that change."""

from math import nan
from pathlib import Path

import pytest

from panelkeeper import Warehouse
from panelkeeper.operators.differences import find_missing_or_changed_rows
from panelkeeper.plans.merge import upsert_family
from panelkeeper.sources import year_table
from tests.market import (
    FRIDAY,
    TUESDAY,
    WEDNESDAY,
    A,
    B,
    C,
    get_file_mtimes,
    frame,
    collect_sorted_rows,
)

COLUMNS = "date symbol pe_ttm"
STORED_ROWS = [
    (FRIDAY, A, 1.0),
    (FRIDAY, B, None),
    (TUESDAY, A, 2.0),
    (WEDNESDAY, A, 3.0),
]


def merge(warehouse: Warehouse, *rows: tuple) -> set[str]:
    """Upsert valuation rows and return an ``"<area> <year>"`` label for each partition written."""
    mtimes_before = get_file_mtimes(warehouse.root).items()
    batch_df = frame(warehouse.spark, COLUMNS, *rows).selectExpr("*", "1 AS seq")
    upsert_family(warehouse, "valuation", batch_df)
    written_dirs = {
        Path(file).parent
        for file, _ in get_file_mtimes(warehouse.root).items() - mtimes_before
    }
    return {
        f"{path.parts[-3]} {path.name[-4:]}"
        for path in written_dirs
        if path.match("year=*")
    }


@pytest.fixture
def loaded(warehouse) -> Warehouse:
    merge(warehouse, *STORED_ROWS)
    return warehouse


def test_duplicate_batch_is_noop_and_correction_rewrites_only_its_store_partition(
    loaded,
):
    assert merge(loaded, *STORED_ROWS) == set()
    corrected_rows = [(FRIDAY, A, None), *STORED_ROWS[1:]]
    assert merge(loaded, *corrected_rows) == {"store 2023"}
    assert collect_sorted_rows(loaded.read("valuation"), COLUMNS) == corrected_rows


def test_new_key_is_written_to_store_and_coverage(loaded):
    rows = [*STORED_ROWS, (TUESDAY, C, None)]
    assert merge(loaded, *rows) == {"store 2024", "coverage 2024"}
    for table in loaded.store("valuation"), loaded.coverage("valuation"):
        assert collect_sorted_rows(table.read(), "date symbol") == sorted(
            row[:2] for row in rows
        )


def test_retrying_interrupted_merge_writes_missing_coverage(loaded):
    loaded.coverage("valuation").clear([2023])
    assert merge(loaded, *STORED_ROWS) == {"coverage 2023"}
    assert collect_sorted_rows(loaded.coverage("valuation").read()) == [
        row[:2] for row in STORED_ROWS
    ]


def test_partition_exceeding_max_compared_days_is_rewritten_without_comparison(
    loaded, monkeypatch
):
    monkeypatch.setattr(year_table, "MAX_COMPARED_DAYS", 1)
    assert merge(loaded, *STORED_ROWS) == {"store 2024", "coverage 2024"}
    assert collect_sorted_rows(loaded.read("valuation"), COLUMNS) == STORED_ROWS


def test_row_comparison_uses_all_columns_and_treats_nan_as_null(spark):
    expected = [(TUESDAY, A, None), (TUESDAY, B, 2.0)]
    incoming_df = frame(spark, COLUMNS, (FRIDAY, A, 1.0), (FRIDAY, B, nan), *expected)
    assert (
        collect_sorted_rows(
            find_missing_or_changed_rows(
                incoming_df, frame(spark, COLUMNS, *STORED_ROWS)
            )
        )
        == expected
    )
