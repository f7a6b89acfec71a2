"""Tests that compaction detects fragmented partitions from their files and rewrites only those."""

from datetime import date
from itertools import chain
from pathlib import Path

import pytest

from panelkeeper.operators.layout import with_row_numbers, year_layout_stats
from panelkeeper.plans.compaction import compact, read_with_file_positions
from panelkeeper.sources import key_ranges
from tests.market import (
    TUESDAY,
    WEDNESDAY,
    A,
    B,
    C,
    get_file_mtimes,
    frame,
    read_keys_by_file,
    collect_sorted_rows,
    write_rows,
)

# Symbols per file in each year partition. Only 2019 and 2023 are sorted and fully compacted.
FILE_LAYOUT_BY_YEAR = {
    2019: [[A, B, C]],
    2020: [[A, C, B]],
    2021: [[A], [B], [C]],
    2022: [[A, C, "x"], [B, "y"]],
    2023: [[A, B, C], ["x"]],
}


@pytest.fixture
def bonds(warehouse, monkeypatch):
    """Create a bond table as if written externally, with a target of three rows per file."""
    monkeypatch.setattr(key_ranges, "ROWS_PER_RANGE", 3)
    table = warehouse.store("bond")
    for year, files in FILE_LAYOUT_BY_YEAR.items():
        for file_index, symbols in enumerate(files):
            rows = [
                {"date": date(year, 5, 6), "symbol": s, "close": file_index}
                for s in symbols
            ]
            write_rows(
                Path(table.path, f"year={year}/{file_index}.parquet"),
                rows,
                table.schema,
            )
    return table


@pytest.mark.parametrize("rows_per_block", [2, 100])
def test_detects_unsorted_rows_within_blocks_and_across_blocks_and_files(
    bonds, rows_per_block
):
    stats_df = year_layout_stats(
        read_with_file_positions({"bond": bonds}), rows_per_block
    )
    assert collect_sorted_rows(stats_df, "year files row_count is_sorted") == [
        (2019, 1, 3, True),
        (2020, 1, 3, False),
        (2021, 3, 3, True),
        (2022, 2, 5, False),
        (2023, 2, 4, True),
    ]


def test_row_numbers_follow_file_order_not_key_order(bonds):
    numbered_df = with_row_numbers(
        read_with_file_positions({"bond": bonds}, {"bond": [2022]})
    )
    assert collect_sorted_rows(numbered_df, "row_no symbol") == list(
        enumerate(chain(*FILE_LAYOUT_BY_YEAR[2022]), 1)
    )


def test_rewrites_only_fragmented_partitions_and_is_idempotent(warehouse, bonds):
    rows = collect_sorted_rows(bonds.read())
    mtimes_before = get_file_mtimes(warehouse.root)
    preview = compact(warehouse, dry_run=True)
    assert get_file_mtimes(warehouse.root) == mtimes_before

    assert compact(warehouse) == preview
    assert [partition[:2] for partition in preview] == [
        ("store/bond", y) for y in (2020, 2021, 2022)
    ]
    assert collect_sorted_rows(bonds.read()) == rows
    assert list(chain(*read_keys_by_file(bonds.path))) == [row[:2] for row in rows]
    assert len(read_keys_by_file(f"{bonds.path}/year=2021")) == 1
    mtimes_after = get_file_mtimes(warehouse.root)
    unchanged_partitions = {
        Path(path).parent.name
        for path, _ in mtimes_before.items() & mtimes_after.items()
    }
    assert unchanged_partitions == {"year=2019", "year=2023"}

    assert compact(warehouse) == [] and get_file_mtimes(warehouse.root) == mtimes_after


def test_compacts_appended_coverage_files(spark, warehouse):
    assert compact(warehouse) == []
    coverage = warehouse.coverage("bar")
    for day in TUESDAY, WEDNESDAY:
        coverage.upsert(frame(spark, "date symbol", (day, A)), {day: 1})
    assert [(partition.table, partition.files) for partition in compact(warehouse)] == [
        ("coverage/bar", 2)
    ]
    assert read_keys_by_file(coverage.path) == [[(TUESDAY, A), (WEDNESDAY, A)]]


def test_rejects_row_in_wrong_year_partition(warehouse, bonds):
    misplaced_rows = [{"date": TUESDAY, "symbol": A}]
    write_rows(Path(bonds.path, "year=2020/9.parquet"), misplaced_rows, bonds.schema)
    mtimes_before = get_file_mtimes(warehouse.root)
    with pytest.raises(ValueError, match="store/bond/year=2020"):
        compact(warehouse)
    assert get_file_mtimes(warehouse.root) == mtimes_before
