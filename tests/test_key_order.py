"""Tests that writes are range-partitioned by key and each year stays sorted across its files."""

from bisect import bisect_right
from datetime import date, timedelta
from itertools import chain
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from panelkeeper.plans import merge
from panelkeeper.sources import key_ranges, year_table
from panelkeeper.sources.key_ranges import KeyRanges, day_sizes
from panelkeeper.sources.year_table import YearTable
from tests.market import (
    FRIDAY,
    TUESDAY,
    WEDNESDAY,
    A,
    B,
    frame,
    read_keys_by_file,
    collect_sorted_rows,
    write_rows,
)


@pytest.fixture
def small_ranges(monkeypatch):
    monkeypatch.setattr(key_ranges, "ROWS_PER_RANGE", 16)


def cells(spark, keys):
    return frame(spark, "date symbol", *Random(0).sample(sorted(keys), len(keys)))


def make_key_grid(day_offsets, num_symbols: int) -> set[tuple]:
    return {
        (TUESDAY + timedelta(offset), f"SHSE.6{n:05}")
        for offset in day_offsets
        for n in range(num_symbols)
    }


def assert_sorted_by_key(table: YearTable, keys: set[tuple]) -> None:
    keys_by_file = read_keys_by_file(table.path)
    assert list(chain(*keys_by_file)) == sorted(keys)
    assert max(map(len, keys_by_file)) <= key_ranges.ROWS_PER_RANGE


def test_large_day_is_read_once_and_written_by_multiple_tasks(spark, warehouse):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    columns = (
        "id AS seq",
        f"DATE'{TUESDAY}' AS date",
        "'SHSE.' || (id * 7919 % 2000003) AS symbol",
    )
    batch_df = spark.range(0, 2_000_000, 1, 8).selectExpr(*columns)
    warehouse.coverage("bar").upsert(batch_df.mapInArrow(count_rows, batch_df.schema))

    files = sorted(Path(warehouse.root, "coverage/bar/year=2024").glob("*.parquet"))
    tables = [pq.ParquetFile(file).read() for file in files]
    assert rows_read.value == 2_000_000
    assert len(tables) >= 4 and max(map(len, tables)) < 1_000_000
    combined = pa.concat_tables(tables)
    assert len(combined) == 2_000_000 and combined == combined.sort_by("symbol")


def test_upsert_range_partitions_both_store_and_coverage(
    spark, warehouse, small_ranges
):
    def make_batch(keys, close):
        return cells(spark, keys).selectExpr("*", "1 AS seq", f"{close} AS close")

    merge.upsert_family(warehouse, "bar", make_batch(make_key_grid([0, 1], 50), 1))
    merge.upsert_family(warehouse, "bar", make_batch(make_key_grid([0], 70), 2))

    for table in warehouse.store("bar"), warehouse.coverage("bar"):
        assert_sorted_by_key(table, make_key_grid([0], 70) | make_key_grid([1], 50))
    assert set(collect_sorted_rows(warehouse.read("bar"), "date close")) == {
        (TUESDAY, 2.0),
        (WEDNESDAY, 1.0),
    }


def test_all_write_modes_keep_partition_sorted(
    spark, warehouse, small_ranges, monkeypatch
):
    monkeypatch.setattr(year_table, "MAX_APPENDS", 2)
    table, keys = warehouse.coverage("bar"), make_key_grid(range(-20, 80), 2)
    table.overwrite(cells(spark, keys))
    assert_sorted_by_key(table, keys)
    assert (
        sum(
            len({day for day, _ in file_keys})
            for file_keys in read_keys_by_file(table.path)
        )
        == 100
    )

    merge_batches = [make_key_grid([3, 50], 40)]
    append_batches = [make_key_grid([offset], 20) for offset in (100, 101, 102)]
    write_counts = []
    for batch in merge_batches + append_batches:
        table.upsert(cells(spark, batch))
        keys |= batch
        assert_sorted_by_key(table, keys)
        write_counts.append(table.ordered_writes(2024))
    assert write_counts == [1, 2, 3, 1]

    assert table.delete_where(col("symbol") == "SHSE.600001") == 103
    assert_sorted_by_key(table, {key for key in keys if key[1] != "SHSE.600001"})


def test_externally_written_partition_is_sorted_instead_of_appended_to(
    spark, warehouse
):
    table = warehouse.coverage("bar")
    for name, symbol in ("a", B), ("z", A):
        rows = [{"date": TUESDAY, "symbol": symbol}]
        write_rows(Path(table.path, f"year=2024/{name}.parquet"), rows, table.schema)
    table.upsert(cells(spark, {(WEDNESDAY, A)}))
    assert read_keys_by_file(table.path) == [
        [(TUESDAY, A), (TUESDAY, B), (WEDNESDAY, A)]
    ]


def test_range_boundaries_support_extreme_dates_and_special_characters(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(key_ranges, "ROWS_PER_RANGE", 1)
    symbols = ["", '"', "\\", "a\n", "无", "￿", "🙂"]
    keys = {
        (day, symbol)
        for day in (date(1, 1, 1), date(9999, 12, 31))
        for symbol in symbols
    }
    warehouse.coverage("bar").upsert(cells(spark, keys))
    assert_sorted_by_key(warehouse.coverage("bar"), keys)


def test_whole_day_boundaries_are_computed_from_row_counts_alone(small_ranges):
    row_counts = {FRIDAY: 7, TUESDAY: 10, WEDNESDAY: 6, WEDNESDAY + timedelta(1): 1}
    assert KeyRanges.of(None, row_counts).cuts == [
        (TUESDAY, ""),
        (WEDNESDAY + timedelta(1), ""),
    ]


def test_range_count_is_bounded(spark, small_ranges, monkeypatch):
    monkeypatch.setattr(key_ranges, "MAX_FULL_RANGES", 4)
    df = cells(spark, make_key_grid(range(3), 1000))
    assert 3 <= len(KeyRanges.of(df, day_sizes(df)).cuts) < 8


@pytest.mark.parametrize("count", [1, 2, 7, 8, 5_000])
def test_range_assignment_matches_bisect_without_higher_order_functions(
    spark, capsys, count
):
    keys = sorted(make_key_grid(range(3), 2_000))
    boundaries = sorted(Random(count).sample(keys, count))
    assigned_df = KeyRanges(boundaries).deal(cells(spark, keys).repartition(2))
    assigned_df.explain()
    assert "lambdafunction" not in capsys.readouterr().out
    assert collect_sorted_rows(assigned_df) == [
        (*key, bisect_right(boundaries, key)) for key in keys
    ]


def test_merge_shuffles_and_sorts_once(
    spark, warehouse, small_ranges, monkeypatch, capsys
):
    table = warehouse.coverage("bar")
    table.upsert(cells(spark, make_key_grid([-9, 1], 2)))
    monkeypatch.setattr(YearTable, "_write", lambda self, df, row_counts: df.explain())
    table.upsert(cells(spark, make_key_grid([-9, 0], 12)))
    plan = capsys.readouterr().out
    assert (plan.count("Exchange "), plan.count("Sort [")) == (1, 1)


def test_upsert_rejects_null_date(spark, warehouse):
    with pytest.raises(ValueError, match="without a date"):
        warehouse.coverage("bar").upsert(
            frame(spark, "date symbol", (None, A), (FRIDAY, A))
        )
