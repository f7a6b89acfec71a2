"""Tests for migrating externally written files with inconsistent schemas."""

from datetime import date, datetime

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from panelkeeper.plans import migrate
from panelkeeper.sources.foreign import read_symbol_files
from tests.market import FRIDAY, TUESDAY, A, B, get_file_mtimes, collect_sorted_rows


def write_with_pandas(path, days, tz=None, unit="ns", **columns) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    timestamps = pd.DatetimeIndex(days, tz=tz).as_unit(unit)
    pd.DataFrame({"date": timestamps, **columns}).to_parquet(path, index=False)


@pytest.fixture
def cache(tmp_path):
    cache_dir = tmp_path / "cache"
    days = [FRIDAY, FRIDAY, TUESDAY]
    write_with_pandas(
        cache_dir / "a.parquet", days, symbol=A, volume=[1, 2, 3], pre_close=9.0
    )
    write_with_pandas(
        cache_dir / "b.parquet", [TUESDAY], symbol=A, volume=4.5, close=pd.NA, extra="x"
    )
    write_with_pandas(cache_dir / "c.parquet.tmp", [TUESDAY], symbol=B, volume=1.0)
    write_with_pandas(
        cache_dir / "backup" / "d.parquet", [TUESDAY], symbol=B, volume=1.0
    )
    return cache_dir


def test_migration_keeps_last_row_per_key_across_top_level_files(
    spark, warehouse, cache
):
    mtimes_before = get_file_mtimes(cache)
    report = migrate.migrate_legacy_bars(
        warehouse, read_symbol_files(spark, str(cache))
    )
    assert (report.legacy_files, report.legacy_rows) == (2, 4)
    assert collect_sorted_rows(
        warehouse.read("stock"), "date symbol volume pre_close"
    ) == [
        (FRIDAY, A, 2.0, 9.0),
        (TUESDAY, A, 4.5, None),
    ]
    assert collect_sorted_rows(warehouse.coverage("stock").read()) == [
        (FRIDAY, A),
        (TUESDAY, A),
    ]
    assert get_file_mtimes(cache) == mtimes_before


def test_dry_run_counts_rows_without_writing(spark, warehouse, cache):
    bars_df = read_symbol_files(spark, str(cache))
    assert (
        migrate.migrate_legacy_bars(warehouse, bars_df, dry_run=True).legacy_rows == 4
    )
    assert get_file_mtimes(warehouse.root) == {}


def test_imports_yearly_files_with_different_schemas(warehouse, tmp_path):
    day_in_2022 = date(2022, 7, 1)
    write_with_pandas(
        tmp_path / "2022.parquet", [day_in_2022], "UTC", "us", symbol=A, is_st=pd.NA
    )
    write_with_pandas(
        tmp_path / "2023.parquet", [FRIDAY], symbol=A, is_st=1, close=5, pre_close=1
    )
    write_with_pandas(
        tmp_path / "2024.parquet", [TUESDAY], None, "ms", symbol=A, is_st=0.0
    )
    write_with_pandas(tmp_path / "2024.parquet.tmp", [TUESDAY], symbol=B)
    migrate.import_yearly_files(warehouse, "bar", str(tmp_path))
    assert collect_sorted_rows(warehouse.read("bar"), "date is_st close") == [
        (day_in_2022, None, None),
        (FRIDAY, True, 5.0),
        (TUESDAY, False, None),
    ]
    assert warehouse.coverage("bar").read().count() == 3


def test_missing_source_directory_raises(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        migrate.import_yearly_files(warehouse, "bar", str(tmp_path / "nowhere"))


def test_ledger_import_preserves_timestamps(warehouse, tmp_path):
    recorded_at = datetime(2024, 3, 10, 2, 30, 1, 123_456)
    last_seen = pd.DatetimeIndex([recorded_at]).as_unit("ns")
    no_data_path = tmp_path / "no_data.parquet"
    suspects_path = tmp_path / "suspect.parquet"
    write_with_pandas(
        no_data_path, [FRIDAY], symbol=A, reason="suspended", last_seen=last_seen
    )
    write_with_pandas(suspects_path, [FRIDAY], symbol=B, attempts=2, status="retry")
    migrate.import_no_data(warehouse, str(no_data_path))
    migrate.import_suspects(warehouse, str(suspects_path))
    assert collect_sorted_rows(warehouse.no_data.read()) == [
        (FRIDAY, A, "suspended", recorded_at)
    ]
    assert collect_sorted_rows(warehouse.suspects.read()) == [
        (FRIDAY, B, 2, "retry", "unknown", None)
    ]


def test_writes_receipt_for_every_file_including_empty_files(
    spark, warehouse, cache, tmp_path
):
    write_with_pandas(cache / "a copy.parquet", [FRIDAY], symbol=A, volume=7)
    write_with_pandas(cache / "empty.parquet", [])
    bars_df = read_symbol_files(spark, str(cache))
    receipts_path = str(tmp_path / "receipts")
    report = migrate.migrate_legacy_bars(warehouse, bars_df, receipts=receipts_path)
    assert (report.legacy_files, report.legacy_rows) == (4, 5)
    assert collect_sorted_rows(spark.read.parquet(receipts_path)) == [
        ("a copy.parquet", 1, 0, None, None, None),
        ("a.parquet", 3, 1, FRIDAY, FRIDAY, 2.0),
        ("b.parquet", 1, 1, TUESDAY, TUESDAY, 4.5),
        ("empty.parquet", 0, 0, None, None, None),
    ]


def test_files_hidden_from_spark_are_migrated_in_name_order(
    spark, warehouse, cache, tmp_path
):
    # By code point, a dot sorts before an underscore, and both sort before lowercase letters.
    write_with_pandas(
        cache / ".旧 100%.parquet", [FRIDAY, TUESDAY], symbol=B, volume=[5, 6]
    )
    write_with_pandas(
        cache / "_x.parquet", [FRIDAY, FRIDAY], symbol=[A, B], volume=[7, 8]
    )
    write_with_pandas(cache / "_year=1.parquet", [TUESDAY], symbol=A, volume=9)
    write_with_pandas(
        cache / "_old.parquet" / "e.parquet", [TUESDAY], symbol=B, volume=10
    )
    mtimes_before = get_file_mtimes(cache)
    receipts_path = str(tmp_path / "receipts")

    bars_df = read_symbol_files(spark, str(cache))
    report = migrate.migrate_legacy_bars(warehouse, bars_df, receipts=receipts_path)

    assert (report.legacy_files, report.legacy_rows) == (5, 9)
    assert collect_sorted_rows(
        spark.read.parquet(receipts_path), "file_name row_count kept_rows"
    ) == [
        (".旧 100%.parquet", 2, 1),
        ("_x.parquet", 2, 1),
        ("_year=1.parquet", 1, 0),
        ("a.parquet", 3, 1),
        ("b.parquet", 1, 1),
    ]
    assert collect_sorted_rows(warehouse.read("stock"), "volume") == [
        (2.0,),
        (4.5,),
        (6.0,),
        (8.0,),
    ]
    assert get_file_mtimes(cache) == mtimes_before


def test_naive_utc_and_exchange_midnights_map_to_same_date(spark, warehouse, tmp_path):
    timestamp_types = [
        (tz, unit) for tz in (None, "UTC", "Asia/Shanghai") for unit in ("ns", "us")
    ]
    days = [date(year, 1, 2) for year in range(2018, 2024)]
    for day, (tz, unit) in zip(days, timestamp_types, strict=True):
        write_with_pandas(
            tmp_path / f"old files/{day.year}.parquet", [day], tz, unit, symbol=A
        )
    migrate.import_yearly_files(warehouse, "bar", f"{tmp_path}/old files")
    migrate.migrate_legacy_bars(
        warehouse, read_symbol_files(spark, f"{tmp_path}/old files")
    )
    for dataset in "bar", "stock":
        assert collect_sorted_rows(warehouse.read(dataset), "date") == [
            (day,) for day in days
        ]


def test_rejects_timestamp_not_at_utc_or_exchange_midnight(spark, warehouse, tmp_path):
    write_with_pandas(tmp_path / "2024.parquet", [TUESDAY], "Asia/Tokyo", symbol=A)
    with pytest.raises(PySparkException, match="midnight"):
        migrate.import_yearly_files(warehouse, "bar", str(tmp_path))
    with pytest.raises(PySparkException, match="midnight"):
        read_symbol_files(spark, str(tmp_path)).collect()


def test_timezone_aware_last_seen_is_converted_to_exchange_time(warehouse, tmp_path):
    last_seen = pd.DatetimeIndex(["2024-03-10 20:00"], tz="UTC")
    path = tmp_path / "no_data.parquet"
    write_with_pandas(path, [FRIDAY], symbol=A, reason="suspended", last_seen=last_seen)
    migrate.import_no_data(warehouse, str(path))
    assert collect_sorted_rows(warehouse.no_data.read(), "last_seen") == [
        (datetime(2024, 3, 11, 4),)
    ]
