"""Tests for year-partitioned tables, upserts and working copies."""

from datetime import date, timedelta
from math import nan
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from panelkeeper import Snapshot, Warehouse
from panelkeeper.plans import merge
from panelkeeper.plans.export import export_wide_panel
from panelkeeper.schemas import FAMILIES, dataset_schema
from panelkeeper.session import shared_folder
from panelkeeper.sources import year_table
from panelkeeper.sources.files import exists
from panelkeeper.sources.scratch import staged
from tests.market import (
    FRIDAY,
    TUESDAY,
    WEDNESDAY,
    A,
    B,
    C,
    Market,
    get_file_mtimes,
    frame,
    collect_sorted_rows,
    write_rows,
)


def make_close_batch(spark, *rows):
    """Build a batch from ``(date, symbol, close)`` rows, assigning ``seq`` in argument order."""
    return frame(
        spark, "seq date symbol close", *((seq, *row) for seq, row in enumerate(rows))
    )


def test_missing_dataset_reads_as_empty_with_expected_schema(warehouse):
    for dataset in ("valuation", "etf"):
        assert warehouse.read(dataset, FRIDAY, TUESDAY).schema == dataset_schema(
            dataset
        )
        assert warehouse.read(dataset).isEmpty()
    assert warehouse.no_data.read().isEmpty()
    assert warehouse.suspects.read().isEmpty()


def test_read_date_range_is_inclusive_and_empty_symbol_list_matches_all(
    spark, warehouse
):
    keys = [(day, symbol) for day in (FRIDAY, TUESDAY, WEDNESDAY) for symbol in (A, B)]
    merge.upsert_family(
        warehouse, "bar", make_close_batch(spark, *((*key, 1.0) for key in keys))
    )
    assert (
        collect_sorted_rows(warehouse.read("bar", FRIDAY, TUESDAY, []), "date symbol")
        == keys[:4]
    )
    assert (
        collect_sorted_rows(warehouse.read("bar", TUESDAY, symbols=[B]), "date symbol")
        == keys[3::2]
    )
    assert collect_sorted_rows(warehouse.covered_keys(FAMILIES)) == [
        ("bar", *key) for key in keys
    ]


def test_upsert_replaces_entire_rows_and_preserves_other_partitions(spark, warehouse):
    merge.upsert_family(
        warehouse,
        "bar",
        make_close_batch(spark, (FRIDAY, A, 1.0), (TUESDAY, B, 1.0), (TUESDAY, C, 1.0)),
    )
    mtimes_2023 = get_file_mtimes(f"{warehouse.root}/store/bar/year=2023")
    merge.upsert_family(
        warehouse,
        "bar",
        make_close_batch(
            spark, (TUESDAY, B, 2.0), (TUESDAY, B, nan), (TUESDAY, A, 3.0)
        ),
    )
    assert (
        mtimes_2023
        and get_file_mtimes(f"{warehouse.root}/store/bar/year=2023") == mtimes_2023
    )
    files = sorted(Path(warehouse.root, "store/bar/year=2024").glob("*.parquet"))
    stored_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert [(row["symbol"], row["close"]) for row in stored_rows] == [
        (A, 3.0),
        (B, None),
        (C, 1.0),
    ]


def test_new_latest_day_is_appended_and_can_be_upserted_again(spark, warehouse):
    merge.upsert_family(
        warehouse, "bar", make_close_batch(spark, (FRIDAY, A, 1.0), (TUESDAY, A, 1.0))
    )
    old_files = set(warehouse.read("bar").inputFiles())
    merge.upsert_family(warehouse, "bar", make_close_batch(spark, (WEDNESDAY, A, 2.0)))
    assert old_files < set(warehouse.read("bar").inputFiles())

    merge.upsert_family(warehouse, "bar", make_close_batch(spark, (WEDNESDAY, A, 3.0)))
    current_year_df = warehouse.read("bar", start=TUESDAY)
    assert collect_sorted_rows(current_year_df, "date close") == [
        (TUESDAY, 1.0),
        (WEDNESDAY, 3.0),
    ]
    assert all("year=2024" in file for file in current_year_df.inputFiles())


def test_daily_appends_are_compacted_after_max_appends(spark, warehouse, monkeypatch):
    monkeypatch.setattr(year_table, "MAX_APPENDS", 2)
    coverage = warehouse.coverage("bar")
    file_counts = []
    keys = [(TUESDAY + timedelta(offset), A) for offset in range(5)]
    for key in keys:
        coverage.upsert(frame(spark, "date symbol", key))
        file_counts.append(len(coverage.read().inputFiles()))
    assert file_counts == [1, 2, 3, 1, 2]
    assert collect_sorted_rows(coverage.read()) == keys


def test_write_evaluates_input_once(spark, warehouse):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    coverage = warehouse.coverage("bar")
    keys_df = frame(spark, "date symbol", (FRIDAY, A), (TUESDAY, B)).mapInArrow(
        count_rows, coverage.schema
    )
    coverage.overwrite(keys_df)
    assert rows_read.value == 2
    coverage.upsert(keys_df, {FRIDAY: 1, TUESDAY: 1})
    assert rows_read.value == 4
    coverage.upsert(keys_df)
    assert rows_read.value == 6


def test_append_ignores_orphaned_task_output_from_crashed_run(spark, warehouse):
    coverage = warehouse.coverage("bar")
    coverage.upsert(frame(spark, "date symbol", (TUESDAY, A)))
    # Simulate the task output Hadoop's committer leaves if the application crashes before job commit.
    orphaned_file = Path(
        coverage.path, "_temporary/0/task_1_0001_m_000000/year=2024/part-0.parquet"
    )
    write_rows(orphaned_file, [{"date": WEDNESDAY, "symbol": A}], coverage.schema)

    coverage.upsert(frame(spark, "date symbol", (WEDNESDAY, A)))

    assert collect_sorted_rows(coverage.read()) == [(TUESDAY, A), (WEDNESDAY, A)]


def test_empty_batch_writes_nothing_but_still_validates_family(spark, warehouse):
    merge.upsert_family(warehouse, "bar", make_close_batch(spark))
    assert get_file_mtimes(warehouse.root) == {}
    with pytest.raises(ValueError, match="unknown family"):
        merge.upsert_family(warehouse, "stock", make_close_batch(spark))


def test_upsert_accepts_new_asset_class_but_rejects_family_names_and_paths(
    spark, warehouse
):
    merge.upsert_asset_class(
        warehouse, "bond", make_close_batch(spark, (FRIDAY, A, 1.0))
    )
    assert collect_sorted_rows(warehouse.read("bond"), "close pre_close") == [
        (1.0, None)
    ]
    for name in ("valuation", "../elsewhere"):
        with pytest.raises(ValueError):
            merge.upsert_asset_class(warehouse, name, make_close_batch(spark))


def test_batch_without_seq_column_is_rejected(spark, warehouse):
    with pytest.raises(ValueError, match="seq"):
        merge.upsert_family(
            warehouse, "bar", make_close_batch(spark, (FRIDAY, A, 1.0)).drop("seq")
        )


ROW_STRATEGY = st.tuples(
    st.sampled_from([date(1, 1, 1), FRIDAY, TUESDAY, date(9999, 12, 31)]),
    st.sampled_from([A, B, "", "无"]),
    st.none() | st.floats(allow_nan=False),
)


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    batches=st.lists(
        st.lists(ROW_STRATEGY, min_size=2, max_size=12), min_size=2, max_size=2
    )
)
def test_upserts_match_last_write_wins_model(spark, tmp_path_factory, batches):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    for batch in batches:
        merge.upsert_asset_class(warehouse, "stock", make_close_batch(spark, *batch))
    model = {(day, symbol): close for batch in batches for day, symbol, close in batch}
    expected = [(*key, model[key]) for key in sorted(model)]
    assert collect_sorted_rows(warehouse.read("stock"), "date symbol close") == expected
    assert collect_sorted_rows(warehouse.coverage("stock").read()) == sorted(model)


def test_working_copy_writes_only_modified_partitions(spark, tmp_path):
    market = Market()
    for day in (date(2022, 6, 1), FRIDAY, TUESDAY):
        market.add("coverage", dataset="bar", date=day, symbol=A)
    snapshot = Snapshot(spark, market.write(tmp_path / "snapshot"))
    mtimes_before = get_file_mtimes(snapshot.folder)
    coverage = Warehouse(spark, str(tmp_path / "copy"), copy_of=snapshot).coverage(
        "bar"
    )

    coverage.upsert(frame(spark, "date symbol", (WEDNESDAY, B)))
    assert coverage.delete_where(col("date") == FRIDAY) == 1

    assert collect_sorted_rows(coverage.read()) == [
        (date(2022, 6, 1), A),
        (TUESDAY, A),
        (WEDNESDAY, B),
    ]
    assert not Path(coverage.path, "year=2022").exists()
    assert get_file_mtimes(snapshot.folder) == mtimes_before


def test_refill_padded_rows_is_idempotent_and_preserves_roster_columns(
    spark, warehouse
):
    columns = "seq date symbol close upper_limit"
    stored_df = frame(
        spark, columns, (1, FRIDAY, A, None, 9.0), (2, FRIDAY, B, 5.0, 9.0)
    )
    merge.upsert_family(warehouse, "bar", stored_df)
    market = Market.healthy(days=[FRIDAY])
    null_ohlcv = dict.fromkeys(("open", "high", "low", "close", "volume"))
    market.deliver("bar", FRIDAY, A, **null_ohlcv, pre_close=1.0)

    refilled_df = merge.refill_padded_rows(warehouse, market.feeds(spark))

    assert collect_sorted_rows(refilled_df, "dataset symbol") == [("bar", A)]
    assert collect_sorted_rows(warehouse.read("bar"), "symbol close upper_limit") == [
        (A, 20.5, 9.0),
        (B, 5.0, 9.0),
    ]
    assert merge.refill_padded_rows(warehouse, market.feeds(spark)).isEmpty()


def test_export_fails_if_output_directory_exists(spark, warehouse, market, tmp_path):
    with pytest.raises(FileExistsError):
        export_wide_panel(
            {"bar": warehouse.read("bar")},
            market.feeds(spark).instruments(),
            str(tmp_path),
        )


def test_staged_table_is_cleaned_up_on_failure(spark):
    with pytest.raises(KeyError), staged(spark, spark.range(3)) as staged_df:
        staged_file = staged_df.inputFiles()[0]
        assert exists(spark, staged_file)
        raise KeyError
    assert not exists(spark, staged_file)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=sc)

    assert (
        shared_folder(make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session({}))
