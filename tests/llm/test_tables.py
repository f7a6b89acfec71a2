"""Test working table cleanup and the size-checked broadcast, Bloom-filtered and salted joins."""

import pytest
from pyspark.sql.functions import spark_partition_id

from panelkeeper.llm import tables
from panelkeeper.llm.tables import (
    build_bloom_filter,
    join_ids,
    join_texts,
    lookup,
    releases_tables,
    stored,
    working_tables,
)
from panelkeeper.sources.files import exists
from tests.llm.corpus import documents, table
from tests.market import collect_sorted_rows


def test_salting_spreads_hot_key_across_partitions_without_changing_result(
    spark, as_if_large
):
    skewed_df = table(
        spark, "id long, key long", [(n, 0 if n % 3 else n) for n in range(300)]
    )
    lookup_df = table(
        spark, "key long, name string, uses long", [(0, "hot", 200), (3, "cold", 1)]
    )
    expected = [
        (n, "hot" if n % 3 or not n else {3: "cold"}.get(n)) for n in range(300)
    ]
    assert (
        collect_sorted_rows(
            lookup(skewed_df, lookup_df, "key", "id", "left"), "id name"
        )
        == expected
    )

    as_if_large()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_df = lookup(skewed_df, lookup_df, "key", "id", "left").withColumn(
            "task", spark_partition_id()
        )
        actual = collect_sorted_rows(joined_df, "id name task")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [row[:2] for row in actual] == expected
    assert len({partition_id for _, name, partition_id in actual if name == "hot"}) == 8


def test_ids_are_broadcast_only_when_row_count_is_small(spark, as_if_large, capsys):
    ids_df = table(spark, "doc_id long", [(1,), (2,)])
    join_ids(ids_df, ids_df).explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    as_if_large()
    join_ids(ids_df, ids_df).explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("wanted", [[], [None, 7, 7, -(2**31), *range(0, 400, 3)]])
def test_saturated_bloom_filter_does_not_change_join_result(
    spark, as_if_large, monkeypatch, how, wanted
):
    docs_df = documents(
        spark, [(n, f"text {n}") for n in (None, 7, 8, -(2**31), *range(300))]
    )
    ids_df = table(spark, "doc_id int", [(n,) for n in wanted])
    expected = collect_sorted_rows(docs_df.join(ids_df, "doc_id", how), "text doc_id")
    as_if_large()
    monkeypatch.setattr(tables, "FILTER_WORDS", 6)
    assert (
        collect_sorted_rows(join_texts(docs_df, ids_df, how), "text doc_id") == expected
    )


def test_bloom_filter_has_few_false_positives_at_five_ids_per_word(spark, monkeypatch):
    monkeypatch.setattr(tables, "FILTER_WORDS", 2000)
    bloom_filter_df, might_contain = build_bloom_filter(
        spark.range(10_000).toDF("doc_id")
    )
    matched_df = (
        spark.range(110_000)
        .toDF("doc_id")
        .join(bloom_filter_df, might_contain, "left_semi")
    )
    assert matched_df.filter("doc_id < 10000").count() == 10_000
    assert matched_df.filter("doc_id >= 10000").count() < 1500


def test_deletes_working_tables_not_referenced_by_result(spark):
    table_files = {}

    def store_table(name, df):
        stored_df = stored(df)
        table_files[name] = stored_df.inputFiles()[0]
        return stored_df

    def get_remaining_tables() -> set[str]:
        return {name for name, path in table_files.items() if exists(spark, path)}

    @releases_tables
    def transform(df):
        return store_table("result", store_table("step", df))

    input_df = store_table("given", spark.range(3))
    with pytest.raises(KeyError), working_tables():
        assert transform(input_df).count() == 3 and get_remaining_tables() == {
            "given",
            "result",
        }
        raise KeyError
    assert get_remaining_tables() == {"given"}
