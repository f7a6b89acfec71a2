"""Compare two tables that have the same columns and unique keys. NaN is treated as null."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    isnull,
    struct,
    when,
    xxhash64,
)

from panelkeeper.operators.frames import sort_merge_join, nan_to_null, union_by_name
from panelkeeper.schemas import KEY_COLUMNS


def find_differing_days(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the dates on which the tables differ, without shuffling the input rows.

    Identical rows cancel out in the XOR of a day's 64-bit row hashes. Spark's hash skips nulls, so
    a null indicator for each column is hashed as well.
    """
    hash_inputs = (
        expr for name in source_df.columns for expr in (isnull(name), col(name))
    )
    unioned = union_by_name([nan_to_null(source_df), nan_to_null(target_df)])
    daily_checksums = unioned.groupBy("date").agg(
        bit_xor(xxhash64(*hash_inputs)).alias("remainder")
    )
    return daily_checksums.filter("remainder != 0").select("date")


def find_missing_or_changed_rows(
    source_df: DataFrame, target_df: DataFrame
) -> DataFrame:
    """Return the rows of ``source_df`` that are missing from ``target_df`` or differ in any value."""
    row_struct = struct(*source_df.columns).alias("row")
    new_df, old_df = (
        nan_to_null(df).select(*KEY_COLUMNS, row_struct)
        for df in (source_df, target_df)
    )
    return sort_merge_join(
        new_df, old_df, "left_anti", key=(*KEY_COLUMNS, "row")
    ).select("row.*")


def changes(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return each differing key with the ``change`` to apply to the target and the source values.

    ``change`` is ``insert``, ``update`` or ``delete``. For an update, ``fields`` lists the changed
    columns in sorted order, and ``erased`` counts how many of them are null in the source.
    """
    value_columns = sorted(set(source_df.columns) - set(KEY_COLUMNS))
    new_df, old_df = (
        nan_to_null(df).select(*KEY_COLUMNS, struct(*value_columns).alias(side))
        for side, df in (("new", source_df), ("old", target_df))
    )
    is_changed = {
        name: ~col("new")[name].eqNullSafe(col("old")[name]) for name in value_columns
    }
    changed_fields = concat_ws(
        ",", *(when(is_changed[name], name) for name in value_columns)
    )
    erased_count = sum(
        (is_changed[name] & isnull(col("new")[name])).cast("int")
        for name in value_columns
    )
    change_type = when(isnull("old"), "insert").when(isnull("new"), "delete")
    is_update = col("change") == "update"
    return (
        sort_merge_join(new_df, old_df, "full")
        .withColumn("change", change_type.when(changed_fields != "", "update"))
        .filter("change IS NOT NULL")
        .select(
            *KEY_COLUMNS,
            "change",
            when(is_update, changed_fields).alias("fields"),
            when(is_update, erased_count).alias("erased"),
            "new.*",
        )
    )
