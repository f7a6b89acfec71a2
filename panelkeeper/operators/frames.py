"""Join, union and cast helpers shared by all other operators."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelkeeper.functions.values import is_true
from panelkeeper.schemas import KEY_COLUMNS, build_schema

Symbols = DataFrame | Sequence[str] | None


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a run report, that can be read without a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all columns, since Spark treats NaN as greater than any number."""
    expressions = []
    for name, dtype in df.dtypes:
        quoted_name = "`" + name.replace("`", "``") + "`"
        is_floating = dtype in ("double", "float")
        expressions.append(
            f"nanvl({quoted_name}, NULL) AS {quoted_name}"
            if is_floating
            else quoted_name
        )
    return df.selectExpr(*expressions)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``df`` to ``schema``: cast by name, add missing columns and drop extra ones."""
    existing_columns = set(df.columns)
    casts = (
        f"CAST({field.name if field.name in existing_columns else 'NULL'}"
        f" AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return nan_to_null(df.selectExpr(*casts))


def sort_merge_join(
    left: DataFrame, right: DataFrame, how: str, key: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Sort-merge join two tables that both grow with the warehouse.

    The hint prevents a broadcast join. Sorted keys compress to less than a byte per row, so Spark's
    file-size estimate would treat a table with tens of millions of keys as small.
    """
    return left.join(right.hint("merge"), list(key), how)


def with_membership_flag(
    df: DataFrame,
    keys_df: DataFrame,
    flag_column: str,
    key: Sequence[str] = KEY_COLUMNS,
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether each row's key exists in ``keys_df``."""
    flagged_keys = keys_df.select(*key).distinct().withColumn(flag_column, lit(True))
    return sort_merge_join(df, flagged_keys, "left", key).withColumn(
        flag_column, is_true(flag_column)
    )


def build_join_prefilter(
    keys_df: DataFrame, limit: int = 2_000_000
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that drops most non-matching rows before a join with ``keys_df``.

    If ``keys_df`` has at most ``limit`` rows, the filter is a semi-join on the broadcast key hashes;
    otherwise it is a no-op. It never drops a row with a matching key.
    """
    if keys_df.count() > limit:
        return lambda df: df
    key_hashes = broadcast(keys_df.select(xxhash64(*KEY_COLUMNS).alias("key_hash")))
    return lambda df: df.join(
        key_hashes, xxhash64(*KEY_COLUMNS) == col("key_hash"), "left_semi"
    )


def build_membership_flags(
    key_sets: Mapping[str, DataFrame], key: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Return one row per key in any set, with a membership flag per set, using a single shuffle."""
    flagged_keys = union_by_name(
        df.select(*key, lit(True).alias(name)) for name, df in key_sets.items()
    )
    return flagged_keys.groupBy(*key).agg(
        *(is_true(bool_or(name)).alias(name) for name in key_sets)
    )


def broadcast_join_days(
    df: DataFrame, days: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a table with one row per date. The calendar bounds its size, so it is broadcast."""
    return df.join(broadcast(days), "date", how)


def filter_by_days(df: DataFrame, days: DataFrame) -> DataFrame:
    """Keep the rows whose date is in ``days``, a table with one row per date."""
    return broadcast_join_days(df, days.select("date"), "left_semi")


def normalize_symbols(symbols: Symbols) -> Symbols:
    """Convert an empty list or table of symbols to ``None``, which selects all symbols."""
    is_empty = symbols.isEmpty() if isinstance(symbols, DataFrame) else not symbols
    return None if is_empty else symbols


def filter_by_symbols(df: DataFrame, symbols: Symbols) -> DataFrame:
    """Keep the rows matching ``symbols``, given as a list or a table with a ``symbol`` column.

    ``None`` selects all symbols. The table may be of any size: Spark broadcasts a small one,
    and otherwise splits the partitions of hot symbols in an adaptive skew join.
    """
    if symbols is None:
        return df
    if not isinstance(symbols, DataFrame):
        symbol_rows = ({"symbol": symbol} for symbol in symbols)
        symbols = create_literal_df(
            df.sparkSession, symbol_rows, build_schema("symbol")
        )
    requested_symbols = symbols.select(col("symbol").alias("wanted_symbol"))
    return df.join(
        requested_symbols, col("symbol") == col("wanted_symbol"), "left_semi"
    )


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key_counts: DataFrame,
    salt_by: str,
    how: str,
    rows_per_salt: int,
) -> DataFrame:
    """Join ``skewed_df`` to ``lookup_df``, salting hot keys to mitigate skew.

    ``key_counts`` holds the join key and its approximate row count. The 10,000 most frequent keys
    are broadcast and salted in proportion to their counts, using a hash of the ``salt_by`` column.
    No other key can then account for more than 1/10,000 of the rows.
    """
    key, count_column = key_counts.columns
    hot_keys = (
        key_counts.where(col(count_column) > rows_per_salt)
        .orderBy(desc(count_column), key)
        .limit(10_000)
    )
    salt_counts = broadcast(
        hot_keys.select(key, ceil(col(count_column) / rows_per_salt).alias("salts"))
    )
    num_salts = coalesce("salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(salt_counts, key, "left").withColumn("salt", salt).drop("salts")

    salted_df = add_salt(skewed_df, pmod(xxhash64(salt_by), num_salts))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return sort_merge_join(salted_df, replicated_df, how, key=(key, "salt")).drop(
        "salt"
    )


def filter_deliveries_by_symbols(
    deliveries: DataFrame, symbols: DataFrame, rows_per_salt: int = 250_000
) -> DataFrame:
    """Filter raw deliveries like :func:`filter_by_symbols`, using a salted join.

    A single symbol may be redelivered any number of times, which skews the join.
    """
    requested_symbols = symbols.select("symbol")
    symbol_counts = deliveries.groupBy("symbol").count()
    matched_deliveries = salted_join(
        deliveries, requested_symbols, symbol_counts, "seq", "left_semi", rows_per_salt
    )
    return matched_deliveries.select(*deliveries.columns)
