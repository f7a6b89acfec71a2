"""Summarize the coverage index and reconcile it with the stored data.

``stored`` has one row per ``(dataset, date, symbol)``. ``covered`` has the same columns, but it is
the side being validated and may contain duplicate keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnull,
    lit,
    size,
    year,
)

from panelkeeper.functions.values import concat_distinct, is_true
from panelkeeper.operators.frames import (
    create_literal_df,
    sort_merge_join,
    union_by_name,
)
from panelkeeper.schemas import FAMILIES, KEY_COLUMNS, build_schema


def symbols_by_date(covered: DataFrame) -> DataFrame:
    """Return the covered symbols of each dataset and day as one sorted list.

    This is a human-readable report that no job reads: row size grows with the number of securities
    per day.
    """
    return covered.groupBy("dataset", "date").agg(
        size(collect_set("symbol")).cast("long").alias("symbol_count"),
        concat_distinct("symbol").alias("symbols"),
    )


def dataset_stats(
    stored: DataFrame, covered: DataFrame, datasets: Sequence[str]
) -> DataFrame:
    """Return the stored years and coverage statistics of each dataset, including empty ones."""
    dataset_names = create_literal_df(
        stored.sparkSession,
        ({"dataset": name} for name in datasets),
        build_schema("dataset"),
    )
    daily_counts = covered.groupBy("dataset", "date").agg(count("*").alias("cells"))
    return (
        union_by_name([dataset_names, _distinct_dataset_years(stored), daily_counts])
        .filter(col("dataset").isin(*datasets))
        .groupBy("dataset")
        .agg(
            concat_distinct("year").alias("years"),
            count("date").alias("covered_days"),
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
            coalesce(F.sum("cells"), lit(0)).alias("covered_cells"),
        )
    )


def find_coverage_drift(stored: DataFrame, covered: DataFrame) -> DataFrame:
    """Return each key present on only one side, with the change that a rebuild would make.

    ``kind`` is ``added`` for a stored key, ``removed`` for a covered key, and ``stale`` for a
    covered key in a year for which its dataset has no stored data.
    """
    # Small enough to broadcast: one row per dataset and year.
    stored_years = broadcast(
        _distinct_dataset_years(stored).withColumn("year_has_data", lit(True))
    )
    kind_sql = "CASE WHEN is_added THEN 'added' WHEN year_has_data THEN 'removed' ELSE 'stale' END"
    return (
        _symmetric_difference(stored, covered)
        .withColumn("year", year("date"))
        .join(stored_years, ["dataset", "year"], "left")
        .selectExpr("dataset", *KEY_COLUMNS, f"{kind_sql} AS kind")
    )


def drift_by_year(stored: DataFrame, covered: DataFrame) -> DataFrame:
    """Count the keys ``stored``, to be ``added`` and to be ``removed`` per dataset and year."""
    return (
        union_by_name(
            [_with_flag(stored, "is_stored"), _symmetric_difference(stored, covered)]
        )
        .groupBy("dataset", year("date").alias("year"))
        .agg(
            count("is_stored").alias("stored"),
            count_if("is_added").alias("added"),
            count_if(~col("is_added")).alias("removed"),
        )
    )


def size_by_year(stored: DataFrame, covered: DataFrame) -> DataFrame:
    """Count the ``stored`` and ``covered`` keys per dataset and year, without a join."""
    return (
        union_by_name(
            [_with_flag(stored, "is_stored"), _with_flag(covered, "is_covered")]
        )
        .groupBy("dataset", year("date").alias("year"))
        .agg(count("is_stored").alias("stored"), count("is_covered").alias("covered"))
    )


def misaligned_keys(stored: DataFrame) -> DataFrame:
    """Return the keys stored in some but not all families, with an ``in_<family>`` flag for each."""
    flags = (
        is_true(bool_or(col("dataset") == name)).alias(f"in_{name}")
        for name in FAMILIES
    )
    return (
        stored.filter(col("dataset").isin(*FAMILIES))
        .groupBy(*KEY_COLUMNS)
        .agg(*flags)
        .filter(" OR ".join(f"NOT in_{family}" for family in FAMILIES))
    )


def _with_flag(keys_df: DataFrame, flag_column: str) -> DataFrame:
    return keys_df.select("dataset", *KEY_COLUMNS, lit(True).alias(flag_column))


def _distinct_dataset_years(keys_df: DataFrame) -> DataFrame:
    return keys_df.select("dataset", year("date").alias("year")).distinct()


def _symmetric_difference(stored: DataFrame, covered: DataFrame) -> DataFrame:
    """Return the keys present on only one side. Deduplication runs last, when few rows remain."""
    flagged_dfs = _with_flag(stored, "is_stored"), _with_flag(covered, "is_covered")
    return (
        sort_merge_join(*flagged_dfs, "full", key=(*KEY_COLUMNS, "dataset"))
        .filter("is_stored IS NULL OR is_covered IS NULL")
        .select("dataset", *KEY_COLUMNS, isnull("is_covered").alias("is_added"))
        .distinct()
    )
