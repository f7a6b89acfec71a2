"""Transformations for migrating the legacy cache, which stored one file per symbol."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct

from panelkeeper.operators.deliveries import keep_last
from panelkeeper.operators.frames import (
    conform_to_schema,
    sort_merge_join,
    union_by_name,
)
from panelkeeper.schemas import BAR_COLUMNS, KEY_COLUMNS, build_schema


def cache_size(legacy_bars: DataFrame) -> DataFrame:
    """Count ``legacy_files`` (including empty files) and ``legacy_rows`` (including duplicates)."""
    return _filter_active_files(legacy_bars).agg(
        count_distinct("file_name").alias("legacy_files"),
        count("row_no").alias("legacy_rows"),
    )


def deduplicate_legacy_bars(legacy_bars: DataFrame) -> DataFrame:
    """Keep the last bar per key, ordered by file name and row number, with its ``file_name``."""
    bars = conform_to_schema(
        _filter_active_files(legacy_bars),
        build_schema("file_name", "row_no", *KEY_COLUMNS, *BAR_COLUMNS),
    )
    sort_key = struct("file_name", "row_no")
    return keep_last(
        bars.filter("row_no IS NOT NULL"), ("file_name", *BAR_COLUMNS), sort_key
    )


def file_migration_stats(
    legacy_bars: DataFrame, deduplicated_bars: DataFrame
) -> DataFrame:
    """Return each file's row count and stats on the rows :func:`deduplicate_legacy_bars` kept."""
    combined = union_by_name(
        [
            _filter_active_files(legacy_bars).select("file_name", "row_no"),
            deduplicated_bars,
        ]
    )
    return combined.groupBy("file_name").agg(
        count("row_no").alias("row_count"),
        count("date").alias("kept_rows"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.max("volume").alias("max_volume"),
    )


def migration_preview(legacy_bars: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Return one row with the cache size and how many bars a migration would insert or update."""
    incoming = deduplicate_legacy_bars(legacy_bars).select(
        *KEY_COLUMNS, struct(*BAR_COLUMNS).alias("incoming")
    )
    stored = stored_bars.select(*KEY_COLUMNS, struct(*BAR_COLUMNS).alias("stored"))
    change_counts = sort_merge_join(incoming, stored, "left").agg(
        count("*").alias("distinct_keys"),
        count_if(col("stored").isNull()).alias("new_keys"),
        count_if(col("stored") != col("incoming")).alias("changed_keys"),
    )
    combined = union_by_name([cache_size(legacy_bars), change_counts])
    return combined.agg(*(F.max(column).alias(column) for column in combined.columns))


def _filter_active_files(legacy_bars: DataFrame) -> DataFrame:
    """Exclude backups in subdirectories and incomplete temporary files."""
    file_name = col("file_name")
    return legacy_bars.filter(file_name.endswith(".parquet") & ~file_name.contains("/"))
