"""Inspect the physical layout of rows in data files.

``file_rows`` holds rows from any number of tables, each with its ``table``, its partition ``year``,
its ``file_name`` and its ``row_index`` in that file.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    lag,
    struct,
    year,
)

from panelkeeper.functions.values import is_true
from panelkeeper.schemas import KEY_COLUMNS

_YEAR_KEY = ("table", "year")
_FILE_KEY = (*_YEAR_KEY, "file_name")


def year_layout_stats(file_rows: DataFrame, rows_per_block: int = 100_000) -> DataFrame:
    """Compute ``files``, ``row_count``, the date range and ``is_sorted`` per table and year.

    A year partition is sorted if its keys are non-decreasing when files are read in name order.
    ``misfiled_rows`` counts rows dated in another year. Order is checked within blocks and then
    across block boundaries, so no task has to process a whole file.
    """
    block = floor(col("row_index") / rows_per_block).alias("block")
    block_window = Window.partitionBy(*_FILE_KEY, "block").orderBy("row_index")
    year_window = Window.partitionBy(*_YEAR_KEY).orderBy("file_name", "block")
    block_stats = (
        file_rows.select(
            *_FILE_KEY, block, "row_index", struct(*KEY_COLUMNS).alias("key")
        )
        .withColumn("descends", is_true(col("key") < lag("key").over(block_window)))
        .groupBy(*_FILE_KEY, "block")
        .agg(
            F.min("key").alias("least"),
            F.max("key").alias("greatest"),
            count("*").alias("rows"),
            count_if(~year("key.date").eqNullSafe(col("year"))).alias("misfiled"),
            bool_or("descends").alias("descends"),
        )
        .withColumn(
            "overlaps", is_true(col("least") < lag("greatest").over(year_window))
        )
    )
    return block_stats.groupBy(*_YEAR_KEY).agg(
        count_distinct("file_name").alias("files"),
        F.sum("rows").alias("row_count"),
        F.min("least.date").alias("first_day"),
        F.max("greatest.date").alias("last_day"),
        F.sum("misfiled").alias("misfiled_rows"),
        expr("NOT bool_or(descends OR overlaps) AS is_sorted"),
    )


def with_row_numbers(file_rows: DataFrame) -> DataFrame:
    """Add ``row_no``, the 1-based position in the year partition with files in name order.

    Uses per-file offsets, so only the files are sorted, not the rows.
    """
    year_window = Window.partitionBy(*_YEAR_KEY).orderBy("file_name")
    rows_before = (F.sum("count").over(year_window) - col("count")).alias("rows_before")
    offsets = file_rows.groupBy(*_FILE_KEY).count().select(*_FILE_KEY, rows_before)
    row_no = col("rows_before") + col("row_index") + 1
    return file_rows.join(offsets, list(_FILE_KEY)).select(
        *file_rows.columns, row_no.alias("row_no")
    )
