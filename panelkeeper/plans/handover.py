"""Export the warehouse in the handover layout, which can be read without Spark.

::

    meta/<family>/2025.parquet            the stored rows, sorted by date and symbol
    meta_coverage/<family>/2025.parquet   their keys, with the family's name as ``partition``
    status/no_data.parquet                all confirmed absences, expired or not
    status/suspect.parquet                the saved suspects

Each path is a directory of Parquet files that contain all their columns, with ``date`` stored as a
timezone-naive timestamp at midnight.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    element_at,
    isnull,
    lit,
    split,
)

from panelkeeper.operators.frames import create_literal_df, union_by_name
from panelkeeper.schemas import FAMILIES, KEY_COLUMNS, SUSPECTS_SCHEMA
from panelkeeper.session import run_concurrently
from panelkeeper.sources.files import exists, resolve_hadoop_path, list_partition_values
from panelkeeper.sources.key_ranges import day_sizes
from panelkeeper.sources.snapshot import Snapshot
from panelkeeper.sources.year_table import YearTable


def export_snapshot(snapshot: Snapshot, folder: str) -> DataFrame:
    """Write the families, their keys and both ledgers to a new directory, and return its manifest.

    The manifest has one row per path. It is computed from the written files, so the recipient can
    validate a copy against it.
    """
    if exists(snapshot.spark, folder):
        raise FileExistsError(folder)
    ledgers = {
        "no_data": snapshot.no_data,
        "suspect": snapshot.saved_suspects()[SUSPECTS_SCHEMA.names],
    }
    writes = [
        partial(_write_ledger, rows, folder, f"status/{name}.parquet")
        for name, rows in ledgers.items()
    ]
    for family, rows in snapshot.rows_by_dataset(FAMILIES).items():
        keys = rows.select(*KEY_COLUMNS, lit(family).alias("partition"))
        writes.append(partial(_write_years, rows, folder, f"meta/{family}"))
        writes.append(partial(_write_years, keys, folder, f"meta_coverage/{family}"))
    row_stats = union_by_name(run_concurrently(snapshot.spark, writes))
    return row_stats.groupBy("path").agg(
        count("nulls").alias("row_count"),
        count_distinct("date").alias("day_count"),
        count_distinct("symbol").alias("symbol_count"),
        coalesce(F.sum("nulls"), lit(0)).alias("null_values"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
    )


def _write_years(rows: DataFrame, folder: str, area: str) -> DataFrame:
    """Write all year partitions in one job, then rename each directory to ``<year>.parquet``."""
    spark = rows.sparkSession
    rows = _cast_date_to_timestamp(rows)
    table_path = f"{folder}/{area}"
    YearTable(spark, table_path, rows.schema).overwrite(rows, day_sizes(rows))
    paths = {
        year: f"{table_path}/{year}.parquet"
        for year in list_partition_values(spark, table_path, "year")
    }
    for year, path in paths.items():
        fs, partition_path = resolve_hadoop_path(spark, f"{table_path}/year={year}")
        if not fs.rename(partition_path, resolve_hadoop_path(spark, path)[1]):
            raise OSError(f"could not create {path}")
    if not paths:
        return _manifest_inputs(rows.limit(0), lit(area))
    dir_name = element_at(split("_metadata.file_path", "/"), -2)
    written = spark.read.schema(rows.schema).parquet(*paths.values())
    return _manifest_inputs(written, concat_ws("/", lit(area), dir_name))


def _write_ledger(rows: DataFrame, folder: str, path: str) -> DataFrame:
    spark = rows.sparkSession
    _cast_date_to_timestamp(rows).sort(*KEY_COLUMNS).write.parquet(f"{folder}/{path}")
    # The placeholder row keeps the path in the manifest even if the ledger is empty.
    placeholder = create_literal_df(spark, [{"path": path}], "path string")
    written = spark.read.parquet(f"{folder}/{path}")
    return union_by_name([_manifest_inputs(written, lit(path)), placeholder])


def _cast_date_to_timestamp(rows: DataFrame) -> DataFrame:
    return rows.withColumn("date", col("date").cast("timestamp_ntz"))


def _manifest_inputs(written: DataFrame, path: Column) -> DataFrame:
    null_count = sum(isnull(column).cast("int") for column in written.columns)
    date = col("date").cast("date")
    return written.select(path.alias("path"), date, "symbol", null_count.alias("nulls"))
