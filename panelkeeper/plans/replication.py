"""Incrementally replicate the warehouse by transferring only the changed rows.

A *changeset* is a single Parquet table, partitioned by ``dataset``. It has one row, with the new
values, for each key that differs in the families or ``no_data``. The replica needs no other input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit
from pyspark.sql.types import IntegerType, StringType

from panelkeeper.operators.coverage import drift_by_year
from panelkeeper.operators.differences import changes, find_differing_days
from panelkeeper.operators.frames import filter_by_days, union_by_name
from panelkeeper.plans.control import DayTable
from panelkeeper.plans.rebuild import rebuild_years
from panelkeeper.schemas import FAMILIES, FAMILY_COLUMNS, NO_DATA_SCHEMA, build_schema
from panelkeeper.session import run_concurrently
from panelkeeper.sources.files import exists
from panelkeeper.sources.warehouse import Warehouse
from panelkeeper.sources.year_table import YearTable

_CHANGE_METADATA_TYPES = {
    "change": StringType(),
    "fields": StringType(),
    "erased": IntegerType(),
}
_FAMILY_VALUES = (column for columns in FAMILY_COLUMNS.values() for column in columns)
_CHANGESET_SCHEMA = build_schema(
    *NO_DATA_SCHEMA.names,
    *_FAMILY_VALUES,
    *_CHANGE_METADATA_TYPES,
    "dataset",
    **_CHANGE_METADATA_TYPES
)


def write_changeset(source: Warehouse, copy: Warehouse, folder: str) -> DataFrame:
    """Write the changeset that makes ``copy`` match ``source`` to a new directory and return it.

    Neither warehouse is modified. Days are compared by hash first, and only the rows of differing
    days are joined.
    """
    spark = source.spark
    if exists(spark, folder):
        raise FileExistsError(folder)
    source_tables = _replicated_tables(source)
    replica_tables = _replicated_tables(copy)
    diff_tasks = (
        partial(_diff_dataset, name, source_tables[name], replica_tables[name])
        for name in source_tables
    )
    changeset = union_by_name(run_concurrently(spark, diff_tasks)).select(
        *_CHANGESET_SCHEMA.names
    )
    changeset.write.partitionBy("dataset").parquet(folder)
    return read_changeset(spark, folder)


def read_changeset(spark: SparkSession, folder: str) -> DataFrame:
    """Read the changeset stored in ``folder``."""
    return spark.read.schema(_CHANGESET_SCHEMA).parquet(folder)


def apply_changeset(copy: Warehouse, folder: str) -> None:
    """Apply a changeset to a replica, then reconcile its coverage with its stored keys.

    Unchanged year partitions are not rewritten. Each row holds the final state of its key, so the
    operation is idempotent and an interrupted run can be completed by rerunning it.
    """
    spark = copy.spark
    changeset = read_changeset(copy.spark, folder)
    update_tasks = (
        partial(_apply_table_changes, table, changeset.filter(col("dataset") == name))
        for name, table in _replicated_tables(copy).items()
    )
    run_concurrently(spark, update_tasks)
    drift_df = drift_by_year(copy.stored_keys(FAMILIES), copy.covered_keys(FAMILIES))
    drifted_years = drift_df.filter("added + removed > 0").collect()
    run_concurrently(
        spark,
        (partial(rebuild_years, copy, family, drifted_years) for family in FAMILIES),
    )


def summarise_changeset(changeset: DataFrame) -> DataFrame:
    """Count the changed ``keys`` and ``erased`` stored values per dataset and change type."""
    erased_count = coalesce(F.sum("erased"), lit(0)).alias("erased")
    return changeset.groupBy("dataset", "change").agg(
        count("*").alias("keys"), erased_count
    )


def _replicated_tables(warehouse: Warehouse) -> dict[str, YearTable]:
    return {family: warehouse.store(family) for family in FAMILIES} | {
        "no_data": warehouse.no_data
    }


def _diff_dataset(dataset: str, source: YearTable, copy: YearTable) -> DataFrame:
    days = DayTable.of(find_differing_days(source.read(), copy.read()))
    filtered_dfs = (
        filter_by_days(table.read_around(days.all_dates), days.frame)
        for table in (source, copy)
    )
    return changes(*filtered_dfs).withColumn("dataset", lit(dataset))


def _apply_table_changes(table: YearTable, rows: DataFrame) -> None:
    is_delete = col("change") == "delete"
    count_exprs = count_if(~is_delete).alias("upserted"), count_if(is_delete).alias(
        "removed"
    )
    daily_counts = DayTable.of(rows.groupBy("date").agg(*count_exprs))
    if daily_counts.sizes("removed"):
        table.apply_changes(
            rows,
            is_delete,
            daily_counts.sizes("upserted"),
            daily_counts.sizes("removed"),
        )
    else:
        table.upsert(rows, daily_counts.sizes("upserted"))
