"""Queries that read, upsert into, migrate and replicate the year-partitioned store."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from panelkeeper.operators.frames import union_by_name
from panelkeeper.operators.layout import year_layout_stats
from panelkeeper.operators.legacy import migration_preview
from panelkeeper.plans import merge
from panelkeeper.plans.compaction import read_with_file_positions
from panelkeeper.plans.export import export_wide_panel
from panelkeeper.plans.handover import export_snapshot
from panelkeeper.plans.migrate import migrate_legacy_bars
from panelkeeper.plans.panel_sync import sync_panels
from panelkeeper.plans.replication import apply_changeset, write_changeset
from panelkeeper.queries.inputs import DEFAULT_SCOPE, QueryInputs, rows_with_coverage
from panelkeeper.schemas import (
    ASSET_CLASSES,
    DATASETS,
    FAMILIES,
    KEY_COLUMNS,
    ROSTER_COLUMNS,
    STOCK,
)
from panelkeeper.scope import Scope
from panelkeeper.session import run_concurrently
from panelkeeper.sources.scratch import new_scratch_path
from panelkeeper.sources.warehouse import Warehouse


def scan_panel(
    spark: SparkSession,
    data_dir: str,
    family: str = "valuation",
    start: date | None = date(2018, 1, 10),
    end: date | None = date(2026, 1, 15),
    exchange: str = "SZSE",
) -> DataFrame:
    """Read one family, filtered by date range and exchange."""
    inputs = QueryInputs(spark, data_dir)
    symbols_df = inputs.feeds.instruments().filter(
        col("symbol").startswith(f"{exchange}.")
    )
    return inputs.laid_out([family]).read(family, start, end, symbols_df)


def scan_asset_bars(
    spark: SparkSession,
    data_dir: str,
    start: date | None = date(2017, 12, 15),
    end: date | None = date(2026, 1, 15),
) -> DataFrame:
    """Read the stock, index and ETF bars in a date range."""
    warehouse = QueryInputs(spark, data_dir).laid_out(ASSET_CLASSES)
    return union_by_name(
        _with_asset_column(warehouse.read(asset, start, end), asset)
        for asset in ASSET_CLASSES
    )


def scan_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the covered keys of all families and asset classes."""
    warehouse = Warehouse(spark, QueryInputs(spark, data_dir).indexed(DATASETS).root)
    return warehouse.covered_keys(DATASETS)


def upsert_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all valuation deliveries, including late and corrected ones, and return the family."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = inputs.working_copy()
    merge.upsert_family(warehouse, "valuation", inputs.feeds.metrics("valuation"))
    return rows_with_coverage(warehouse, "valuation")


def merged_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the contents and sort order of each valuation year partition after an upsert."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = inputs.laid_out(["valuation"])
    merge.upsert_family(warehouse, "valuation", inputs.feeds.metrics("valuation"))
    positions_df = read_with_file_positions({"valuation": warehouse.store("valuation")})
    return year_layout_stats(positions_df).drop("table", "files")


def upsert_asset_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest bars for each asset class's existing symbols and return all its rows."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = inputs.working_copy()
    merge.refresh_asset_classes(warehouse, inputs.feeds.bars())
    return union_by_name(
        _with_asset_column(rows_with_coverage(warehouse, asset), asset)
        for asset in ASSET_CLASSES
    )


def upsert_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each family's stored keys into its coverage and return it. No keys are deleted."""
    warehouse = QueryInputs(spark, data_dir).indexed(FAMILIES)
    run_concurrently(
        spark,
        (
            partial(warehouse.coverage(name).upsert, warehouse.read(name))
            for name in FAMILIES
        ),
    )
    return warehouse.covered_keys(FAMILIES)


def padded_rows_refill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill null-padded rows with late-arriving data and return the updated rows."""
    inputs = QueryInputs(spark, data_dir)
    return merge.refill_padded_rows(inputs.working_copy(), inputs.feeds).drop(
        *ROSTER_COLUMNS
    )


def migrate_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the legacy per-symbol cache into the stock store and return the store's rows."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = inputs.working_copy()
    migrate_legacy_bars(warehouse, inputs.snapshot.legacy_bars)
    return rows_with_coverage(warehouse, STOCK)


def migrate_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the legacy cache's size and how much of the stock store a migration would change."""
    snapshot = QueryInputs(spark, data_dir).snapshot
    return migration_preview(snapshot.legacy_bars, snapshot.rows(STOCK))


def wide_panel_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three families as one wide daily table with security name and board."""
    inputs = QueryInputs(spark, data_dir)
    family_dfs = inputs.snapshot.rows_by_dataset(FAMILIES)
    return export_wide_panel(
        family_dfs, inputs.feeds.instruments(), new_scratch_path(spark, "export")
    )


def warehouse_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the warehouse in the delivery layout and return the export manifest."""
    return export_snapshot(
        QueryInputs(spark, data_dir).snapshot, new_scratch_path(spark, "handover")
    )


def replicate_warehouse(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Sync the warehouse, apply the resulting changeset to a replica, and return the changes.

    ``erased`` shows where the sync overwrote stored values with nulls.
    """
    inputs = QueryInputs(spark, data_dir, scope)
    source = inputs.working_copy()
    replica = inputs.working_copy()
    changeset_dir = new_scratch_path(spark, "package")
    sync_panels(source, inputs.feeds, scope)
    changeset_df = write_changeset(source, replica, changeset_dir)
    apply_changeset(replica, changeset_dir)
    return changeset_df.select("dataset", *KEY_COLUMNS, "change", "fields", "erased")


def _with_asset_column(df: DataFrame, asset: str) -> DataFrame:
    return df.select(lit(asset).alias("asset"), "*")
