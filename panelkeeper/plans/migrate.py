"""Migrate data from legacy layouts. Source files are never modified or moved."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from panelkeeper.operators import legacy
from panelkeeper.operators.ledger import aggregate_attempts
from panelkeeper.schemas import (
    DATASETS,
    NO_DATA_SCHEMA,
    STOCK,
    SUSPECTS_SCHEMA,
    dataset_schema,
)
from panelkeeper.session import run_concurrently
from panelkeeper.sources.foreign import read_foreign_file, read_yearly_files
from panelkeeper.sources.key_ranges import day_sizes
from panelkeeper.sources.scratch import staged
from panelkeeper.sources.snapshot import Snapshot
from panelkeeper.sources.warehouse import Warehouse


@dataclass(frozen=True)
class MigrationReport:
    """The number of eligible cache files and their row count before deduplication."""

    legacy_files: int
    legacy_rows: int
    dry_run: bool


def migrate_legacy_bars(
    warehouse: Warehouse,
    legacy_bars: DataFrame,
    dry_run: bool = False,
    receipts: str | None = None,
) -> MigrationReport:
    """Compact the one-file-per-symbol cache into the stock table and update its coverage.

    If ``receipts`` is the path of a new directory, one row of migration stats per file is written
    there, so the cache's owner can verify that no data was lost before deleting the cache.
    """
    if dry_run and receipts:
        raise ValueError("a dry run migrates nothing, so it has no receipts")
    cache_stats = legacy.cache_size(legacy_bars).first()
    if not dry_run:
        with staged(
            warehouse.spark, legacy.deduplicate_legacy_bars(legacy_bars)
        ) as deduplicated_df:
            warehouse.put(STOCK, deduplicated_df, day_sizes(deduplicated_df))
            if receipts:
                legacy.file_migration_stats(legacy_bars, deduplicated_df).write.parquet(
                    receipts
                )
    return MigrationReport(cache_stats.legacy_files, cache_stats.legacy_rows, dry_run)


def import_snapshot(warehouse: Warehouse, snapshot: Snapshot) -> None:
    """Upsert a snapshot's datasets, coverage and ledgers as is, including any coverage drift."""
    table_loads = [
        *((warehouse.store(dataset), snapshot.rows(dataset)) for dataset in DATASETS),
        *(
            (warehouse.coverage(name), snapshot.covered(name).distinct())
            for name in DATASETS
        ),
        (warehouse.no_data, snapshot.no_data),
        (warehouse.suspects, aggregate_attempts(snapshot.saved_suspects())),
    ]
    run_concurrently(
        warehouse.spark, (partial(table.upsert, rows) for table, rows in table_loads)
    )


def import_yearly_files(warehouse: Warehouse, dataset: str, folder: str) -> None:
    """Import an external dataset, split by year and with unique keys, and update its coverage."""
    warehouse.put(
        dataset, read_yearly_files(warehouse.spark, folder, dataset_schema(dataset))
    )


def import_no_data(warehouse: Warehouse, path: str) -> None:
    """Upsert an external file of confirmed absences, preserving when each was recorded."""
    warehouse.no_data.upsert(read_foreign_file(warehouse.spark, path, NO_DATA_SCHEMA))


def import_suspects(warehouse: Warehouse, path: str) -> None:
    """Upsert an external suspects file. The legacy format without reason and time is supported."""
    suspects = read_foreign_file(warehouse.spark, path, SUSPECTS_SCHEMA)
    sequenced_df = suspects.withColumn("seq", struct("last_seen", "reason"))
    warehouse.suspects.upsert(aggregate_attempts(sequenced_df))
