"""Upsert batches of late-arriving and corrected rows into stored datasets."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from panelkeeper.operators.deliveries import keep_last
from panelkeeper.operators.frames import conform_to_schema, union_by_name
from panelkeeper.operators.refill import compute_refilled_rows
from panelkeeper.schemas import (
    ASSET_CLASSES,
    BAR_COLUMNS,
    FAMILIES,
    KEY_COLUMNS,
    dataset_columns,
    build_schema,
)
from panelkeeper.session import checkpoint, run_concurrently
from panelkeeper.sources.feeds import Feeds
from panelkeeper.sources.key_ranges import day_sizes
from panelkeeper.sources.scratch import staged
from panelkeeper.sources.warehouse import Warehouse


def upsert_family(warehouse: Warehouse, family: str, batch: DataFrame) -> None:
    """Upsert a batch into a family and update its coverage.

    For each key, the row with the highest ``seq`` replaces the entire stored row, so a null can
    overwrite a value. Columns missing from the batch are set to null. An empty batch is a no-op.
    """
    if family not in FAMILIES:
        raise ValueError(
            f"unknown family {family!r}; expected one of {', '.join(FAMILIES)}"
        )
    _upsert(warehouse, family, batch)


def upsert_asset_class(
    warehouse: Warehouse, asset_class: str, batch: DataFrame
) -> None:
    """Upsert bars into a new or existing asset class, with :func:`upsert_family` semantics."""
    if asset_class in FAMILIES:
        raise ValueError(f"{asset_class!r} is a family, not an asset class")
    _upsert(warehouse, asset_class, batch)


def refresh_asset_classes(
    warehouse: Warehouse, bars: DataFrame, asset_classes: Sequence[str] = ASSET_CLASSES
) -> None:
    """Upsert the latest bars into each asset class, for the symbols it already stores."""
    stored_symbols = (
        warehouse.stored_keys(asset_classes).select("dataset", "symbol").distinct()
    )
    # Deduplicate before the join to limit skew: each symbol then has at most one row per day.
    with staged(
        warehouse.spark, keep_last(bars, BAR_COLUMNS).join(stored_symbols, "symbol")
    ) as rows:
        write_tasks = (
            partial(_put, warehouse, a, rows.filter(col("dataset") == a))
            for a in asset_classes
        )
        run_concurrently(warehouse.spark, write_tasks)


def refill_padded_rows(warehouse: Warehouse, feeds: Feeds) -> DataFrame:
    """Backfill null-padded rows whose data has since arrived.

    Padded rows count as covered, so a sync never revisits them. Returns the rows that gained a
    value, with their ``dataset``. No keys are added or removed.
    """

    def refill_family(family: str) -> DataFrame:
        table = warehouse.store(family)
        rows = checkpoint(
            compute_refilled_rows(table.read(), feeds.for_family(family), family)
        )
        table.upsert(rows, day_sizes(rows))
        return rows.select(lit(family).alias("dataset"), "*")

    return union_by_name(
        run_concurrently(
            warehouse.spark, (partial(refill_family, family) for family in FAMILIES)
        )
    )


def _upsert(warehouse: Warehouse, dataset: str, batch: DataFrame) -> None:
    if "seq" not in batch.columns:
        raise ValueError(
            "a batch needs a seq column that says which row of a key is the newest"
        )
    columns = dataset_columns(dataset)
    valid_df = conform_to_schema(
        batch, build_schema("seq", *KEY_COLUMNS, *columns)
    ).dropna(subset=list(KEY_COLUMNS))
    with staged(warehouse.spark, keep_last(valid_df, columns)) as rows:
        _put(warehouse, dataset, rows)


def _put(warehouse: Warehouse, dataset: str, saved: DataFrame) -> None:
    warehouse.put(dataset, saved, day_sizes(saved))
