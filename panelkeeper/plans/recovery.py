"""The recovery job: repair coverage and the absence ledger, then backfill the gaps they masked."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from panelkeeper.operators.frames import create_literal_df, union_by_name
from panelkeeper.operators.gaps import incomplete_dataset_days
from panelkeeper.operators.ledger import filter_active_entries
from panelkeeper.plans.control import SyncReport
from panelkeeper.plans.panel_sync import sync_panels
from panelkeeper.plans.rebuild import rebuild_and_audit
from panelkeeper.schemas import FAMILIES
from panelkeeper.scope import Scope
from panelkeeper.session import checkpoint
from panelkeeper.sources.feeds import Feeds
from panelkeeper.sources.warehouse import Warehouse


def recover(warehouse: Warehouse, feeds: Feeds, scope: Scope) -> DataFrame:
    """Rebuild coverage, purge suspicious ledger days and sync the families.

    Returns one row per day and family that was incomplete after the repair, with the counts of
    missing cells, written rows and new rows, and whether it had previously appeared complete.
    """
    universe = feeds.universe(scope)
    active_absences = filter_active_entries(warehouse.no_data.read(), scope)
    known_gaps = incomplete_dataset_days(
        universe, warehouse.covered_keys(FAMILIES), active_absences, FAMILIES
    )
    baseline_df = checkpoint(
        union_by_name([known_gaps, _count_stored_rows(warehouse, "rows_before")])
    )

    rebuild_and_audit(warehouse, universe, scope.policy)
    report = sync_panels(warehouse, feeds, scope)

    return (
        union_by_name(
            [
                baseline_df,
                _refill_log_by_family(warehouse, report),
                _count_stored_rows(warehouse, "rows_after"),
            ]
        )
        .fillna(0)
        .groupBy("date", col("dataset").alias("family"))
        .agg(
            F.sum("missing_cells").alias("missing_cells"),
            F.sum("written_rows").alias("written_rows"),
            (F.sum("rows_after") - F.sum("rows_before")).alias("new_rows"),
            (F.sum("missing") == 0).alias("was_hidden"),
        )
        .filter("missing_cells > 0")
    )


def _count_stored_rows(warehouse: Warehouse, count_column: str) -> DataFrame:
    return (
        warehouse.stored_keys(FAMILIES)
        .groupBy("date", "dataset")
        .agg(count("*").alias(count_column))
    )


def _refill_log_by_family(warehouse: Warehouse, report: SyncReport) -> DataFrame:
    """Unpivot the sync's day log to one row per day and family."""
    log_rows = (
        {
            "date": day.date,
            "dataset": family,
            "missing_cells": day[f"{family}_missing"],
            "written_rows": day[f"{family}_rows"],
        }
        for day in report.days
        for family in FAMILIES
    )
    schema = "date date, dataset string, missing_cells bigint, written_rows bigint"
    return create_literal_df(warehouse.spark, log_rows, schema)
