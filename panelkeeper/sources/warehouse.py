"""The warehouse: stored datasets, their coverage and the two absence ledgers under one directory.

::

    store/<dataset>/year=2025/       the rows of a family or asset class
    coverage/<dataset>/year=2025/    their keys, which gap scans read instead of the rows
    ledger/no_data/year=2025/        confirmed absences
    ledger/suspect/year=2025/        absences that are still being retried
    deliveries/latest/year=2025/     the seq of each streamed value, and values without a roster
    summary/                         the last computed missing-cell counts per dataset and day
    pending/<batch>/                 coverage and absences that a panel sync is recording
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from panelkeeper.functions.dates import timestamp_ntz_literal
from panelkeeper.operators.frames import Symbols, union_by_name
from panelkeeper.operators.ledger import REVIEW_PRUNING_COLUMNS, aggregate_attempts
from panelkeeper.operators.precedence import PENDING_PRUNING_COLUMNS
from panelkeeper.schemas import (
    CELLS_SCHEMA,
    DATASETS,
    KEY_COLUMNS,
    LATEST_DELIVERIES_SCHEMA,
    NO_DATA_SCHEMA,
    SUSPECTS_SCHEMA,
    dataset_schema,
)
from panelkeeper.session import run_concurrently
from panelkeeper.sources.files import list_child_names, exists
from panelkeeper.sources.key_ranges import DaySizes
from panelkeeper.sources.snapshot import Snapshot
from panelkeeper.sources.symbol_filter import filter_symbols_with_pushdown
from panelkeeper.sources.year_table import YearTable

_DATASET_NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]*")


@dataclass(frozen=True)
class Warehouse:
    """The tables under ``root``. A table that has never been written is read as empty.

    With ``copy_of``, the warehouse is a copy-on-write view of that snapshot. The snapshot is never
    modified: a year partition is written under ``root`` when a job first rewrites it.
    """

    spark: SparkSession
    root: str
    copy_of: Snapshot | None = None

    def store(self, dataset: str) -> YearTable:
        """Return the data table of a family or asset class."""
        seed_df = self.copy_of.rows(dataset) if self.copy_of else None
        path = self._path("store", dataset)
        schema = dataset_schema(dataset)
        return YearTable(self.spark, path, schema, seed_df, is_read_by_symbol=True)

    def coverage(self, dataset: str) -> YearTable:
        """Return a dataset's coverage index: the keys that it is known to store."""
        seed_df = self.copy_of.covered(dataset) if self.copy_of else None
        return YearTable(
            self.spark, self._path("coverage", dataset), CELLS_SCHEMA, seed_df
        )

    @cached_property
    def no_data(self) -> YearTable:
        """The confirmed absences. Each entry applies to all datasets."""
        seed_df = self.copy_of.no_data if self.copy_of else None
        path = self._path("ledger", "no_data")
        return YearTable(
            self.spark, path, NO_DATA_SCHEMA, seed_df, probes=REVIEW_PRUNING_COLUMNS
        )

    @cached_property
    def suspects(self) -> YearTable:
        """The cells whose fetch has failed, with their attempt counts."""
        seed_df = (
            aggregate_attempts(self.copy_of.saved_suspects()) if self.copy_of else None
        )
        return YearTable(
            self.spark, self._path("ledger", "suspect"), SUSPECTS_SCHEMA, seed_df
        )

    @cached_property
    def latest_deliveries(self) -> YearTable:
        """The latest delivery per key and source, which new streamed rows are compared against."""
        path = self._path("deliveries", "latest")
        return YearTable(
            self.spark, path, LATEST_DELIVERIES_SCHEMA, probes=PENDING_PRUNING_COLUMNS
        )

    def written_tables(self) -> dict[str, YearTable]:
        """Return every table that has been written, keyed by its path relative to ``root``."""
        tables = [self.no_data, self.suspects, self.latest_deliveries]
        for subdir, get_table in ("store", self.store), ("coverage", self.coverage):
            names = list_child_names(self.spark, f"{self.root}/{subdir}")
            tables += map(get_table, filter(_DATASET_NAME_PATTERN.fullmatch, names))
        written = (table for table in tables if table.written_years())
        return {table.path.removeprefix(f"{self.root}/"): table for table in written}

    def read(
        self,
        dataset: str,
        start: date | None = None,
        end: date | None = None,
        symbols: Symbols = None,
    ) -> DataFrame:
        """Read a dataset over an inclusive date range. An empty symbol list selects all symbols."""
        return filter_symbols_with_pushdown(
            self.store(dataset).read(start, end), symbols
        )

    def stacked(self, datasets: Sequence[str]) -> DataFrame:
        """Union datasets by column name, adding ``dataset`` and filling missing columns with null."""
        return union_by_name(
            self.read(name).select(lit(name).alias("dataset"), "*") for name in datasets
        )

    def as_snapshot(self) -> Snapshot:
        """Return a flat view of the current data. Nothing is copied, so the next write invalidates it.

        Data that the warehouse has not written, or has no table for, is read from ``copy_of``.
        """
        base = self.copy_of or Snapshot(self.spark, self.root)
        frames = {}
        is_other_dataset = ~col("dataset").isin(*DATASETS)
        if exists(self.spark, f"{self.root}/store"):
            frames["panel_store"] = union_by_name(
                [base.store.filter(is_other_dataset), self.stacked(DATASETS)]
            )
        if exists(self.spark, f"{self.root}/coverage"):
            frames["coverage"] = union_by_name(
                [base.coverage.filter(is_other_dataset), self.covered_keys(DATASETS)]
            )
        if exists(self.spark, self.no_data.path):
            frames["no_data"] = self.no_data.read()
        if exists(self.spark, self.suspects.path):
            suspects_df = self.suspects.read().selectExpr(
                f"{-(2**63)}L AS seq", "0 AS run_no", "*"
            )
            frames["retry_log"] = union_by_name(
                [suspects_df, base.retry_log.filter("run_no != 0")]
            )
        return replace(base, frames={**base.frames, **frames})

    def stored_keys(self, datasets: Sequence[str]) -> DataFrame:
        """Return the ``dataset``, ``date`` and ``symbol`` of the stored rows."""
        return union_by_name(
            _keys_with_dataset(self.store(dataset).read(), dataset)
            for dataset in datasets
        )

    def covered_keys(
        self,
        datasets: Sequence[str],
        start: date | None = None,
        end: date | None = None,
    ) -> DataFrame:
        """Return the ``dataset``, ``date`` and ``symbol`` of the covered keys in a date range."""
        return union_by_name(
            _keys_with_dataset(self.coverage(dataset).read(start, end), dataset)
            for dataset in datasets
        )

    def put(
        self, dataset: str, df: DataFrame, row_counts: DaySizes | None = None
    ) -> None:
        """Upsert rows with unique keys into the store, then into the coverage index.

        In this order, an interrupted write leaves a gap to refetch, never a covered key without
        data. Pass ``row_counts`` if ``df`` is already materialized; otherwise it is staged first.

        A batch of a few days rewrites only the year partitions that it changes. Replaying it writes
        nothing, and a correction leaves coverage untouched, which keeps the gap summary valid.
        """
        store, coverage = tables = self.store(dataset), self.coverage(dataset)
        with store.sized(df, row_counts) as (df, row_counts):
            change_checks = (
                partial(table.without_unchanged_days, df, row_counts)
                for table in tables
            )
            store_changes, coverage_changes = run_concurrently(
                self.spark, change_checks
            )
            store.upsert(*store_changes)
            coverage.upsert(*coverage_changes)

    def book(
        self,
        absences_df: DataFrame,
        as_of: datetime,
        row_counts: DaySizes | None = None,
    ) -> None:
        """Upsert confirmed absences, with their ``reason``, into ``no_data``. Keys must be unique."""
        self.no_data.upsert(
            absences_df.withColumn("last_seen", timestamp_ntz_literal(as_of)),
            row_counts,
        )

    def _path(self, subdir: str, name: str) -> str:
        if not _DATASET_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"{name!r} is not a valid dataset name")
        return f"{self.root}/{subdir}/{name}"


def _keys_with_dataset(df: DataFrame, dataset: str) -> DataFrame:
    return df.select(lit(dataset).alias("dataset"), *KEY_COLUMNS)
