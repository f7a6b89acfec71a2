"""A read-only snapshot of a whole warehouse, with one flat table per kind of data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from panelkeeper import schemas
from panelkeeper.operators.frames import nan_to_null
from panelkeeper.schemas import KEY_COLUMNS, dataset_columns
from panelkeeper.sources.files import read_or_empty


@dataclass(frozen=True)
class Snapshot:
    """Reads each table from ``<folder>/<name>.parquet``, unless ``frames`` overrides it.

    A missing table is read as empty.
    """

    spark: SparkSession
    folder: str
    frames: Mapping[str, DataFrame] = field(default_factory=dict)

    @cached_property
    def store(self) -> DataFrame:
        """The rows of all datasets, one per ``(dataset, date, symbol)``, with NaN preserved."""
        return self._table("panel_store", schemas.FLAT_STORE_SCHEMA)

    @cached_property
    def coverage(self) -> DataFrame:
        """The index of stored keys, one row per ``(dataset, date, symbol)``."""
        return self._table("coverage", schemas.FLAT_COVERAGE_SCHEMA)

    @cached_property
    def no_data(self) -> DataFrame:
        """The confirmed absences, including expired ones, with one row per key."""
        return self._table("no_data", schemas.NO_DATA_SCHEMA)

    @cached_property
    def retry_log(self) -> DataFrame:
        """The saved suspects as run 0, followed by the failed fetches of later runs."""
        return self._table("retry_log", schemas.RETRY_LOG_SCHEMA)

    @cached_property
    def legacy_bars(self) -> DataFrame:
        """The rows of the legacy per-symbol cache, with their source file and row number."""
        return self._table("legacy_bars", schemas.LEGACY_BARS_SCHEMA)

    def rows(self, dataset: str) -> DataFrame:
        """Return a dataset's stored rows in its own schema, with NaN replaced by null."""
        dataset_df = self.store.filter(col("dataset") == dataset)
        return nan_to_null(dataset_df.select(*KEY_COLUMNS, *dataset_columns(dataset)))

    def rows_by_dataset(self, datasets: Sequence[str]) -> dict[str, DataFrame]:
        """Return :meth:`rows` for each dataset, keyed by dataset name."""
        return {dataset: self.rows(dataset) for dataset in datasets}

    def stored_keys(self) -> DataFrame:
        """Return the ``dataset``, ``date`` and ``symbol`` of every stored row."""
        return self.store.select("dataset", *KEY_COLUMNS)

    def covered(self, dataset: str) -> DataFrame:
        """Return the keys in a dataset's coverage index."""
        return self.coverage.filter(col("dataset") == dataset).select(*KEY_COLUMNS)

    def saved_suspects(self) -> DataFrame:
        """Return the suspect ledger as saved, which may contain duplicate keys."""
        return self.retry_log.filter("run_no = 0")

    def _table(self, name: str, schema: StructType) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        return read_or_empty(self.spark, f"{self.folder}/{name}.parquet", schema)
