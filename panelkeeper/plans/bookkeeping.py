"""Write-ahead log for a panel sync's coverage and absences, so a partial write loses neither.

Either kind of entry alone can make a day look complete, and then no run would plan that day again.
Entries are therefore saved under the warehouse first, and the next run replays any batch that was
started but not finished. Applying entries is idempotent.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType

from panelkeeper.plans.control import DayTable
from panelkeeper.schemas import FAMILIES, NO_DATA_SCHEMA, build_schema
from panelkeeper.session import run_concurrently
from panelkeeper.sources.files import list_child_names, resolve_hadoop_path, make_folder
from panelkeeper.sources.warehouse import Warehouse

# Each entry has a key, a coverage flag per family, and a reason if it is to be recorded as absent.
_ENTRIES_SCHEMA = build_schema(
    *NO_DATA_SCHEMA.names, *FAMILIES, **dict.fromkeys(FAMILIES, BooleanType())
)


@dataclass(frozen=True)
class PendingBatch:
    """The write-ahead log entries for one batch of days, stored in their own directory."""

    warehouse: Warehouse
    folder: str

    def save(self, entries: DataFrame) -> None:
        """Save the entries. They have no effect until they are applied."""
        entries.select(*_ENTRIES_SCHEMA.names).write.parquet(f"{self.folder}/entries")

    def apply(self, day_counts: DayTable | None = None) -> None:
        """Upsert the entries into coverage and ``no_data``. Their data must already be stored.

        Passing ``day_counts`` avoids an extra copy of the entries.
        """
        warehouse = self.warehouse
        spark = self.warehouse.spark
        entries = spark.read.schema(_ENTRIES_SCHEMA).parquet(f"{self.folder}/entries")
        targets = [
            (warehouse.no_data, "reason IS NOT NULL", "boundary_count"),
            *(
                (warehouse.coverage(family), family, f"{family}_rows")
                for family in FAMILIES
            ),
        ]
        writes = [
            partial(
                table.upsert,
                entries.filter(condition),
                day_counts.sizes(count_col) if day_counts else None,
            )
            for table, condition, count_col in targets
        ]
        make_folder(spark, f"{self.folder}/begun")
        run_concurrently(spark, writes)
        make_folder(spark, f"{self.folder}/finished")


@contextmanager
def pending_batch(warehouse: Warehouse) -> Iterator[PendingBatch]:
    """Yield a new batch, and delete its directory on exit unless the next run must replay it."""
    batch = PendingBatch(warehouse, f"{warehouse.root}/pending/{uuid4().hex}")
    try:
        yield batch
    finally:
        if not _is_unfinished(batch):
            fs, batch_path = resolve_hadoop_path(warehouse.spark, batch.folder)
            fs.delete(
                resolve_hadoop_path(warehouse.spark, f"{batch.folder}/begun")[1], True
            )
            fs.delete(batch_path, True)


def apply_pending_batches(warehouse: Warehouse) -> None:
    """Replay the batches that an earlier run left unfinished."""
    for name in list_child_names(warehouse.spark, f"{warehouse.root}/pending"):
        batch = PendingBatch(warehouse, f"{warehouse.root}/pending/{name}")
        if _is_unfinished(batch):
            batch.apply()


def _is_unfinished(batch: PendingBatch) -> bool:
    markers = list_child_names(batch.warehouse.spark, batch.folder)
    return "begun" in markers and "finished" not in markers
