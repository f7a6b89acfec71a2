"""Shared inputs and warehouse setup helpers for the queries."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from panelkeeper.operators.frames import with_membership_flag
from panelkeeper.operators.ledger import filter_active_entries
from panelkeeper.operators.universe import Universe
from panelkeeper.scope import Scope
from panelkeeper.session import run_concurrently
from panelkeeper.sources.feeds import Feeds
from panelkeeper.sources.files import exists
from panelkeeper.sources.key_ranges import day_sizes
from panelkeeper.sources.scratch import new_scratch_path
from panelkeeper.sources.snapshot import Snapshot
from panelkeeper.sources.warehouse import Warehouse

# By default, queries cover the full history as of a fixed timestamp so that their results are
# reproducible.
DEFAULT_SCOPE = Scope(as_of=datetime(2026, 1, 30, 18, 0))


@dataclass(frozen=True)
class QueryInputs:
    """The feeds and warehouse snapshot in ``data_dir``, evaluated as of ``scope.as_of``."""

    spark: SparkSession
    data_dir: str
    scope: Scope = DEFAULT_SCOPE

    @cached_property
    def feeds(self) -> Feeds:
        """The vendor feeds, without a date filter."""
        return Feeds(self.spark, self.data_dir)

    @cached_property
    def feeds_in_scope(self) -> Feeds:
        """The vendor feeds, filtered to the scope's date range."""
        return self.feeds.between(self.scope.start, self.scope.last_day)

    @cached_property
    def snapshot(self) -> Snapshot:
        """The flat tables, overridden by any year partitions in the ``warehouse`` directory."""
        base = Snapshot(self.spark, self.data_dir)
        root = f"{self.data_dir}/warehouse"
        return (
            Warehouse(self.spark, root, base).as_snapshot()
            if exists(self.spark, root)
            else base
        )

    @cached_property
    def universe(self) -> Universe:
        """The expected ``(date, symbol)`` keys in scope."""
        return self.feeds.universe(self.scope)

    @cached_property
    def past_universe(self) -> Universe:
        """The expected keys before today, for which a missing bar is no longer just pending."""
        return self.feeds.universe(
            replace(self.scope, end=self.scope.today - timedelta(days=1))
        )

    @cached_property
    def blocked(self) -> DataFrame:
        """The active entries of the absence ledger."""
        return filter_active_entries(self.snapshot.no_data, self.scope)

    @property
    def bookkeeping(self) -> tuple[Universe, DataFrame, DataFrame]:
        """The universe, coverage and active absences, passed as the first gap scan arguments."""
        return self.universe, self.snapshot.coverage, self.blocked

    def empty_warehouse(self) -> Warehouse:
        """Create an empty scratch warehouse."""
        return Warehouse(self.spark, new_scratch_path(self.spark, "warehouse"))

    def working_copy(self) -> Warehouse:
        """Create a scratch warehouse initialized from the snapshot."""
        return Warehouse(
            self.spark, new_scratch_path(self.spark, "warehouse"), copy_of=self.snapshot
        )

    def laid_out(self, datasets: Sequence[str]) -> Warehouse:
        """Write the snapshot's rows for ``datasets`` to a new warehouse, partitioned by year."""
        warehouse = self.empty_warehouse()

        def write_dataset(dataset: str) -> None:
            df = self.snapshot.rows(dataset)
            warehouse.store(dataset).overwrite(df, day_sizes(df))

        run_concurrently(
            self.spark, (partial(write_dataset, dataset) for dataset in datasets)
        )
        return warehouse

    def indexed(self, datasets: Sequence[str]) -> Warehouse:
        """Create a working copy and materialize the deduplicated coverage of ``datasets``."""
        warehouse = self.working_copy()
        upserts = (
            partial(warehouse.coverage(d).upsert, self.snapshot.covered(d))
            for d in datasets
        )
        run_concurrently(self.spark, upserts)
        return warehouse


def rows_with_coverage(warehouse: Warehouse, dataset: str) -> DataFrame:
    """Return a dataset's rows with a ``covered`` flag for keys present in its coverage table."""
    return with_membership_flag(
        warehouse.read(dataset), warehouse.coverage(dataset).read(), "covered"
    )
