"""Cache the missing-cell count per dataset and day, so that a run recounts only what changed.

Each count is saved with digests of its two inputs: the symbols listed on that day, and the
coverage and ledger files that may contain that day. A sync updates the counts for its own writes.
Any other change, such as a rebuild, a crashed run or a corrected listing, causes a digest mismatch
and a recount of the affected days. A stale or lost summary therefore never gives a wrong result.
The calendar bounds it to a few thousand rows per dataset, which are held on the driver.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import LongType

from panelkeeper.operators.frames import create_literal_df
from panelkeeper.operators.universe import Universe
from panelkeeper.plans.control import DayTable, plan_days
from panelkeeper.schemas import build_schema
from panelkeeper.session import run_concurrently
from panelkeeper.sources.files import read_or_empty
from panelkeeper.sources.warehouse import Warehouse

_NUMERIC_TYPES = dict.fromkeys(("missing", "listings", "version"), LongType())
_SUMMARY_SCHEMA = build_schema("dataset", "date", *_NUMERIC_TYPES, **_NUMERIC_TYPES)

_DatasetDay = tuple[str, date]


class _GapCount(NamedTuple):
    missing: int
    listings: int


def read_summary(warehouse: Warehouse) -> DataFrame:
    """Read the last saved ``missing`` counts and their digests, by ``dataset`` and ``date``."""
    return read_or_empty(warehouse.spark, _path(warehouse), _SUMMARY_SCHEMA)


class GapSummary:
    """Cache of valid gap counts. Callers must report the days whose coverage or ledger they change."""

    def __init__(self, warehouse: Warehouse, universe: Universe) -> None:
        self._warehouse = warehouse
        self._universe = universe
        loaders = [read_summary(warehouse).collect, universe.listing_digests]
        saved, self._listings = run_concurrently(warehouse.spark, loaders)
        self._saved = set(map(tuple, saved))
        versions = self._versions([row[:2] for row in self._saved])
        self._counts = {
            (dataset, day): _GapCount(missing, digest)
            for dataset, day, missing, digest, version in self._saved
            if version == versions[dataset, day]
            and digest == self._listings.get(day, digest)
        }

    def plan(self, datasets: Sequence[str], max_days: int = 0) -> DayTable:
        """Return the first ``max_days`` days with gaps (all if 0), with ``<dataset>_missing``.

        This is the same plan that :func:`plan_days` returns, but coverage and the ledger are read
        only for days without a cached count.
        """
        if uncached_days := self.unknown_days(datasets):
            self._recount(datasets, uncached_days)
        columns = dict.fromkeys(
            (f"{dataset}_missing" for dataset in datasets), LongType()
        )
        make_row, rows = Row("date", *columns), []
        for day in sorted(self._listings):
            missing = [self._counts[dataset, day].missing for dataset in datasets]
            if any(missing):
                rows.append(make_row(day, *missing))
        schema = build_schema("date", *columns, **columns)
        return DayTable(
            self._warehouse.spark, schema, rows[:max_days] if max_days > 0 else rows
        )

    def unknown_days(self, datasets: Sequence[str]) -> set[date]:
        """Return the universe's days on which one of ``datasets`` has no cached count."""
        keys = ((dataset, day) for dataset in datasets for day in self._listings)
        return {key[1] for key in keys if key not in self._counts}

    def forget(self, days: Collection[date]) -> None:
        """Invalidate all counts for ``days``, as removing entries may open gaps in any dataset."""
        self._counts = {
            key: count for key, count in self._counts.items() if key[1] not in days
        }

    def record(
        self,
        datasets: Sequence[str],
        missing: Mapping[date, int],
        booked: Collection[date],
    ) -> None:
        """Update the ``missing`` counts of ``datasets`` for the days that a sync has finished.

        A recorded absence applies to its key in every dataset, so on the ``booked`` days the other
        datasets' counts are invalidated unless they are zero.
        """
        self._counts = {
            key: count
            for key, count in self._counts.items()
            if not (count.missing and key[1] in booked)
        }
        for day, missing_count in missing.items():
            for dataset in datasets:
                self._counts[dataset, day] = _GapCount(
                    missing_count, self._listings[day]
                )

    def save(self) -> None:
        """Save the counts with the current file versions, skipping the write if nothing changed."""
        versions = self._versions(self._counts)
        rows = {(*key, *count, versions[key]) for key, count in self._counts.items()}
        if rows != self._saved:
            records = (
                dict(zip(_SUMMARY_SCHEMA.names, row, strict=True))
                for row in sorted(rows)
            )
            summary_df = create_literal_df(
                self._warehouse.spark, records, _SUMMARY_SCHEMA
            ).coalesce(1)
            summary_df.write.mode("overwrite").parquet(_path(self._warehouse))
            self._saved = rows

    def _recount(self, datasets: Sequence[str], days: set[date]) -> None:
        spark = self._warehouse.spark
        calendar = create_literal_df(
            spark, ({"date": day} for day in days), build_schema("date")
        )
        universe = replace(
            self._universe, days=calendar, start=min(days), end=max(days)
        )
        gaps = {
            row.date: row
            for row in plan_days(self._warehouse, universe, datasets, days).rows
        }
        for dataset in datasets:
            missing = {
                day: gaps[day][f"{dataset}_missing"] if day in gaps else 0
                for day in days
            }
            self.record([dataset], missing, booked=())

    def _versions(self, keys: Collection[_DatasetDay]) -> dict[_DatasetDay, int]:
        datasets, days = ({key[index] for key in keys} for index in range(2))
        ledger = self._warehouse.no_data.versions(days)
        coverage = {
            name: self._warehouse.coverage(name).versions(days) for name in datasets
        }
        # Halve before adding to avoid overflow. XOR would let two equal digests cancel out.
        return {
            (name, day): coverage[name][day] // 2 + ledger[day] // 2
            for name, day in keys
        }


def _path(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/summary"
