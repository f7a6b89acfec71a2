"""Helpers for building test data and running queries over a week that spans a year boundary."""

from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from tests.market import DAYS, Market, collect_sorted_rows

SATURDAY = date(2023, 12, 30)
THURSDAY, NEXT_FRIDAY, NEXT_MONDAY = (date(2024, 1, day) for day in (4, 5, 8))
WEEK = (*DAYS, THURSDAY, NEXT_FRIDAY, NEXT_MONDAY)
STALE_TIMESTAMP = datetime(2024, 1, 9)


class QueryTestCase(Market):
    def __init__(self, spark: SparkSession, data_dir: Path) -> None:
        super().__init__(WEEK)
        self.spark, self.folder = spark, data_dir

    def store(self, dataset: str, day: date, symbol: str, **values: Any) -> None:
        self.add("panel_store", dataset=dataset, date=day, symbol=symbol, **values)

    def store_days(self, dataset: str, symbol: str, **columns: Sequence[Any]) -> None:
        """Store one row per day in ``WEEK``, skipping days where any column value is ``...``."""
        for day, *values in zip(WEEK, *columns.values()):
            if ... not in values:
                self.store(
                    dataset, day, symbol, **dict(zip(columns, values, strict=True))
                )

    def cover(self, dataset: str, symbol: str, *days: date) -> None:
        for day in days:
            self.add("coverage", dataset=dataset, date=day, symbol=symbol)

    def book(
        self, day: date, symbol: str, reason: str, last_seen: datetime | None = None
    ) -> None:
        self.add("no_data", date=day, symbol=symbol, reason=reason, last_seen=last_seen)

    def run(self, query: Callable, columns: str = "*", **kwargs: Any) -> list[tuple]:
        return collect_sorted_rows(
            query(self.spark, self.write(self.folder), **kwargs), columns
        )
