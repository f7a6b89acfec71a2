"""Deterministic range partitioning that splits a write into ordered key ranges of bounded size.

One task writes each range, and Spark numbers files by task, so the output files are in key order
too. The boundaries are derived from daily row counts. Unlike those of Spark's sampling-based range
partitioning, they are stable across task retries and need no extra pass over the value columns.
"""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, get, lit, pmod, xxhash64

from panelkeeper.functions.dates import in_dates
from panelkeeper.functions.values import is_true, record
from panelkeeper.schemas import KEY_COLUMNS

# Row count per date.
DaySizes = Mapping[date, int]

ROWS_PER_RANGE = 500_000
# Beyond this count, ranges grow instead, so even half-full ones fit in five-digit part file numbers.
MAX_FULL_RANGES = 20_000
_SAMPLES_PER_RANGE = 16


def day_sizes(rows: DataFrame) -> Counter[date]:
    """Count rows per date. Only a few thousand counts are collected, regardless of input size."""
    row_counts = Counter(dict(rows.groupBy(col("date").cast("date")).count().collect()))
    if None in row_counts:
        raise ValueError("a row without a date cannot be stored")
    return row_counts


@dataclass(frozen=True)
class KeyRanges:
    """Partition boundaries: ``cuts`` holds the start key of each range after the first, in order."""

    cuts: Sequence[tuple[date, str]]

    @classmethod
    def of(cls, rows: DataFrame, row_counts: DaySizes) -> "KeyRanges":
        """Pack whole days into ranges, splitting by symbol any day that exceeds a range's capacity.

        ``rows`` is scanned only for oversized days, and only its key columns are read.
        """
        capacity = max(ROWS_PER_RANGE, ceil(sum(row_counts.values()) / MAX_FULL_RANGES))
        oversized_days = {day for day, count in row_counts.items() if count > capacity}
        weights = _sample_weighted_keys(rows, oversized_days, capacity)
        weights.update(
            {
                (day, ""): 0 if day in oversized_days else count
                for day, count in row_counts.items()
            }
        )
        start_keys, range_size = [], 0
        for (day, symbol), weight in sorted(weights.items()):
            if not start_keys or range_size + weight > capacity:
                start_keys.append((day, symbol))
                range_size = 0
            range_size += weight
        return cls(start_keys[1:])

    def deal(self, rows: DataFrame) -> DataFrame:
        """Add a ``range`` column with each row's range ID, and repartition by that ID.

        The ID is found by binary search, one bit per projection. Projections use code generation,
        whereas a higher-order function would be interpreted for every row of every rewritten year.
        """
        symbol = col("symbol") if "symbol" in rows.columns else lit("")
        key = record(date=col("date").cast("date"), symbol=symbol)
        rows = rows.withColumn("range", lit(0))
        range_id = col("range")
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints = _to_array_literal(self.cuts[(1 << bit) - 1 :: 2 << bit])
            is_upper_half = is_true(get(midpoints, range_id) <= key)
            rows = rows.withColumn("range", range_id * 2 + is_upper_half.cast("int"))
        return rows.repartitionById(len(self.cuts) + 1, "range")


def _to_array_literal(keys: Sequence[tuple[date, str]]) -> Column:
    """Encode the keys as a single JSON literal, which Spark constant-folds into an array."""
    keys_json = json.dumps(
        [{"date": day.isoformat(), "symbol": symbol} for day, symbol in keys]
    )
    parsed_keys = from_json(
        lit(keys_json), "array<struct<date: string, symbol: string>>"
    )
    return parsed_keys.cast("array<struct<date: date, symbol: string>>")


def _sample_weighted_keys(
    rows: DataFrame, days: set[date], capacity: int
) -> Counter[tuple[date, str]]:
    """Sample the keys of ``days`` by hash, weighting each by the number of rows it represents."""
    weights = Counter()
    stride = ceil(capacity / _SAMPLES_PER_RANGE)
    if days:
        keys = rows.select(col("date").cast("date"), "symbol").filter(in_dates(days))
        for day, symbol in keys.filter(
            pmod(xxhash64(*KEY_COLUMNS), lit(stride)) == 0
        ).collect():
            weights[day, symbol or ""] += stride
    return weights
