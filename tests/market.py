"""Builder and helpers for small test market datasets. All securities and prices are synthetic."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, time
from itertools import count
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelkeeper import Feeds, Scope, schemas
from panelkeeper.operators.frames import create_literal_df

A = "SHSE.600010"
B = "SZSE.000020"
C = "SZSE.300030"
FRIDAY, TUESDAY, WEDNESDAY = DAYS = (
    date(2023, 12, 29),
    date(2024, 1, 2),
    date(2024, 1, 3),
)
NOW = datetime(2024, 1, 4, 9, 0)
SCOPE = Scope(NOW)

TABLE_SCHEMAS = {
    **{feed.name: feed.schema for feed in schemas.FEEDS},
    "instruments": schemas.INSTRUMENTS_SCHEMA,
    "trading_days": schemas.TRADING_DAYS_SCHEMA,
    "panel_store": schemas.FLAT_STORE_SCHEMA,
    "coverage": schemas.FLAT_COVERAGE_SCHEMA,
    "no_data": schemas.NO_DATA_SCHEMA,
    "retry_log": schemas.RETRY_LOG_SCHEMA,
    "legacy_bars": schemas.LEGACY_BARS_SCHEMA,
}
FEED_BY_SOURCE = {
    "roster": schemas.ROSTER_FEED,
    "bar": schemas.BAR_FEED,
    "status": schemas.STATUS_FEED,
    "dividend": schemas.DIVIDEND_FEED,
}
DEFAULT_VALUES = {
    "roster": {
        "upper_limit": 22.0,
        "adj_factor": 1.0,
        "is_suspended": False,
        "is_st": False,
    },
    "bar": {"open": 20.0, "high": 21.0, "low": 19.0, "close": 20.5, "volume": 300.0},
    "status": {"is_suspended": 0},
    "mktvalue": {"tot_mv": 4100.0, "a_mv": 2050.0},
    "basic": {"turnrate": 3.0, "ttl_shr": 200.0, "circ_shr": 100.0},
    "valuation": {"pe_ttm": 15.0, "pb_mrq": 2.0},
}


class Market:
    """Test data builder that holds in-memory rows keyed by table name."""

    def __init__(self, days: Iterable[date] = DAYS) -> None:
        self.tables: dict[str, list[dict[str, Any]]] = defaultdict(list)
        self.tables["trading_days"] = [{"date": day} for day in days]
        self._seq = count(start=10, step=10)

    @classmethod
    def healthy(
        cls, symbols: Sequence[str] = (A, B, C), days: Sequence[date] = DAYS
    ) -> "Market":
        market = cls(days)
        market.list_shares(symbols)
        for day in days:
            for symbol in symbols:
                for source in DEFAULT_VALUES:
                    market.deliver(source, day, symbol)
        return market

    def add(self, table: str, **row: Any) -> None:
        self.tables[table].append(row)

    def list_shares(
        self,
        symbols: Iterable[str],
        listed: object = "2010-01-04",
        delisted: object = "2038-01-01",
    ) -> None:
        listed_date, delisted_date = (
            None if day is None else str(day) for day in (listed, delisted)
        )
        for symbol in symbols:
            self.add(
                "instruments",
                symbol=symbol,
                listed_date=listed_date,
                delisted_date=delisted_date,
            )

    def deliver(
        self,
        source: str,
        day: date,
        symbol: str | None,
        at: datetime | None = None,
        **overrides: Any,
    ) -> dict[str, Any]:
        """Append and return a feed record built from the source's defaults and ``overrides``."""
        feed = FEED_BY_SOURCE.get(source, schemas.METRIC_FEED)
        row = {
            "seq": next(self._seq),
            "symbol": symbol,
            feed.stamp: f"{day} 00:00:00+08:00",
            "endpoint": source,
            "received_at": at or datetime.combine(day, time(17)),
            "day": day,
            **DEFAULT_VALUES.get(source, {}),
            **overrides,
        }
        self.tables[feed.name].append(row)
        return row

    def withhold(self, source: str, day: date, *symbols: str) -> None:
        """Remove a source's records for a day, restricted to ``symbols`` if any are given."""
        rows = self.tables[FEED_BY_SOURCE.get(source, schemas.METRIC_FEED).name]
        rows[:] = [
            row
            for row in rows
            if (row["endpoint"], row["day"]) != (source, day)
            or (symbols and row["symbol"] not in symbols)
        ]

    def feeds(self, spark: SparkSession) -> Feeds:
        names = ("instruments", "trading_days", *(feed.name for feed in schemas.FEEDS))
        dfs = {
            name: create_literal_df(spark, self.tables[name], TABLE_SCHEMAS[name])
            for name in names
        }
        return Feeds(spark, frames=dfs)

    def write(self, directory: Path) -> str:
        for name in TABLE_SCHEMAS:
            write_rows(
                directory / f"{name}.parquet", self.tables[name], TABLE_SCHEMAS[name]
            )
        return str(directory)


def write_rows(
    path: Path, rows: Sequence[Mapping[str, Any]], schema: StructType
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename atomically so a running stream never reads a partial file.
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), temp_path)
    temp_path.replace(path)


def frame(spark: SparkSession, columns: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame with the space-separated ``columns``, using their standard types."""
    names = columns.split()
    records = (dict(zip(names, row, strict=True)) for row in rows)
    return create_literal_df(spark, records, schemas.build_schema(*names))


def collect_sorted_rows(table: DataFrame, columns: str = "*") -> list[tuple]:
    """Collect the space-separated ``columns`` as tuples, sorted with nulls first."""
    rows = map(tuple, table.select(*columns.split()).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_file_mtimes(directory: str | Path) -> dict[str, int]:
    """Map each file to its modification time, for asserting that files were not rewritten."""
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return {str(path): path.stat().st_mtime_ns for path in files}


def read_keys_by_file(directory: str | Path) -> list[list[tuple]]:
    """Return each Parquet file's keys in physical row order, with files sorted by path."""
    files = sorted(Path(directory).rglob("[!._]*.parquet"))
    tables = (pq.ParquetFile(file).read(list(schemas.KEY_COLUMNS)) for file in files)
    return [list(zip(*table.to_pydict().values(), strict=True)) for table in tables]


def count_scanned_rows(table: DataFrame) -> int:
    """Execute a query and return the number of rows decoded by its file scans."""
    execution = table._jdf.queryExecution()
    execution.toRdd().count()
    plans, total = [execution.executedPlan()], 0
    while plans:
        plan = plans.pop()
        node_type = plan.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            total += plan.metrics().apply("numOutputRows").value()
        elif node_type == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            plans.append(plan.plan())
        plans += map(plan.children().apply, range(plan.children().size()))
    return total
