"""Readers for the vendor's tables: the security list, the trading calendar and the five feeds."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from panelkeeper import schemas
from panelkeeper.functions.dates import (
    DateRange,
    get_covering_ranges,
    in_date_range,
    timestamp_ntz_literal,
)
from panelkeeper.operators.frames import Symbols, conform_to_schema, filter_by_symbols
from panelkeeper.operators.ingest import (
    ALL_DATES,
    asset_master,
    parse_instruments,
    filter_valid_rows,
)
from panelkeeper.operators.universe import Universe
from panelkeeper.schemas import ENDPOINT_COLUMNS, KEY_COLUMNS, Feed
from panelkeeper.scope import Scope


@dataclass(frozen=True)
class Feeds:
    """Typed access to vendor data.

    Each table is read from ``<folder>/<name>.parquet``, a file or a directory, unless
    ``frames`` has a DataFrame of that name. Use ``frames`` to plug in any other Spark source,
    including a stream.

    The daily feeds are returned as *deliveries*: valid rows, not deduplicated, with ``date`` in
    place of the feed's timestamp column, NaN replaced by null, and a ``source`` column.
    """

    spark: SparkSession
    folder: str | None = None
    frames: Mapping[str, DataFrame] = field(default_factory=dict)
    ranges: Sequence[DateRange] = ALL_DATES
    deadline: datetime | None = None

    def between(self, start: date | None, end: date | None) -> "Feeds":
        """Return a copy limited to deliveries dated from ``start`` to ``end``."""
        return replace(self, ranges=[(start, end)])

    def around(self, days: Iterable[date]) -> "Feeds":
        """Return a copy with scans pruned to ``days`` and the short gaps between them."""
        return replace(self, ranges=get_covering_ranges(days))

    def received_by(self, cutoff: datetime) -> "Feeds":
        """Return a copy limited to rows received by ``cutoff``, for replaying a past run."""
        return replace(self, deadline=cutoff)

    def with_frames(self, **frames: DataFrame) -> "Feeds":
        """Return a copy with the given raw tables overridden."""
        return replace(self, frames={**self.frames, **frames})

    def instruments(self) -> DataFrame:
        """Return all securities, including delisted ones, with one row per symbol."""
        return parse_instruments(self._table("instruments", schemas.INSTRUMENTS_SCHEMA))

    def assets(self) -> DataFrame:
        """Return the asset master: the A-shares with their listing dates and board."""
        return asset_master(self.instruments())

    def calendar(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Return the distinct trading days in a date range. Both exchanges share one calendar."""
        days_df = self._table("trading_days", schemas.TRADING_DAYS_SCHEMA).dropna()
        # Only a few thousand rows, so coalesce to one partition to deduplicate without a shuffle.
        return days_df.filter(in_date_range(start, end)).coalesce(1).distinct()

    def universe(self, scope: Scope) -> Universe:
        """Return the expected cells for the settled trading days in ``scope``."""
        days_df = self.calendar(scope.start, scope.last_day)
        return Universe(self.assets(), days_df, scope.start, scope.last_day)

    def raw(self, feed: Feed) -> DataFrame:
        """Read a feed with its fixed schema, including invalid rows."""
        return self._arrived(self._table(feed.name, feed.schema))

    def roster(self) -> DataFrame:
        """Return the vendor's daily list of shares, including suspended ones."""
        return self._usable(schemas.ROSTER_FEED).withColumn("source", lit("roster"))

    def bars(self, symbols: Symbols = None) -> DataFrame:
        """Return daily bars, which exist only for traded days. An empty symbol list returns no rows."""
        df = self._usable(schemas.BAR_FEED).withColumn("source", lit("bar"))
        return filter_by_symbols(df, symbols)

    def status(self) -> DataFrame:
        """Return the suspension lookup responses. A valid ``is_suspended`` is 1 or 0."""
        return self._usable(schemas.STATUS_FEED).withColumn("source", lit("status"))

    def metrics(self, *endpoints: str) -> DataFrame:
        """Return the responses from the given metric endpoints, or from all three by default."""
        df = self._usable(schemas.METRIC_FEED).withColumnRenamed("endpoint", "source")
        return df.filter(col("source").isin(*(endpoints or ENDPOINT_COLUMNS)))

    def for_family(self, family: str) -> DataFrame:
        """Return the deliveries from the sources that populate ``family``."""
        return (
            self.bars()
            if family == "bar"
            else self.metrics(*schemas.FAMILY_SOURCES[family])
        )

    def events(self, kind: str, symbols: Symbols = None) -> DataFrame:
        """Return corporate events with all vendor columns. Only dividends are supported."""
        if kind != "dividend":
            raise NotImplementedError(f"the vendor has no events of kind {kind!r}")
        feed = schemas.DIVIDEND_FEED
        raw_df = self.frames.get(feed.name)
        if raw_df is None:
            raw_df = self.spark.read.option("mergeSchema", True).parquet(
                self.path(feed.name)
            )
        events_df = filter_valid_rows(self._arrived(raw_df), feed.stamp, self.ranges)
        events_df = events_df.selectExpr(
            "seq", *KEY_COLUMNS, "* EXCEPT (seq, date, symbol)"
        )
        return filter_by_symbols(events_df, symbols)

    def path(self, name: str) -> str:
        """Return the landing path of the table ``name``."""
        if self.folder is None:
            raise ValueError(f"neither a folder nor a DataFrame was given for {name}")
        return f"{self.folder}/{name}.parquet"

    def _table(self, name: str, schema: StructType) -> DataFrame:
        if name in self.frames:
            return conform_to_schema(self.frames[name], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def _arrived(self, raw_df: DataFrame) -> DataFrame:
        if self.deadline is None:
            return raw_df
        return raw_df.filter(col("received_at") <= timestamp_ntz_literal(self.deadline))

    def _usable(self, feed: Feed) -> DataFrame:
        return filter_valid_rows(self.raw(feed), feed.stamp, self.ranges)
