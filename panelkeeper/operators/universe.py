"""The point-in-time universe, which defines the (date, symbol) cells that should exist."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    broadcast,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    when,
    xxhash64,
    year,
)

from panelkeeper.operators.frames import filter_by_days, union_by_name
from panelkeeper.schemas import KEY_COLUMNS


def is_listed(day: Column) -> Column:
    """Whether an asset was listed on ``day``. Bounds are inclusive; a null bound never matches."""
    return day.between(col("listed_date"), col("delisted_date"))


def is_boundary() -> Column:
    """Whether ``date`` is an asset's listing or delisting date, when it often does not trade."""
    return expr("date IN (listed_date, delisted_date)")


def filter_listed_on(assets: DataFrame, day: date) -> DataFrame:
    """Return the assets that were listed on ``day``, including those delisted since."""
    return assets.filter(is_listed(lit(day)))


@dataclass(frozen=True)
class Universe:
    """The *expected cells*: each trading day paired with every A-share listed on it.

    Both inputs have a hard size bound and are broadcast: ``assets`` has one row for each of at
    most 40,000 A-share codes, and ``days`` one row per trading day from ``start`` to ``end``.
    """

    assets: DataFrame
    days: DataFrame
    start: date
    end: date

    def on(self, days: DataFrame) -> "Universe":
        """Return a copy of this universe filtered to the dates in ``days``."""
        return replace(self, days=filter_by_days(self.days, days))

    def cells(self) -> DataFrame:
        """Return every expected cell with its ``board`` and ``is_boundary`` flag."""
        return self.listing_days().select(
            *KEY_COLUMNS, "board", is_boundary().alias("is_boundary")
        )

    def listing_days(self) -> DataFrame:
        """Expand ``assets`` to one row per asset and ``date`` on which it is listed.

        Listings are exploded by year to turn the range join into an equi-join. They are first
        repartitioned to a fixed partition count, because the output is far larger than the input.
        """
        num_partitions = self.assets.sparkSession.sparkContext.defaultParallelism
        first_day = greatest("listed_date", lit(self.start))
        last_day = least("delisted_date", lit(self.end))
        years = when(first_day <= last_day, sequence(year(first_day), year(last_day)))
        return (
            self.assets.repartition(num_partitions, "symbol")
            .withColumn("year", explode(years))
            .join(broadcast(self.days.withColumn("year", year("date"))), "year")
            .filter(is_listed(col("date")))
            .drop("year")
        )

    def day_counts(self) -> DataFrame:
        """Return the ``expected`` cell count per ``date``, omitting days with no cells."""
        return self.cells().groupBy("date").agg(count("*").alias("expected"))

    def listing_digests(self) -> dict[date, int]:
        """Return a 64-bit digest of the symbols listed on each day, without building the grid.

        Each symbol's hash is added to a running XOR on its first day and removed after its last.
        """
        first_day = greatest("listed_date", lit(self.start))
        last_day = least("delisted_date", lit(self.end))
        listings = self.assets.filter("listed_date <= delisted_date").filter(
            first_day <= last_day
        )
        event_date = explode(array(first_day, last_day + 1)).alias("date")
        events = listings.select(event_date, xxhash64("symbol").alias("share"))
        by_date = union_by_name([events, self.days.select("date")]).groupBy("date")
        digests, running_xor = {}, 0
        for day, day_xor, is_trading_day in sorted(
            by_date.agg(bit_xor("share"), bool_or(isnull("share"))).collect()
        ):
            running_xor ^= day_xor or 0
            if is_trading_day:
                digests[day] = running_xor
        return digests

    def symbol_counts(self) -> DataFrame:
        """Return the ``expected`` cell count per ``symbol``, omitting symbols with no cells."""
        return self.cells().groupBy("symbol").agg(count("*").alias("expected"))

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter to expected keys and add ``board``, without building the grid or shuffling."""
        listings = self.assets.select("symbol", "listed_date", "delisted_date", "board")
        return (
            filter_by_days(df, self.days)
            .join(broadcast(listings), "symbol")
            .filter(is_listed(col("date")))
            .drop("listed_date", "delisted_date")
        )
