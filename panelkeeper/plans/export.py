"""Jobs that export tables for consumers outside the warehouse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panelkeeper.functions.symbols import board
from panelkeeper.operators.align import merge_families
from panelkeeper.operators.frames import union_by_name
from panelkeeper.operators.ingest import find_rejected_rows
from panelkeeper.schemas import FAMILY_COLUMNS, FEEDS, KEY_COLUMNS
from panelkeeper.sources.feeds import Feeds
from panelkeeper.sources.files import exists
from panelkeeper.sources.year_table import YearTable


def export_wide_panel(
    families: Mapping[str, DataFrame], instruments: DataFrame, path: str
) -> DataFrame:
    """Write and return a new year-partitioned wide table of the families, with name and board."""
    spark = instruments.sparkSession
    if exists(spark, path):
        raise FileExistsError(path)
    wide_df = (
        merge_families(families)
        .join(instruments.select("symbol", "sec_name"), "symbol", "left")
        .select(
            *KEY_COLUMNS,
            "sec_name",
            board().alias("board"),
            sum(col(f"in_{family}").cast("int") for family in families).alias(
                "families"
            ),
            *(column for family in families for column in FAMILY_COLUMNS[family]),
        )
    )
    table = YearTable(spark, path, wide_df.schema)
    table.overwrite(wide_df)
    return table.read()


def quarantine_rejected_rows(feeds: Feeds, path: str) -> DataFrame:
    """Write all feeds' rejected rows to a new directory, partitioned by feed, and return them."""
    calendar = feeds.calendar()
    rejects = union_by_name(
        find_rejected_rows(feeds.raw(feed), feed, calendar) for feed in FEEDS
    )
    rejects.write.partitionBy("feed").parquet(path)
    return (
        feeds.spark.read.schema(rejects.schema).parquet(path).select(*rejects.columns)
    )
