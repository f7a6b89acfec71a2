"""Per-cell streaming state, stored as a Parquet table partitioned by month."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, year
from pyspark.sql.types import LongType, StructField, StructType

from panelkeeper.operators.frames import create_literal_df, sort_merge_join
from panelkeeper.schemas import KEY_COLUMNS
from panelkeeper.sources.files import list_partition_values


@dataclass(frozen=True)
class CellState:
    """A snapshot of the state of selected months before a micro-batch, with one row per cell.

    A batch reads and rewrites only the months it affects, regardless of how many batches preceded
    it. Each month is double-buffered: writes alternate between two copies, so a batch replayed
    after a failure can still read the state it started from.
    """

    path: str
    batch_id: int
    rows: DataFrame
    months_in_first_copy: list[int]

    @classmethod
    def before(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        batch_id: int,
        dates: set[date],
    ) -> "CellState":
        """Load the state prior to ``batch_id`` for the months containing ``dates``."""
        requested_months = {day.year * 100 + day.month for day in dates}
        months = requested_months.intersection(
            list_partition_values(spark, path, "month")
        )
        if not months:
            return cls(path, batch_id, create_literal_df(spark, [], schema), [])
        metadata_fields = [
            StructField(name, LongType()) for name in ("batch", "month", "copy")
        ]
        reader = spark.read.schema(StructType([*schema, *metadata_fields])).option(
            "basePath", path
        )
        all_copies_df = reader.parquet(*(f"{path}/month={month}" for month in months))
        prior_df = all_copies_df.filter(col("batch") < batch_id)
        latest_copies = prior_df.groupBy("month").agg(max_by("copy", "batch")).collect()
        months_in_first_copy = [month for month, copy in latest_copies if copy == 0]
        state_df = prior_df.filter(
            col("month").isin(months_in_first_copy) == (col("copy") == 0)
        )
        return cls(path, batch_id, state_df.select(*schema.names), months_in_first_copy)

    def update(self, updates_df: DataFrame) -> None:
        """Upsert ``updates_df`` and save the state. Updates must fall within the loaded months."""
        updates_df = updates_df.select(*self.rows.columns)
        (
            sort_merge_join(self.rows, updates_df, "left_anti")
            .unionByName(updates_df)
            .withColumn("batch", lit(self.batch_id).cast("long"))
            .withColumn("month", year("date") * 100 + F.month("date"))
            .withColumn(
                "copy", col("month").isin(self.months_in_first_copy).cast("int")
            )
            .hint("rebalance", "month")
            .sortWithinPartitions("month", "copy", *KEY_COLUMNS)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month", "copy")
            .parquet(self.path)
        )
