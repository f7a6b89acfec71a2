"""A streaming sink backed by a Parquet table with one partition per micro-batch."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from panelkeeper.sources.files import read_or_empty


@dataclass(frozen=True)
class BatchLog:
    """An output log with exactly-once semantics: a replayed batch overwrites its own partition."""

    spark: SparkSession
    path: str
    schema: StructType

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write one batch and return its rows, read back from storage."""
        df.select(*self.schema.names).write.mode("overwrite").parquet(
            self._partition(batch_id)
        )
        return self.of(batch_id)

    def of(self, batch_id: int) -> DataFrame:
        """Read the rows of one batch."""
        return read_or_empty(self.spark, self._partition(batch_id), self.schema)

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        read_schema = StructType([*self.schema, StructField("batch", LongType())])
        return read_or_empty(self.spark, self.path, read_schema).drop("batch")

    def _partition(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id:d}"
