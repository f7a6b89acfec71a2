"""Temporary files in the shared checkpoint directory, where they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from panelkeeper.session import shared_folder
from panelkeeper.sources.files import resolve_hadoop_path


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/{purpose}-{uuid4().hex}"


@contextmanager
def staged(
    spark: SparkSession, rows: DataFrame, **options: int | str
) -> Iterator[DataFrame]:
    """Materialize ``rows`` in a staging table for the duration of a ``with`` block.

    Jobs read from the same tables that they later overwrite. After an executor is lost, a cached
    DataFrame could be recomputed from the modified tables, whereas a staging table cannot.
    ``options`` are passed to the Parquet writer.
    """
    path = new_scratch_path(spark, "stage")
    try:
        rows.write.options(**options).parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
