"""List directories and read optional tables on any file system that Spark supports."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelkeeper.operators.frames import create_literal_df


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, as PySpark has no file API."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    return sorted(_children(spark, directory))


def list_data_files(spark: SparkSession, directory: str) -> dict[str, tuple[int, int]]:
    """Return the size and modification time of each non-hidden file, ordered by name."""
    return {
        name: (status.getLen(), status.getModificationTime())
        for name, status in sorted(_children(spark, directory).items())
        if not name.startswith(("_", "."))
    }


def list_partition_values(
    spark: SparkSession, directory: str, column: str
) -> list[int]:
    """Return the sorted values of a table's top-level integer partition column."""
    prefix = f"{column}="
    names = list_child_names(spark, directory)
    return sorted(
        int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
    )


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet data with ``schema``, or return an empty DataFrame if the path is missing."""
    if not exists(spark, path):
        return create_literal_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def _children(spark: SparkSession, directory: str) -> dict[str, Any]:
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return {status.getPath().getName(): status for status in statuses}
