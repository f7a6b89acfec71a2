"""Read externally written Parquet files whose schemas differ from file to file.

Spark cannot read such files in one scan: it rejects a column that is an integer in one file and a
double in another, and it has no type for the nanosecond timestamps that pandas writes.

Timezone-aware timestamps are converted to exchange time. One that is read as a date must be
midnight in exchange time or in UTC, which give the same date. Any other time is ambiguous between
two dates and is rejected.
"""

import re
from collections.abc import Iterator
from functools import partial
from urllib.parse import unquote
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    convert_timezone,
    decode,
    expr,
    lit,
    raise_error,
    substring_index,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, StructType, TimestampNTZType

from panelkeeper.operators.frames import (
    conform_to_schema,
    create_literal_df,
    union_by_name,
)
from panelkeeper.schemas import LEGACY_BARS_SCHEMA
from panelkeeper.scope import EXCHANGE_ZONE
from panelkeeper.session import run_concurrently
from panelkeeper.sources.files import list_child_names, exists, resolve_hadoop_path

_YEARLY_FILE_PATTERN = re.compile(r"[0-9]{4}\.parquet|year=[0-9]+")
_NOT_MIDNIGHT_ERROR = "a date must be a midnight"
# Limit the aliases per scan, because they are sent to its tasks in the Hadoop configuration.
_ALIASES_PER_VIEW = 1000


def read_foreign_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a file, or a directory of same-schema files, and conform it to ``schema`` by name."""
    inference_session = spark.newSession()
    inference_session.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    df = spark.read.schema(inference_session.read.parquet(path).schema).parquet(path)
    dtypes, converted_columns = dict(df.dtypes), {}
    for field in schema:
        is_temporal = isinstance(field.dataType, DateType | TimestampNTZType)
        if is_temporal and dtypes.get(field.name) in (
            "bigint",
            "timestamp",
            "timestamp_ntz",
        ):
            raw_ts, local_ts = _written_and_exchange_timestamps(
                df, field.name, dtypes[field.name]
            )
            if isinstance(field.dataType, DateType):
                is_midnight = (
                    local_ts.cast("date").cast("timestamp_ntz").isin(raw_ts, local_ts)
                )
                local_ts = when(
                    ~is_midnight, raise_error(_NOT_MIDNIGHT_ERROR)
                ).otherwise(local_ts)
            converted_columns[field.name] = local_ts
    return conform_to_schema(df.withColumns(converted_columns), schema)


def read_yearly_files(
    spark: SparkSession, directory: str, schema: StructType
) -> DataFrame:
    """Read every ``<year>.parquet`` or ``year=<year>`` in ``directory`` into ``schema``."""
    if not exists(spark, directory):
        raise FileNotFoundError(directory)
    read_steps = (
        partial(read_foreign_file, spark, f"{directory}/{name}", schema)
        for name in list_child_names(spark, directory)
        if _YEARLY_FILE_PATTERN.fullmatch(name)
    )
    return union_by_name(
        [create_literal_df(spark, [], schema), *run_concurrently(spark, read_steps)]
    )


def read_symbol_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read the top-level files of a one-file-per-symbol cache, with ``file_name`` and ``row_no``.

    There are too many files to scan separately, but each is small, holding one symbol's daily
    bars. Spark therefore distributes them across tasks, which decode them with Arrow. An empty
    file yields a single row in which only ``file_name`` is set. Hidden files, whose names start
    with ``_`` or a dot, are included.
    """
    arrow_schema = to_arrow_schema(LEGACY_BARS_SCHEMA)

    def to_naive_dates(dates: pa.ChunkedArray) -> pa.ChunkedArray:
        if not getattr(dates.type, "tz", None):
            return dates
        utc_ts = dates.cast(pa.timestamp(dates.type.unit))
        local_ts = pc.local_timestamp(
            dates.cast(pa.timestamp(dates.type.unit, EXCHANGE_ZONE))
        )
        days = pc.floor_temporal(local_ts, unit="day")
        if pc.any(
            pc.and_(pc.not_equal(days, utc_ts), pc.not_equal(days, local_ts))
        ).as_py():
            raise ValueError(_NOT_MIDNIGHT_ERROR)
        return days

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(
                batch["file_name"], batch["content"], strict=True
            ):
                bars = pq.ParquetFile(pa.BufferReader(content.as_buffer())).read()
                arrays, nulls = {}, pa.nulls(max(len(bars), 1))
                if len(bars):
                    arrays = dict(zip(bars.column_names, bars.columns, strict=True))
                    arrays["row_no"] = pa.array(range(len(bars)))
                    arrays["date"] = to_naive_dates(arrays.get("date", nulls))
                arrays["file_name"] = pa.repeat(file_name, len(nulls))
                columns = [
                    arrays.get(f.name, nulls).cast(f.type, safe=False)
                    for f in arrow_schema
                ]
                yield from pa.table(columns, schema=arrow_schema).to_batches()

    return _read_top_level_files(spark, directory).mapInArrow(
        decode_files, LEGACY_BARS_SCHEMA
    )


def _read_top_level_files(spark: SparkSession, directory: str) -> DataFrame:
    """Return the ``file_name`` and ``content`` of each Parquet file directly in ``directory``."""
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .load(directory)
    )
    file_name = substring_index("path", "/", -1).alias("file_name")
    # Spark does list hidden names such as _a=b.parquet. Exclude them to avoid reading them twice.
    visible_df = files_df.select(file_name, "content").where(
        ~col("file_name").rlike("^[._]")
    )
    return union_by_name([visible_df, *_read_hidden_files(spark, directory)])


def _read_hidden_files(spark: SparkSession, directory: str) -> Iterator[DataFrame]:
    """Read files whose names start with _ or a dot, which Spark skips even if given their paths.

    Each file is mounted in Hadoop's ViewFs under an alias, its hex-encoded name, for this read
    only. Executors therefore read the files in place, and nothing is copied or renamed.
    """
    fs, pattern = resolve_hadoop_path(spark, f"{directory}/[._]*.parquet")
    paths = [
        status.getPath() for status in fs.globStatus(pattern) or () if status.isFile()
    ]
    for offset in range(0, len(paths), _ALIASES_PER_VIEW):
        mount_table = f"cache{uuid4().hex}"
        reader = spark.read.format("binaryFile")
        alias_uris = []
        for path in paths[offset : offset + _ALIASES_PER_VIEW]:
            alias = path.getName().encode().hex()
            reader.option(
                f"fs.viewfs.mounttable.{mount_table}.link./{alias}",
                path.toUri().toString(),
            )
            alias_uris.append(f"viewfs://{mount_table}/{alias}")
        file_name = decode(unhex(substring_index("path", "/", -1)), "UTF-8")
        yield reader.load(alias_uris).select(file_name.alias("file_name"), "content")


def _written_and_exchange_timestamps(
    df: DataFrame, column: str, dtype: str
) -> tuple[Column, Column]:
    """Return a timestamp column as stored (in UTC if timezone-aware) and in exchange time."""
    if dtype == "timestamp_ntz":
        return col(column), col(column)
    micros = f"{column} div 1000" if dtype == "bigint" else f"unix_micros({column})"
    raw_ts = expr(
        f"TIMESTAMP_NTZ'1970-01-01' + ({micros}) * INTERVAL '0.000001' SECOND"
    )
    if (
        dtype == "bigint"
        and f" {column} (TIMESTAMP(NANOS,true))" not in _infer_file_schema(df)
    ):
        return raw_ts, raw_ts
    return raw_ts, convert_timezone(lit("UTC"), lit(EXCHANGE_ZONE), raw_ts)


def _infer_file_schema(df: DataFrame) -> str:
    """Return the first file's Parquet schema, as Spark's nanos-as-long reads hide the timezone flag."""
    spark = df.sparkSession
    fs, hadoop_path = resolve_hadoop_path(spark, unquote(df.inputFiles()[0]))
    reader = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader
    return (
        reader.readFooter(fs.getConf(), hadoop_path)
        .getFileMetaData()
        .getSchema()
        .toString()
    )
