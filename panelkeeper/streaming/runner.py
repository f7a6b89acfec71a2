"""Read landed files as a stream and write each micro-batch to a sink."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from panelkeeper.schemas import Feed
from panelkeeper.sources.feeds import Feeds

# State grows unbounded without a watermark, so store it on disk (RocksDB) instead of the JVM heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a file stream.

    Attributes:
        files_per_batch: maximum number of files per feed in one micro-batch. Defaults to all
            new files.
        interval: processing-time trigger interval, such as ``"5 minutes"``. By default the
            stream processes all available files and then stops.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, trigger_config: Pace
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema)
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    # The file source only accepts a single file if the path is a glob pattern.
    parent_dir, _, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent_dir or '.'}/{{{name}}}")


def with_streaming_feeds(
    feeds: Feeds, trigger_config: Pace, *streaming_feeds: Feed
) -> Feeds:
    """Return ``feeds`` with each of ``streaming_feeds`` read as a stream."""
    streams = {
        f.name: read_parquet_stream(
            feeds.spark, feeds.path(f.name), f.schema, trigger_config
        )
        for f in streaming_feeds
    }
    return feeds.with_frames(**streams)


def start(
    stream_df: DataFrame,
    sink: Callable[[DataFrame, int], None],
    base_dir: str,
    trigger_config: Pace,
) -> StreamingQuery:
    """Start or resume a query. Spark replays failed batches, so ``sink`` must be idempotent."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(sink)
    writer = writer.option("checkpointLocation", f"{base_dir}/checkpoint")
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    with _temporary_conf_defaults(stream_df.sparkSession, _STATE_STORE_SETTINGS):
        return writer.trigger(**trigger).start()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set defaults for unset Spark configs so a query can copy them at startup."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
