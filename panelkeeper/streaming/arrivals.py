"""Monitor the metric feed with hourly counts of total, late and invalid records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    isnotnull,
    isnull,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, TimestampNTZType

from panelkeeper.functions.dates import combine_date_time, truncate_to_hour
from panelkeeper.operators.ingest import with_parsed_date
from panelkeeper.schemas import METRIC_FEED, build_schema
from panelkeeper.scope import Policy
from panelkeeper.sources.feeds import Feeds
from panelkeeper.streaming import runner
from panelkeeper.streaming.batch_log import BatchLog
from panelkeeper.streaming.runner import Pace

_WINDOW_KEY = ("endpoint", "window_start")
_COUNT_COLUMNS = ("deliveries", "unusable", "late")
_INCREMENTS_SCHEMA = build_schema(
    *_WINDOW_KEY,
    *_COUNT_COLUMNS,
    window_start=TimestampNTZType(),
    **dict.fromkeys(_COUNT_COLUMNS, LongType()),
)


@dataclass(frozen=True)
class ArrivalStream:
    """Counts deduplicated records in hourly tumbling windows on their receive time.

    The state holds the timestamps of the first and last micro-batch that contained each record; a
    record is new if they are equal. Unlike streaming ``dropDuplicates``, this aggregation collapses
    large numbers of duplicates before the shuffle.
    """

    feeds: Feeds
    folder: str
    policy: Policy = Policy()

    def start(self, trigger_config: Pace = Pace()) -> StreamingQuery:
        """Start or resume the stream."""
        raw_df = runner.with_streaming_feeds(
            self.feeds, trigger_config, METRIC_FEED
        ).raw(METRIC_FEED)
        # The is_late column is null for invalid records, i.e. those missing a symbol or date.
        is_late = col("received_at") > combine_date_time("date", self.policy.settlement)
        records_df = with_parsed_date(raw_df, METRIC_FEED.stamp).select(
            "seq",
            "endpoint",
            truncate_to_hour("received_at").alias("window_start"),
            when(isnotnull("symbol"), is_late).alias("is_late"),
        )
        new_records_df = (
            records_df.withColumn("batch_time", current_timestamp())
            .groupBy(*records_df.columns)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
            .filter("is_new")
        )
        return runner.start(new_records_df, self.apply, self.folder, trigger_config)

    def windows(self) -> DataFrame:
        """Return the counts so far per endpoint and hour, including the current hour."""
        sum_exprs = (F.sum(column).alias(column) for column in _COUNT_COLUMNS)
        return self._increments.read().groupBy(*_WINDOW_KEY).agg(*sum_exprs)

    def apply(self, new_records_df: DataFrame, batch_id: int) -> None:
        """Write the counts of records first seen in this micro-batch."""
        counts_df = new_records_df.groupBy(*_WINDOW_KEY).agg(
            count("*").alias("deliveries"),
            count_if(isnull("is_late")).alias("unusable"),
            count_if("is_late").alias("late"),
        )
        self._increments.write(batch_id, counts_df)

    @property
    def _increments(self) -> BatchLog:
        return BatchLog(self.feeds.spark, f"{self.folder}/counts", _INCREMENTS_SCHEMA)
