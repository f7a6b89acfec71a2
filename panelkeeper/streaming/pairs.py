"""Join the market-value and share-count streams, emitting a cell once both sides have arrived."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import TimestampNTZType

from panelkeeper.operators.deliveries import pivot_first_by_source
from panelkeeper.operators.frames import sort_merge_join
from panelkeeper.schemas import (
    CELLS_SCHEMA,
    FAMILY_COLUMNS,
    FAMILY_SOURCES,
    KEY_COLUMNS,
    METRIC_FEED,
    build_schema,
)
from panelkeeper.sources.feeds import Feeds
from panelkeeper.sources.scratch import staged
from panelkeeper.sources.year_table import collect_dates
from panelkeeper.streaming import runner
from panelkeeper.streaming.batch_log import BatchLog
from panelkeeper.streaming.cell_state import CellState
from panelkeeper.streaming.runner import Pace

_MV_BASIC_SOURCES = FAMILY_SOURCES["mv_basic"]
_PAIRS_SCHEMA = build_schema(
    *KEY_COLUMNS, *FAMILY_COLUMNS["mv_basic"], "ready_at", ready_at=TimestampNTZType()
)


@dataclass(frozen=True)
class MvBasicJoinStream:
    """Emits each key once, joining the first record from each endpoint with no time bound.

    The state holds one row per key. A stream-stream join would instead retain every duplicate and
    emit every combination of them.
    """

    feeds: Feeds
    folder: str

    def start(self, trigger_config: Pace = Pace()) -> StreamingQuery:
        """Start or resume the stream."""
        metrics_df = runner.with_streaming_feeds(
            self.feeds, trigger_config, METRIC_FEED
        ).metrics(*_MV_BASIC_SOURCES)
        timestamped_df = metrics_df.withColumns(
            {f"{source}_at": col("received_at") for source in _MV_BASIC_SOURCES}
        )
        matched_df = (
            pivot_first_by_source(
                timestamped_df,
                {
                    source: (*columns, f"{source}_at")
                    for source, columns in _MV_BASIC_SOURCES.items()
                },
            )
            .filter("has_mktvalue AND has_basic")
            .withColumn("ready_at", greatest("mktvalue_at", "basic_at"))
            .select(*_PAIRS_SCHEMA.names)
        )
        return runner.start(matched_df, self.apply, self.folder, trigger_config)

    def pairs(self) -> DataFrame:
        """Return the cells emitted so far, with the time at which each became complete."""
        return self._log.read()

    def apply(self, matched_df: DataFrame, batch_id: int) -> None:
        """Log the matched keys of one micro-batch, skipping keys that were already emitted."""
        spark = self.feeds.spark
        state_path = f"{self.folder}/released"
        with staged(spark, matched_df) as pairs_df:
            emitted_state = CellState.before(
                spark, state_path, CELLS_SCHEMA, batch_id, collect_dates(pairs_df)
            )
            new_pairs_df = sort_merge_join(pairs_df, emitted_state.rows, "left_anti")
            emitted_state.update(self._log.write(batch_id, new_pairs_df))

    @property
    def _log(self) -> BatchLog:
        return BatchLog(self.feeds.spark, f"{self.folder}/pairs", _PAIRS_SCHEMA)
