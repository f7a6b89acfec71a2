"""Deduplicate the bar feed into a change log of new and corrected bars."""

from dataclasses import dataclass
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType

from panelkeeper.operators.deliveries import keep_last
from panelkeeper.operators.frames import sort_merge_join
from panelkeeper.operators.versions import assign_version_numbers
from panelkeeper.schemas import BAR_FEED, BAR_COLUMNS, KEY_COLUMNS, build_schema
from panelkeeper.sources.feeds import Feeds
from panelkeeper.streaming import runner
from panelkeeper.streaming.batch_log import BatchLog
from panelkeeper.streaming.cell_state import CellState
from panelkeeper.streaming.runner import Pace

_CHANGES_SCHEMA = build_schema(
    *KEY_COLUMNS, "version_no", "seq", *BAR_COLUMNS, version_no=IntegerType()
)


@dataclass(frozen=True)
class ChangeStream:
    """Logs the first bar for each key and every record that differs from the previous one.

    Files must arrive in ``seq`` order. The state holds the latest version of each key, whose values
    match the key's most recent record.
    """

    feeds: Feeds
    folder: str

    def start(self, trigger_config: Pace = Pace()) -> StreamingQuery:
        """Start or resume the stream."""
        bars_df = runner.with_streaming_feeds(
            self.feeds, trigger_config, BAR_FEED
        ).bars()
        return runner.start(
            bars_df.select(*KEY_COLUMNS, "seq", *BAR_COLUMNS),
            self.apply,
            self.folder,
            trigger_config,
        )

    def changes(self) -> DataFrame:
        """Return the change log written so far."""
        return self._log.read()

    def apply(self, bars_df: DataFrame, batch_id: int) -> None:
        """Write the changes in one micro-batch to the log."""
        stats_df = bars_df.selectExpr("collect_set(date)", "min(seq)", "max(seq)")
        dates, min_seq, max_seq = stats_df.first()
        if not dates:
            return
        state_path = f"{self.folder}/newest"
        state = CellState.before(
            self.feeds.spark, state_path, _CHANGES_SCHEMA, batch_id, dates
        )
        # This bucket width bounds both bucket size and bucket count for any distribution of seq.
        changes_df = assign_version_numbers(
            self._continued(bars_df, state.rows), isqrt(max_seq - min_seq) + 1
        )
        columns = (*KEY_COLUMNS, "int(version_no)", "seq", "values.*")
        logged_df = self._log.write(
            batch_id, changes_df.filter("NOT is_logged").selectExpr(*columns)
        )
        state.update(keep_last(logged_df, ("version_no", "seq", *BAR_COLUMNS)))

    @staticmethod
    def _continued(bars_df: DataFrame, latest_df: DataFrame) -> DataFrame:
        """Deduplicate the batch and union it with the latest logged version of each key."""
        # A redelivered file contains records at or below the logged seq, which must be skipped.
        joined_df = sort_merge_join(
            bars_df.distinct(),
            latest_df.selectExpr(*KEY_COLUMNS, "seq AS logged_seq"),
            "left",
        )
        new_bars_df = joined_df.filter("logged_seq IS NULL OR seq > logged_seq")
        common_exprs = (
            *KEY_COLUMNS,
            "seq",
            f"struct({', '.join(BAR_COLUMNS)}) AS values",
        )
        return new_bars_df.selectExpr(
            *common_exprs, "1 AS weight", "false AS is_logged"
        ).union(latest_df.selectExpr(*common_exprs, "version_no", "true"))

    @property
    def _log(self) -> BatchLog:
        return BatchLog(self.feeds.spark, f"{self.folder}/changes", _CHANGES_SCHEMA)
