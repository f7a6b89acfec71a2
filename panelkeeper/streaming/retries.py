"""Count streamed fetch failures per cell and confirm cells as absent at the retry limit."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelkeeper.operators.counters import compute_running_attempts
from panelkeeper.operators.deliveries import keep_last
from panelkeeper.operators.frames import sort_merge_join
from panelkeeper.operators.ledger import is_retry_exhausted, aggregate_attempts
from panelkeeper.schemas import KEY_COLUMNS, RETRY_LOG_SCHEMA, build_schema
from panelkeeper.scope import Policy
from panelkeeper.sources.scratch import staged
from panelkeeper.sources.year_table import collect_dates
from panelkeeper.streaming import runner
from panelkeeper.streaming.batch_log import BatchLog
from panelkeeper.streaming.cell_state import CellState
from panelkeeper.streaming.runner import Pace

_COUNTERS_SCHEMA = build_schema(*KEY_COLUMNS, "run_no", "attempts", "reason")


@dataclass(frozen=True)
class RetryStream:
    """Streams the retry log at ``path``. Files must arrive as complete runs in ascending order.

    The state holds each key's attempt count as of its last failed run. A key that reaches the retry
    limit is a confirmed absence, and its counter restarts from zero on the next failure.
    """

    spark: SparkSession
    path: str
    folder: str
    policy: Policy = Policy()

    def start(self, trigger_config: Pace = Pace()) -> StreamingQuery:
        """Start or resume the stream."""
        failures_df = runner.read_parquet_stream(
            self.spark, self.path, RETRY_LOG_SCHEMA, trigger_config
        )
        return runner.start(failures_df, self.apply, self.folder, trigger_config)

    def confirmed(self) -> DataFrame:
        """Return the absences confirmed so far, each with the run that confirmed it."""
        return self._confirmed.read()

    def apply(self, failures_df: DataFrame, batch_id: int) -> None:
        """Aggregate one micro-batch's failures by key and run, then update the attempt counters."""
        state_path = f"{self.folder}/counters"
        dates = collect_dates(failures_df)
        state = CellState.before(
            self.spark, state_path, _COUNTERS_SCHEMA, batch_id, dates
        )
        runs_df = aggregate_attempts(failures_df, by=(*KEY_COLUMNS, "run_no")).select(
            *_COUNTERS_SCHEMA.names
        )
        runs_df = sort_merge_join(
            runs_df, state.rows.selectExpr(*KEY_COLUMNS, "attempts AS carried"), "left"
        )
        with staged(
            self.spark, compute_running_attempts(runs_df, self.policy.max_attempts)
        ) as counters_df:
            self._confirmed.write(
                batch_id, counters_df.filter(is_retry_exhausted(self.policy))
            )
            state.update(
                keep_last(counters_df, ("run_no", "attempts", "reason"), order="run_no")
            )

    @property
    def _confirmed(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/confirmed", _COUNTERS_SCHEMA)
