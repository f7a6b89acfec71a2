"""Queries that run a stream over all available input files and return its output table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelkeeper.operators.precedence import pending_deliveries
from panelkeeper.plans.eviction import evict_overdue
from panelkeeper.queries.inputs import DEFAULT_SCOPE, QueryInputs
from panelkeeper.schemas import FAMILIES
from panelkeeper.scope import Scope
from panelkeeper.sources.scratch import new_scratch_path
from panelkeeper.sources.warehouse import Warehouse
from panelkeeper.streaming.arrivals import ArrivalStream
from panelkeeper.streaming.booking import BookingStream
from panelkeeper.streaming.changes import ChangeStream
from panelkeeper.streaming.completeness import CompletenessStream
from panelkeeper.streaming.pairs import MvBasicJoinStream
from panelkeeper.streaming.panels import PanelStream
from panelkeeper.streaming.retries import RetryStream


def stream_sync(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Stream the three families into an empty warehouse and return them with all corrections."""
    return _run_panel_stream(QueryInputs(spark, data_dir, scope)).stacked(FAMILIES)


def stream_waiting_deliveries(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return deliveries with no roster row yet, the only ones whose values the stream buffers."""
    warehouse = _run_panel_stream(QueryInputs(spark, data_dir, scope))
    return pending_deliveries(warehouse.latest_deliveries.read())


def stream_eviction(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Run an eviction and flag each delivery without a roster row as evicted or still pending."""
    warehouse = _run_panel_stream(QueryInputs(spark, data_dir, scope))
    archived_df = evict_overdue(warehouse, scope, new_scratch_path(spark, "archive"))
    pending_df = pending_deliveries(warehouse.latest_deliveries.read())
    evicted_df = archived_df.selectExpr(*pending_df.columns, "true AS is_evicted")
    return evicted_df.union(pending_df.selectExpr("*", "false AS is_evicted"))


def stream_retry_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absences confirmed by repeated failures, each with the run that confirmed it."""
    stream = RetryStream(
        spark, f"{data_dir}/retry_log.parquet", new_scratch_path(spark, "stream")
    )
    stream.start().awaitTermination()
    return stream.confirmed()


def stream_day_completeness(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Report whether and when the bar feed became complete for each day."""
    inputs = QueryInputs(spark, data_dir, scope)
    stream_dir = new_scratch_path(spark, "stream")
    stream = CompletenessStream(inputs.feeds, inputs.working_copy(), scope, stream_dir)
    stream.start().awaitTermination()
    return stream.status()


def stream_mv_basic_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys with both market values and share counts, and when both became available."""
    stream = MvBasicJoinStream(
        QueryInputs(spark, data_dir).feeds, new_scratch_path(spark, "stream")
    )
    stream.start().awaitTermination()
    return stream.pairs()


def stream_bar_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of new and corrected bars, excluding unchanged redeliveries."""
    stream = ChangeStream(
        QueryInputs(spark, data_dir).feeds, new_scratch_path(spark, "stream")
    )
    stream.start().awaitTermination()
    return stream.changes()


def stream_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, late and invalid deliveries per endpoint and hourly window."""
    stream = ArrivalStream(
        QueryInputs(spark, data_dir).feeds, new_scratch_path(spark, "stream")
    )
    stream.start().awaitTermination()
    return stream.windows()


def stream_absence_booking(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    first_evening: date = date(2026, 1, 27),
) -> DataFrame:
    """Return each missing stock bar's outcome for every evening since the snapshot's last sync."""
    inputs = QueryInputs(spark, data_dir, scope)
    warehouse = inputs.working_copy()
    stream_dir = new_scratch_path(spark, "stream")
    stream = BookingStream(
        warehouse,
        inputs.feeds,
        first_evening,
        stream_dir,
        scope.start,
        scope.policy,
        lambda: scope.as_of,
    )
    stream.start().awaitTermination()
    stream.close_through(scope.as_of)
    return stream.journal()


def _run_panel_stream(inputs: QueryInputs) -> Warehouse:
    warehouse = inputs.empty_warehouse()
    stream_dir = new_scratch_path(inputs.spark, "stream")
    stream = PanelStream(
        warehouse, inputs.feeds, stream_dir, inputs.scope.start, inputs.scope.last_day
    )
    stream.start().awaitTermination()
    return warehouse
