"""Tests for the panel stream's state across micro-batches, checked against a reference model."""

from datetime import timedelta
from random import Random

from panelkeeper.operators import precedence
from panelkeeper.operators.frames import conform_to_schema, create_literal_df
from panelkeeper.schemas import (
    KEY_COLUMNS,
    LATEST_DELIVERIES_SCHEMA,
    PANEL_SOURCES,
    ROSTER_COLUMNS,
    build_schema,
)
from tests.market import TUESDAY, A, B, frame, collect_sorted_rows

VALUE_COLUMNS = [column for columns in PANEL_SOURCES.values() for column in columns]
FEED_RECORD_SCHEMA = build_schema("seq", *KEY_COLUMNS, *VALUE_COLUMNS)


def test_buffered_values_stay_bounded_over_twenty_batches(spark):
    """Each batch adds one day's bars, the previous day's roster and one late-arriving bar."""
    days = [TUESDAY + timedelta(offset) for offset in range(21)]
    rng = Random(1)
    seqs = iter(Random(2).sample(range(1000), 60))
    state, stored_closes, max_seqs = {}, {}, {}
    for batch_id in range(1, 21):
        keys = [
            (days[batch_id], A),
            (days[batch_id], B),
            (rng.choice(days[:batch_id]), A),
        ]
        bars = [(seq, *key, float(seq)) for key, seq in zip(keys, seqs)]
        for seq, day, symbol, _ in bars:
            max_seqs[day, symbol] = max(seq, max_seqs.get((day, symbol), seq))
        batch_df = conform_to_schema(
            frame(spark, "seq date symbol close", *bars), FEED_RECORD_SCHEMA
        )
        batch_df = precedence.latest_by_source(
            batch_df.selectExpr("*", "'bar' AS source")
        )
        roster_rows = [
            {"seq": 0, "date": day, "symbol": s}
            for day in days[:batch_id]
            for s in (A, B)
        ]
        roster_df = create_literal_df(
            spark, roster_rows, build_schema("seq", *KEY_COLUMNS, *ROSTER_COLUMNS)
        )
        state_df = create_literal_df(spark, state.values(), LATEST_DELIVERIES_SCHEMA)

        merged_df = spark.createDataFrame(
            precedence.merge_latest_deliveries(state_df, batch_df, roster_df).toArrow()
        )
        upserts_df = precedence.cells_to_store(merged_df).filter("has_bar")
        stored_closes |= {
            row[:2]: row[2]
            for row in collect_sorted_rows(upserts_df, "date symbol close")
        }
        state_updates = precedence.changed_delivery_state(merged_df).collect()
        state |= {row[:2]: row.asDict(recursive=True) for row in state_updates}

        assert sorted(key for key, row in state.items() if row["bar"]) == keys[:2]
        assert len(state_updates) <= 5
        assert stored_closes == {
            key: seq for key, seq in max_seqs.items() if key[0] < days[batch_id]
        }
