"""Tests for the snapshot export layout, as read by a consumer without Spark."""

from datetime import datetime
from math import nan

import pyarrow.parquet as pq
import pytest

from panelkeeper import Snapshot
from panelkeeper.plans.handover import export_snapshot
from panelkeeper.plans.migrate import import_yearly_files
from tests.market import (
    FRIDAY,
    TUESDAY,
    WEDNESDAY,
    A,
    B,
    get_file_mtimes,
    collect_sorted_rows,
)


def test_export_matches_manifest_and_can_be_reimported(
    spark, warehouse, market, tmp_path
):
    for day, symbol, pe_ttm in (WEDNESDAY, A, 1.0), (TUESDAY, B, nan), (FRIDAY, A, 3.0):
        market.add(
            "panel_store", dataset="valuation", date=day, symbol=symbol, pe_ttm=pe_ttm
        )
    market.add("panel_store", dataset="stock", date=FRIDAY, symbol=A)
    market.add("no_data", date=FRIDAY, symbol=B, reason="suspended")
    market.add(
        "retry_log", seq=1, run_no=1, date=FRIDAY, symbol=A, attempts=1, status="retry"
    )
    snapshot = Snapshot(spark, market.write(tmp_path / "data"))
    output_dir = tmp_path / "handed over"
    mtimes_before = get_file_mtimes(snapshot.folder)

    assert collect_sorted_rows(export_snapshot(snapshot, str(output_dir))) == [
        ("meta/valuation/2023.parquet", 1, 1, 1, 5, FRIDAY, FRIDAY),
        ("meta/valuation/2024.parquet", 2, 2, 2, 11, TUESDAY, WEDNESDAY),
        ("meta_coverage/valuation/2023.parquet", 1, 1, 1, 0, FRIDAY, FRIDAY),
        ("meta_coverage/valuation/2024.parquet", 2, 2, 2, 0, TUESDAY, WEDNESDAY),
        ("status/no_data.parquet", 1, 1, 1, 1, FRIDAY, FRIDAY),
        ("status/suspect.parquet", 0, 0, 0, 0, None, None),
    ]
    assert pq.read_table(
        output_dir / "meta_coverage/valuation/2024.parquet"
    ).to_pylist() == [
        {"date": datetime(2024, 1, 2), "symbol": B, "partition": "valuation"},
        {"date": datetime(2024, 1, 3), "symbol": A, "partition": "valuation"},
    ]
    suspects = pq.read_table(output_dir / "status/suspect.parquet")
    assert (
        suspects.column_names == "date symbol attempts status reason last_seen".split()
    )

    import_yearly_files(warehouse, "valuation", f"{output_dir}/meta/valuation")
    assert collect_sorted_rows(warehouse.read("valuation")) == collect_sorted_rows(
        snapshot.rows("valuation")
    )
    assert get_file_mtimes(snapshot.folder) == mtimes_before
    with pytest.raises(FileExistsError):
        export_snapshot(snapshot, str(output_dir))
