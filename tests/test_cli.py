"""End-to-end CLI tests covering the lifecycle of a small warehouse."""

import json
import signal
from datetime import date

import pyarrow.parquet as pq
import pytest

from panelkeeper.cli import main
from panelkeeper.schemas import dataset_schema
from panelkeeper.sources.year_table import YearTable
from tests.market import (
    FRIDAY,
    NOW,
    TUESDAY,
    WEDNESDAY,
    A,
    read_keys_by_file,
    write_rows,
)

LATER_DATE = date(2026, 1, 21)


@pytest.fixture
def run(spark, market, tmp_path, capsys):
    """Provide a function that runs a CLI command and returns its exit code and JSON report."""
    market.withhold("bar", FRIDAY, A)
    market.add("panel_store", dataset="etf", date=FRIDAY, symbol="SHSE.510300")
    market.add("panel_store", dataset="etf", date=LATER_DATE, symbol="SHSE.510300")
    market.add("trading_days", date=TUESDAY)
    market.add("coverage", dataset="bar", date=FRIDAY.replace(year=2020), symbol=A)
    data_dir = market.write(tmp_path / "data")
    placeholders = {
        "W": f"--warehouse {data_dir}/warehouse",
        "F": f"--feeds {data_dir}",
        "T": f"--as-of {NOW.isoformat()}",
        "data": data_dir,
        "tmp": tmp_path,
    }

    def run_command(command: str):
        exit_code = main(command.format(**placeholders).split())
        return exit_code, json.loads(capsys.readouterr().out)

    return run_command


def test_warehouse_passes_acceptance_after_sync_and_rebuild(run, tmp_path):
    run("import-snapshot {W} --source {data}")
    exit_code, violations = run("accept {W} {F} {T}")
    assert (exit_code, violations["missing_cells"], violations["stale_years"]) == (
        1,
        27,
        1,
    )

    _, (report,) = run("sync-panels {W} {F} {T} --max-days 1")
    assert (report["last_day"], report["filled_rows"], report["no_data"]) == (
        str(FRIDAY),
        9,
        1,
    )
    _, overview = run("overview {W} {F} {T}")
    assert (
        overview["families"]["missing_pairs"],
        overview["stock"]["missing_cells"],
    ) == (6, 8)
    _, preview = run("rebuild {W} {F} {T} --dry-run --compare")
    assert preview["stale_years"] == ["bar/2020"]

    assert run("recover {W} {F} {T}")[1]["new_rows"] == 18
    assert run("accept {W} {F} {T}")[0] == 0
    assert run("export {W} {F} --output {tmp}/wide")[1] == {"rows": 9}

    run(f"extract bar {{W}} --start {TUESDAY} --symbols {A} --output {{tmp}}/own")
    assert pq.read_table(tmp_path / "own")["symbol"].to_pylist() == [A, A]

    assert run("compact {W} --dry-run") == (0, [])
    manifest = run("handover {W} --output {tmp}/delivery")[1]
    assert sum(entry["row_count"] for entry in manifest) == 2 * 27 + 1

    run("query symbol_freshness --data {data} {T} --output {tmp}/fresh")
    assert sorted(pq.read_table(tmp_path / "fresh")["priced_days"].to_pylist()) == [
        2,
        3,
        3,
    ]


def test_import_package_updates_replica(run, tmp_path):
    with pytest.raises(SystemExit, match="would empty the copy"):
        run("package {W} --copy {tmp}/copy --output {tmp}/package")
    store_file = tmp_path / "data/warehouse/store/bar/year=2023/0.parquet"
    write_rows(store_file, [{"date": FRIDAY, "symbol": A}], dataset_schema("bar"))

    _, change_summary = run("package {W} --copy {tmp}/copy --output {tmp}/package")
    run("import-package --warehouse {tmp}/copy --source {tmp}/package")

    assert change_summary == [
        {"dataset": "bar", "change": "insert", "keys": 1, "erased": 0}
    ]
    assert read_keys_by_file(tmp_path / "copy") == [[(FRIDAY, A)]] * 2


def test_bar_sync_and_ledger_maintenance(run):
    _, (report,) = run("sync-bars {W} {F} {T} --end 2023-12-31")
    assert (report["checked_days"], report["filled_rows"], report["failed"]) == (
        1,
        2,
        1,
    )
    assert run("audit {W} {F} {T}")[1]["flagged_days"] == []
    assert run("expire {W}")[1] == {"resolved_suspects": 0, "expired_absences": 0}


def test_rebuild_requires_feeds_unless_audit_is_disabled(run):
    assert run("rebuild {W} --no-audit")[1]["is_empty"]
    with pytest.raises(SystemExit, match="--feeds"):
        run("rebuild {W}")


def test_stream_processes_available_data_and_stops(run, tmp_path):
    assert run("stream changes {F} --state {tmp}/state") == (0, {"last_batch": 0})
    assert (tmp_path / "state" / "changes" / "batch=0").is_dir()


@pytest.mark.parametrize(
    ("query", "column", "expected"),
    [
        ("scan_asset_bars", "date", [FRIDAY, LATER_DATE]),
        ("scan_asset_bars --start 2026-01-20 --end 2026-01-30", "date", [LATER_DATE]),
        ("ingest_calendar --start 2024-01-01", "date", [TUESDAY, WEDNESDAY]),
        ("ingest_calendar --as-of 2024-01-03T17:59", "settled", [False, True, True]),
        ("ingest_calendar --end 2023-01-01", "date", []),
        ("expected_grid --start 2024-01-02 --end 2024-01-02", "date", [TUESDAY] * 3),
        ("universe_on_date --set day=2009-12-31", "symbol", []),
    ],
)
def test_query_applies_options(run, tmp_path, query, column, expected):
    run(f"query {query} --data {{data}} --output {{tmp}}/result")
    assert sorted(pq.read_table(tmp_path / "result")[column].to_pylist()) == expected


@pytest.mark.parametrize(
    ("line", "message"),
    [
        (
            "query prev_close --data {data} --output {tmp}/o --start 2024-01-01",
            "for --start",
        ),
        ("query scan_panel --data {data} --output {tmp}/o {T}", "no use for --as-of"),
        (
            "query scan_panel --data {data} --output {tmp}/o --set board=star",
            "family, exchange",
        ),
        ("stream changes {F} --state {tmp}/state --end 2024-01-01", "no use for --end"),
        ("rebuild {W} --no-audit {T}", "no use for --as-of"),
    ],
)
def test_rejects_inapplicable_options(run, line, message):
    with pytest.raises(SystemExit, match=message):
        run(line)


def test_repeated_bar_sync_journals_every_run(run, tmp_path):
    _, reports = run(
        "sync-bars {W} {F} {T} --end 2023-12-31 --repeat --journal {tmp}/journal"
    )
    assert [report["failed"] for report in reports] == [1, 1, 1, 0]
    assert pq.read_table(tmp_path / "journal").num_rows == 5


def test_sigterm_stops_rebuild_between_year_partitions(run, monkeypatch):
    def overwrite_and_signal(*args):
        original_overwrite(*args)
        signal.raise_signal(signal.SIGTERM)

    run("import-snapshot {W} --source {data}")
    original_overwrite = YearTable.overwrite
    monkeypatch.setattr(YearTable, "overwrite", overwrite_and_signal)
    assert run("rebuild {W} --no-audit --datasets etf")[1]["stopped"]
