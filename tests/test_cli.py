import os
import subprocess
import sys
from pathlib import Path

import pytest

import ridemill
from ridemill import cli
from ridemill.errors import MissingTableError, SettingsError
from ridemill.plans.database_load import create_embedded_database
from ridemill.sources.scratch import new_scratch_name
from tests.rows import raw_trip, raw_trips, values, write_file


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner with the source and tables configured through environment variables."""
    source = write_file(
        tmp_path / "raw" / "a.parquet", [*raw_trips(4), raw_trip(minutes=0)]
    )
    monkeypatch.setenv("RIDEMILL_SOURCE", source)
    monkeypatch.setenv("RIDEMILL_NAMESPACE", new_scratch_name())
    monkeypatch.setenv("RIDEMILL_LOCATION", str(tmp_path / "tables"))
    monkeypatch.setenv("RIDEMILL_FACT_TABLE", "facts")
    return lambda command: cli.run(spark, command.split())


@pytest.mark.parametrize(
    "command",
    [
        "load",
        "load-in-batches --name january --batches 2",
        "load-with-quarantine --name january",
    ],
)
def test_load_commands_populate_configured_table(run, tmp_path, command):
    with pytest.raises(MissingTableError, match="facts"):
        run(command)
    assert (
        sum(report.rows_inserted for report in run(f"{command} --create-tables")) == 4
    )
    assert list((tmp_path / "tables" / "facts").rglob("*.parquet"))


def test_reporting_and_maintenance_after_streaming_load(run, tmp_path):
    with pytest.raises(MissingTableError):
        run("dashboard")
    run(
        f"stream --create-tables --source {tmp_path}/raw --checkpoint {tmp_path}/progress"
    )
    assert values(run("status")[0], "source_rows", "fact_rows") == [(5, 4)]
    assert values(run("dashboard --hours 8 15 --license RH0101")[0], "trips") == [2]
    date_args = "--start-date 2026-01-06 --end-date 2026-01-06"
    assert values(
        run(f"report daily_metrics {date_args} --csv {tmp_path}/out")[0], "trips"
    ) == [1]
    assert run("recover")[0].isEmpty() and run("recover --dry-run")[0].isEmpty()
    assert sum(values(run("compact --into compacted")[0], "trips")) == 4
    run("dashboard")
    assert len(run("unused-folders --min-days 0")) == 1


def test_row_batch_load_can_be_compacted_and_rolled_back(run):
    assert values(
        run("load-row-batches --create-tables --batch-rows 3")[0], "rows_kept"
    ) == [3, 1]
    assert run("compact-dates --max-small-files 0")[0].count() == 2
    assert values(run("undo 2000-01-01 3000-01-01")[0], "trips") == [3, 1]
    assert values(run("dashboard")[0], "trips") == [0]


def test_delivery_can_be_inspected_and_loaded_into_database(spark, run, tmp_path):
    assert [result.count() for result in run("inspect")] == [1, 5, 8]
    db_args = f"--url {create_embedded_database(spark).url}"
    with pytest.raises(MissingTableError):
        run(f"dashboard {db_args}")
    (report,) = run(f"load-database --create-tables {db_args}")
    assert report.rows_inserted == 4
    date_args = "--start-date 2026-01-05 --end-date 2026-01-05"
    assert values(run(f"report kpis {date_args} {db_args}")[0], "trips") == [3]
    assert [result.count() for result in run(f"status {db_args}")] == [1, 1, 4]
    kpis, status, filters = run(f"dashboard {date_args} {db_args} --csv {tmp_path}/out")
    assert (values(kpis, "trips"), values(status, "fact_rows"), filters.count()) == (
        [3],
        [4],
        1,
    )
    assert len(list(tmp_path.glob("out/*/*.csv"))) == 2


def test_named_queries_can_be_listed_and_exported(run, data_dir, tmp_path):
    assert any(line.startswith("peak_hours: ") for line in run("query"))
    (export,) = run(
        f"query peak_hours --data-dir {data_dir} --output {tmp_path}/out --format json"
    )
    assert export.count() == 24
    with pytest.raises(SettingsError):
        run(f"query unknown --data-dir {data_dir}")


def test_tables_persist_across_processes(tmp_path):
    environment = os.environ | {
        "PYTHONPATH": str(Path(ridemill.__file__).parents[1]),
        "SPARK_SUBMIT_OPTS": "-XX:TieredStopAtLevel=1",
    }

    def run_load(num_trips: int) -> str:
        source = write_file(tmp_path / f"{num_trips}.parquet", raw_trips(num_trips))
        command = [
            sys.executable,
            "-m",
            "ridemill",
            "load",
            "--create-tables",
            "--source",
            source,
        ]
        result = subprocess.run(
            command,
            cwd=tmp_path,
            env=environment,
            capture_output=True,
            text=True,
            timeout=300,
        )
        assert result.returncode == 0, result.stderr
        return result.stdout

    assert "read 3, kept 3, inserted 3" in run_load(3)
    assert "read 5, kept 5, inserted 2" in run_load(5)
