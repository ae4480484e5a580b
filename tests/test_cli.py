import json
import shutil

import pytest

from tallyworks import cli
from tallyworks.plans.rentals import restore
from tallyworks.plans.rides.duckdb_sql import DRIVER_STATISTICS_REFRESH
from tallyworks.plans.sales.extraction import ExtractionError
from tallyworks.sources.catalog import read_table
from tallyworks.sources.table import Table
from tallyworks.streaming.rides import distance_table
from tests.fake_service import TOKEN, make_fake_service, list_file_names, make_sale
from tests.support import assert_matches_sql

GOOD_DAY = "2022-08-01"
BAD_DAY = "2022-08-02"
OUTAGE = "2022-08-03"


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Run a CLI command in the test Spark session and return its exit status and output lines."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda command: (
        cli.main(command.split()),
        capsys.readouterr().out.splitlines(),
    )


def test_sales_jobs_print_report_and_exit_nonzero_for_failed_days(
    run, tmp_path, monkeypatch
):
    service = make_fake_service(
        {
            GOOD_DAY: [[make_sale()]],
            BAD_DAY: [[make_sale(price=2**40)]],
            OUTAGE: [(503, None)],
        }
    )
    monkeypatch.setattr(cli, "HttpSalesService", lambda url, connections: service)
    monkeypatch.setenv("AUTH_TOKEN", TOKEN)

    status, lines = run(f"load --url unused --base-dir {tmp_path} --dates {GOOD_DAY}")
    assert (status, json.loads(lines[0])["outcome"]) == (0, "staged")
    assert (
        run(
            f"extract --url unused --raw-dir {tmp_path}/raw --dates {BAD_DAY} {OUTAGE}"
        )[0]
        == 1
    )

    stage_command = f"stage --raw-dir {tmp_path}/raw --staging-dir {tmp_path}/stg"
    status, lines = run(stage_command)
    assert (status, json.loads(lines[1])["first_fault"]["reason"]) == (
        1,
        "out_of_range",
    )
    widened_schema = {
        "type": "record",
        "name": "Wide",
        "fields": [{"name": "price", "type": "long"}],
    }
    (tmp_path / "wide.avsc").write_text(json.dumps(widened_schema))
    assert (
        run(f"{stage_command} --dates {BAD_DAY} --schema {tmp_path}/wide.avsc")[0] == 0
    )
    assert list_file_names(tmp_path / "stg" / "sales") == [GOOD_DAY, BAD_DAY]


def test_partially_extracted_day_is_reported_as_failure(run, tmp_path, monkeypatch):
    service = make_fake_service({BAD_DAY: [[make_sale()], "[{"]})
    monkeypatch.setattr(cli, "HttpSalesService", lambda url, connections: service)
    monkeypatch.setenv("AUTH_TOKEN", TOKEN)
    load_command = f"load --url unused --base-dir {tmp_path} --dates {BAD_DAY}"
    with pytest.raises(ExtractionError):
        run(f"{load_command} --on-error fail")
    status, lines = run(load_command)
    assert (status, json.loads(lines[0])["stop_reason"]) == (1, "bad_json")
    assert (
        run(f"extract --url unused --raw-dir {tmp_path}/raw --dates {BAD_DAY}")[0] == 1
    )
    assert (
        run(f"fetch --url unused --date {BAD_DAY} --target-dir {tmp_path}/pages")[0]
        == 1
    )

    convert_command = (
        f"convert --source-dir {tmp_path}/pages --target-dir {tmp_path}/avro"
    )
    assert (run(convert_command)[0], list_file_names(tmp_path / "avro")) == (
        0,
        [f"sales_{BAD_DAY}_1.avro"],
    )
    (tmp_path / "pages" / "empty.json").touch()
    assert run(convert_command)[0] == 1


def test_periodic_refresh_continues_after_failed_cycle(
    spark, run, awkward_dir, tmp_path, monkeypatch
):
    sleep_calls = []

    def fake_sleep(seconds):
        sleep_calls.append(seconds)
        if len(sleep_calls) == 2:
            raise KeyboardInterrupt
        shutil.copy(f"{awkward_dir}/rides.parquet", tmp_path)

    monkeypatch.setattr(cli, "sleep", fake_sleep)
    with pytest.raises(KeyboardInterrupt):
        run(
            f"refresh --rides {tmp_path}/rides.parquet --store-dir {tmp_path}/store --every"
        )
    assert sleep_calls == [60, 60]
    assert_matches_sql(
        Table(spark, f"{tmp_path}/store/driver_statistics").read(),
        DRIVER_STATISTICS_REFRESH,
        awkward_dir,
    )


def test_follow_once_processes_available_rides(spark, run, awkward_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{awkward_dir}/rides.parquet", tmp_path / "inbox")
    run(
        f"follow --rides {tmp_path}/inbox --table-dir {tmp_path}/totals --checkpoint-dir {tmp_path}/progress --once"
    )
    assert_matches_sql(
        distance_table(spark, f"{tmp_path}/totals").read(),
        DRIVER_STATISTICS_REFRESH,
        awkward_dir,
    )


def test_restore_reports_every_foreign_key_and_writes_queryable_tables(
    spark, run, awkward_dir, tmp_path
):
    tables = {name: read_table(spark, awkward_dir, name) for name in restore.TABLES}
    restore.export_database(spark, tables, f"{tmp_path}/export")
    status, lines = run(
        f"restore --export-dir {tmp_path}/export --tables-dir {tmp_path}/tables"
    )
    assert (status, [json.loads(line)["foreign_key"] for line in lines]) == (
        0,
        sorted(restore.FOREIGN_KEYS),
    )

    cli.main(
        [
            "sql",
            "SELECT * FROM customer",
            "--data-dir",
            f"{tmp_path}/tables",
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == tables["renter"].count()


def test_query_accepts_parameters_and_writes_result(spark, run, sample_dir, tmp_path):
    query_command = f"query top_actors_in_category --data-dir {sample_dir}"
    assert (
        run(
            f"{query_command} --set category=N% --set limit=7 --output {tmp_path}/result"
        )[0]
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 7
    with pytest.raises(SystemExit, match="category, limit"):
        run(f"{query_command} --set colour=red")


def test_invalid_argument_is_reported_without_traceback(run, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        run(f"stage --raw-dir {tmp_path} --staging-dir {tmp_path}/inside")
    assert "folders overlap" in capsys.readouterr().err
