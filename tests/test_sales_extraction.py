import io
import json
import logging
import urllib.error
import urllib.request
from datetime import date

import pytest

from tallyworks.plans.sales.daily_load import load_days
from tallyworks.plans.sales.extraction import (
    ExtractionError,
    find_changed_days,
    extract,
)
from tallyworks.plans.sales.staging import read_raw
from tallyworks.sources.location import Location
from tallyworks.sources.sales_service import RecordedSalesService, http_get
from tests.fake_service import TOKEN, make_fake_service, list_file_names, make_sale
from tests.support import collect_sorted_rows

DAY, OTHER_DAY = "2022-08-09", "2022-08-10"


def run(spark, raw_dir, pages_by_day, **options):
    report_df = extract(
        spark,
        make_fake_service(pages_by_day),
        list(pages_by_day),
        str(raw_dir),
        token=TOKEN,
        **options,
    )
    return [row[1:] for row in collect_sorted_rows(report_df)]


def test_pages_are_saved_verbatim_by_date_and_page_number(spark, tmp_path):
    bodies = [
        '[\r\n {"client": "Zoë\\u00e9", "extra": 1.50}, 7, 7 ]\n',
        '{"not": "an array"}',
    ]
    assert run(spark, tmp_path, {DAY: [*bodies, "[]", [make_sale()]]}) == [
        (2, 3, "empty", True)
    ]
    partition_dir = tmp_path / "sales" / DAY
    assert list_file_names(partition_dir) == [
        f"sales_{DAY}_1.json",
        f"sales_{DAY}_2.json",
    ]
    assert [
        (partition_dir / name).read_bytes().decode()
        for name in list_file_names(partition_dir)
    ] == bodies


def test_pagination_uses_growing_windows_without_duplicate_requests(spark, tmp_path):
    (calls_dir := tmp_path / "calls").mkdir()
    service = make_fake_service(
        {DAY: [[make_sale(price=n)] for n in range(20)], OTHER_DAY: [[make_sale()]]},
        calls_dir,
    )
    report_df = extract(
        spark, service, [DAY, OTHER_DAY], str(tmp_path / "raw"), token=TOKEN
    )
    assert [row[1:4] for row in collect_sorted_rows(report_df)] == [
        (20, 20, "missing"),
        (1, 1, "missing"),
    ]
    expected = [(DAY, page) for page in range(1, 33)] + [
        (OTHER_DAY, page) for page in range(1, 5)
    ]
    urls = [
        f"https://sales.example/sales?date={day}&page={page}" for day, page in expected
    ]
    assert sorted(call.read_text() for call in calls_dir.iterdir()) == sorted(urls)


def test_failed_page_is_retried_and_earlier_pages_are_preserved(
    spark, tmp_path, caplog
):
    (calls_dir := tmp_path / "calls").mkdir()
    service = make_fake_service(
        {DAY: [[make_sale()], (500, None), [make_sale()]]}, calls_dir, attempts=3
    )
    with caplog.at_level(logging.INFO):
        report_df = extract(spark, service, DAY, str(tmp_path), token=TOKEN)
    assert collect_sorted_rows(report_df) == [(date(2022, 8, 9), 1, 1, "error", True)]
    assert sum(call.read_text().endswith("page=2") for call in calls_dir.iterdir()) == 3
    assert "stopped at page 2" in caplog.text and TOKEN not in caplog.text


def test_reload_overwrites_requested_partitions_and_preserves_data_on_outage(
    spark, tmp_path
):
    smaller_day, empty_day, failed_day, untouched_day = (
        f"2022-08-0{day}" for day in range(1, 5)
    )
    run(
        spark,
        tmp_path,
        {
            day: [[make_sale()], [make_sale()]]
            for day in (smaller_day, empty_day, failed_day, untouched_day)
        },
    )
    (tmp_path / "sales" / smaller_day / "stale.json").write_text("[]")
    stat_before = (tmp_path / "sales" / untouched_day).stat()

    report_rows = run(
        spark,
        tmp_path,
        {smaller_day: [[make_sale("Bo")]], empty_day: [], failed_day: [(None, None)]},
    )
    assert report_rows == [
        (1, 1, "missing", True),
        (0, 0, "missing", True),
        (0, 0, "error", False),
    ]
    assert [
        len(list_file_names(tmp_path / "sales" / day))
        for day in (smaller_day, empty_day, failed_day, untouched_day)
    ] == [1, 0, 2, 2]
    assert (
        tmp_path / "sales" / untouched_day
    ).stat().st_mtime_ns == stat_before.st_mtime_ns
    assert len(list(tmp_path.glob(f"_superseded/*/{smaller_day}/stale.json"))) == 1
    assert list_file_names(tmp_path / "_drafts") == []


def test_on_error_fail_leaves_all_partitions_unchanged(spark, tmp_path):
    run(spark, tmp_path, {DAY: [[make_sale()], [make_sale()]]})
    with pytest.raises(ExtractionError, match=DAY):
        run(
            spark,
            tmp_path,
            {DAY: [[make_sale()], "[{"], OTHER_DAY: [[make_sale()]]},
            on_error="fail",
        )
    assert (
        list_file_names(tmp_path / "sales") == [DAY]
        and len(list_file_names(tmp_path / "sales" / DAY)) == 2
    )


def test_failed_partition_swap_is_rolled_back(spark, tmp_path, monkeypatch):
    run(spark, tmp_path, {DAY: [[make_sale("before")]]})
    original_move_to = Location.move_to

    def fail_on_draft_move(source, target):
        if "_drafts" in source.uri:
            raise OSError("disk full")
        original_move_to(source, target)

    monkeypatch.setattr(Location, "move_to", fail_on_draft_move)
    with pytest.raises(OSError, match="disk full"):
        run(spark, tmp_path, {DAY: [[make_sale("after")]]})
    assert json.loads(
        (tmp_path / "sales" / DAY / f"sales_{DAY}_1.json").read_text()
    ) == [make_sale("before")]


def test_partition_is_readable_after_interrupted_swap_and_restored_on_next_run(
    spark, tmp_path
):
    run(spark, tmp_path, {DAY: [[make_sale()]]})
    (tmp_path / "_swapping" / "sales").mkdir(parents=True)
    (tmp_path / "sales" / DAY).rename(tmp_path / "_swapping" / "sales" / DAY)
    assert read_raw(spark, str(tmp_path)).count() == 1
    run(spark, tmp_path, {OTHER_DAY: []})
    assert list_file_names(tmp_path / "sales" / DAY) == [f"sales_{DAY}_1.json"]


@pytest.mark.parametrize(
    "days",
    [None, [], "", "2022-8-9", "20220809", "2022-02-30", ["../2022-08-09"], [None]],
)
def test_missing_and_malformed_dates_are_rejected(spark, tmp_path, days):
    with pytest.raises(ValueError):
        extract(spark, make_fake_service({}), days, str(tmp_path), token=TOKEN)
    assert list_file_names(tmp_path) == []


@pytest.mark.parametrize("folder", [None, "", " "])
@pytest.mark.parametrize("job", [extract, load_days])
def test_missing_output_path_is_rejected(spark, job, folder):
    with pytest.raises(ValueError, match="path is required"):
        job(spark, make_fake_service({}), DAY, folder, token=TOKEN)


def test_token_is_required_and_falls_back_to_env_var(spark, tmp_path, monkeypatch):
    service = make_fake_service({DAY: [[make_sale()]]})
    monkeypatch.delenv("AUTH_TOKEN", raising=False)
    with pytest.raises(PermissionError, match="AUTH_TOKEN"):
        extract(spark, service, DAY, str(tmp_path))
    with pytest.raises(PermissionError) as exc_info:
        extract(spark, service, DAY, str(tmp_path), token=f"{TOKEN}\nmore")
    assert TOKEN not in str(exc_info.value)
    monkeypatch.setenv("AUTH_TOKEN", TOKEN)
    assert extract(spark, service, DAY, str(tmp_path)).first().pages_saved == 1


def test_recorded_service_returns_latest_response_and_validates_token(frame):
    day = date(2022, 8, 9)
    feed_df = frame(
        "sale_feed",
        [
            (1, day, 1, 500, None),
            (2, day, 1, 200, "[1]"),
            (3, date(2022, 8, 1), 1, None, None),
        ],
    )
    requests_df = frame("sale_date date, page int", [(day, 1), (day, 2)])
    service = RecordedSalesService(feed_df, TOKEN)
    assert collect_sorted_rows(service.fetch(requests_df, TOKEN)) == [
        (day, 1, 200, "[1]"),
        (day, 2, 404, None),
    ]
    assert collect_sorted_rows(service.fetch(requests_df, "other")) == [
        (day, 1, 401, None),
        (day, 2, 401, None),
    ]
    assert TOKEN not in repr(service)
    assert find_changed_days(feed_df) == [day]


def test_http_get_sends_token_and_maps_errors_to_responses(monkeypatch):
    class FakeResponse(io.BytesIO):
        status = 200

    outcomes = [
        FakeResponse("[é]".encode()),
        FakeResponse(b"\xff"),
        urllib.error.HTTPError("", 429, "", {}, None),
        TimeoutError(),
    ]

    def fake_urlopen(request, timeout):
        assert (request.unredirected_hdrs, request.headers, timeout) == (
            {"Authorization": TOKEN},
            {},
            5,
        )
        if isinstance(outcome := outcomes.pop(0), Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    responses = [http_get("https://sales.example/sales", TOKEN, 5) for _ in range(4)]
    assert responses == [(200, "[é]"), (200, None), (429, None), (None, None)]


def test_daily_load_reports_each_outcome_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    valid_day = "2022-08-01"
    invalid_day = "2022-08-02"
    empty_day = "2022-08-03"
    pages_by_day = {
        valid_day: [[make_sale(price=2), make_sale(price=2)], [make_sale(price=3)]],
        invalid_day: [[make_sale()], [make_sale(price="5")]],
        empty_day: [],
    }

    def run_daily_load():
        return [
            row[1:]
            for row in collect_sorted_rows(
                load_days(
                    spark,
                    make_fake_service(pages_by_day),
                    list(pages_by_day),
                    str(tmp_path),
                    token=TOKEN,
                )
            )
        ]

    def interrupt_before_last_day(source, target, original_move_to=Location.move_to):
        if target.uri.endswith(f"stg/sales/{empty_day}"):
            raise KeyboardInterrupt
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "move_to", interrupt_before_last_day)
        run_daily_load()
    assert {path.parent for path in tmp_path.glob("stg/**/*.avro")} == {
        tmp_path / "stg" / "sales" / valid_day
    }

    expected = [
        ("staged", True, "missing", 2, 2, 3, 7),
        ("failed", True, "missing", 2, 0, 0, 0),
        ("no_data", True, "missing", 0, 0, 0, 0),
    ]
    assert run_daily_load() == expected
    assert run_daily_load() == expected
    assert list_file_names(tmp_path / "stg" / "sales") == [valid_day, empty_day]
    assert list_file_names(tmp_path / "stg" / "sales" / valid_day) == [
        f"sales_{valid_day}_1.avro",
        f"sales_{valid_day}_2.avro",
    ]
    assert len(list_file_names(tmp_path / "raw" / "sales" / invalid_day)) == 2
