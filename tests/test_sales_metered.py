import json
from datetime import date

import pytest

from tallyworks.plans.sales.extraction import extract
from tallyworks.plans.sales.metered import (
    extract_metered,
    classify_response,
    download_day_pages,
)
from tests.fake_service import TOKEN, make_fake_service, list_file_names, make_sale
from tests.support import collect_sorted_rows

LONG = "2022-08-01"
SHORT = "2022-08-02"
OUTAGE = "2022-08-03"


@pytest.fixture
def calls(tmp_path):
    (tmp_path / "calls").mkdir()
    return tmp_path / "calls"


def test_requests_per_day_equal_saved_pages_plus_one(spark, tmp_path, calls):
    pages_by_day = {
        LONG: [[make_sale(price=price)] for price in range(16)],
        SHORT: [" [1 ]\n", "{}", [make_sale()]],
        OUTAGE: [(503, None), [make_sale()]],
    }
    targets = {day: tmp_path / f"any name {day[-1]}" for day in pages_by_day}
    for target_dir in targets.values():
        target_dir.mkdir()
        (target_dir / "stale.json").write_text("[]")

    report_df = extract_metered(
        spark, make_fake_service(pages_by_day, calls), targets, token=TOKEN
    )
    assert [row[1:] for row in collect_sorted_rows(report_df)[15:]] == [
        (16, 200, "saved", f"sales_{LONG}_16.json"),
        (17, 404, "missing", None),
        (1, 200, "saved", f"sales_{SHORT}_1.json"),
        (2, 200, "empty", None),
        (1, 503, "error", None),
    ]
    assert report_df.count() == len(list_file_names(calls)) == 17 + 2 + 1
    assert [len(list_file_names(target_dir)) for target_dir in targets.values()] == [
        16,
        1,
        1,
    ]
    assert (targets[SHORT] / f"sales_{SHORT}_1.json").read_text() == " [1 ]\n"
    assert list_file_names(targets[OUTAGE]) == ["stale.json"]


def test_retried_task_does_not_refetch_saved_responses(tmp_path):
    requested_pages = []

    def fetch_page(page):
        requested_pages.append(page)
        if requested_pages == [1, 2, 3]:
            raise ConnectionAbortedError
        return (200, json.dumps([make_sale()])) if page < 5 else (404, None)

    with pytest.raises(ConnectionAbortedError):
        download_day_pages(date(2022, 8, 1), fetch_page, f"file:{tmp_path}")
    for _ in range(2):
        assert (
            download_day_pages(date(2022, 8, 1), fetch_page, f"file:{tmp_path}")[
                "last_page"
            ]
            == 5
        )
    assert requested_pages == [1, 2, 3, 3, 4, 5]


@pytest.mark.parametrize(
    ("outcome", "bodies"),
    [
        ("saved", ["[0]", '{"a": null}', "true", '" "', "7" * 5000]),
        ("empty", ["[ ]", "{}", '""', "null", "false", "-0.0e5"]),
        ("bad_json", [None, "", "NaN", "[-Infinity]", "[1] 2", "[1,]", "'a'"]),
    ],
)
def test_classify_response_returns_expected_outcome(outcome, bodies):
    assert {classify_response(200, body) for body in bodies} == {outcome}


@pytest.mark.parametrize(
    "targets", [{}, None, {"2022-8-1": "a"}, {LONG: ""}, {LONG: "a", SHORT: "a/b"}]
)
def test_malformed_arguments_are_rejected_before_any_request(spark, calls, targets):
    with pytest.raises(ValueError):
        extract_metered(spark, make_fake_service({}, calls), targets, token=TOKEN)
    assert list_file_names(calls) == []


def test_fixed_window_of_one_fetches_one_page_at_a_time(spark, tmp_path, calls):
    service = make_fake_service(
        {LONG: [[make_sale()]] * 2}, calls, first_window=1, window_growth=1
    )
    assert (
        extract(spark, service, LONG, str(tmp_path), token=TOKEN).first().pages_saved
        == 2
    )
    assert len(list_file_names(calls)) == 3
