"""Check that small Avro files hold the right rows without needing a directory or task per file."""

import json
from datetime import date

import pytest

from tallyworks.plans.sales import conversion, staging
from tallyworks.plans.sales.pages import SALE_SCHEMA
from tallyworks.session import session_settings
from tallyworks.sources import avro
from tests.fake_service import make_sale
from tests.support import recorded_stages, collect_sorted_rows

# A mix of two common page lengths, a few rare lengths and empty pages.
PAGE_LENGTHS = [*[2, 3] * 40, 0, 1, 7, *[3, 2] * 30, 4, 0]
PAGES = {
    page: json.dumps([make_sale(price=10 * page + index) for index in range(length)])
    for page, length in enumerate(PAGE_LENGTHS)
}


@pytest.fixture
def part_folders(tmp_path, monkeypatch):
    """Record the directories under ``tmp_path`` where Spark writes part files."""
    part_dirs = set()
    original_name_parts = avro._name_parts

    def record_part_dirs(*args):
        part_dirs.update(part.parent for part in tmp_path.rglob("part-*.avro"))
        original_name_parts(*args)

    monkeypatch.setattr(avro, "_name_parts", record_part_dirs)
    return part_dirs


def build_expected_records(file_name_template):
    return sorted(
        (file_name_template.format(page), index + 1, 10 * page + index)
        for page, length in enumerate(PAGE_LENGTHS)
        for index in range(length)
    )


def convert_pages(spark, base_dir, pages):
    (base_dir / "in").mkdir()
    for page, body in pages.items():
        (base_dir / "in" / f"{page}.json").write_text(body)
    conversion.convert_folders(spark, {f"{base_dir}/in": f"{base_dir}/out"})
    return base_dir / "out"


def test_converted_files_with_common_record_count_share_directories(
    spark, tmp_path, part_folders
):
    output_dir = convert_pages(spark, tmp_path, PAGES)
    records = avro.read_avro_files(spark, [f"file:{output_dir}"], SALE_SCHEMA)
    assert {path.name for path in output_dir.iterdir()} == {
        f"{page}.avro" for page in PAGES
    }
    assert collect_sorted_rows(
        records.select("file_name", "record_no", "record.price")
    ) == build_expected_records("{}.avro")
    assert 0 < len(part_folders) < len(PAGES) / 2


def test_small_files_are_read_by_few_tasks(spark, tmp_path):
    output_dir = convert_pages(spark, tmp_path, {0: PAGES[0]})
    for page in range(1, 400):
        (output_dir / f"{page}.avro").write_bytes((output_dir / "0.avro").read_bytes())

    small_splits = session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"})
    with small_splits, recorded_stages(spark) as stages:
        records = avro.read_avro_files(spark, [f"file:{output_dir}"], SALE_SCHEMA)
        actual = collect_sorted_rows(records.select("record_no", "record.price"))
    assert actual == [(1, 0)] * 400 + [(2, 1)] * 400
    assert (
        max(stage.numTasks() for stage in stages)
        <= spark.sparkContext.defaultParallelism
    )


def test_export_splits_files_by_valid_record_count(
    spark, frame, tmp_path, part_folders
):
    day = date(2022, 8, 9)
    # Prepend synthetic elements that are not valid sale records.
    rows = [
        (day, page, json.dumps([7] * (page % 3) + json.loads(body)))
        for page, body in PAGES.items()
    ]
    staging.export_valid_records(
        frame("sale_date date, page int, body string", rows), str(tmp_path)
    )
    records = staging.read_staged(spark, str(tmp_path)).select(
        "file_name", "record_no", "price"
    )
    assert collect_sorted_rows(records) == build_expected_records(
        f"sales_{day}_{{}}.avro"
    )
    assert 0 < len(part_folders) < len(PAGES) / 2
