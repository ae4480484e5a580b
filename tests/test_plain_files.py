"""The convert-on-read fast path gives the same results as validating the file's text in Spark."""

import json

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType

from tallyworks.functions import json_values as J
from tallyworks.plans.sales import conversion
from tallyworks.plans.sales.pages import SALE_SCHEMA
from tallyworks.sources.named_files import list_folder_files, with_text
from tallyworks.sources.scratch import materialize
from tests.fake_service import make_sale
from tests.support import collect_sorted_rows
from tests.test_plain_records import ORDER, generate_malformed_pages


def odd_files():
    """Return synthetic malformed and edge-case file contents as bytes."""
    valid_page = json.dumps([make_sale("X")])
    edge_values = [
        "NaN",
        "-Infinity",
        "01",
        "1.",
        "+1",
        "1e999",
        "'a'",
        '"\t"',
        '"\\x"',
        "[1,]",
        "٣",
    ]
    edge_values += [
        '"\\u0000"',
        '"\\ud83d\\ude00"',
        '"\\udc00"',
        '"\\u+123"',
        '{"\\ud800": 1}',
    ]
    for offset in range(-3, 2):
        depth = J.MAX_DEPTH + offset
        edge_values += [
            "[" * depth + "]" * depth,
            json.dumps({"k" * (J.MAX_KEY + offset): 1}),
        ]
        edge_values += [prefix + "1" * (J.MAX_NUMBER + offset) for prefix in ("", "0.")]
    keys = ("extra", "client", "pric\\u0065")
    pages = [
        f'{valid_page[:-2]}, "{key}": {value}}}]'
        for key in keys
        for value in edge_values
    ]
    pages += [
        f"{padding}{valid_page}{padding}" for padding in (" \t\r\n", "\f", "\xa0", "\0")
    ]
    pages += [page for page in generate_malformed_pages() if page is not None]
    encoded_pages = [
        valid_page.encode(encoding) for encoding in ("utf-8-sig", "utf-16")
    ]
    return [
        *map(str.encode, pages),
        *encoded_pages,
        valid_page.encode().replace(b"X", b"\xff"),
    ]


@pytest.mark.parametrize("schema", [SALE_SCHEMA, ORDER])
def test_spark_parses_only_files_rejected_by_fast_path(
    spark, tmp_path, monkeypatch, schema
):
    pages = {
        "a": [make_sale("Zoë")],
        "b": [make_sale(meta={"tags": [1.5]})],
        "c": [],
        "d": [make_sale(price=5.0)],
    }
    (tmp_path / "in").mkdir()
    for name, records in pages.items():
        (tmp_path / "in" / f"{name}.json").write_text(json.dumps(records))
    parsed_files = []
    original_with_document = J.with_document

    def spy_with_document(files, **options):
        parsed_files.extend(
            collect_sorted_rows(files.filter("body IS NOT NULL").select("file_name"))
        )
        return original_with_document(files, **options)

    monkeypatch.setattr(J, "with_document", spy_with_document)
    report = conversion.convert_folders(
        spark, {f"{tmp_path}/in": f"{tmp_path}/out"}, schema
    )
    assert collect_sorted_rows(report.select("file_name", "records", "faults")) == [
        ("a.json", 1, 0),
        ("b.json", 1, 0),
        ("c.json", 0, 0),
        ("d.json", 0, 1),
    ]
    assert parsed_files == [("d.json",)]


@pytest.mark.parametrize("schema", [SALE_SCHEMA, ORDER])
def test_fast_path_matches_full_validation_on_edge_case_files(
    spark, tmp_path, monkeypatch, schema
):
    for i, content in enumerate(odd_files()):
        (tmp_path / f"{i}.json").write_bytes(content)
    listing_df = materialize(
        list_folder_files(spark, [f"file:{tmp_path}"], "json"), "odd-files"
    )
    actual = sorted(
        conversion.validate_listed_files(listing_df, schema).drop("file_no").collect()
    )
    null_records = lit(None).cast(ArrayType(schema.spark_type))
    monkeypatch.setattr(schema, "convert_plain", lambda *_: null_records)
    expected_df = conversion.validate_files(with_text(listing_df), schema)
    assert actual == sorted(expected_df.drop("file_no").collect())
