"""Array-level validation always gives the same result as validating each element."""

import json

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType

from tallyworks.functions import json_values as J
from tallyworks.functions.records import RecordSchema
from tallyworks.plans.sales.conversion import validate_files
from tallyworks.plans.sales.pages import SALE_SCHEMA
from tests.fake_service import make_sale
from tests.support import collect_sorted_rows

ORDER = RecordSchema(
    {
        "type": "record",
        "name": "Order",
        "fields": [
            {"name": "client", "type": ["null", "string"], "default": None},
            {"name": "product", "type": ["string", "null"], "default": "unknown"},
            {"name": "price", "type": "long"},
            {"name": "paid", "type": ["null", "boolean"]},
        ],
    }
)


def generate_malformed_pages():
    """Return synthetic page bodies that are deliberately malformed."""
    valid_json = json.dumps(make_sale())
    values = [
        '"5"',
        '""',
        '"\\ud800é"',
        "5",
        "-0",
        "5.0",
        "5e0",
        "true",
        "null",
        "[5]",
        "{}",
    ]
    values += [
        str(2**31),
        str(2**63),
        '{"client": "a", "price": 1}',
        '{"a": {"client": 1}}',
    ]
    elements = [
        "null",
        "7",
        "{}",
        f"[{valid_json}]",
        valid_json.replace("price", "Price"),
    ]
    for key in (
        "client",
        "product",
        "price",
        "paid",
        "a",
        "refused",
        "a`, client: STRING",
    ):
        without_key = json.dumps(
            {name: value for name, value in make_sale().items() if name != key}
        )
        elements.append(without_key)
        for value in values:
            member = f'"{key}": {value}'
            elements += [
                f"{{{member}, {valid_json[1:]}",
                f"{valid_json[:-1]}, {member}}}",
            ]
    pages = [
        page
        for item in elements
        for page in (f"[{item}]", f"[{valid_json}, {item}, {valid_json}]")
    ]
    return [
        *pages,
        None,
        "",
        "[]",
        valid_json,
        f"[{valid_json}] []",
        f'[{valid_json}], "a": 1',
        f"[{valid_json}",
    ]


@pytest.mark.parametrize("schema", [SALE_SCHEMA, ORDER])
def test_valid_pages_use_array_level_conversion(frame, schema):
    extra_fields = [{}, {"note": 1.5}, {"meta": {"tags": ["a"]}}]
    bodies = [
        (json.dumps([make_sale(price=3), make_sale(price=4, **extra)]),)
        for extra in extra_fields
    ]
    pages_df = J.with_document(frame("body string", bodies))
    records = schema.convert_plain(col("body"), col("document"))
    assert collect_sorted_rows(pages_df.select(records["price"])) == [([3, 4],)] * len(
        extra_fields
    )


@pytest.mark.parametrize("schema", [SALE_SCHEMA, ORDER])
def test_malformed_page_results_match_per_element_validation(
    frame, monkeypatch, schema
):
    pages_df = frame(
        "page int, body string", list(enumerate(generate_malformed_pages()))
    )
    actual = sorted(validate_files(pages_df, schema).drop("file_no").collect())
    null_array = lit(None).cast(ArrayType(schema.spark_type))
    monkeypatch.setattr(schema, "convert_plain", lambda *_: null_array)
    assert actual == sorted(validate_files(pages_df, schema).drop("file_no").collect())
