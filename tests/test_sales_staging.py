import json
import random
from datetime import date

import pytest

from tallyworks.functions.records import RecordSchema
from tallyworks.plans.sales import conversion
from tallyworks.plans.sales.pages import SALE_SCHEMA
from tallyworks.plans.sales.quality import quarantine
from tallyworks.plans.sales.staging import list_files, read_staged, scan_raw, stage
from tallyworks.session import session_settings
from tallyworks.sources.avro import AVRO_FORMAT
from tallyworks.sources.named_files import TaskFileSystem
from tallyworks.sources.table import Table
from tests.fake_service import list_file_names, make_sale
from tests.support import collect_rows, collect_sorted_rows

DAY, OTHER_DAY = "2022-08-09", "2022-08-10"


@pytest.fixture
def zones(tmp_path):
    return tmp_path / "raw zone", tmp_path / "stg"


def write_raw(base_dir, day, files):
    for name, content in files.items():
        path = base_dir / "sales" / day / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            content
            if isinstance(content, bytes)
            else json.dumps(content, indent=2).encode()
        )


def read_avro_header_schema(path):
    header = path.read_bytes().decode("latin-1")
    return json.JSONDecoder().raw_decode(header, header.index('{"type"'))[0]


def test_converts_each_json_file_to_avro_with_same_stem_and_exact_schema(spark, zones):
    raw, staging = zones
    records = [
        make_sale("Zoë", 999999, purchase_date="2022-01-01", extra=[1]),
        make_sale(price=0),
        make_sale(price=0),
    ]
    json_files = {
        "sales_2023-01-01_1.json": records,
        "a.b c+d%20=é.json": records,
        "none.json": [],
    }
    ignored_files = {
        "readme.txt": b"text",
        "data.csv": b"a,b",
        "LOUD.JSON": b"{",
        "nested/more.json": b"{",
        "k=v/more.json": b"{",
    }
    write_raw(raw, DAY, json_files | ignored_files)

    assert collect_sorted_rows(stage(spark, str(raw), str(staging))) == [
        (date(2022, 8, 9), True, 3, 6, 0, None)
    ]
    partition_dir = staging / "sales" / DAY
    assert list_file_names(partition_dir) == [
        "a.b c+d%20=é.avro",
        "none.avro",
        "sales_2023-01-01_1.avro",
    ]
    assert [
        row[1] for row in collect_sorted_rows(list_files(spark, str(staging), "avro"))
    ] == list_file_names(partition_dir)
    assert all(
        read_avro_header_schema(path) == json.loads(SALE_SCHEMA.json)
        for path in partition_dir.iterdir()
    )
    staged_df = spark.read.format(AVRO_FORMAT).load(
        str(partition_dir / "sales_2023-01-01_1.avro")
    )
    assert collect_rows(staged_df) == [tuple(record.values())[:4] for record in records]


def test_row_order_is_preserved_for_large_files_and_split_reads(spark, zones):
    raw, staging = zones
    prices_by_file = {
        f"{name}.json": random.Random(name).sample(range(10**6), 6000) for name in "abc"
    }
    write_raw(
        raw,
        DAY,
        {
            name: [make_sale(price=price) for price in prices]
            for name, prices in prices_by_file.items()
        },
    )
    stage(spark, str(raw), str(staging))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        staged_rows = collect_sorted_rows(
            read_staged(spark, str(staging)).select("file_name", "record_no", "price")
        )
    assert staged_rows == [
        (name.replace("json", "avro"), record_no, price)
        for name in prices_by_file
        for record_no, price in enumerate(prices_by_file[name], 1)
    ]


def test_failed_partition_keeps_staged_files_and_does_not_block_others(spark, zones):
    raw, staging = zones
    # Synthetic pages that are deliberately malformed.
    malformed_pages = [
        b'[{"client": ',
        b"[] []",
        json.dumps([make_sale("X")]).encode().replace(b"X", b"\xff"),
        make_sale(),
        [make_sale(price=5.0)],
    ]
    for day_of_month, content in enumerate(malformed_pages, 1):
        write_raw(
            raw,
            f"2022-08-0{day_of_month}",
            {"good.json": [make_sale()], "bad.json": content},
        )
    write_raw(raw, DAY, {"good.json": [make_sale()]})
    write_raw(staging, "2022-08-01", {"earlier.avro": b"kept"})
    write_raw(staging, DAY, {"stale.avro": b"gone"})

    report_df = stage(spark, str(raw), str(staging)).select(
        "sale_date", "staged", "files_converted", "first_fault.reason"
    )
    expected_reasons = ["bad_json", "bad_json", "bad_json", "not_array", "wrong_type"]
    assert [row[1:] for row in collect_sorted_rows(report_df)] == [
        *((False, 0, reason) for reason in expected_reasons),
        (True, 1, None),
    ]
    assert {
        day: list_file_names(staging / "sales" / day)
        for day in list_file_names(staging / "sales")
    } == {
        "2022-08-01": ["earlier.avro"],
        DAY: ["good.avro"],
    }


def test_empty_or_missing_raw_partition_produces_empty_staging_partition(spark, zones):
    raw, staging = zones
    write_raw(staging, OTHER_DAY, {"stale.avro": b"gone"})
    assert stage(spark, str(raw), str(staging), days=OTHER_DAY).first()[1:3] == (
        True,
        0,
    )
    (raw / "sales" / DAY).mkdir(parents=True)
    assert stage(spark, str(raw), str(staging)).first()[1:3] == (True, 0)
    assert [list_file_names(staging / "sales" / day) for day in (DAY, OTHER_DAY)] == [
        [],
        [],
    ]


@pytest.mark.parametrize(
    ("raw", "staging"),
    [("a", "a"), ("a", "a/b"), ("a/b/", "a"), ("a", "b/../a"), ("a", ""), ("", "a")],
)
def test_stage_rejects_missing_and_overlapping_paths(spark, tmp_path, raw, staging):
    with pytest.raises(ValueError):
        stage(spark, *(name and f"{tmp_path}/{name}" for name in (raw, staging)))


def test_custom_schema_is_used_for_validation_and_avro_header(spark, zones):
    raw, staging = zones
    delivery_schema = {
        "type": "record",
        "name": "Delivery",
        "fields": [{"name": "fee", "type": "double"}],
    }
    avro_schema = {
        "type": "record",
        "name": "Order",
        "fields": [
            {"name": "price", "type": "long"},
            {"name": "name", "type": "string", "default": "unknown"},
            {
                "name": "channel",
                "type": {"type": "enum", "name": "Channel", "symbols": ["web", "shop"]},
            },
            {"name": "delivery", "type": ["null", delivery_schema], "default": None},
            {
                "name": "codes",
                "type": {"type": "array", "items": ["null", "int"]},
                "default": [],
            },
            {
                "name": "flags",
                "type": {"type": "map", "values": "boolean"},
                "default": {},
            },
        ],
    }
    full_record = make_sale(
        price=2**40,
        name="x",
        channel="web",
        delivery={"fee": 2},
        codes=[1, None],
        flags={"gift": True},
    )
    write_raw(
        raw,
        DAY,
        {"a.json": [full_record, {"price": 1, "channel": "shop", "client": 7}]},
    )
    write_raw(raw, OTHER_DAY, {"a.json": [{**full_record, "delivery": {"fee": "2"}}]})

    schema = RecordSchema(avro_schema)
    report_df = stage(spark, str(raw), str(staging), schema=schema)
    assert collect_sorted_rows(
        report_df.select("first_fault.reason", "first_fault.field_name")
    ) == [
        (None, None),
        ("wrong_type", "delivery"),
    ]
    assert read_avro_header_schema(staging / "sales" / DAY / "a.avro") == avro_schema
    assert [
        row[3:]
        for row in collect_sorted_rows(read_staged(spark, str(staging), schema=schema))
    ] == [
        (2**40, "x", "web", {"fee": 2.0}, [1, None], [("gift", True)]),
        (1, "unknown", "shop", None, [], []),
    ]


@pytest.mark.parametrize(
    "field_type", ["bytes", ["int", "string"], {"type": "int", "logicalType": "date"}]
)
def test_schema_with_unsupported_field_type_is_rejected(field_type):
    with pytest.raises(ValueError, match="unsupported"):
        RecordSchema(
            {
                "type": "record",
                "name": "R",
                "fields": [{"name": "a", "type": field_type}],
            }
        )


def test_staging_preserves_boundary_values_across_types(spark, zones):
    raw, staging = zones
    field_types = [
        "long",
        "string",
        ["float", "null"],
        "boolean",
        {"type": "array", "items": {"type": "double"}},
    ]
    fields = [
        {"name": f"field_{index}", "type": field_type}
        for index, field_type in enumerate(field_types)
    ]
    schema = RecordSchema({"type": "record", "name": "Mixed", "fields": fields})
    boundary_values = [
        sign * 2**power + offset
        for power in range(63)
        for sign in (1, -1)
        for offset in (-1, 0)
    ]
    records = [
        (
            value,
            "é" * (value % 70),
            [None, 1.5][value % 2],
            value < 0,
            [value / 7] * (value % 3),
        )
        for value in [*boundary_values, 2**63 - 1, -(2**63)]
    ]
    write_raw(
        raw,
        DAY,
        {"a.json": [dict(zip(schema.spark_type.names, row)) for row in records]},
    )
    stage(spark, str(raw), str(staging), schema=schema)
    assert [
        row[3:]
        for row in collect_sorted_rows(read_staged(spark, str(staging), schema=schema))
    ] == records


def test_hidden_files_are_staged_and_truncated_page_fails_its_partition(spark, zones):
    raw, staging = zones
    nested_path = f"backup/sales/{DAY}/old.json"
    write_raw(
        raw,
        DAY,
        {
            name: [make_sale(name)]
            for name in ("1.json", "_2.json", ".3.json", nested_path)
        },
    )
    assert stage(spark, str(raw), str(staging)).first()[1:4] == (True, 3, 3)

    write_raw(raw, DAY, {"1.json": b""})
    report_row = stage(spark, str(raw), str(staging)).first()
    assert (report_row.staged, report_row.first_fault[:3]) == (
        False,
        ("1.json", 0, "bad_json"),
    )
    assert collect_sorted_rows(
        read_staged(spark, str(staging)).select("file_name", "client")
    ) == [
        (".3.avro", ".3.json"),
        ("1.avro", "1.json"),
        ("_2.avro", "_2.json"),
    ]
    assert ("1.json", 0) in collect_sorted_rows(
        list_files(spark, str(raw), "json").drop("sale_date")
    )
    assert [row[2] for row in collect_sorted_rows(scan_raw(spark, str(raw)))] == [
        True,
        False,
        True,
    ]


def test_arbitrarily_named_folders_are_converted_independently(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(conversion, "FOLDERS_AT_ONCE", 2)
    sales_dir = tmp_path / "sales"
    write_raw(
        tmp_path,
        "in [1]*",
        {"a:b.json": [make_sale(price=2), make_sale(price=3)], "_c.json": []},
    )
    write_raw(tmp_path, "broken", {"a.json": [make_sale()], "b.json": [make_sale(), 7]})
    for target in ("out {1}*", "out2", "out3"):
        write_raw(tmp_path, target, {"stale.avro": b"earlier"})
    pairs = {"in [1]*": "out {1}*", "absent": "out2", "broken": "out3"}
    targets = {
        f"{sales_dir}/{source}": f"{sales_dir}/{target}"
        for source, target in pairs.items()
    }

    report_df = conversion.convert_folders(spark, targets)
    assert collect_sorted_rows(
        report_df.select("source_dir", "file_name", "outcome")
    ) == [
        (f"{sales_dir}/broken", "a.json", "held_back"),
        (f"{sales_dir}/broken", "b.json", "faulty"),
        (f"{sales_dir}/in [1]*", "_c.json", "converted"),
        (f"{sales_dir}/in [1]*", "a:b.json", "converted"),
    ]
    assert [list_file_names(sales_dir / target) for target in pairs.values()] == [
        ["_c.avro", "a:b.avro"],
        [],
        ["stale.avro"],
    ]
    assert collect_sorted_rows(
        conversion.describe_sale_files(spark, [f"{sales_dir}/out {{1}}*"])
    ) == [
        (0, "_c.avro", 0, 0),
        (0, "a:b.avro", 2, 5),
    ]


@pytest.mark.parametrize("pairs", [{}, {"a": "a/b"}, {"a": "b", "a b": "b"}, {"a": ""}])
def test_convert_folders_rejects_missing_and_overlapping_paths(spark, tmp_path, pairs):
    targets = {
        f"{tmp_path}/{source}": target and f"{tmp_path}/{target}"
        for source, target in pairs.items()
    }
    with pytest.raises(ValueError):
        conversion.convert_folders(spark, targets)


def test_failed_task_leaves_no_partial_file_and_can_be_retried(tmp_path):
    failed_fs = TaskFileSystem(f"file:{tmp_path}")
    failed_fs.start("day/first")
    failed_fs.write(b"whole")
    failed_fs.start("day/second")
    failed_fs.write(b"ha")
    assert list_file_names(tmp_path / "day") == ["first"]

    retry_fs = TaskFileSystem(f"file:{tmp_path}")
    for name in ("first", "second"):
        retry_fs.start(f"day/{name}")
        retry_fs.write(b"whole")
    retry_fs.finish()
    assert [path.read_bytes() for path in (tmp_path / "day").iterdir()] == [
        b"whole"
    ] * 2


def test_each_record_is_loaded_or_quarantined_with_its_json(spark, frame, tmp_path):
    day = date(2022, 8, 9)
    elements = [
        make_sale(),
        make_sale(price=5.0),
        make_sale(price=10**50),
        make_sale(price=1e50),
        make_sale(client=10**30),
        "text",
        None,
    ]
    feed_df = frame(
        "sale_feed",
        [
            (1, day, 1, 200, json.dumps(elements)),
            (2, day, 2, 200, "[{"),
            (3, day, 3, 200, "[]"),
        ],
    )
    sales_table = Table(spark, str(tmp_path / "sales"))
    quarantine_table = Table(spark, str(tmp_path / "quarantine"))
    quarantine(feed_df, sales_table, quarantine_table)

    assert collect_sorted_rows(sales_table.read()) == [
        (day, 1, 1, *make_sale().values())
    ]
    rows = collect_sorted_rows(
        quarantine_table.read().select("page", "record_no", "reason", "json")
    )
    expected_reasons = [
        "wrong_type",
        "out_of_range",
        "wrong_type",
        "wrong_type",
        "not_object",
        "not_object",
        "bad_json",
    ]
    assert [row[2] for row in rows] == expected_reasons
    assert [repr(json.loads(row[3])) for row in rows[:-1]] == [
        repr(element) for element in elements[1:]
    ]
    assert rows[-1] == (2, 0, "bad_json", "[{")
