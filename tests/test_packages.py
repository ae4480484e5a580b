import json
import random

import pytest
from pyspark.sql.functions import to_json

from tallyworks.plans.packages import documents, exploration
from tests.support import collect_sorted_rows

# Keys and values that a columnar format cannot store directly.
EDGE_CASE_BODIES = [
    {"name": "a", "Name": "b", "NAME": {"name": 1, "Name": 2}},
    {
        "": {"": 1},
        "a.b": {"c d": [{"`": None}]},
        "value": {"typed_value": 1},
        "metadata": {},
        "name": 7,
    },
    {
        "name": "2022-01-01",
        "arch": "",
        "size": {"download": 10**30, "ratio": 1e-300, "empty": []},
    },
    {f"key{i}": {"inner": i} for i in range(500)},
]


@pytest.mark.parametrize("body", EDGE_CASE_BODIES)
def test_documents_with_edge_case_keys_round_trip(frame, tmp_path, body):
    entries = frame(
        "package_docs", [(i, "apt", None, json.dumps(body)) for i in range(40)]
    )
    stored_df = documents.restore_documents(entries, str(tmp_path)).read()
    assert [
        json.loads(text)
        for (text,) in collect_sorted_rows(stored_df.select(to_json("document")))
    ] == [body] * 40

    expected_strings = [
        value if isinstance(value := body.get(key), str) else None
        for key in ("name", "arch")
    ]
    assert {
        row[3:] for row in collect_sorted_rows(documents.describe_documents(stored_df))
    } == {("object", len(body), *expected_strings)}

    def list_key_paths(value, prefix=""):
        members = value.items() if isinstance(value, dict) else ()
        return [
            path
            for key, child in members
            for path in (f"{prefix}/{key}", *list_key_paths(child, f"{prefix}/{key}"))
        ]

    assert [
        row[1] for row in collect_sorted_rows(exploration.key_profile(entries))
    ] == sorted(list_key_paths(body))


def test_documents_with_mixed_type_fields_round_trip(frame, tmp_path):
    rng = random.Random(0)
    scalars = [
        None,
        True,
        "",
        "a\0é",
        0,
        -(2**63),
        10**37,
        10**60,
        0.5,
        0.0001,
        1e-9,
        1e300,
    ]

    def generate_value(depth, scalar_choices):
        shape = (
            rng.choice(["scalar", "array", "object", "object"]) if depth else "scalar"
        )
        if shape == "array":
            return [
                generate_value(depth - 1, scalar_choices)
                for _ in range(rng.randrange(3))
            ]
        if shape == "object":
            return {
                key: generate_value(depth - 1, scalar_choices)
                for key in rng.sample("aAb", rng.randrange(4))
            }
        return rng.choice(scalar_choices)

    scalars_by_key = {f"key{i}": rng.sample(scalars, 2) for i in range(40)}
    bodies = [
        {
            key: generate_value(i % 4, scalar_choices)
            for i, (key, scalar_choices) in enumerate(scalars_by_key.items())
        }
        for _ in range(200)
    ]
    rows = [(i, "apt", None, json.dumps(body)) for i, body in enumerate(bodies)]
    stored_df = documents.restore_documents(
        frame("package_docs", rows), str(tmp_path)
    ).read()
    actual = collect_sorted_rows(stored_df.select("id", to_json("document")))
    # Numbers with more than 38 digits are stored as doubles.
    assert [json.loads(text, parse_int=float) for _, text in actual] == [
        json.loads(row[3], parse_int=float) for row in rows
    ]


def test_keys_are_profiled_at_any_depth(frame):
    entries = frame(
        "package_docs",
        [(1, "apt", None, '{"a": ' * 12 + "[{}]" + "}" * 12), (2, "apt", None, "{}")],
    )
    expected = [
        ("apt", "/a" * depth, "object" if depth < 12 else "array", 1, 0.5)
        for depth in range(1, 13)
    ]
    assert collect_sorted_rows(exploration.key_profile(entries)) == expected


def test_filters_by_custom_containment_pattern(frame):
    bodies = [
        '{"name": "a", "files": [{"mode": 420}, {"mode": 1}]}',
        '{"name": "b", "files": [{"mode": "420"}]}',
        "{",
    ]
    entries = frame(
        "package_docs", [(i, "yum", None, body) for i, body in enumerate(bodies)]
    )
    assert collect_sorted_rows(
        exploration.filter_by_json_pattern(entries, '{"files": [{"mode": 420.0}]}')
    ) == [(0, "yum", "a")]
