import json
import random

import pytest
from pyspark.sql.functions import col, isnull

from tallyworks.functions import json_values as J
from tests.support import collect_sorted_rows

TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}


def describe_json_in_python(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None, None
    return TYPE_NAMES.get(type(value), "null"), not value


def test_validity_type_and_emptiness_match_strict_parser(frame):
    # Random strings of JSON fragments, most of them deliberately malformed.
    fragments = [
        *'[]{},:"\\ \n\t\f-+.0019eE\ufeff\u00a0',
        "null",
        "true",
        "false",
        "NaN",
        "'a'",
        '"a"',
        '""',
        '{"a":',
        "[]",
        "//",
    ]
    rng = random.Random(0)
    texts = {
        "".join(rng.choices(fragments, k=rng.randint(0, 5))) for _ in range(40_000)
    }
    texts |= {
        template % text
        for text in texts
        if len(text) < 7
        for template in ("[%s]", '{"a": %s}', '"%s"')
    }
    texts |= {
        "1],[1",
        "1,1",
        '[{"a": 1, "A": [2]}, {"A": {}}]',
        "1e-999",
        "1e999",
        "0." + "0" * 50,
        "9" * 60,
    }
    parsed_df = J.with_document(frame("body string", [(text,) for text in texts]))
    actual = collect_sorted_rows(
        parsed_df.select(
            "body", J.json_type(col("document")), J.is_empty(col("document"))
        )
    )
    assert sum(json_type is not None for _, json_type, _ in actual) > 300
    assert [row for row in actual if row[1:] != describe_json_in_python(row[0])] == []


def test_duplicate_keys_use_last_value_in_small_and_large_objects(frame):
    padding = "".join(f'"key{i}": {i}, ' for i in range(100))
    bodies = [
        (f'{{"a": 1, {extra_fields}"A": 2, "\\u0061": {{"b": 3, "b": 4}}}}',)
        for extra_fields in ("", padding)
    ]
    parsed_df = J.with_document(frame("body string", bodies))
    assert (
        collect_sorted_rows(
            parsed_df.select(
                *(J.as_integer(J.get_field("document", path)) for path in ("a.b", "A"))
            )
        )
        == [(4, 2)] * 2
    )


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ({}, True),
        ([], False),
        ({"n": 1, 'odd.key"]': None}, True),
        ({"n": "1"}, False),
        ({"n": True}, False),
        ({"flag": False}, True),
        ({"flag": 0}, False),
        ({"absent": None}, False),
        ({"big": 2**60}, True),
        ({"big": 2**60 + 1}, False),
        ({"list": [2, 2, {"a": [1]}, []]}, True),
        ({"list": [3]}, False),
        ({"list": 2}, False),
        ({"list": [{"a": [1], "b": 1}]}, False),
    ],
)
def test_containment(frame, pattern, expected):
    body = {
        "n": 1.0,
        'odd.key"]': None,
        "flag": False,
        "big": 2**60,
        "list": [2, [3], {"a": [0, 1]}, {"b": 1}],
    }
    parsed_df = J.with_document(frame("body string", [(json.dumps(body),)]))
    assert parsed_df.filter(J.contains(col("document"), pattern)).count() == expected


JSON_EXCEEDING_PARSER_LIMITS = {
    "depth": "[" * 1000 + "]" * 1000,
    "number": "[" + "7" * 1001 + "]",
    "key": json.dumps({"k" * 50_001: '"]['}),
    "string": json.dumps(["s" * 21_000_000]),
}


@pytest.mark.parametrize("limit", JSON_EXCEEDING_PARSER_LIMITS)
def test_valid_json_exceeding_parser_limits_is_not_reported_as_malformed(frame, limit):
    df = frame("body string", [(JSON_EXCEEDING_PARSER_LIMITS[limit],)]).repartition(1)
    with pytest.raises(Exception, match="beyond the parser's limits"):
        J.with_document(df).filter("document IS NULL").count()
    unparsed_df = J.with_document(df, fail_beyond_limits=False).filter(
        "document IS NULL"
    )
    assert collect_sorted_rows(unparsed_df.select(J.parse_failure_reason())) == [
        ("beyond_limits",)
    ]


def test_long_malformed_input_is_reported_as_bad_json(frame):
    bodies = [
        "[" * 2000,
        json.dumps(["7" * 2000, "[" * 2000])[:-1] + ",]",
        '["' + "x" * 60_000,
    ]
    parsed_df = J.with_document(frame("body string", [(body,) for body in bodies]))
    actual_df = parsed_df.select(isnull("document"), J.parse_failure_reason())
    assert collect_sorted_rows(actual_df) == [(True, "bad_json")] * 3
