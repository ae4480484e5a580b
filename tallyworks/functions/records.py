"""Validate JSON values against an Avro record schema, without type coercion."""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate
from operator import and_
from types import NoneType

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    is_variant_null,
    lit,
    map_values,
    parse_json,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    struct,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tallyworks.functions import json_values as J

# Maps each Avro primitive type to its JSON type check and Spark type.
PRIMITIVES = {
    "string": (J.is_string, StringType()),
    "boolean": (J.is_boolean, BooleanType()),
    "int": (J.is_integer, IntegerType()),
    "long": (J.is_integer, LongType()),
    "float": (J.is_number, FloatType()),
    "double": (J.is_number, DoubleType()),
}
# Simple types, which Spark's JSON reader parses losslessly, and their names in a variant schema.
SIMPLE_SQL_TYPES = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "int": "BIGINT",
    "long": "BIGINT",
}
# Python and Arrow equivalents of the simple types.
PYTHON_ARROW_TYPES = {
    "string": (str, pa.string()),
    "boolean": (bool, pa.bool_()),
    "int": (int, pa.int32()),
    "long": (int, pa.int64()),
}
# Match the schema of an array of objects with unquoted keys, and the innermost types nested in it.
SIMPLE_OBJECT_ARRAY_PATTERN = r"ARRAY<OBJECT<[\w :,()<>]++"
NESTED_TYPE_PATTERN = r"<[^<>]*+>(?!>?\z)"


@dataclass(frozen=True)
class _TypeRule:
    """The Spark type, validator and converter for JSON values of one Avro type."""

    spark_type: DataType
    reason: Callable[[Column], Column]
    convert: Callable[[Column], Column]


class RecordSchema:
    """An Avro record schema and the validation rules derived from it.

    Fields may be primitives, enums, arrays, maps or records, or a union of one of these with
    null. Missing fields use their defaults, and keys not in the schema are dropped.
    """

    def __init__(self, definition: dict | str):
        definition = (
            json.loads(definition) if isinstance(definition, str) else definition
        )
        if (
            not isinstance(definition, dict)
            or definition.get("type") != "record"
            or not definition.get("fields")
        ):
            raise ValueError(
                "the schema must be an Avro record with at least one field"
            )
        self.json = json.dumps(definition)
        self._fields = _field_rules(definition)
        self._plain_fields = {
            field["name"]: _simple_field_spec(field) for field in definition["fields"]
        }
        self.spark_type = _struct_type(self._fields)

    def fault(self, value: Column) -> Column:
        """Return ``(reason, field_name)`` for the first invalid field, or null for a valid value.

        The reason is ``not_object``, ``missing``, ``null``, ``wrong_type`` or ``out_of_range``.
        """
        error = when(~J.is_object(value), validation_error(lit("not_object")))
        for name, rule in self._fields.items():
            reason = rule.reason(value)
            error = error.when(reason.isNotNull(), validation_error(reason, name))
        return error

    def convert(self, value: Column) -> Column:
        """Convert a valid JSON value to a typed record."""
        return _to_struct(self._fields, value)

    def convert_plain(self, text: Column, document: Column) -> Column:
        """Convert a JSON array of simple, valid records, given its raw text and parsed value.

        This fast path validates the whole array at once, several times faster than per element.
        Null only means the caller must fall back to ``fault`` and ``convert`` on each element.
        """
        has_unique_names = len({name.lower() for name in self._fields}) == len(
            self._fields
        )
        if not (has_unique_names and all(self._plain_fields.values())):
            return lit(None).cast(ArrayType(self.spark_type))

        def has_required_fields(record: Column) -> Column:
            required = (
                name
                for name, (_, optional) in self._plain_fields.items()
                if not optional
            )
            return reduce(
                and_,
                (record[name].isNotNull() for name in required),
                record.isNotNull(),
            )

        def get_records_if_valid(parsed: Column) -> Column:
            is_valid = parsed["refused"].isNull() & forall(
                parsed["records"], has_required_fields
            )
            return when(is_valid, parsed["records"])

        # The JSON reader can coerce any value to a string, so check types on the parsed document.
        mismatch_pattern = "|".join(
            rf"\b{re.escape(name)}: (?!{SIMPLE_SQL_TYPES[avro_type]}|VOID)"
            for name, (avro_type, _) in self._plain_fields.items()
        )
        variant_schema = regexp_extract(
            schema_of_variant(document), rf"\A{SIMPLE_OBJECT_ARRAY_PATTERN}\z", 0
        )
        types_match = regexp_replace(variant_schema, NESTED_TYPE_PATTERN, "").rlike(
            rf"\A(?!.*(?:{mismatch_pattern}))."
        )
        parsed = from_json(
            concat(lit('{"records":'), text, lit("}")),
            StructType()
            .add("records", ArrayType(self.spark_type))
            .add("refused", "string"),
            {"columnNameOfCorruptRecord": "refused"},
        )
        # Wrap the value in a single-element array so it is evaluated only once.
        return when(types_match, transform(array(parsed), get_records_if_valid)[0])

    def plain_reader(self) -> Callable[[pa.BinaryArray], pa.ListArray] | None:
        """Return a ``convert_plain`` equivalent for Python tasks, if all fields have simple types.

        It parses each file once, whereas Spark parses once for types and again for values.
        """
        fields = self._plain_fields
        return partial(_parse_simple_records, fields) if all(fields.values()) else None


def validation_error(reason: Column, field_name: str | None = None) -> Column:
    return struct(
        reason.alias("reason"), lit(field_name).cast("string").alias("field_name")
    )


def _build_rule(avro_type: str | list | dict) -> _TypeRule:
    match avro_type:
        case str() if avro_type in PRIMITIVES:
            return _primitive_rule(*PRIMITIVES[avro_type])
        case ["null", inner_type] | [inner_type, "null"]:
            return _nullable_rule(_build_rule(inner_type))
        case {"type": "enum", "symbols": symbols}:
            return _enum_rule(symbols)
        case {"type": "array", "items": item_type}:
            return _array_rule(_build_rule(item_type))
        case {"type": "map", "values": value_type}:
            return _map_rule(_build_rule(value_type))
        case {"type": "record", "fields": [_, *_]}:
            return _record_rule(_field_rules(avro_type))
        case {"type": base_type} if "logicalType" not in avro_type:
            return _build_rule(base_type)
    raise ValueError(f"unsupported Avro type: {json.dumps(avro_type)}")


def _rejection_reason(
    value: Column, has_expected_type: Column, inner_reason: Column | None = None
) -> Column:
    return (
        when(has_expected_type, inner_reason)
        .when(value.isNull(), "missing")
        .when(is_variant_null(value), "null")
        .otherwise("wrong_type")
    )


def _primitive_rule(
    type_check: Callable[[Column], Column], spark_type: DataType
) -> _TypeRule:
    def validate(value: Column) -> Column:
        if isinstance(spark_type, IntegralType):
            return _rejection_reason(
                value,
                type_check(value),
                when(value.try_cast(spark_type).isNull(), "out_of_range"),
            )
        return _rejection_reason(value, type_check(value))

    return _TypeRule(spark_type, validate, lambda value: value.try_cast(spark_type))


def _nullable_rule(rule: _TypeRule) -> _TypeRule:
    def skip_nulls(func: Callable[[Column], Column]) -> Callable[[Column], Column]:
        return lambda value: when(
            value.isNotNull() & ~is_variant_null(value), func(value)
        )

    return _TypeRule(rule.spark_type, skip_nulls(rule.reason), skip_nulls(rule.convert))


def _enum_rule(symbols: list[str]) -> _TypeRule:
    def validate(value: Column) -> Column:
        return _rejection_reason(
            value,
            J.is_string(value),
            when(~J.as_string(value).isin(symbols), "out_of_range"),
        )

    return _TypeRule(StringType(), validate, J.as_string)


def _collection_rejection_reason(
    value: Column, items: Column, rule: _TypeRule
) -> Column:
    return _rejection_reason(
        value, items.isNotNull(), get(array_compact(transform(items, rule.reason)), 0)
    )


def _array_rule(rule: _TypeRule) -> _TypeRule:
    return _TypeRule(
        ArrayType(rule.spark_type),
        lambda value: _collection_rejection_reason(value, J.as_array(value), rule),
        lambda value: transform(J.as_array(value), rule.convert),
    )


def _map_rule(rule: _TypeRule) -> _TypeRule:
    return _TypeRule(
        MapType(StringType(), rule.spark_type),
        lambda value: _collection_rejection_reason(
            value, map_values(J.as_object(value)), rule
        ),
        lambda value: transform_values(
            J.as_object(value), lambda _, item: rule.convert(item)
        ),
    )


def _record_rule(fields: dict[str, _TypeRule]) -> _TypeRule:
    def validate(value: Column) -> Column:
        first_reason = coalesce(*(rule.reason(value) for rule in fields.values()))
        return _rejection_reason(value, J.is_object(value), first_reason)

    return _TypeRule(
        _struct_type(fields), validate, lambda value: _to_struct(fields, value)
    )


def _field_rules(record_schema: dict) -> dict[str, _TypeRule]:
    return {field["name"]: _field_rule(field) for field in record_schema["fields"]}


def _field_rule(field: dict) -> _TypeRule:
    """Build a rule that validates and converts a field, given its parent object."""
    rule = _build_rule(field["type"])

    def get_value_or_default(parent: Column) -> Column:
        value = J.get_field(parent, field["name"])
        if field.get("default") is None:
            return value
        return coalesce(value, parse_json(lit(json.dumps(field["default"]))))

    return _TypeRule(
        rule.spark_type,
        lambda parent: rule.reason(get_value_or_default(parent)),
        lambda parent: rule.convert(get_value_or_default(parent)),
    )


def _simple_field_spec(field: dict) -> tuple[str, bool] | None:
    """Return a simple field's Avro type and whether missing and null values both map to null."""
    match field["type"]:
        case str(avro_type) if avro_type in SIMPLE_SQL_TYPES:
            return avro_type, False
        case ["null", str(avro_type)] | [str(avro_type), "null"] if (
            avro_type in SIMPLE_SQL_TYPES
        ):
            return avro_type, field.get("default") is None
    return None


def _parse_simple_records(
    fields: dict[str, tuple[str, bool]], contents: pa.BinaryArray
) -> pa.ListArray:
    record_type = pa.struct(
        {
            name: PYTHON_ARROW_TYPES[avro_type][1]
            for name, (avro_type, _) in fields.items()
        }
    )
    allowed_types = {
        name: (
            {PYTHON_ARROW_TYPES[avro_type][0], NoneType}
            if optional
            else {PYTHON_ARROW_TYPES[avro_type][0]}
        )
        for name, (avro_type, optional) in fields.items()
    }

    def parse_file(content: pa.BinaryScalar) -> pa.StructArray | None:
        objects = J.load_objects(content.as_py())
        if objects is None or any(
            {type(item.get(name)) for item in objects} - types
            for name, types in allowed_types.items()
        ):
            return None
        try:
            return pa.array(objects, record_type)
        # Raised for an out-of-range integer or an unpaired surrogate.
        except (ValueError, OverflowError):
            return None

    parsed_files = list(map(parse_file, contents))
    return pa.ListArray.from_arrays(
        pa.array(
            accumulate((len(records or ()) for records in parsed_files), initial=0),
            pa.int32(),
        ),
        pa.concat_arrays([pa.array([], record_type), *filter(None, parsed_files)]),
        mask=pa.array([records is None for records in parsed_files], pa.bool_()),
    )


def _struct_type(fields: dict[str, _TypeRule]) -> StructType:
    return StructType(
        [StructField(name, rule.spark_type) for name, rule in fields.items()]
    )


def _to_struct(fields: dict[str, _TypeRule], value: Column) -> Column:
    return struct(*(rule.convert(value).alias(name) for name, rule in fields.items()))
