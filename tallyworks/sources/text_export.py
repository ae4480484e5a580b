"""Read and write tab-separated database exports in the SQL ``COPY`` text format.

Each line is one row and ``\\N`` is null. Backslash, tab, line feed and carriage return are escaped
with a backslash, any byte may use an octal or hexadecimal escape, and arrays are written as
``{plain,"quoted text",NULL}``. Spark's CSV reader does not support this format, so lines are split
and decoded with column expressions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    create_map,
    format_string,
    length,
    lit,
    lpad,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    substring,
    transform,
    trim,
    try_element_at,
    try_validate_utf8,
    unhex,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

NULL = r"\N"
BACKSLASH = "\\"

# Escape sequences for control characters. The escaped backslash is handled separately.
ESCAPES = {r"\t": "\t", r"\n": "\n", r"\r": "\r", r"\b": "\b", r"\f": "\f", r"\v": "\v"}
WRITTEN_ESCAPES = (r"\t", r"\n", r"\r")
ESCAPE_TOKEN_PATTERN = r"(?s)\\[0-7]{1,3}|\\x[0-9A-Fa-f]{1,2}|\\.?|[^\\]+"

DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = (
    rf"{DATE_PATTERN}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,6}}0*)?"
)

LIST_ITEM_PATTERN = r'(?s:"(?:[^"\\]++|\\.)*+"|[^,"{}\\]++)'
LIST_PATTERN = rf"\A\{{(?:{LIST_ITEM_PATTERN}(?:,{LIST_ITEM_PATTERN})*+)?\}}\z"


def write_export(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` to a new folder of export files."""
    encoded_columns = (
        coalesce(_encode(col(field.name), field.dataType), lit(NULL))
        for field in rows.schema
    )
    rows.select(concat_ws("\t", *encoded_columns)).write.text(folder)


def read_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read export files into a DataFrame. A line that does not match ``schema`` fails the job."""
    parsed_schema = StructType.fromDDL(schema)
    line = coalesce(
        try_validate_utf8("value"), raise_error("a line is not valid UTF-8")
    )
    lines_df = spark.read.text(path).select(split(line, "\t").alias("fields"))
    field_count_matches = size("fields") == len(parsed_schema)
    error_message = format_string(
        f"expected {len(parsed_schema)} fields in a line, found %d", size("fields")
    )
    validated_df = lines_df.select(
        when(field_count_matches, col("fields"))
        .otherwise(raise_error(error_message))
        .alias("fields")
    )
    decoded_columns = []
    for index, field in enumerate(parsed_schema):
        text = col("fields")[index]
        decoded_columns.append(
            when(text != NULL, _decode(text, field.dataType)).alias(field.name)
        )
    return validated_df.select(*decoded_columns)


def _encode(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        items = array_join(transform(value, _quote), ",", "NULL")
        return _escape(concat(lit("{"), items, lit("}")))
    return _escape(value) if isinstance(data_type, StringType) else value.cast("string")


def _decode(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return _decode_list(_unescape(text), data_type)
    return (
        _unescape(text)
        if isinstance(data_type, StringType)
        else _strict_cast(text, data_type)
    )


def _decode_list(text: Column, data_type: ArrayType) -> Column:
    def decode_item(item: Column) -> Column:
        unquoted = regexp_replace(
            substring(item, lit(2), length(item) - 2), r"(?s)\\(.)", "$1"
        )
        item_text = when(item.startswith('"'), unquoted).when(
            ~item.rlike(r"(?i)\A\s*NULL\s*\z"), trim(item)
        )
        return when(
            item_text.isNotNull(), _strict_cast(item_text, data_type.elementType)
        )

    items = transform(regexp_extract_all(text, lit(LIST_ITEM_PATTERN), 0), decode_item)
    return when(text.rlike(LIST_PATTERN), items).otherwise(
        _raise_type_mismatch(text, data_type)
    )


def _strict_cast(text: Column, data_type: DataType) -> Column:
    """Validate the format before casting, as a plain cast rounds, trims and fills missing parts."""
    pattern = _get_type_pattern(data_type)
    validated_text = when(text.rlike(rf"\A(?:{pattern})\z"), text) if pattern else text
    return coalesce(
        validated_text.try_cast(data_type), _raise_type_mismatch(text, data_type)
    )


def _get_type_pattern(data_type: DataType) -> str | None:
    match data_type:
        case StringType():
            return None
        case IntegralType():
            return r"[+-]?[0-9]+"
        case DecimalType(scale=scale):
            return rf"[+-]?[0-9]*(\.[0-9]{{0,{scale}}}0*)?"
        case DoubleType() | FloatType():
            return r"[+-]?([0-9]*\.?[0-9]+([eE][+-]?[0-9]+)?|Infinity)|NaN"
        case BooleanType():
            return "t|f|true|false"
        case DateType():
            return DATE_PATTERN
        case TimestampNTZType():
            return TIMESTAMP_PATTERN
        case TimestampType():
            return rf"{TIMESTAMP_PATTERN}(Z|[+-][0-9]{{2}}(:[0-9]{{2}})?)?"
    raise ValueError(f"an export cannot hold values of type {data_type.simpleString()}")


def _raise_type_mismatch(text: Column, data_type: DataType) -> Column:
    return raise_error(
        concat(lit(f"not a value of type {data_type.simpleString()}: "), text)
    )


def _quote(item: Column) -> Column:
    escaped = regexp_replace(item.cast("string"), r'["\\]', r"\\$0")
    return concat(lit('"'), escaped, lit('"'))


def _escape(text: Column) -> Column:
    text = replace(text, lit(BACKSLASH), lit(BACKSLASH * 2))
    for escape in WRITTEN_ESCAPES:
        text = replace(text, lit(ESCAPES[escape]), lit(escape))
    return text


def _unescape(text: Column) -> Column:
    """Decode escapes at the byte level, since one may encode part of a multibyte character."""
    escape_map = create_map(
        *(lit(part) for escape in ESCAPES.items() for part in escape)
    )

    def token_to_hex(token: Column) -> Column:
        code = substr(token, lit(2))
        return (
            when(~token.startswith(BACKSLASH), F.hex(token))
            .when(code.rlike(r"\A[0-3]?[0-7]{1,2}\z"), lpad(conv(code, 8, 16), 2, "0"))
            .when(code.rlike("^x."), lpad(substr(code, lit(2)), 2, "0"))
            .when(
                length(code) == 1,
                F.hex(coalesce(try_element_at(escape_map, token), code)),
            )
            .otherwise(_raise_type_mismatch(text, StringType()))
        )

    hex_tokens = transform(
        regexp_extract_all(text, lit(ESCAPE_TOKEN_PATTERN), 0), token_to_hex
    )
    decoded = try_validate_utf8(unhex(array_join(hex_tokens, "")).cast("string"))
    validated_text = coalesce(decoded, _raise_type_mismatch(text, StringType()))
    return when(text.contains(BACKSLASH), validated_text).otherwise(text)
