"""Parse and validate service responses into pages, array elements and typed sales records."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    explode,
    format_string,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_replace,
    to_json,
    when,
    zeroifnull,
)

from tallyworks.functions import json_values as J
from tallyworks.functions.records import RecordSchema, validation_error
from tallyworks.operators.merge import partition_values
from tallyworks.sources.sales_service import OK, latest_responses

# Record schema for the staging zone. All fields are non-nullable, and sales have no primary key.
SALE_SCHEMA = RecordSchema(
    {
        "type": "record",
        "name": "Sale",
        "fields": [
            {"name": "client", "type": "string"},
            {"name": "purchase_date", "type": "string"},
            {"name": "product", "type": "string"},
            {"name": "price", "type": "int"},
        ],
    }
)
SALE_FIELDS = SALE_SCHEMA.spark_type.names


def get_sale_dates(responses: DataFrame) -> list[date]:
    """Return the sorted, distinct sale dates in a response log."""
    return sorted(partition_values(responses, "sale_date"))


def page_file_name(extension: str | Column = "json") -> Column:
    """Build a page's path relative to its zone: ``<day>/sales_<day>_<page>.<extension>``."""
    day = col("sale_date").cast("string")
    return format_string("%s/sales_%s_%d.%s", day, day, "page", lit(extension))


def staged_file_name(raw_name: str | Column) -> Column:
    return regexp_replace(raw_name, r"\.json\z", ".avro")


def get_current_pages(responses: DataFrame) -> DataFrame:
    """Return the latest response for each page, dropping pages whose latest response failed."""
    return latest_responses(responses).filter(col("status") == OK)


def explode_elements(pages: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per ``element``, dropping bodies that are not JSON arrays."""
    parsed = J.with_document(pages)
    return parsed.withColumn("element", explode(J.as_array(col("document")))).drop(
        "body", "document"
    )


def parse_valid_sales(pages: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per valid sale, skipping invalid elements."""
    element = col("element")
    valid_sale = when(
        SALE_SCHEMA.fault(element).isNull(), array(SALE_SCHEMA.convert(element))
    )
    return explode_elements(pages).select("*", inline(valid_sale)).drop("element")


def page_fault() -> Column:
    """Return the parse failure reason if ``document`` is null, otherwise ``not_array``."""
    return when(isnull("document"), J.parse_failure_reason()).otherwise("not_array")


def validate_pages(pages: DataFrame, schema: RecordSchema = SALE_SCHEMA) -> DataFrame:
    """Explode ``body`` into one row per element, with a typed ``record`` or an error in ``fault``.

    ``record_no`` is 1-based. A page with no elements yields one row numbered 0, containing its
    ``page_fault``, or a null ``fault`` and ``record`` if it is an empty array. ``json`` holds the
    text of the invalid element or page.
    """
    parsed = J.with_document(pages, fail_beyond_limits=False).withColumn(
        "element", J.as_array(col("document"))
    )
    is_array = isnotnull("element")
    # A parsed value serializes 5.0 as 5, so take each element's text from the raw body.
    element_texts = when(is_array, from_json("body", "array<string>")).alias("text")

    passthrough_cols = pages.drop("body").columns
    zipped = parsed.select(
        *passthrough_cols,
        when(~is_array, validation_error(page_fault())).alias("page_fault"),
        when(~is_array, col("body")).alias("page_text"),
        arrays_zip("element", element_texts).alias("items"),
    )
    elements = zipped.select("*", posexplode_outer("items").alias("place", "item"))

    element = col("item.element")
    is_element = isnotnull("place")
    error = when(is_element, schema.fault(element)).otherwise(col("page_fault"))
    return elements.withColumn("fault", error).select(
        *passthrough_cols,
        zeroifnull(col("place") + 1).alias("record_no"),
        when(is_element & isnull("fault"), schema.convert(element)).alias("record"),
        "fault",
        _invalid_element_json().alias("json"),
    )


def select_valid_records(validated: DataFrame) -> DataFrame:
    """Return the valid rows from ``validate_pages``, with ``record`` flattened into columns."""
    return (
        validated.filter("record IS NOT NULL")
        .select("*", "record.*")
        .drop("record", "fault", "json")
    )


def rejected(validated: DataFrame, schema: RecordSchema = SALE_SCHEMA) -> DataFrame:
    """Return invalid rows from ``validate_pages``, with ``json``, ``reason`` and ``field_name``."""
    # After parsing, an integer wider than 64 bits looks like a fractional number. If truncating
    # the long numbers in the text changes the validation error, the value was an integer.
    truncated_json = regexp_replace("json", r"([0-9]{18})[0-9]+", "$1")
    invalid = J.with_document(
        validated.filter("fault IS NOT NULL").withColumn("_shortened", truncated_json),
        "_shortened",
        fail_beyond_limits=False,
    )
    is_overflow = (col("fault.reason") == "wrong_type") & ~schema.fault(
        col("document")
    ).eqNullSafe(col("fault"))
    reason = when(is_overflow, "out_of_range").otherwise(col("fault.reason"))
    with_reason = invalid.select("*", reason.alias("reason"), "fault.field_name")
    return with_reason.drop("record", "fault", "_shortened", "document")


def _invalid_element_json() -> Column:
    """Return the text of an invalid element or page.

    Strings and nulls lose their JSON encoding when read as text, so they are re-serialized.
    """
    element = col("item.element")
    text = col("item.text")
    element_text = when(
        J.is_string(element) | text.isNull(), to_json(element)
    ).otherwise(text)
    return when(isnotnull("fault"), coalesce("page_text", element_text))
