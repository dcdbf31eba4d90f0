"""Parse page bodies into records and cast their fields to the endpoint's schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType

from tillworks.functions import json_values
from tillworks.operators.keys import all_not_null
from tillworks.operators.nesting import FIELDS_COLUMN
from tillworks.sources.endpoints import Endpoint
from tillworks.sources.pages import PAGE_KEY, successful_body, failure_reason


def filter_by_endpoints(df: DataFrame, endpoints: Sequence[Endpoint]) -> DataFrame:
    """Filter rows to the given endpoints by exact name match."""
    return df.filter(F.col("endpoint").isin([endpoint.name for endpoint in endpoints]))


def page_elements() -> Column:
    """Parse the page body as a JSON array; null if the request failed or it is not an array."""
    return json_values.parse_array(successful_body())


def explode_page_records(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per element: the page key, ``pos`` and ``record`` as text."""
    return _explode_pages(pages).withColumn(
        "record", json_values.as_text(F.col("record"))
    )


def extract_object_records(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per JSON object with its lineage, parsed fields and the ``keep`` columns."""
    df = _explode_pages(pages, *keep).filter(F.col("record").startswith("{"))
    return df.withColumn(FIELDS_COLUMN, json_values.fields(F.col("record"))).drop(
        "record"
    )


def decode(pages: DataFrame) -> DataFrame:
    """Decode pages into records and failure details in a single pass over their bodies.

    Each record produces a row with its ``pos`` and parsed fields, or its text in ``stray`` if it is
    not a JSON object. A page without records produces one row with a null ``pos``, plus the
    ``reason`` and ``body`` if the page failed.
    """
    page_cols = [*PAGE_KEY, "http_status", "reason", "body"]
    record = F.col("record")
    non_object_text = F.when(~record.startswith("{"), json_values.as_text(record))
    return (
        pages.withColumn("records", page_elements())
        .withColumn("reason", failure_reason(F.col("records").isNotNull()))
        .withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body")))
        .select(*page_cols, F.posexplode_outer("records").alias("pos", "record"))
        .select(
            *page_cols,
            "pos",
            json_values.fields(record).alias(FIELDS_COLUMN),
            non_object_text.alias("stray")
        )
    )


def typed_field(endpoint: Endpoint, name: str) -> Column:
    """Cast a key or declared field to its schema type; null if missing or of a mismatched type."""
    return json_values.as_type(
        F.col(FIELDS_COLUMN)[name], endpoint.schema[name].dataType
    )


def typed_columns(endpoint: Endpoint) -> list[Column]:
    """Return typed column expressions for the endpoint's key and declared fields."""
    return [typed_field(endpoint, name).alias(name) for name in endpoint.schema.names]


def infer_key_types(decoded_df: DataFrame, endpoint: Endpoint) -> dict[str, DataType]:
    """Infer each untyped key field as string if strings outnumber integers, otherwise as long."""

    def is_mostly_string(name: str) -> Column:
        dtype = json_values.kind(F.col(FIELDS_COLUMN)[name])
        return F.count_if(dtype.isin("string", "timestamp")) > F.count_if(
            dtype == "bigint"
        )

    keys = endpoint.untyped_key
    flags = (
        filter_by_endpoints(decoded_df, [endpoint])
        .agg(*map(is_mostly_string, keys))
        .first()
    )
    return {
        name: StringType() if is_string else LongType()
        for name, is_string in zip(keys, flags)
    }


def has_null_key(endpoints: Sequence[Endpoint]) -> Column:
    """Return a condition matching decoded records with a null in any primary key field."""
    has_valid_key = F.lit(False)
    for endpoint in endpoints:
        key_not_null = all_not_null(
            *(typed_field(endpoint, name) for name in endpoint.primary_key)
        )
        has_valid_key = has_valid_key | (
            (F.col("endpoint") == endpoint.name) & key_not_null
        )
    return F.col("pos").isNotNull() & ~has_valid_key


def get_null_key_records(
    decoded_df: DataFrame, endpoints: Sequence[Endpoint]
) -> DataFrame:
    """Return the lineage and payload of decoded records with a null in any primary key field."""
    text_fields = F.transform_values(
        FIELDS_COLUMN, lambda _, value: json_values.as_text(value)
    )
    payload = F.coalesce(F.to_json(text_fields), "stray").alias("record")
    return decoded_df.filter(has_null_key(endpoints)).select(*PAGE_KEY, "pos", payload)


def _explode_pages(pages: DataFrame, *keep: str) -> DataFrame:
    return pages.select(
        *PAGE_KEY, *keep, F.posexplode(page_elements()).alias("pos", "record")
    )
