"""Schema evolution: merge old and new schemas, and conform DataFrames to the result."""

import zlib
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillworks.functions.times import parse_time
from tillworks.operators.keys import exact_column

# Doubles and timestamps do not round-trip to their source text (12 becomes 12.0). A column that may
# later widen to string can keep its raw text in a companion column with this prefix.
RAW_TEXT_PREFIX = "_spelling_"

# Strings cannot distinguish true from "true", so booleans get a companion column with this prefix.
FLAG_PREFIX = "_flag_"

# Hidden flag in a list's child table that distinguishes an object with no values from a null.
IS_OBJECT_COLUMN = FLAG_PREFIX + "_object"

ORIGINAL_VALUE_PREFIXES = {StringType(): RAW_TEXT_PREFIX, BooleanType(): FLAG_PREFIX}


def checksum(text: str) -> str:
    """Return the CRC-32 of the text as eight hex digits, used to disambiguate similar names."""
    return f"{zlib.crc32(text.encode()):08x}"


def disambiguate_name(name: str) -> str:
    """Return the fallback column name for a name collision, such as a case-insensitive match."""
    return f"{name.lstrip('_')}_{checksum(name)}"


def wider_type(first: DataType, second: DataType) -> DataType:
    """Return a common type: integers widen to long or double, and any other mix to string."""
    if first == second:
        return first
    if all(isinstance(data_type, IntegralType) for data_type in (first, second)):
        return LongType()
    if all(
        isinstance(data_type, IntegralType | DoubleType)
        for data_type in (first, second)
    ):
        return DoubleType()
    return StringType()


def merge_schemas(schemas: Iterable[StructType]) -> StructType:
    """Merge schemas, keeping columns in order of first appearance and widening their types."""
    types: dict[str, DataType] = {}
    for schema in schemas:
        for field in schema:
            types[field.name] = wider_type(
                types.get(field.name, field.dataType), field.dataType
            )
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and cast columns to match the schema. Missing columns and failed casts become null.

    Names must match exactly, falling back to the name given by ``disambiguate_name``.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    source_types = {field.name: field.dataType for field in df.schema}
    if list(source_types.items()) == [(field.name, field.dataType) for field in schema]:
        return df
    return df.select(
        *(_cast_field(field, source_types).alias(field.name) for field in schema)
    )


def _cast_field(field: StructField, source_types: dict[str, DataType]) -> Column:
    target_type = field.dataType
    prefix = ORIGINAL_VALUE_PREFIXES.get(field.dataType, "")
    base_name = (
        field.name if field.name in source_types else disambiguate_name(field.name)
    )
    candidates = [prefix + base_name, base_name, field.name.removeprefix(prefix)]
    name = next((name for name in candidates if name in source_types), None)
    if name is None or (
        target_type == BooleanType() and source_types[name] != target_type
    ):
        return F.lit(None).cast(target_type)
    value = exact_column(name)
    if source_types[name] == target_type:
        return value
    if (source_types[name], target_type) == (StringType(), TimestampType()):
        return parse_time(value)
    return value.cast("string").try_cast(target_type)
