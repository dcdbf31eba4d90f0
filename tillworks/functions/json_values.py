"""Schemaless JSON parsing that preserves value types and the original formatting of numbers.

When parsing to strings, Spark's JSON functions conflate ``12`` with ``"12"`` and normalize ``8.20``
to ``8.2``. Ingestion needs both distinctions, so strings and numbers are tagged with a colon before
Spark parses the document. A *tagged value* is a string column in one of these forms::

    :abc    the string "abc"         true, false    a boolean
    8.20:   the number 8.20          {...}, [...]   an object or array of tagged values

JSON null maps to SQL null. Create tagged values with ``parse`` and ``parse_array``, unpack them
with ``fields`` and ``as_array``, and convert them to typed columns with ``as_type``.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillworks.functions.times import ISO_DATE, parse_time

# RFC 8259 token patterns. Possessive quantifiers keep matching linear and avoid stack growth.
_STRING_CONTENT = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_UP_TO_SCALAR = rf'\G((?:[^"\d-]++|"{_STRING_CONTENT}"(?=\s*+:))*+)'
_PLAIN_SCALAR = rf'{_UP_TO_SCALAR}(?:"({_STRING_CONTENT})"|({_NUMBER})(?!\s*+:))'
_MARKED_SCALAR = rf'{_UP_TO_SCALAR}(?:"({_NUMBER}):"|("):({_STRING_CONTENT}"))'

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A random sentinel that will not occur in the input, and its JSON encoding for each target type.
_SENTINEL = uuid.uuid4().hex
_VALUE, _VALUES = "string", "array<string>"
_SENTINEL_JSON = {_VALUE: f'"{_SENTINEL}"', _VALUES: f'["{_SENTINEL}"]'}


def is_valid_json(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON document."""
    return _parse_strict(text, _VALUE).isNotNull()


def get_array_length(text: Column) -> Column:
    """Return the length of a JSON array, or null if the text is invalid or not an array."""
    return F.array_size(_parse_strict(text, _VALUES)[0])


def parse(text: Column) -> Column:
    """Parse a JSON document into a tagged value, or null if the text is invalid."""
    return _parse_strict(_marked(text), _VALUE)[0]


def parse_array(text: Column) -> Column:
    """Parse a JSON array into tagged values, or null if the text is invalid or not an array."""
    return _parse_strict(_marked(text), _VALUES)[0]


def fields(value: Column) -> Column:
    """Convert a JSON object to a map of field names to tagged values; null for other types."""
    return F.from_json(F.when(value.startswith("{"), value), "map<string,string>")


def as_array(value: Column) -> Column:
    """Convert a JSON array to an array column of tagged values; null for other types."""
    return F.from_json(F.when(value.startswith("["), value), "array<string>")


def is_blank(value: Column) -> Column:
    """Check whether the value is null, false, zero, or an empty string, object or array."""
    return value.isNull() | value.rlike(
        r"^(?:false|:|\{\}|\[\]|-?0(?:\.0+)?(?:[eE].*)?:)\z"
    )


def kind(value: Column) -> Column:
    """Infer the type: object, list, boolean, bigint, double, timestamp or string; null for null."""
    is_timestamp = value.rlike(f"^:{ISO_DATE}T") & _as_timestamp(value).isNotNull()
    return (
        F.when(
            value.startswith(":"), F.when(is_timestamp, "timestamp").otherwise("string")
        )
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "list")
        .when(value.isin("true", "false"), "boolean")
        .when(_as_bigint(value).isNotNull(), "bigint")
        .when(value.isNotNull(), "double")
    )


def as_text(value: Column) -> Column:
    """Return strings and numbers as their original text, and other values as untagged JSON."""
    return F.coalesce(
        _extract_string(value),
        _extract_number(value),
        F.regexp_replace(value, _MARKED_SCALAR, "$1$2$3$4"),
    )


def as_type(value: Column, data_type: DataType) -> Column:
    """Convert a tagged value to ``data_type``, or null on a type mismatch."""
    type_name = data_type.simpleString()
    if type_name not in _CONVERTERS:
        raise ValueError(
            f"JSON values cannot be read as {type_name}; use one of {sorted(_CONVERTERS)}"
        )
    return _CONVERTERS[type_name](value)


def _marked(text: Column) -> Column:
    return F.regexp_replace(text, _PLAIN_SCALAR, '$1"$3:$2"')


def _parse_strict(text: Column, data_type: str) -> Column:
    """Parse the text into ``[document, sentinel]``, or null unless the entire text is valid.

    Spark ignores trailing content after the first JSON value. To detect it, the text is parsed as
    the first element of an array whose only other element must be the sentinel.
    """

    def is_fully_parsed(elements: Column) -> Column:
        return (F.size(elements) == 2) & F.get(elements, 1).cast("string").contains(
            _SENTINEL
        )

    wrapped = F.concat(F.lit("["), text, F.lit(f",{_SENTINEL_JSON[data_type]}]"))
    parsed = F.from_json(wrapped, f"array<{data_type}>", _STRICT_JSON_OPTIONS)
    # Filter a single-element array to validate the result without parsing twice.
    return F.get(F.filter(F.array(parsed), is_fully_parsed), 0)


def _extract_string(value: Column) -> Column:
    return F.when(value.startswith(":"), F.substr(value, F.lit(2)))


def _extract_number(value: Column) -> Column:
    return F.when(
        value.endswith(":") & ~value.startswith(":"), F.substring_index(value, ":", 1)
    )


def _as_bigint(value: Column) -> Column:
    return _extract_number(value).try_cast("bigint")


def _as_double(value: Column) -> Column:
    return _extract_number(value).try_cast("double")


def _as_boolean(value: Column) -> Column:
    return F.when(value.isin("true", "false"), value == "true")


def _as_timestamp(value: Column) -> Column:
    return parse_time(_extract_string(value))


_CONVERTERS = {
    "string": as_text,
    "bigint": _as_bigint,
    "double": _as_double,
    "boolean": _as_boolean,
    "timestamp": _as_timestamp,
}
