"""Infer the schema of JSON records and flatten them into tables.

Nested objects become ``parent__child`` columns and every list becomes a child table. Inference
scans all records rather than a sample, so a field that occurs only once is not lost. If dynamic
keys produce too many columns, the overflow is stored as rows of an ``other_fields`` child table.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

from tillworks.functions import json_values
from tillworks.operators.evolution import (
    FLAG_PREFIX,
    IS_OBJECT_COLUMN,
    RAW_TEXT_PREFIX,
    checksum,
    disambiguate_name,
    wider_type,
)
from tillworks.operators.keys import exact_column, union_all
from tillworks.storage.scratch import materialize_with_metric

# The column that holds a record as a map from field names to JSON values.
FIELDS_COLUMN = "_fields"
SEPARATOR = "__"
OTHER_FIELDS_COLUMN = "other_fields"

# Maximum paths flattened into columns per load, and maximum fields in an object that adds new ones.
MAX_PATHS = 5_000
MAX_OBJECT_WIDTH = 1_000

SCALAR_TYPES = {
    "boolean": BooleanType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "timestamp": TimestampType(),
    "string": StringType(),
}


@dataclass
class Shape:
    """The inferred schema at one JSON path: value types, object fields and list elements.

    ``partial`` is true if the records may contain fields that the shape does not include.
    """

    kinds: set[str] = field(default_factory=set)
    partial: bool = False
    inner: dict[str | None, Shape] = field(default_factory=dict)

    @property
    def fields(self) -> dict[str, Shape]:
        """The shapes of the object fields at this path, sorted by name, lowercase names first."""
        names = sorted(
            self.inner.keys() - {None}, key=lambda name: (name != name.lower(), name)
        )
        return {name: self.inner[name] for name in names}

    @property
    def element(self) -> Shape:
        """The shape of the list elements at this path."""
        return self.inner.get(None, Shape(partial=self.partial))


@dataclass(frozen=True)
class FlattenedTable:
    """A DataFrame without nested objects or lists, with its table name and primary key columns."""

    name: str
    key: tuple[str, ...]
    rows: DataFrame


def profile_paths(
    records: DataFrame, group_by: Sequence[str], arrival: str, opened: Sequence[str]
) -> DataFrame:
    """Count the non-null values of the records by group, ``path`` and ``kind``.

    ``filled`` is the count, ``first_seen`` is the minimum ``arrival``, and ``width`` is the minimum
    field count of the enclosing objects. The same path and kind may appear in several rows. Values
    whose kind is in ``opened`` (object or list) are expanded to any depth, with one pass per
    nesting level. A null path segment represents the elements of a list.
    """
    value, nested = F.col("value"), F.col("nested")
    level = records.select(
        *group_by,
        F.array().cast("array<string>").alias("path"),
        F.lit(1).alias("filled"),
        F.col(arrival).alias("first_seen"),
        F.size(FIELDS_COLUMN).alias("width"),
        F.explode_outer(FIELDS_COLUMN).alias("key", "value"),
    )
    levels = []
    min_aggs = [F.min(name).alias(name) for name in ("first_seen", "width")]
    while True:
        path_counts = (
            level.filter(value.isNotNull())
            .withColumn("path", F.array_append("path", F.col("key")))
            .withColumn("kind", json_values.kind(value))
            .withColumn("nested", F.when(F.col("kind").isin(*opened), value))
            .groupBy(*group_by, "path", "kind", nested)
            .agg(F.sum("filled").alias("filled"), *min_aggs)
        )
        path_counts, nested_count = materialize_with_metric(
            path_counts, F.count(nested)
        )
        levels.append(path_counts.drop("nested"))
        if not nested_count:
            return union_all(levels)
        level = (
            path_counts.filter(nested.isNotNull())
            .withColumn("entries", _entries(nested))
            .withColumn(
                "width",
                F.when(F.col("kind") == "object", F.size("entries")).otherwise(1),
            )
            .select("*", F.inline_outer("entries"))
        )


def infer_columns(
    records: DataFrame, group_by: Sequence[str], arrival: str
) -> DataFrame:
    """Profile flattened columns per group: type, mixed-type flag, count and first appearance."""
    kinds = F.col("kinds")
    data_type = (
        F.when(F.size(kinds) == 1, kinds[0])
        .when(kinds == F.array(F.lit("bigint"), F.lit("double")), "double")
        .otherwise("string")
    )
    return (
        profile_paths(records, group_by, arrival, opened=["object"])
        .filter(F.col("kind") != "object")
        .groupBy(*group_by, F.array_join("path", SEPARATOR).alias("column_name"))
        .agg(
            F.sort_array(F.collect_set("kind")).alias("kinds"),
            F.sum("filled").alias("filled"),
            F.min("first_seen").alias("first_seen"),
        )
        .select(
            *group_by,
            "column_name",
            data_type.alias("data_type"),
            (F.size(kinds) > 1).alias("mixed"),
            "filled",
            "first_seen",
        )
    )


def find_shape(
    records: DataFrame, nested: bool, stored_columns: Sequence[str] = ()
) -> Shape:
    """Infer the shape of the records, limited to top-level scalar fields unless ``nested`` is set.

    Includes at most ``MAX_PATHS`` paths: those in ``stored_columns`` first, then the most frequent
    ones seen in objects within ``MAX_OBJECT_WIDTH``. The shape is partial if any path is omitted.
    """
    df = records.select(FIELDS_COLUMN, F.lit(0).alias("arrival"))
    profile = profile_paths(
        df, [], "arrival", opened=["object", "list"] if nested else []
    )
    is_stored = F.array_join("path", SEPARATOR).isin(list(stored_columns))
    paths = profile.groupBy("path").agg(
        F.collect_set("kind").alias("kinds"),
        F.sum("filled").alias("filled"),
        (is_stored | (F.min("width") <= MAX_OBJECT_WIDTH)).alias("eligible"),
    )
    ranked = paths.orderBy(
        F.desc("eligible"), is_stored.desc(), F.desc("filled"), "path"
    )
    candidates = ranked.head(MAX_PATHS + 1)
    selected = [row for row in candidates[:MAX_PATHS] if row.eligible]

    is_partial = len(selected) < len(candidates)
    shapes = {(): Shape({"object"}, is_partial)}
    for row in sorted(selected, key=lambda row: len(row.path)):
        *parent_path, segment = row.path
        if parent := shapes.get(tuple(parent_path)):
            kinds = {kind for kind in row.kinds if nested or kind in SCALAR_TYPES}
            parent.inner[segment] = shapes[tuple(row.path)] = Shape(kinds, is_partial)
    return shapes[()]


def normalize(
    table: FlattenedTable,
    shape: Shape,
    stored_columns: Callable[[str], Iterable[str]] = lambda _: (),
) -> Iterator[FlattenedTable]:
    """Yield the table with its ``FIELDS_COLUMN`` flattened, then a child table for each list.

    Child rows carry the root key as ``parent_<key>`` and their position as ``list_index``; nested
    lists add ``list_index_2`` and so on. ``stored_columns`` returns a table's existing columns,
    which keeps column names stable across loads. Fields missing from a partial shape go to
    ``<table>__other_fields`` as rows of flattened ``field`` name and ``value``.
    """
    return _normalize(table, shape, None, stored_columns, depth=0)


def _normalize(
    table: FlattenedTable,
    shape: Shape,
    element: Column | None,
    stored_columns: Callable[[str], Iterable[str]],
    depth: int,
) -> Iterator[FlattenedTable]:
    passthrough = [
        name for name in table.rows.columns if name not in (FIELDS_COLUMN, "_element")
    ]
    sources_by_name = defaultdict(list)
    for path, child_shape, value in _walk_fields(shape, F.col(FIELDS_COLUMN)):
        sources_by_name[SEPARATOR.join(path)].append((child_shape, value))

    columns = []
    used_names = [*passthrough, *stored_columns(table.name)]
    if element is not None:
        sources_by_name["value"].append((shape, element))
        columns.append(F.col(FIELDS_COLUMN).isNotNull().alias(IS_OBJECT_COLUMN))
    for name, sources in sources_by_name.items():
        if (
            kinds := set().union(*(child_shape.kinds for child_shape, _ in sources))
            & SCALAR_TYPES.keys()
        ):
            used_names.append(
                _unique_column_name(
                    name,
                    used_names,
                    reserved=name in passthrough or name.startswith("_"),
                )
            )
            columns += _scalar_columns(
                used_names[-1], kinds, [value for _, value in sources]
            )
    yield FlattenedTable(
        table.name,
        table.key,
        table.rows.select(*map(exact_column, passthrough), *columns),
    )

    for name, sources in sources_by_name.items():
        lists = [
            (child_shape.element, value)
            for child_shape, value in sources
            if "list" in child_shape.kinds
        ]
        for index, (child_shape, value) in enumerate(lists):
            suffix = _sanitize_table_suffix(name, index)
            child_element = F.col("_element")
            child = _build_child_table(
                table, suffix, json_values.as_array(value), depth + 1
            )
            child = replace(
                child,
                rows=child.rows.withColumn(
                    FIELDS_COLUMN, json_values.fields(child_element)
                ),
            )
            yield from _normalize(
                child, child_shape, child_element, stored_columns, depth + 1
            )
    if shape.partial:
        overflow = _build_child_table(
            table, OTHER_FIELDS_COLUMN, _unmapped_fields(shape, element), depth + 1
        )
        yield replace(overflow, rows=overflow.rows.select(*overflow.key, "_element.*"))


def _unmapped_fields(shape: Shape, element: Column | None) -> Column:
    """Return an array of ``field`` and string ``value`` structs for data missing from the shape."""

    def build_entry(name: Column, value: Column) -> Column:
        return F.struct(name.alias("field"), json_values.as_text(value).alias("value"))

    def extract_unmapped(
        path: tuple[str, ...], object_shape: Shape, fields: Column
    ) -> Column:
        unmapped = F.map_entries(
            F.map_filter(fields, lambda name, _: ~name.isin(list(object_shape.fields)))
        )
        prefix = F.lit("".join(segment + SEPARATOR for segment in path))
        return F.transform(
            unmapped,
            lambda entry: build_entry(F.concat(prefix, entry.key), entry.value),
        )

    if not shape.kinds:
        return F.when(
            element.isNotNull(), F.array(build_entry(F.lit("value"), element))
        )
    nested = (
        extract_unmapped(path, child_shape, json_values.fields(value))
        for path, child_shape, value in _walk_fields(shape, F.col(FIELDS_COLUMN))
        if "object" in child_shape.kinds
    )
    return F.flatten(
        F.array_compact(
            F.array(extract_unmapped((), shape, F.col(FIELDS_COLUMN)), *nested)
        )
    )


def _walk_fields(
    shape: Shape, fields: Column
) -> Iterator[tuple[tuple[str, ...], Shape, Column]]:
    """Yield the path, shape and value of each field, recursing into nested objects."""
    for name, child_shape in shape.fields.items():
        yield (name,), child_shape, fields[name]
        for path, nested_shape, value in _walk_fields(
            child_shape, json_values.fields(fields[name])
        ):
            yield (name, *path), nested_shape, value


def _scalar_columns(name: str, kinds: set[str], values: list[Column]) -> list[Column]:
    value = F.coalesce(
        *(F.when(~F.left(col, F.lit(1)).isin("{", "["), col) for col in values)
    )
    data_type = reduce(wider_type, (SCALAR_TYPES[kind] for kind in kinds))
    columns = [json_values.as_type(value, data_type).alias(name)]
    if data_type in (DoubleType(), TimestampType()):
        columns.append(json_values.as_text(value).alias(RAW_TEXT_PREFIX + name))
    if "boolean" in kinds:
        columns.append(
            json_values.as_type(value, BooleanType()).alias(FLAG_PREFIX + name)
        )
    return columns


def _build_child_table(
    parent: FlattenedTable, suffix: str, elements: Column, depth: int
) -> FlattenedTable:
    foreign_keys = {
        name: f"parent_{name}" if depth == 1 else name for name in parent.key
    }
    index_col = "list_index" if depth == 1 else f"list_index_{depth}"
    df = parent.rows.select(
        *(F.col(name).alias(foreign_key) for name, foreign_key in foreign_keys.items()),
        F.posexplode(elements).alias(index_col, "_element"),
    )
    return FlattenedTable(
        parent.name + SEPARATOR + suffix, (*foreign_keys.values(), index_col), df
    )


def _entries(value: Column) -> Column:
    """Return the key-value entries of a JSON object or list. List elements get a null key."""
    null_key = F.lit(None).cast("string").alias("key")
    list_entries = F.transform(
        json_values.as_array(value), lambda x: F.struct(null_key, x.alias("value"))
    )
    return F.coalesce(F.map_entries(json_values.fields(value)), list_entries)


def _unique_column_name(name: str, used_names: Sequence[str], reserved: bool) -> str:
    """Disambiguate a name that is empty, reserved or differs from another column only by case."""
    has_collision = any(
        other != name and other.lower() == name.lower() for other in used_names
    )
    return disambiguate_name(name) if reserved or has_collision or not name else name


def _sanitize_table_suffix(name: str, index: int) -> str:
    """Make a name directory-safe, adding a checksum if it is altered, reserved or a duplicate."""
    sanitized = re.sub(r"\W", "_", name, flags=re.ASCII).lower()
    is_available = sanitized == name != OTHER_FIELDS_COLUMN and not index
    return sanitized if is_available else f"{sanitized}_{checksum(f'{index}{name}')}"
