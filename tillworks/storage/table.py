"""A merge-on-read Parquet table that supports upserts without a full rewrite.

Plain Parquet has no ``MERGE``, and rewriting a large table for each small load is too expensive.
A table is a list of *segments*: immutable directories with at most one row per key. A merge appends
the incoming rows as a delta segment, and a read applies the deltas to the first (base) segment.
Tables that are looked up in every batch store large segments in hash buckets, which are plain
Parquet partitions, so lookups can use partition pruning. A lookup of many keys still scans every
bucket, but shuffles little more than the matching rows.

A ``Table`` is an immutable snapshot. Its write methods return a new snapshot, which is not visible
to other readers until it is passed to ``Dataset.commit``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.operators.evolution import (
    ORIGINAL_VALUE_PREFIXES,
    conform_to_schema,
    merge_schemas,
)
from tillworks.operators.joins import join_lookup
from tillworks.operators.keys import latest_per_key, union_all
from tillworks.operators.sieve import bloom_prefilter
from tillworks.storage.files import Location
from tillworks.storage.scratch import materialize

SEGMENT_PREFIX = "segment"

# The base segment, which holds most rows, is rewritten once the deltas reach this fraction of its
# size and are also too numerous or too large to join cheaply. Below this ratio, exceeding
# MAX_SEGMENTS only compacts the deltas into a single segment.
COMPACTION_RATIO = 0.25
MAX_SEGMENTS = 12

# Target bucket size, also used as the threshold up to which a join or scan is considered cheap.
BUCKET_BYTES_SETTING = "spark.tillworks.bucketBytes"
DEFAULT_BUCKET_BYTES = 32 << 20

# Bucket counts are powers of two up to this limit, which caps the bucket IDs a lookup collects.
MAX_BUCKETS = 1 << 14

DELETED = "_deleted"
_SEGMENT, _BUCKET = "_segment", "_bucket"


@dataclass(frozen=True)
class Segment:
    """A directory of Parquet files under the table directory, and the schema it was written with.

    If ``buckets`` is greater than 1, it is partitioned by bucket ID.
    """

    name: str
    schema: StructType
    buckets: int = 1


@dataclass(frozen=True)
class Table:
    """An immutable snapshot of a table.

    Rows are deduplicated by ``key``, keeping the highest ``order`` and breaking ties by the most
    recent merge. With an ``order``, merges are therefore idempotent and commutative.

    ``lookup_by`` is the subset of key columns used to bucket large segments.

    ``based_on`` holds the committed segments that this snapshot was derived from. It is None if the
    snapshot should overwrite the stored table unconditionally.
    """

    folder: Location
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    lookup_by: tuple[str, ...] = ()
    max_records_per_file: int | None = None
    segments: tuple[Segment, ...] = ()
    based_on: tuple[Segment, ...] | None = None

    @property
    def name(self) -> str:
        """The table's name within its dataset."""
        return self.folder.name

    @property
    def schema(self) -> StructType:
        """The merged schema of all segments, including internal metadata columns."""
        return merge_schemas(segment.schema for segment in self.segments)

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return _select_visible_rows(self._resolved())

    def read_as(self, schema: StructType | str) -> DataFrame:
        """Read with a fixed schema, for consumers of a table whose schema is inferred.

        Missing columns are filled with nulls, and a table that has not been written reads as empty.
        """
        if not self.segments:
            return conform_to_schema(self.folder.spark.range(0).select(), schema)
        return conform_to_schema(_drop_tombstones(self._resolved()), schema)

    def has_held_rows(self) -> bool:
        """Return whether any row is stored, current or not, without joining segments."""
        return bool(self.segments) and not union_all(self._segment_rows()).isEmpty()

    def lookup(
        self, values: DataFrame, count: int | None = None, exact: bool = True
    ) -> DataFrame:
        """Return rows that match ``values`` on all its columns, resolving only the matching keys.

        ``values`` is evaluated several times, so ``materialize`` it if it is expensive to compute.

        Args:
            count: The row count of ``values``, if known. Avoids an extra pass.
            exact: If false, the result for a large table may include Bloom filter false positives,
                which can be stale versions. Saves a join when the caller ignores them anyway.
        """
        stored = union_all(self._segment_rows(self._buckets_of(values)))
        matches = self._sifted(stored, values, count)
        if exact or matches is stored:
            matches = _semi_join(matches, values.distinct())
        if len(self.segments) == 1:
            return _select_visible_rows(matches)
        if set(values.columns) <= set(self.key):
            return _select_visible_rows(self._latest(matches))
        # A newer version of a matched row may no longer match, so deduplicate across all versions.
        keys = materialize(matches.select(*self.key))
        versions = _semi_join(self._sifted(stored, keys), keys)
        return _select_visible_rows(
            _semi_join(self._latest(versions), values.distinct())
        )

    def overwrite(self, df: DataFrame) -> Table:
        """Return a snapshot containing only ``df``, which must have unique keys."""
        return replace(self, segments=(self._write(df),))

    def merge(self, df: DataFrame) -> Table:
        """Upsert the latest row per key, replacing whole rows, and return the new snapshot.

        Key matching is null-safe. If the latest row is a tombstone (``DELETED`` is true), its key
        is deleted instead. ``df`` may evolve the schema by adding columns or widening types.
        """
        return self.put(self._latest(df.withColumn(_SEGMENT, F.lit(0))))

    def put(self, df: DataFrame) -> Table:
        """Upsert rows known to have unique keys, skipping ``merge``'s deduplication shuffle."""
        if not self.key:
            raise ValueError(f"table {self.name} has no key to merge on")
        return replace(self, segments=(*self.segments, self._write(df)))._tidied()

    def replace_groups(self, groups: DataFrame, df: DataFrame) -> Table:
        """Return a snapshot with all rows in ``groups`` replaced by ``df``.

        ``df`` must have unique keys, the columns of ``groups`` must be a subset of the key, and the
        table must have no ``order``.
        """
        if not self.segments:
            return self.put(df)
        return self.replace_keys(self.lookup(groups).select(*self.key), df)

    def replace_keys(self, keys: DataFrame, df: DataFrame) -> Table:
        """Delete ``keys``, then upsert ``df``, in a new snapshot. Requires an empty ``order``."""
        deletes = keys.withColumn("_kept", F.lit(False))
        combined = union_all([df.withColumn("_kept", F.lit(True)), deletes])
        changes = latest_per_key(combined, self.key, ["_kept"])
        return self.put(changes.withColumn(DELETED, ~F.col("_kept")).drop("_kept"))

    def compact(self) -> Table:
        """Compact the table into one segment that can be read as plain Parquet, without a join."""
        df = self._resolved()
        # With an order, retain tombstones so that a late, older row cannot restore a deleted key.
        df = df if self.order else _drop_tombstones(df)
        return replace(self, segments=(self._write(df, sum(self._sizes())),))

    def _tidied(self) -> Table:
        """Compact segments when rewriting them is cheaper than merging them on read."""
        base_size, *delta_sizes = self._sizes()
        too_many_segments = len(self.segments) > MAX_SEGMENTS
        costly_to_read = too_many_segments or sum(delta_sizes) > self._bucket_bytes()
        needs_bucketing = self.segments[0].buckets == 1 < self._bucket_count(base_size)
        needs_compaction = needs_bucketing or (
            costly_to_read and sum(delta_sizes) >= COMPACTION_RATIO * base_size
        )
        if needs_compaction and (
            too_many_segments
            or not self._rewrite_can_wait(base_size + sum(delta_sizes))
        ):
            return self.compact()
        if not too_many_segments:
            return self
        merged_delta = self._write(
            self._latest(union_all(self._segment_rows()[1:])), sum(delta_sizes)
        )
        return replace(self, segments=(self.segments[0], merged_delta))

    def _rewrite_can_wait(self, size_bytes: int) -> bool:
        """Return True if rebucketing would not speed up lookups for batches like the latest one.

        A batch with a key in every bucket requires a full scan regardless of the layout.
        """
        if not self.lookup_by or len(self.segments) == 1:
            return False
        num_buckets = self._bucket_count(size_bytes)
        return (
            not 0
            < len(self._open(self.segments[-1], None).select().head(num_buckets))
            < num_buckets
        )

    def _sifted(
        self, stored: DataFrame, values: DataFrame, count: int | None = None
    ) -> DataFrame:
        is_large = sum(self._sizes()) > self._bucket_bytes()
        return bloom_prefilter(stored, values, count) if is_large else stored

    def _sizes(self) -> list[int]:
        return [(self.folder / segment.name).size() for segment in self.segments]

    def _bucket_bytes(self) -> int:
        return int(
            self.folder.spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
        )

    def _bucket_count(self, size_bytes: int) -> int:
        num_buckets = 1 << (size_bytes // self._bucket_bytes()).bit_length()
        return min(num_buckets, MAX_BUCKETS) if self.lookup_by else 1

    def _bucket(self, count: int) -> Column:
        # Hash as strings so that integers keep their bucket when the column type is widened.
        string_cols = (F.col(name).cast("string") for name in self.lookup_by)
        return F.pmod(F.xxhash64(*string_cols), F.lit(count)).cast("int")

    def _buckets_of(self, values: DataFrame) -> list[int] | None:
        """Return bucket IDs for ``values`` at the largest bucket count, or None for a full scan."""
        num_buckets = max((segment.buckets for segment in self.segments), default=1)
        if num_buckets == 1 or not set(self.lookup_by) <= set(values.columns):
            return None
        return [
            bucket
            for (bucket,) in values.select(self._bucket(num_buckets))
            .distinct()
            .head(num_buckets)
        ]

    def _resolved(self) -> DataFrame:
        """Return the latest row per key. The base segment is not shuffled if deltas are small."""
        base, *deltas = self._segment_rows()
        if not deltas:
            return base
        updates = union_all(deltas)
        if not self.order or not set(self.order) <= set(self.segments[0].schema.names):
            # In this case, delta rows always supersede base rows.
            unchanged = join_lookup(
                base, updates, self.key, "left_anti", nulls_match=True
            )
            return unchanged.unionByName(
                self._latest(updates) if len(deltas) > 1 else updates
            )

        version = F.struct(*self.order)
        delta_versions = updates.select(*self.key, version.alias("_rival"))
        is_superseded = F.col("_rival") >= version
        unchanged = join_lookup(
            base,
            delta_versions,
            self.key,
            "left_anti",
            nulls_match=True,
            where=is_superseded,
        )
        base_versions = _semi_join(
            base.select(*self.key, *self.order, _SEGMENT), delta_versions.drop("_rival")
        )
        latest = self._latest(union_all([updates, base_versions]))
        return unchanged.unionByName(latest.filter(F.col(_SEGMENT) > 0))

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.key, (*self.order, _SEGMENT))

    def _segment_rows(self, bucket_ids: list[int] | None = None) -> list[DataFrame]:
        if not self.segments:
            raise LookupError(f"table {self.name} has not been written")
        schema = self.schema
        return [
            conform_to_schema(self._open(segment, bucket_ids), schema).withColumn(
                _SEGMENT, F.lit(index)
            )
            for index, segment in enumerate(self.segments)
        ]

    def _open(self, segment: Segment, bucket_ids: list[int] | None) -> DataFrame:
        reader = self.folder.spark.read
        path = f"{self.folder.path}/{segment.name}"
        if segment.buckets == 1:
            return reader.schema(segment.schema).parquet(path)
        df = reader.schema(
            StructType(list(segment.schema)).add(_BUCKET, "integer")
        ).parquet(path)
        if bucket_ids is not None:
            df = df.filter(
                F.col(_BUCKET).isin({bucket % segment.buckets for bucket in bucket_ids})
            )
        return df.drop(_BUCKET)

    def _write(self, df: DataFrame, expected_bytes: int = 0) -> Segment:
        df = df.drop(_SEGMENT)
        partition_cols = self.partition_by
        target = self.folder.new_child(SEGMENT_PREFIX)
        segment = Segment(
            target.name, df.schema.toNullable(), self._bucket_count(expected_bytes)
        )
        if segment.buckets > 1:
            # Rebalance to limit the files per bucket and split skewed buckets across tasks.
            df = df.withColumn(_BUCKET, self._bucket(segment.buckets))
            df = df.hint("rebalance", _BUCKET)
            partition_cols = (*partition_cols, _BUCKET)
        writer = df.write.partitionBy(*partition_cols)
        if self.max_records_per_file:
            writer = writer.option("maxRecordsPerFile", self.max_records_per_file)
        writer.parquet(target.path)
        return segment


def _semi_join(df: DataFrame, values: DataFrame) -> DataFrame:
    return join_lookup(df, values, values.columns, "left_semi", nulls_match=True)


def _drop_tombstones(df: DataFrame) -> DataFrame:
    if DELETED not in df.columns:
        return df
    return df.filter(~F.col(DELETED).eqNullSafe(True)).drop(DELETED)


def _select_visible_rows(df: DataFrame) -> DataFrame:
    original_value_cols = [
        name
        for name in df.columns
        if name.startswith(tuple(ORIGINAL_VALUE_PREFIXES.values()))
    ]
    return _drop_tombstones(df).drop(_SEGMENT, *original_value_cols)
