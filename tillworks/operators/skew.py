"""Data skew handling: groups that are too large for one task are processed separately.

Most groups are small and are cheapest to handle with one shuffle on their key and a regular window.
Large groups need a different strategy. They are detected by sampling, which affects only load
balancing and never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.operators.joins import join_lookup
from tillworks.operators.tasks import spread
from tillworks.storage.scratch import materialize_with_metric

SLICE_ROWS_SETTING = "spark.tillworks.sliceRows"
DEFAULT_SLICE_ROWS = 200_000
SAMPLES_PER_SLICE = 20

# Bounds every broadcast in this module. Any group ranked below this cutoff holds a negligible
# fraction of the rows and is treated as small.
MAX_LARGE_GROUPS = 10_000

Transform = Callable[[DataFrame], DataFrame]


def get_slice_rows(spark: SparkSession) -> int:
    """Return the target maximum number of rows from a single group per task."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


@dataclass(frozen=True)
class SkewSplit:
    """A split of groups into small and large (skewed). Null keys form their own group.

    Attributes:
        large_groups: The key of each large group.
        slices: Estimated number of tasks needed for the large groups, or 0 if there are none.
        row_count: Estimated total row count, or 0 if all rows fit in one slice.
    """

    key: tuple[str, ...]
    large_groups: DataFrame
    slices: float
    row_count: float

    @classmethod
    def of(cls, df: DataFrame, key_cols: Sequence[str]) -> SkewSplit:
        """Detect large groups by sampling the key columns in a single pass."""
        slice_rows = get_slice_rows(df.sparkSession)
        sample_df = df.select(*key_cols).sample(
            min(1.0, SAMPLES_PER_SLICE / slice_rows), seed=0
        )
        num_slices = (F.count("*") / min(slice_rows, SAMPLES_PER_SLICE)).alias(
            "_slices"
        )
        grouping_sets = sample_df.groupingSets([list(key_cols), []], *key_cols)
        sizes_df = grouping_sets.agg(
            num_slices, (F.grouping_id() == 0).alias("_is_group")
        )
        size = F.col("_slices")
        is_group = F.col("_is_group")
        largest_df, slice_counts = materialize_with_metric(
            sizes_df.filter(size > 1).orderBy(size.desc()).limit(MAX_LARGE_GROUPS + 1),
            F.struct(
                F.sum(F.when(is_group, size)).alias("large"), F.max(size).alias("all")
            ),
        )
        hot_keys_df = largest_df.filter(is_group).select(*key_cols)
        return cls(
            tuple(key_cols),
            hot_keys_df,
            slice_counts.large or 0,
            (slice_counts.all or 0) * slice_rows,
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Repartition small-group rows by key, sizing partitions by the estimated row count."""
        return spread(df, self.key, self.row_count)

    def apply(
        self, df: DataFrame, transform_small: Transform, transform_large: Transform
    ) -> DataFrame:
        """Apply separate transforms to the small and large groups and union the results."""
        if not self.slices:
            return transform_small(df)
        small_df = self._join(df, self.large_groups, "left_anti")
        large_df = self._join(df, self.large_groups, "left_semi")
        return transform_small(small_df).unionByName(transform_large(large_df))

    def with_totals(self, df: DataFrame, **aggs: Column) -> DataFrame:
        """Add group-level aggregates to each row. Rows of large groups are not shuffled."""
        return self.apply(
            df,
            lambda small_df: self._windowed(small_df, aggs),
            lambda large_df: self._joined(large_df, aggs),
        )

    def tally(self, df: DataFrame, **aggs: Column) -> DataFrame:
        """Deduplicate rows with a ``count``, then add group-level aggregates, in one shuffle."""

        def count_occurrences(subset_df: DataFrame) -> DataFrame:
            return subset_df.groupBy(*df.columns).count()

        return self.apply(
            df,
            lambda small_df: self._windowed(
                count_occurrences(self.gathered(small_df)), aggs
            ),
            lambda large_df: self._joined(count_occurrences(large_df), aggs),
        )

    def _windowed(self, df: DataFrame, aggs: Mapping[str, Column]) -> DataFrame:
        group_window = Window.partitionBy(*self.key)
        return df.withColumns(
            {name: agg.over(group_window) for name, agg in aggs.items()}
        )

    def _joined(self, df: DataFrame, aggs: Mapping[str, Column]) -> DataFrame:
        agg_cols = (agg.alias(name) for name, agg in aggs.items())
        return self._join(df, df.groupBy(*self.key).agg(*agg_cols), "inner")

    def _join(self, df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        return join_lookup(df, F.broadcast(lookup_df), self.key, how, nulls_match=True)
