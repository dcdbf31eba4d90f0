"""Exact co-occurrence counts for members of groups, such as products in baskets.

Pair generation is quadratic in a group's width (its member count). For small ("narrow") groups the
cost is at most a constant multiple of the input, but one large ("wide") group can dominate the job.
Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) excludes each member's prefix from pair
generation: as many of its largest groups as can be skipped without losing a result. Those groups
are only probed for candidate pairs found elsewhere. With a minimum similarity, the filter also
applies to small groups. Results are never capped or sampled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import zero_if_null
from tillworks.operators.joins import join_lookup
from tillworks.operators.keys import all_not_null, union_all
from tillworks.operators.ordered import GroupSum, RowNumber, in_order
from tillworks.operators.skew import SkewSplit
from tillworks.operators.tasks import spread
from tillworks.storage.scratch import materialize, materialize_with_metric, scratch_job

NARROW_WIDTH_SETTING = "spark.tillworks.narrowGroupWidth"
DEFAULT_NARROW_WIDTH = 100

_MEETING = ("a", "size_a", "b", "size_b")


@dataclass(frozen=True)
class Memberships:
    """Distinct (``group``, ``member``) pairs and their precomputed statistics.

    Attributes:
        rows: The distinct group-member pairs, with the group's member count as ``width``.
        sizes: The number of groups each member belongs to, as ``size``.
        wide: The rows of groups larger than ``narrow_width``, or None if there are none.
        narrow_pairs: The total number of member pairs generated by the small groups.
    """

    rows: DataFrame
    sizes: DataFrame
    wide: DataFrame | None
    group_count: int
    narrow_width: int
    row_count: int
    narrow_pairs: int

    @classmethod
    def of(cls, rows: DataFrame, group: str, member: str) -> Memberships:
        """Build distinct, non-null memberships from two columns. Scans the input twice."""
        spark, width = rows.sparkSession, F.col("width")
        narrow_width = int(
            spark.conf.get(NARROW_WIDTH_SETTING, str(DEFAULT_NARROW_WIDTH))
        )
        pairs_df = (
            rows.filter(all_not_null(group, member))
            .select(group, member)
            .toDF("group", "member")
        )
        split = SkewSplit.of(pairs_df, ["group"])
        counts_df = split.tally(pairs_df, width=F.count("*"), least=F.min("member"))
        is_min_member = (F.col("member") == F.col("least")).alias("is_least")
        rows, stats = materialize_with_metric(
            counts_df.select("group", "member", width, is_min_member),
            F.struct(
                F.count_if("is_least").alias("all"),
                F.max(width).alias("widest"),
                F.count("*").alias("rows"),
                F.sum(F.when(width <= narrow_width, width - 1)).alias("partners"),
            ),
        )
        rows = rows.drop("is_least")

        sizes_df = materialize(rows.groupBy("member").agg(F.count("*").alias("size")))
        has_large_groups = stats.all and stats.widest > narrow_width
        large_df = (
            materialize(rows.filter(width > narrow_width)) if has_large_groups else None
        )
        narrow_pairs = (stats.partners or 0) // 2
        return cls(
            rows, sizes_df, large_df, stats.all, narrow_width, stats.rows, narrow_pairs
        )

    @property
    def narrow(self) -> DataFrame:
        """The rows of groups with between 2 and ``narrow_width`` members."""
        return self.rows.filter(F.col("width").between(2, self.narrow_width))

    def for_pairing(self, rows: DataFrame) -> DataFrame:
        """Repartition small-group rows by group, sizing partitions for the pairs they generate."""
        return spread(rows, ["group"], self.row_count + self.narrow_pairs)


def find_overlapping_pairs(
    memberships: Memberships,
    min_shared: int = 1,
    min_similarity: Fraction = Fraction(0),
    min_size: int = 1,
) -> DataFrame:
    """Return pairs ``a < b`` that meet the thresholds, with ``size_a``, ``size_b`` and ``shared``.

    Uses Jaccard similarity: the shared groups divided by the groups that contain either member.
    """
    is_frequent = F.col("size") >= max(min_size, min_shared)
    is_multi_member = F.col("width") > 1
    sizes_df = memberships.sizes.filter(is_frequent)
    size_a, size_b = F.col("size_a"), F.col("size_b")
    numerator, denominator = min_similarity.as_integer_ratio()

    def meets_thresholds(shared: Column) -> Column:
        return (shared >= min_shared) & (
            shared * denominator >= (size_a + size_b - shared) * numerator
        )

    def get_prefix_length(size: Column) -> Column:
        """Return the minimum overlap required for a member of this size, minus one."""
        return F.greatest(F.lit(min_shared), F.ceil(size * numerator / denominator)) - 1

    def count_shared_groups(rows: DataFrame) -> DataFrame:
        is_small = F.col("width") <= memberships.narrow_width
        pairs_df = _narrow_meetings(
            memberships.for_pairing(rows.filter(is_small)), min_similarity
        )
        if memberships.wide is not None:
            large_df = rows.filter(~is_small)
            large_pairs_df = _salted_join_large_groups(
                large_df, large_df, memberships.narrow_width
            )
            pairs_df = pairs_df.union(large_pairs_df.filter(F.col("a") < F.col("b")))
        eligible_df = pairs_df.filter(meets_thresholds(F.least(size_a, size_b)))
        return eligible_df.groupBy("a", "b", size_a, size_b).agg(
            F.count("*").alias("shared")
        )

    def join_sizes(rows: DataFrame) -> DataFrame:
        return join_lookup(rows.filter(is_multi_member), sizes_df, ["member"])

    prunable_df = memberships.rows if min_similarity else memberships.wide
    if prunable_df is None:
        return count_shared_groups(join_sizes(memberships.narrow)).filter(
            meets_thresholds(F.col("shared"))
        )

    with scratch_job(sizes_df.sparkSession) as finalize:
        # All members rank groups in the same order, and a qualifying pair's overlap exceeds both
        # prefix lengths. Its last shared group is therefore in neither prefix and yields the pair.
        rank_groups = partial(
            in_order,
            prunable_df,
            ["member"],
            [-F.col("width"), "group"],
            nth=RowNumber(),
        )
        if min_similarity:
            # Every group is ranked, so compute sizes in the same pass to avoid a skewed join.
            ranked_df = rank_groups(size=GroupSum(F.lit(1))).filter(
                is_frequent & is_multi_member
            )
        else:
            ranked_df = join_sizes(rank_groups())
        in_prefix = F.col("nth") <= get_prefix_length(F.col("size"))
        flagged_df, row_count = materialize_with_metric(
            ranked_df.withColumn("aside", in_prefix), F.count("*")
        )
        suffix_df = flagged_df.filter(~F.col("aside"))
        if not min_similarity:
            suffix_df = union_all([suffix_df, join_sizes(memberships.narrow)])

        max_overlap = F.col("shared") + get_prefix_length(F.greatest(size_a, size_b))
        candidates_df, counts = materialize_with_metric(
            count_shared_groups(suffix_df).filter(meets_thresholds(max_overlap)),
            F.struct(
                F.count("*").alias("pairs"),
                F.sum(get_prefix_length(size_a) + get_prefix_length(size_b)).alias(
                    "probes"
                ),
            ),
        )
        rows_in_memory = row_count + (counts.probes or 0)
        probes_df = _build_prefix_probes(
            candidates_df,
            flagged_df,
            get_prefix_length,
            memberships.narrow_width,
            rows_in_memory,
        )
        # Each pair is in memory once as a candidate and twice more to aggregate and sort its probes.
        return finalize(
            spread(candidates_df, ["a", "b"], 3 * counts.pairs)
            .join(
                _count_prefix_overlap(probes_df, flagged_df, rows_in_memory).hint(
                    "merge"
                ),
                ["a", "b"],
                "left",
            )
            .withColumn("shared", F.col("shared") + zero_if_null("shared_aside"))
            .filter(meets_thresholds(F.col("shared")))
            .drop("shared_aside")
        )


def build_small_group_edges(memberships: Memberships) -> DataFrame:
    """Return edges (``a``, ``b``) in both directions. ``weight`` counts shared small groups."""
    small_df = memberships.for_pairing(memberships.narrow)
    pairs_df = _narrow_meetings(small_df.withColumn("size", F.lit(1)))
    edges_df = pairs_df.groupBy("a", "b").agg(F.count("*").alias("weight"))
    return edges_df.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("a", "b"), "weight"
    )


def partner_counts(memberships: Memberships, links: DataFrame) -> DataFrame:
    """Return the exact number of distinct ``partners`` that share a group with each ``member``.

    ``links`` is the output of ``build_small_group_edges``. Members of the same set of large groups
    have the same partners in them, so they are counted as one equivalence class. All members of a
    class's largest group are partners, so its width is used instead of enumerating its pairs.
    """
    if memberships.wide is None:
        return links.groupBy(F.col("a").alias("member")).agg(
            F.count("*").alias("partners")
        )

    with scratch_job(links.sparkSession) as finalize:
        class_hash = F.array(
            *(F.bit_xor(F.xxhash64(F.lit(seed), "group")) for seed in (0, 1))
        )
        classes_df = materialize(
            memberships.wide.groupBy("member").agg(class_hash.alias("class"))
        )
        classified_df = join_lookup(memberships.wide, classes_df, ["member"])
        by_class = classified_df.groupBy("group", "width", "class")
        class_groups_df = materialize(
            by_class.count().toDF("group", "width", "member", "size")
        )
        largest_df = class_groups_df.groupBy("member").agg(
            F.max(F.struct("width", "group")).alias("widest")
        )
        largest_df = materialize(largest_df.select("member", "widest.*"))

        def exclude_largest_group(pairs_df: DataFrame) -> DataFrame:
            joined_df = join_lookup(
                pairs_df, largest_df.withColumnRenamed("member", "a"), ["a"], "left"
            )
            lookup_df = class_groups_df.select("group", F.col("member").alias("b"))
            return join_lookup(
                joined_df, lookup_df, lookup_df.columns, "left_anti"
            ).select(*pairs_df.columns)

        other_groups_df = class_groups_df.join(
            largest_df, ["member", "group"], "left_anti"
        )
        class_pairs_df = _salted_join_large_groups(
            other_groups_df, class_groups_df, memberships.narrow_width
        ).distinct()
        class_pairs_df = materialize(exclude_largest_group(class_pairs_df))
        partial_counts_df = class_pairs_df.select("a", "size_b").union(
            largest_df.select("member", F.col("width") - 1)
        )
        class_counts_df = partial_counts_df.groupBy(F.col("a").alias("class")).agg(
            F.sum("size_b").alias("partners")
        )

        edges_df = links.select("a", "b").toDF("member", "other")
        edges_df = join_lookup(
            edges_df, classes_df.toDF("member", "a"), ["member"], "left"
        )
        edges_df = join_lookup(
            edges_df, classes_df.toDF("other", "b"), ["other"], "left"
        )
        small_only_df = join_lookup(
            exclude_largest_group(edges_df), class_pairs_df, ["a", "b"], "left_anti"
        )
        small_only_df = small_only_df.withColumn("partners", F.lit(1))
        count_dfs = [join_lookup(classes_df, class_counts_df, ["class"]), small_only_df]
        return finalize(
            union_all(count_dfs)
            .groupBy("member")
            .agg(F.sum("partners").alias("partners"))
        )


def _narrow_meetings(
    rows: DataFrame, min_similarity: Fraction = Fraction(0)
) -> DataFrame:
    """Generate the pairs ``a < b`` in each small group whose sizes allow ``min_similarity``.

    The collected array is bounded by the group's width. It is sorted by size, so each member's
    candidate matches directly follow it.
    """
    members = F.sort_array(F.collect_list(F.struct("size", "member"))).alias("members")
    exploded_df = (
        rows.groupBy("group").agg(members).select("members", F.posexplode("members"))
    )
    first, second = F.col("col"), F.col("second")
    candidates = F.slice("members", F.col("pos") + 2, F.size("members"))
    if min_similarity:
        numerator, denominator = min_similarity.as_integer_ratio()
        candidates = F.filter(
            candidates, lambda x: x["size"] * numerator <= first["size"] * denominator
        )
    is_ordered = first["member"] < second["member"]
    a = F.when(is_ordered, first).otherwise(second)
    b = F.when(is_ordered, second).otherwise(first)
    pairs_df = exploded_df.select(first, F.explode(candidates).alias("second"))
    return pairs_df.select(a["member"], a["size"], b["member"], b["size"]).toDF(
        *_MEETING
    )


def _salted_join_large_groups(
    left_df: DataFrame, right_df: DataFrame, bucket_size: int
) -> DataFrame:
    """Pair all left and right members of each large group, salting the join key to reduce skew."""
    num_buckets = F.ceil(F.col("width") / bucket_size)
    all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    salt = F.pmod(F.xxhash64("member"), num_buckets)
    replicated_df = left_df.select("group", all_salts, "member", "size").toDF(
        "group", "tile", "a", "size_a"
    )
    salted_df = right_df.select("group", salt, "member", "size").toDF(
        "group", "tile", "b", "size_b"
    )
    return replicated_df.join(salted_df, ["group", "tile"]).select(*_MEETING)


def _build_prefix_probes(
    candidates_df: DataFrame,
    flagged_df: DataFrame,
    get_prefix_length: Callable[[Column], Column],
    bucket_size: int,
    rows_in_memory: int,
) -> DataFrame:
    """Expand candidate pairs to one row per ``member`` and prefix ``group``, with ``other``.

    A member's prefix has up to ``get_prefix_length(size)`` groups. They are salted so that the
    probes for a very frequent member are distributed across many tasks.
    """
    join_key = ["member", "tile"]
    num_buckets = F.floor(get_prefix_length(F.col("size")) / bucket_size) + 1
    all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("tile")
    salt = F.pmod(F.xxhash64("group"), num_buckets).alias("tile")
    both_directions = F.stack(F.lit(2), "a", "size_a", "b", "b", "size_b", "a")
    directed_df = candidates_df.select(
        "a", "b", both_directions.alias("member", "size", "other")
    )
    directed_df = spread(
        directed_df.select("a", "b", "other", "member", all_salts),
        join_key,
        rows_in_memory,
    )
    prefix_df = spread(
        flagged_df.filter("aside").select("group", "member", salt),
        join_key,
        rows_in_memory,
    )
    return directed_df.join(prefix_df.hint("shuffle_hash"), join_key).drop("tile")


def _count_prefix_overlap(
    probes_df: DataFrame, flagged_df: DataFrame, rows_in_memory: int
) -> DataFrame:
    """Count each candidate pair's shared groups that are in either member's prefix.

    Both prefixes follow the same ordering, so the larger count includes the smaller. The distinct
    memberships are the build side of the hash join, and the probes are streamed.
    """
    join_key = ["group", "other"]
    members_df = spread(
        flagged_df.select("group", F.col("member").alias("other")),
        join_key,
        rows_in_memory,
    )
    matched_df = spread(probes_df, join_key, rows_in_memory).join(
        members_df.hint("shuffle_hash"), join_key, "left_semi"
    )
    side_counts = (F.count_if(F.col("member") == F.col(side)) for side in "ab")
    return matched_df.groupBy("a", "b").agg(
        F.greatest(*side_counts).alias("shared_aside")
    )
