"""Connected components and PageRank. Each iteration is checkpointed to shared storage."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from math import inf, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import join_lookup
from tillworks.operators.keys import union_all
from tillworks.operators.overlap import Memberships
from tillworks.operators.tasks import estimate_task_count
from tillworks.storage.scratch import IterationCheckpoints, materialize_with_metric

# Edges are streamed, so a task only holds one small partial sum per destination node in memory.
_EDGES_PER_IN_MEMORY_ROW = 8


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``links`` is a two-column edge list. Large-star and small-star steps (Kiveris et al., 2014)
    reduce each component to a star in a logarithmic number of iterations, even for long chains.
    A node's neighbours are only aggregated, never collected into a list.
    """
    node = F.col("node")
    other = F.col("other")
    min_node = F.col("least")
    edge_checkpoints = IterationCheckpoints()
    stats_checkpoints = IterationCheckpoints()
    edges = edge_checkpoints.write(_canonicalize_edges(links))
    while True:
        symmetric_edges = edges.unionByName(edges.toDF("other", "node"))
        node_stats = symmetric_edges.groupBy(node).agg(
            F.least(node, F.min(other)).alias("least"), F.count("*").alias("degree")
        )
        unconverged = F.count_if((min_node < node) & (F.col("degree") > 1))
        node_stats, unconverged_count = materialize_with_metric(
            node_stats, unconverged, stats_checkpoints.write
        )
        if not unconverged_count:
            stats_checkpoints.release()
            return edges.withColumnRenamed("other", "root")

        reversed_edges = join_lookup(edges.toDF("other", "node"), node_stats, ["node"])
        large_star = reversed_edges.select(other, min_node).toDF("node", "other")
        parents = large_star.groupBy(node).agg(F.min(other).alias("least"))
        siblings = join_lookup(large_star, parents, ["node"]).select(
            other.alias("node"), min_node
        )
        edges = edge_checkpoints.write(
            _canonicalize_edges(siblings.unionByName(parents))
        )


def page_rank(
    memberships: Memberships, links: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute a PageRank ``score`` per non-isolated ``member``, weighting edges by shared groups.

    ``links`` comes from ``overlap.build_small_group_edges``. Wide groups are never expanded into
    edges: each member receives the group's total contribution minus its own. Iterations use numeric
    IDs in place of the members and shuffle the scores to the edges, which are shuffled only once.

    Iteration stops when no score changes by more than ``tolerance`` times the teleport term. Each
    score is then within ``tolerance`` of its exact value, as exact scores are linear in that term.
    """
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must lie between 0 and 1, and tolerance must be positive"
        )
    weights = links.select(F.col("a").alias("member"), "weight")
    wide_groups = memberships.wide
    if wide_groups is not None:
        weights = weights.unionByName(
            wide_groups.select("member", (F.col("width") - 1).alias("weight"))
        )

    sums = F.sum("total").alias("weight"), F.sum("links").alias("links")
    members, totals = materialize_with_metric(
        weights.groupBy("member").agg(
            F.sum("weight").alias("total"), F.count("*").alias("links")
        ),
        F.struct(F.count("*").alias("members"), *sums),
    )
    if not totals.members:
        return members.select("member", F.lit(0.0).alias("score"))

    teleport = (1 - damping) / totals.members
    hash_id = _find_collision_free_hash(members, totals.members)
    scores = members.select(hash_id("member").alias("member"), "total")
    scores = scores.withColumn(
        "score", teleport + damping * F.col("total") / totals.weight
    )
    hashed_edges = links.select(
        hash_id("a").alias("member"), hash_id("b").alias("b"), "weight"
    )
    if wide_groups is not None:
        wide_groups = wide_groups.withColumn("member", hash_id("member"))
    with _cache_by_member(hashed_edges, totals.links) as cached_edges:
        scores = _iterate_to_convergence(
            scores, cached_edges, wide_groups, damping, teleport, tolerance
        ).toDF("number", "score")
    return members.join(scores, hash_id("member") == F.col("number")).select(
        "member", "score"
    )


def _find_collision_free_hash(
    members: DataFrame, count: int
) -> Callable[[str], Column]:
    """Return a seeded hash function verified to have no collisions among the ``count`` members."""
    seed = 0
    while members.select(F.xxhash64(F.lit(seed), "member")).distinct().count() < count:
        seed += 1
    return partial(F.xxhash64, F.lit(seed))


@contextmanager
def _cache_by_member(links: DataFrame, count: int) -> Iterator[DataFrame]:
    """Cache the edges partitioned by ``member``. A scratch table would lose the partitioning."""
    spark = links.sparkSession
    task_count = estimate_task_count(spark, count / _EDGES_PER_IN_MEMORY_ROW)
    cached = links.repartition(
        max(task_count, spark.sparkContext.defaultParallelism), "member"
    ).persist()
    try:
        # Spark only uses the partitioning once the cache is materialized.
        cached.count()
        yield cached
    finally:
        cached.unpersist()


def _iterate_to_convergence(
    scores: DataFrame,
    links: DataFrame,
    wide_groups: DataFrame | None,
    damping: float,
    teleport: float,
    tolerance: float,
) -> DataFrame:
    """Iterate until the tolerance is met, and return each ``member`` with its ``score``."""
    checkpoints = IterationCheckpoints()
    scores = scores.withColumn("previous", F.col("score"))
    # Power iteration is fastest on well-mixed graphs but slow on nearly bipartite or barely
    # connected parts. Switch to Chebyshev momentum once convergence lags its guaranteed rate.
    chebyshev_rate = (1 - sqrt(1 - damping**2)) / damping
    momentum, previous_delta = 0.0, inf
    while True:
        by_member = union_all(
            [scores, _compute_contributions(scores, links, wide_groups)]
        ).groupBy("member")
        state_cols = (
            F.max(name).alias(name) for name in ("total", "score", "previous")
        )
        updated, delta = materialize_with_metric(
            by_member.agg(
                *state_cols, (teleport + damping * F.sum("inflow")).alias("next")
            ),
            F.max(F.abs(F.col("next") - F.col("score"))),
            checkpoints.write,
        )
        if delta <= tolerance * teleport:
            return updated.select("member", F.col("next").alias("score"))
        if delta > chebyshev_rate * previous_delta:
            momentum = chebyshev_rate**2
        accelerated = (
            F.col("next") + momentum * (F.col("next") - F.col("previous"))
        ).alias("score")
        scores = updated.select(
            "member", "total", F.col("score").alias("previous"), accelerated
        )
        previous_delta = delta


def _canonicalize_edges(links: DataFrame) -> DataFrame:
    """Orient edges from the larger ``node`` to the ``other``, drop self-loops and deduplicate."""
    endpoints = links.columns
    oriented = links.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("other")
    )
    return oriented.filter(F.col("node") != F.col("other")).distinct()


def _compute_contributions(
    scores: DataFrame, links: DataFrame, wide_groups: DataFrame | None
) -> DataFrame:
    shares = scores.select("member", (F.col("score") / F.col("total")).alias("share"))
    edge_shares = links.join(shares.hint("shuffle_hash"), "member")
    inflows = edge_shares.select(
        F.col("b").alias("member"), (F.col("share") * F.col("weight")).alias("inflow")
    )
    if wide_groups is None:
        return inflows
    member_shares = join_lookup(wide_groups, shares, ["member"])
    group_totals = member_shares.groupBy("group").agg(F.sum("share").alias("pool"))
    group_inflow = (F.col("pool") - F.col("share")).alias("inflow")
    return inflows.unionByName(
        join_lookup(member_shares, group_totals, ["group"]).select(
            "member", group_inflow
        )
    )
