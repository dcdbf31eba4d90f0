"""Exact top-k inner product search over vector shards and query blocks.

Each task searches one shard's ball tree for one query block. Shards are processed in geometrically
growing rounds. Each round uses every query's current kth score as a lower bound, so most shards
start with a nearly final bound. Neither table is broadcast, so both can be arbitrarily large.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.ball_tree import NO_SCORE, TopKInnerProductSearch
from tillworks.llm.vectors import as_matrix, is_finite, deduplicate_by_id
from tillworks.operators.generated import explode_range
from tillworks.storage.scratch import (
    IterationCheckpoints,
    materialize_with_metric,
    scratch_job,
)

# Target rows per task. Each vector counts as max(dimensions / ROW_WIDTH, 1) rows.
SHARD_ROWS = 16_384
BLOCK_ROWS = 8192
ROW_WIDTH = 64
WAVE_GROWTH_FACTOR = 8


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to floor(scale * x), clamped to the int64 range.

    Returns null if the vector is null or has a null or non-finite component.
    """
    quantized = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(is_finite(vector), quantized)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the ``rank``, ``vec_id`` and ``score`` of the top ``k`` candidates per ``query_id``.

    Both inputs need an integer ``vec_id`` and a ``vector`` produced by ``quantize``; other columns
    are ignored. Rows with a null id or vector are dropped, ids are deduplicated (see
    ``deduplicate_by_id``), and shorter vectors are zero-padded.

    A query never matches its own id, and ties go to the smaller id. If there are fewer than ``k``
    candidates, all are returned. Scores that overflow int64 are clamped to
    ``ball_tree.SCORE_RANGE``. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k)

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    with scratch_job(queries.sparkSession) as finish:
        queries, num_blocks = _assign_hash_buckets(queries, "block", block_rows)
        candidates, num_shards = _assign_hash_buckets(candidates, "shard", shard_rows)
        round_queries, top_k, checkpoints = (
            queries.withColumn("floor", F.lit(NO_SCORE)),
            None,
            IterationCheckpoints(),
        )
        start, end = 0, 1
        while start < num_shards:
            round_shards = candidates.filter(F.col("shard").between(start, end - 1))
            round_shards = explode_range(
                round_shards, "block", F.lit(0), F.lit(num_blocks - 1)
            )
            round_queries = explode_range(
                round_queries, "shard", F.lit(start), F.lit(end - 1)
            )
            cogrouped = round_shards.groupBy("shard", "block").cogroup(
                round_queries.groupBy("shard", "block")
            )
            matches = cogrouped.applyInArrow(
                search_shard, "query_id long, vec_id long, score long"
            )
            matches = (
                matches if top_k is None else matches.unionByName(top_k.drop("rank"))
            )
            top_k = checkpoints.write(
                matches.withColumn("rank", rank).filter(F.col("rank") <= k)
            )

            lower_bounds = top_k.filter(F.col("rank") == k).select("query_id", "score")
            round_queries = queries.join(
                lower_bounds.toDF("vec_id", "floor"), "vec_id", "left"
            )
            start, end = end, min(end * WAVE_GROWTH_FACTOR, num_shards)
        return finish(top_k.select("query_id", "rank", "vec_id", "score"))


def _assign_hash_buckets(
    df: DataFrame, bucket_col: str, bucket_size: int
) -> tuple[DataFrame, int]:
    """Return the valid rows hashed into buckets of about ``bucket_size``, and the bucket count."""
    valid_rows = df.select(F.col("vec_id").cast("long"), "vector")
    valid_rows = deduplicate_by_id(valid_rows, "vector").filter(
        F.col("vector").isNotNull()
    )
    weight = F.greatest(F.size("vector") / ROW_WIDTH, F.lit(1))
    valid_rows, total_weight = materialize_with_metric(valid_rows, F.sum(weight))
    num_buckets = ceil((total_weight or 1) / bucket_size)
    return (
        valid_rows.withColumn(
            bucket_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets))
        ),
        num_buckets,
    )


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    names = ["query_id", "vec_id", "score"]
    if not shard.num_rows or not block.num_rows:
        return pa.table([np.empty(0, np.int64)] * len(names), names=names)
    shard = shard.sort_by("vec_id")
    vectors = as_matrix(shard["vector"])
    queries = as_matrix(block["vector"], vectors.shape[1])[:, : vectors.shape[1]]
    self_indices = pc.index_in(
        block["vec_id"], shard["vec_id"].combine_chunks()
    ).fill_null(-1)
    lower_bounds = block["floor"].fill_null(NO_SCORE).to_numpy()

    top_k = TopKInnerProductSearch(
        vectors, queries, self_indices.to_numpy(), min(k, shard.num_rows)
    )
    top_k.search(lower_bounds)
    query_idx, match_idx = np.nonzero(
        (top_k.scores >= lower_bounds[:, None]) & (top_k.scores > NO_SCORE)
    )
    ids = shard["vec_id"].take(top_k.rows[query_idx, match_idx])
    return pa.table(
        [block["vec_id"].take(query_idx), ids, top_k.scores[query_idx, match_idx]],
        names=names,
    )
