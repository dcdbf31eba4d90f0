"""Near-duplicate text detection using an inverted index over MinHash signatures.

1. Sketch every text in one pass. Identical shingle sets are deduplicated into one *node*.
2. Index each node by its terms, the (coordinate, value) pairs of its signature, and apply prefix
   filtering: with terms sorted rarest first, two nodes with enough collisions must share a term
   in their *prefixes*. Most prefixes contain only unique terms, so those nodes are pruned.
3. Group the remaining nodes and their texts into blocks (``family``), keyed by the minimum node
   hash in the prefix's posting lists. Compare every member with its block's *pivots* (``scout``):
   all members of a small block, or a tile-sized sample of a large one. This connects a
   near-duplicate group of any size in linear time.
4. Compare any pairs that share a prefix term and are not yet compared or connected, unless both
   nodes have too many unique shingles, as with pages generated from the same template.

Comparisons run in tiles of bounded size, which count collisions and verify edges against the full
shingle sets. Pairs are never materialized as rows, and there is no cap on posting list length,
block size or matches per node.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.minhash import MinHash
from tillworks.llm.rows import (
    wrap_rows,
    materialize_lookup,
    prepare_text_for_udf,
    unwrap_rows,
)
from tillworks.llm.tiles import Components, tiled
from tillworks.llm.words import slices
from tillworks.operators.graph import find_connected_components
from tillworks.operators.joins import join_lookup
from tillworks.operators.skew import SkewSplit
from tillworks.storage.scratch import materialize, scratch_job

# Approximate text size per side of a tile. Each document adds DOCUMENT_BYTES of overhead.
TILE_BYTES = 4 << 20
DOCUMENT_BYTES = 2048

# Join key that identifies a document's row even if its id is null or duplicated.
_ROW_KEY = ["doc_id", "text_hash"]


def find_near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash(), tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's minimum id).

    Only ``doc_id`` and ``text`` are read, in two scans, and texts are not truncated. Null or blank
    texts have no shingles and match nothing. Each row is a separate document, even if its id is
    duplicated or null; ``component_id`` is null only if every id in the component is null. Empty
    input returns an empty DataFrame.
    """
    return _compute_duplicate_groups(documents, minhash, tile_bytes).drop(
        "text_hash", "root"
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group, with all columns unchanged.

    The row with the smallest id is kept, with ties broken arbitrarily. Texts with no words are
    always kept.
    """
    groups = _compute_duplicate_groups(documents, minhash, tile_bytes).filter(
        F.col("n_shingles") > 0
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *_ROW_KEY)
    min_keys = groups.groupBy("root").agg(F.min(sort_key).alias("winner"))
    flagged = join_lookup(groups, min_keys, ["root"]).withColumn(
        "wins", sort_key == F.col("winner")
    )
    key_counts = flagged.groupBy(*_ROW_KEY, "wins").count()
    duplicate_keys = materialize_lookup(
        key_counts.filter(~F.col("wins") | (F.col("count") > 1))
    )

    rows = _wrap_with_keys(documents)
    unique_rows = join_lookup(
        rows, duplicate_keys, _ROW_KEY, "left_anti", nulls_match=True
    )
    tied_rows = join_lookup(
        rows, duplicate_keys.filter("wins"), _ROW_KEY, "left_semi", nulls_match=True
    )
    return unwrap_rows(unique_rows.unionByName(tied_rows.dropDuplicates(_ROW_KEY)))


def _compute_duplicate_groups(
    documents: DataFrame, minhash: MinHash, tile_bytes: int
) -> DataFrame:
    with scratch_job(documents.sparkSession) as finish:
        sketches = _compute_sketches(documents, minhash)
        non_empty = sketches.filter(F.col("n_shingles") > 0)
        digest_groups = non_empty.groupBy("digest").agg(
            F.min("node").alias("root"), F.count("*").alias("n")
        )
        exact_duplicates = join_lookup(
            non_empty, digest_groups.filter(F.col("n") > 1), ["digest"]
        )
        exact_duplicates = materialize_lookup(
            exact_duplicates.select("node", "root").filter("node != root")
        )

        nodes = non_empty.join(exact_duplicates, "node", "left_anti")
        candidates = _find_candidates(documents, nodes, minhash, tile_bytes)
        blocks = candidates.withColumnsRenamed({"family": "cell", "scout": "guest"})
        blocks = blocks.withColumns({"root": F.col("node"), "host": F.lit(True)})
        pivot_roots = find_connected_components(
            _find_verified_edges(blocks, minhash, tile_bytes)
        )
        unresolved = _prune_candidate_cells(
            _assign_unresolved_cells(candidates, pivot_roots, tile_bytes),
            candidates,
            minhash,
            tile_bytes,
        )
        merged_roots = find_connected_components(
            _find_verified_edges(unresolved, minhash, tile_bytes)
        )
        roots = exact_duplicates.union(blocks.select("node", "root"))
        roots = _update_roots(_update_roots(roots, pivot_roots), merged_roots)

        with_roots = sketches.join(roots, "node", "left").select(
            *_ROW_KEY, "n_shingles", F.coalesce("root", "node").alias("root")
        )
        component_ids = with_roots.groupBy("root").agg(
            F.min("doc_id").alias("component_id")
        )
        return finish(join_lookup(with_roots, component_ids, ["root"]))


def _update_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Remap each row's ``root`` through ``roots``, leaving unmatched values unchanged."""
    joined = join_lookup(rows, roots.toDF("root", "next_root"), ["root"], "left")
    return joined.withColumn("root", F.coalesce("next_root", "root")).drop("next_root")


def _wrap_with_keys(documents: DataFrame) -> DataFrame:
    return wrap_rows(documents, doc_id=F.col("doc_id"), text_hash=F.xxhash64("text"))


def _compute_sketches(documents: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute each row's key, ``weight``, ``node`` id, and shingle set size, digest and terms."""

    @F.arrow_udf("n_shingles long, digest binary, terms array<long>")
    def sketch_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slices(texts):
                shingle_sets = minhash.shingle_sets(texts[chunk])
                fields = {
                    "n_shingles": pa.array([len(s) for s in shingle_sets], pa.int64()),
                    "digest": pa.array(
                        [xxhash.xxh3_128_digest(s) for s in shingle_sets]
                    ),
                    "terms": pa.array(
                        list(minhash.signatures(shingle_sets)), pa.list_(pa.int64())
                    ),
                }
                yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    key = ["doc_id", F.xxhash64("text").alias("text_hash")]
    weight = (F.octet_length("text").cast("long") + DOCUMENT_BYTES).alias("weight")
    sketches = documents.select(
        *key, weight, sketch_texts(prepare_text_for_udf(documents)).alias("sketch")
    )
    node_id = F.monotonically_increasing_id().alias("node")
    return materialize(sketches.select(*_ROW_KEY, "weight", node_id, "sketch.*"))


def _compute_prefixes(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the shared ``prefix`` terms and blocking key (``family``) of nodes with such terms."""
    postings = nodes.select("node", F.explode("terms").alias("term"))
    skew_split = SkewSplit.of(postings, ["term"])
    # Using the minimum hash puts more of a posting list's nodes in one block the longer it is.
    with_stats = skew_split.with_totals(
        postings, length=F.count("*"), least=F.min(F.xxhash64("node"))
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("length", "term", "least")))
    shared_terms = (
        with_stats.filter(F.col("length") > 1)
        .groupBy("node")
        .agg(rarest_first.alias("lists"))
    )
    # Unique terms sort first, so they already occupy the start of the prefix.
    prefix_length = F.size("lists") - minhash.min_collisions + 1
    prefix = F.slice("lists", 1, prefix_length)
    return shared_terms.filter(prefix_length > 0).select(
        "node",
        prefix["term"].alias("prefix"),
        F.array_min(prefix["least"]).alias("family"),
    )


def _find_candidates(
    documents: DataFrame, nodes: DataFrame, minhash: MinHash, tile_bytes: int
) -> DataFrame:
    """Return nodes that may have a match, with their ``text`` and pivot flag (``scout``)."""
    candidates = materialize(
        _compute_prefixes(nodes, minhash).join(nodes.drop("terms", "digest"), "node")
    )
    chunk_counts = candidates.groupBy("family").agg(
        F.ceil(F.sum("weight") / tile_bytes).alias("chunks")
    )
    is_pivot = F.pmod(F.hash("node"), F.col("chunks")) == 0
    flagged = (
        join_lookup(candidates, chunk_counts, ["family"])
        .withColumn("scout", is_pivot)
        .drop("chunks")
    )

    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    candidate_keys = materialize_lookup(candidates.select(*_ROW_KEY, "node"))
    texts = join_lookup(texts, candidate_keys, _ROW_KEY, nulls_match=True)
    texts = texts.select(
        "node", prepare_text_for_udf(documents).alias("text")
    ).dropDuplicates(["node"])
    return materialize(flagged.join(texts, "node").drop(*_ROW_KEY))


def _assign_unresolved_cells(
    candidates: DataFrame, pivot_roots: DataFrame, tile_bytes: int
) -> DataFrame:
    """Assign cells covering all pairs that share a prefix term and the pivot pass left unresolved.

    Each node is on the build side (``host``) of one cell: its component if that exceeds a tile,
    otherwise its block. It is on the probe side (``guest``) of every higher-ranked cell containing
    one of its prefix terms. Components rank above blocks, then cells rank by weight. Pairs within
    a component are already resolved; within a block, only pairs of non-pivot nodes remain.
    """
    with_roots = candidates.drop("text").join(pivot_roots, "node", "left")
    with_roots = with_roots.withColumn("root", F.coalesce("root", "node"))
    with_weights = with_roots
    for group in ("root", "family"):
        totals = with_roots.groupBy(group).agg(F.sum("weight").alias(f"{group}_weight"))
        with_weights = join_lookup(with_weights, totals, [group])

    def build_cell_key(group: str) -> Column:
        weight = F.col(f"{group}_weight")
        is_component = F.lit(group == "root")
        return F.struct(
            is_component.alias("joined"),
            weight.alias("weight"),
            F.col(group).alias("id"),
        )

    primary_cell = F.when(
        F.col("root_weight") > tile_bytes, build_cell_key("root")
    ).otherwise(build_cell_key("family"))
    member_cols = ["node", "root", "weight"]
    assignments = materialize(
        with_weights.select(*member_cols, "scout", "prefix", primary_cell.alias("home"))
    )

    postings = assignments.select(
        *member_cols, "home", F.explode("prefix").alias("term")
    )
    term_cells = postings.select("term", F.col("home").alias("cell")).distinct()
    cross_cell_probes = join_lookup(
        postings, term_cells, ["term"], where=F.col("home") < F.col("cell")
    )
    unresolved = assignments.filter(~F.col("scout") & ~F.col("home.joined"))
    probe_rows = cross_cell_probes.select(*member_cols, "cell").union(
        unresolved.select(*member_cols, "home")
    )
    probe_rows = materialize(probe_rows.distinct())
    build_rows = assignments.select(*member_cols, F.col("home").alias("cell"))

    both_sides = build_rows.withColumn("hosting", F.lit(True)).union(
        probe_rows.select("*", F.lit(False))
    )
    members = both_sides.groupBy(*member_cols, "cell").agg(
        F.bool_or("hosting").alias("host"), F.bool_or(~F.col("hosting")).alias("guest")
    )
    probe_weights = probe_rows.groupBy("cell").agg(
        F.sum("weight").alias("guests_weight")
    )
    return materialize(join_lookup(members, probe_weights, ["cell"]))


def _prune_candidate_cells(
    members: DataFrame, candidates: DataFrame, minhash: MinHash, tile_bytes: int
) -> DataFrame:
    """Split cells so that no two outliers (``loose``) are compared, and attach each member's text.

    Two sets with similarity t cannot both have a fraction of unique elements above
    (1 - t) / (1 + t). A node is an outlier if more than that fraction of its shingles appears in no
    other member. This is only computed for cells whose probe side (``guest``) exceeds a tile, since
    the work in other cells is already linear.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices(batch["text"]):
                shingle_sets = minhash.shingle_sets(batch["text"][chunk])
                node_ids = np.repeat(
                    batch["node"][chunk].to_numpy(), [len(s) for s in shingle_sets]
                )
                distinct = np.unique_all(np.concatenate(shingle_sets).view(np.int64))
                columns = [distinct.values, node_ids[distinct.indices], distinct.counts]
                yield pa.record_batch(columns, names=["shingle", "node", "n"])

    is_oversized = F.col("guests_weight") > tile_bytes
    nodes = candidates.join(
        materialize_lookup(members.filter(is_oversized).select("node")), "node", "semi"
    )
    partial_counts = nodes.select("node", "text").mapInArrow(
        count_shingles, "shingle long, node long, n long"
    )
    shingle_counts = partial_counts.groupBy("shingle").agg(
        F.min("node").alias("node"), F.sum("n").alias("n")
    )
    unique_counts = shingle_counts.filter(F.col("n") == 1).groupBy("node").count()

    numerator, denominator = minhash.similarity.as_integer_ratio()
    exceeds_bound = F.col("count") * (denominator + numerator) > F.col("n_shingles") * (
        denominator - numerator
    )
    outlier_flags = materialize_lookup(
        nodes.join(unique_counts, "node").select("node", exceeds_bound.alias("loose"))
    )

    is_build = F.col("host")
    is_probe = F.col("guest")
    is_outlier = is_oversized & F.col("loose").eqNullSafe(True)
    subcells = F.array(
        F.struct(is_build, (is_probe & ~is_outlier).alias("guest")),
        F.struct(
            (is_build & ~is_outlier).alias("host"),
            (is_probe & is_outlier).alias("guest"),
        ),
    )
    exploded = join_lookup(members, outlier_flags, ["node"], "left").select(
        "*", F.posexplode(subcells)
    )
    exploded = exploded.select(
        "node", "root", "weight", F.struct("cell", "pos").alias("cell"), "col.*"
    )
    return join_lookup(
        exploded.filter(is_build | is_probe),
        candidates.select("node", "text"),
        ["node"],
    )


def _find_verified_edges(
    members: DataFrame, minhash: MinHash, tile_bytes: int
) -> DataFrame:
    """Compare each cell's build and probe sides, returning edges that connect matching roots."""

    def join_tile(tile: pa.Table) -> pa.Table:
        build_idx, probe_idx = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("host", "guest")
        )
        roots = tile["root"].to_numpy()
        components = Components(roots)
        if len(build_idx) and len(probe_idx) and len(roots) > 1:
            minhash.link(
                tile["text"].combine_chunks(), build_idx, probe_idx, components
            )
        changed = components.labels != roots
        return pa.table({"node": roots[changed], "root": components.labels[changed]})

    tiles = tiled(members, ["cell"], F.col("weight"), tile_bytes)
    tiles = tiles.select("cell", "tile", "root", "host", "guest", "text")
    return tiles.groupBy("cell", "tile").applyInArrow(join_tile, "node long, root long")
