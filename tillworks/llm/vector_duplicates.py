"""Find near-duplicate embeddings with an exact range join over pivot-based Voronoi cells.

On the unit sphere, a cosine similarity of at least *t* is a Euclidean distance of at most
*r* = sqrt(2 - 2 *t*). Each vector is assigned to the cell of its nearest pivot. If a matching pair
spans two cells, then by the triangle inequality one of its vectors is at most *r* further from the
other's pivot than from its own. A vector is replicated only to such cells, and only if the cell
boundary is within *r* / 2, which must hold for one vector of any pair that crosses it. Each cell is
then joined independently, in tiles of bounded size.

The triangle inequality also implies that all vectors within *r* / 2 of a pivot (its *core*) match
each other. They are counted instead of compared, so a dense cluster of near-duplicates takes
linear time.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.rows import materialize_lookup
from tillworks.llm.tiles import Components, tiled
from tillworks.llm.vectors import as_matrix, is_finite, deduplicate_by_id
from tillworks.operators.graph import find_connected_components
from tillworks.operators.joins import join_lookup
from tillworks.storage.scratch import (
    IterationCheckpoints,
    materialize,
    materialize_with_metric,
    scratch_job,
)

# Target number of vectors per pivot.
CELL_ROWS = 2048

# Each side of a tile holds TILE_CELLS cells' worth of rows, so that a typical cell is not split.
# A vector counts as one row per ROW_WIDTH dimensions, with a minimum of one.
TILE_CELLS, ROW_WIDTH = 4, 256

# Maximum number of values across all pivots. They are shipped to every task (at most 8 MB).
MAX_PIVOT_VALUES = 1 << 20

# Number of dot products held in memory per batch, against a tile's hosts or against the pivots.
_PRODUCTS = 1 << 19

# Tolerance above the rounding error of any distance, so that no required replica is missed.
_SLACK = 1e-6

Pivots = dict[tuple[int, int], np.ndarray]


def find_near_duplicate_vectors(
    embeddings: DataFrame, min_cosine: float, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Return each ``vec_id`` with its match count (``n_links``) and its ``component_id``.

    Two vectors match if they have the same ``label`` and dimension and their ``embedding`` cosine
    similarity is at least ``min_cosine`` in double precision; exact duplicates always match. The
    ``component_id`` is the minimum id in the vector's connected component. A row with a null label,
    or a null, zero or non-finite vector, matches nothing. Ids must be integers; null ids are
    dropped and duplicate ids count once (see ``deduplicate_by_id``). Other columns are ignored,
    and empty input gives empty output.

    Exact duplicates are collapsed before the join. Each tile emits a count and a component label
    per vector, never the pairs themselves.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    with scratch_job(embeddings.sparkSession) as finish:
        vectors = _with_exact_duplicate_groups(embeddings)
        checkpoints = IterationCheckpoints()
        nodes = vectors.filter(
            F.col("digest").isNotNull() & (F.col("node") == F.col("vec_id"))
        )
        nodes, (count, max_dimension) = materialize_with_metric(
            nodes.select("node", "copies", "label", "embedding"),
            F.struct(F.count("*"), F.max(F.size("embedding"))),
            checkpoints.write,
        )
        radius = sqrt(2 - 2 * min_cosine)
        pivots = _sample_pivots(
            nodes,
            min(count // cell_rows, MAX_PIVOT_VALUES // (max_dimension or 1)),
            radius,
        )
        assigned_nodes = checkpoints.write(
            nodes.withColumn("place", _place(pivots, radius))
        )
        cell_results = checkpoints.write(
            _join_within_cells(assigned_nodes, min_cosine, TILE_CELLS * cell_rows)
        )

        link_counts = cell_results.groupBy("node").agg(F.sum("links").alias("links"))
        node_results = link_counts.join(
            find_connected_components(cell_results.select("node", "root")),
            "node",
            "left",
        )
        n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
        output_columns = [
            n_links.alias("n_links"),
            F.coalesce("root", "node").alias("component_id"),
        ]
        return finish(
            join_lookup(vectors, node_results, ["node"], "left").select(
                "vec_id", *output_columns
            )
        )


def _with_exact_duplicate_groups(embeddings: DataFrame) -> DataFrame:
    """Add the size (``copies``) and minimum id (``node``) of each vector's exact-duplicate group.

    Duplicates are grouped by a 128-bit ``digest`` to avoid shuffling the vectors themselves. The
    digest is null for vectors that cannot match, and each of those becomes its own node.
    """
    vector = F.col("embedding")
    key_columns = ["label", "embedding"]
    is_valid = (
        F.col("label").isNotNull()
        & is_finite(vector)
        & F.exists(vector, lambda x: x != 0)
    )
    digest = F.when(
        is_valid, F.array(*(F.xxhash64(F.lit(salt), *key_columns) for salt in (0, 1)))
    )
    vectors = materialize(
        deduplicate_by_id(embeddings, *key_columns).withColumn("digest", digest)
    )

    vec_id = F.col("vec_id").cast("long")
    groups = vectors.groupBy("digest").agg(
        F.min(vec_id).alias("node"), F.count("*").alias("copies")
    )
    duplicate_groups = materialize_lookup(groups.filter(F.col("copies") > 1))
    return join_lookup(vectors, duplicate_groups, ["digest"], "left").withColumns(
        {"node": F.coalesce("node", vec_id), "copies": F.coalesce("copies", F.lit(1))}
    )


def _sample_pivots(nodes: DataFrame, count: int, radius: float) -> Pivots:
    """Sample up to ``count`` pivots by hash, keyed by label hash and dimension.

    Each label gets pivots in proportion to its size. A label with no pivots forms a single cell.
    """
    sample = nodes.orderBy(F.hash("node"), "node").limit(count)
    table = sample.select(F.xxhash64("label").alias("label"), "embedding").toArrow()
    return {
        group_key: _merge_into_centroids(
            _normalize_rows(as_matrix(table["embedding"].take(rows))), radius
        )
        for group_key, rows in _group_by_label_and_dimension(
            table["label"], table["embedding"]
        ).items()
    }


def _merge_into_centroids(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Greedily cluster nearby unit vectors and return the normalized centroids."""
    centroids = []
    while len(vectors):
        # A cluster lies within 60 degrees of its first vector, so its sum is never zero.
        in_cluster = vectors @ vectors[0] >= 1 - min(radius, 1) ** 2 / 2 - _SLACK
        centroids.append(vectors[in_cluster].sum(axis=0))
        vectors = vectors[~in_cluster] if in_cluster[1:].any() else vectors[1:]
    return _normalize_rows(np.array(centroids))


def _group_by_label_and_dimension(
    labels: pa.Array, vectors: pa.Array
) -> dict[tuple[int, int], list[int]]:
    rows = defaultdict(list)
    for row, group_key in enumerate(
        zip(labels.to_pylist(), pc.list_value_length(vectors).to_pylist())
    ):
        rows[group_key].append(row)
    return rows


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two so that squaring cannot overflow."""
    matrix = matrix.astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    scaled = _rescale_rows(matrix)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _batch_rows(rows: Sequence[int], num_candidates: int) -> Iterator[Sequence[int]]:
    """Split rows into batches of about ``_PRODUCTS`` dot products against the candidate vectors."""
    batch_size = max(_PRODUCTS // max(num_candidates, 1), 1)
    return (
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    )


def _place(pivots: Pivots, radius: float) -> Column:
    """Return a vector's ``home`` cell, its ``core`` flag and its replica cells (``visits``)."""

    @F.arrow_udf("home int, core boolean, visits array<int>")
    def assign_cells_udf(labels: pa.Array, vectors: pa.Array) -> pa.Array:
        home_cells = np.zeros(len(vectors), np.int32)
        is_core = np.zeros(len(vectors), bool)
        visits = [()] * len(vectors)
        for group_key, rows in _group_by_label_and_dimension(labels, vectors).items():
            for batch in (
                _batch_rows(rows, len(pivots[group_key])) if group_key in pivots else ()
            ):
                unit_vectors = _normalize_rows(as_matrix(vectors.take(batch)))
                home_cells[batch], is_core[batch], replica_mask = _assign_cells(
                    unit_vectors, pivots[group_key], radius
                )
                for row, cell_mask in zip(batch, replica_mask):
                    visits[row] = np.flatnonzero(cell_mask).tolist()
        fields = [
            pa.array(home_cells),
            pa.array(is_core),
            pa.array(visits, pa.list_(pa.int32())),
        ]
        return pa.StructArray.from_arrays(fields, ["home", "core", "visits"])

    return assign_cells_udf(F.xxhash64("label"), "embedding")


def _assign_cells(
    vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, ...]:
    """Return each unit vector's home cell, its core flag and a mask of its replica cells."""
    cosines = vectors @ pivots.T
    home_cells = cosines.argmax(axis=1)
    home_cosines = cosines.max(axis=1)
    replica_mask = (
        _cosine_to_euclidean(cosines)
        <= _cosine_to_euclidean(home_cosines)[:, None] + radius + _SLACK
    )
    replica_mask[np.arange(len(vectors)), home_cells] = False
    # The distance to a cell boundary is the cosine difference divided by the inter-pivot distance.
    row, cell = np.nonzero(replica_mask)
    pivot_distances = _cosine_to_euclidean((pivots[home_cells] @ pivots.T)[row, cell])
    replica_mask[row, cell] = (
        home_cosines[row] - cosines[row, cell] <= pivot_distances * radius / 2 + _SLACK
    )
    return (
        home_cells,
        _cosine_to_euclidean(home_cosines) <= radius / 2 - _SLACK,
        replica_mask,
    )


def _join_within_cells(
    assigned_nodes: DataFrame, min_cosine: float, tile_rows: int
) -> DataFrame:
    """Return each ``node``'s match count (``links``) and component ``root`` per core or tile."""
    cell_keys = ["label", "width", "cell"]
    home_cell = F.col("home")
    is_core = F.col("core")
    members = assigned_nodes.select(
        "*", F.size("embedding").alias("width"), "place.*"
    ).drop("place")
    members = members.withColumn("cell", F.explode(F.array_append("visits", home_cell)))
    is_host = F.col("cell") == home_cell
    higher_cells = F.when(
        is_host, F.filter("visits", lambda replica_cell: replica_cell > home_cell)
    )
    members = members.withColumns(
        {"host": is_host, "guest": ~(is_host & is_core), "visits": higher_cells}
    )

    core_members = members.filter(is_host & is_core)
    core_stats = core_members.groupBy(*cell_keys).agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    link_count = (F.col("size") - F.col("copies")).alias("links")
    core_results = join_lookup(core_members, core_stats, cell_keys).select(
        "node", link_count, "root"
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, min_cosine)

    weight = F.greatest(F.col("width") / ROW_WIDTH, F.lit(1))
    tiles = tiled(members, cell_keys, weight, tile_rows).groupBy(*cell_keys, "tile")
    return core_results.union(
        tiles.applyInArrow(join_tile, "node long, links long, root long")
    )


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Match a tile's guests against its hosts, counting each pair once even if compared twice.

    Two vectors with the same home cell are compared in both directions unless one is in the core;
    the pair is counted with the smaller node id as the guest. Two vectors replicated to each
    other's cells are counted in the higher-numbered cell, so a host's ``visits`` lists only
    higher-numbered cells.
    """
    nodes, copies, home_cells, is_core = (
        tile[c].to_numpy() for c in ("node", "copies", "home", "core")
    )
    hosts, guests = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("host", "guest")
    )
    is_replica = home_cells != tile["cell"].to_numpy()
    hosts_by_replica_cell = _group_indices_by_cell(tile["visits"].take(hosts))
    vectors = _rescale_rows(as_matrix(tile["embedding"]))
    norms = np.linalg.norm(vectors, axis=1)
    host_matrix = vectors[hosts].T
    link_counts = np.zeros(len(nodes), np.int64)
    components = Components(nodes)
    for batch in _batch_rows(guests, len(hosts)):
        is_match = (
            vectors[batch] @ host_matrix / np.outer(norms[batch], norms[hosts])
            >= min_cosine
        )
        is_match &= (
            is_replica[batch, None]
            | is_core[hosts]
            | (nodes[batch, None] < nodes[hosts])
        )
        for row in np.flatnonzero(is_match.any(axis=1)):
            guest = batch[row]
            is_match[row, hosts_by_replica_cell.get(home_cells[guest], [])] = False
            matched_hosts = hosts[is_match[row]]
            link_counts[guest] += copies[matched_hosts].sum()
            link_counts[matched_hosts] += copies[guest]
            components.link(guest, matched_hosts)
    return pa.table(
        {"node": nodes, "links": link_counts, "root": components.labels}
    ).filter(link_counts > 0)


def _group_indices_by_cell(visits: pa.ChunkedArray) -> dict[int, np.ndarray]:
    """Build an inverted index from each cell to the indices of the lists that contain it."""
    visits = visits.combine_chunks()
    cells = visits.flatten().to_numpy()
    parent_indices = visits.value_parent_indices().to_numpy()
    order = np.argsort(cells)
    distinct_cells, starts = np.unique(cells[order], return_index=True)
    return dict(
        zip(distinct_cells.tolist(), np.split(parent_indices[order], starts[1:]))
    )
