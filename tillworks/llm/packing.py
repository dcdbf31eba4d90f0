"""Pack document pieces into sequences using best-fit decreasing (Ding et al., 2024)."""

from collections.abc import Iterable, Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.rows import wrap_rows, unwrap_rows
from tillworks.operators.ordered import RowNumber, in_order
from tillworks.storage.scratch import materialize_with_metric

# Each shard is a random subset of the pieces, so its length distribution matches the full dataset.
# At this size it also packs just as efficiently, apart from its final, partially filled sequence.
PIECES_PER_SHARD = 100_000


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    key_columns: Sequence[str] = ("doc_id", "piece"),
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packing contiguously from offset 0.

    Each ``length`` must be between 1 and ``capacity``. Pieces are hashed into shards by
    ``key_columns``, and a task sees only the lengths of one shard. The same hash breaks ties, so
    results are deterministic. Keys may be null or duplicated; every row is assigned exactly once.
    Other columns are kept unless they share an output column's name. Empty input returns an empty
    result.
    """
    length = F.col("length")
    numbered = wrap_rows(
        pieces,
        length=length,
        draw=F.xxhash64(*key_columns),
        number=F.monotonically_increasing_id(),
    )
    counts = F.struct(F.count("*"), F.count_if(length.between(1, capacity)))
    numbered, (total_count, valid_count) = materialize_with_metric(numbered, counts)
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces have no length from 1 to {capacity}"
        )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("draw", "ascending")])
        placements = best_fit(shard["length"].to_numpy().tolist(), capacity)
        bin_ids, offsets = np.array(list(placements), np.int64).T
        sequence_ids = shard["shard"].to_numpy() << 32 | bin_ids
        return pa.table(
            {"number": shard["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    # Salt duplicate keys with their row number so that they also spread across all shards.
    sizes = in_order(
        numbered.drop("row"), ["draw"], ["length", "number"], repeat=RowNumber()
    )
    sizes = sizes.select("number", "length", F.xxhash64("draw", "repeat").alias("draw"))
    shards = sizes.withColumn(
        "shard", F.pmod("draw", F.lit(max(ceil(total_count / shard_pieces), 1)))
    )
    assignments = shards.groupBy("shard").applyInArrow(
        pack_shard, "number long, sequence_id long, offset long"
    )
    packed = numbered.join(assignments, "number")
    return unwrap_rows(packed, sequence_id=F.col("sequence_id"), offset=F.col("offset"))


def build_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id`` from packed ``tokenize_documents`` output.

    Each row has the token ``ids`` as bytes, plus the ``lengths`` and ``doc_ids`` of its pieces in
    order, which can be used to mask cross-document attention.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "doc_id")))
    grouped = packed.groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
        parts.alias("parts"),
    )
    lengths = F.col("parts.length").alias("lengths")
    doc_ids = F.col("parts.doc_id").alias("doc_ids")
    return grouped.select("sequence_id", "ids", lengths, doc_ids)


def best_fit(lengths: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Assign each length to the fullest bin that fits it, yielding ``(bin_id, offset)``."""
    open_bins, num_bins = _OpenBins(capacity), 0
    for length in lengths:
        if free_space := open_bins.tightest(length):
            bin_id = open_bins.take(free_space)
        else:
            bin_id = num_bins
            free_space = capacity
            num_bins = num_bins + 1
        if free_space > length:
            open_bins.add(bin_id, free_space - length)
        yield bin_id, capacity - free_space


class _OpenBins:
    """Open bins grouped by free space and indexed by a max segment tree."""

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._first_leaf)
        self._bins: list[list[int]] = [[] for _ in range(capacity)]

    def tightest(self, length: int) -> int:
        """Return the minimum free space among bins that fit ``length``, or 0 if none do."""
        tree, node = self._tree, 1
        if tree[node] < length:
            return 0
        while node < self._first_leaf:
            node = 2 * node + (tree[2 * node] < length)
        return tree[node]

    def add(self, bin_id: int, free_space: int) -> None:
        """Add a bin with the given free space."""
        if not self._bins[free_space]:
            self._set(free_space, free_space)
        self._bins[free_space].append(bin_id)

    def take(self, free_space: int) -> int:
        """Remove a bin with the given free space and return its ID."""
        bin_id = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._set(free_space, 0)
        return bin_id

    def _set(self, free_space: int, value: int) -> None:
        tree = self._tree
        node = self._first_leaf + free_space
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node = node // 2
