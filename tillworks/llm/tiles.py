"""Self-join the rows of a cell in bounded-size tiles, without materializing the matching pairs."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.rows import materialize_lookup
from tillworks.operators.joins import join_lookup


def tiled(
    rows: DataFrame, cell: Sequence[str], weight: Column, capacity: int
) -> DataFrame:
    """Split each cell into tiles so that every ``host``/``guest`` pair shares exactly one tile.

    Input rows have a ``node`` id and the two join-side flags, both of which may be true. Each side
    of a cell is hash-partitioned into chunks with a total weight of about ``capacity``, and a
    ``tile`` pairs one chunk from each side. A row is replicated to every tile it belongs to, with
    the flags set to its role in that tile. The input is scanned twice.
    """
    is_host = F.col("host")
    is_guest = F.col("guest")
    tile = F.col("tile")
    guest_chunks = F.col("guest_chunks")
    host_chunks = F.col("host_chunks")

    def count_chunks(side: Column) -> Column:
        return F.ceil(F.sum(F.when(side, F.least(weight, F.lit(capacity)))) / capacity)

    grid_sizes = rows.groupBy(*cell).agg(
        count_chunks(is_host).alias("host_chunks"),
        count_chunks(is_guest).alias("guest_chunks"),
    )
    rows_with_grid = join_lookup(
        rows,
        materialize_lookup(grid_sizes.filter((host_chunks > 0) & (guest_chunks > 0))),
        cell,
    )

    grid_row = F.pmod(F.xxhash64("node"), host_chunks)
    grid_col = F.pmod(F.xxhash64("node"), guest_chunks)
    host_tiles = F.sequence(grid_row * guest_chunks, (grid_row + 1) * guest_chunks - 1)
    guest_tiles = F.sequence(grid_col, host_chunks * guest_chunks - 1, guest_chunks)
    tile_ids = (
        F.when(~is_guest, host_tiles)
        .when(~is_host, guest_tiles)
        .otherwise(F.array_union(host_tiles, guest_tiles))
    )
    flags = {
        "host": is_host & (tile - tile % guest_chunks == grid_row * guest_chunks),
        "guest": is_guest & (tile % guest_chunks == grid_col),
    }
    return (
        rows_with_grid.withColumn("tile", F.explode(tile_ids))
        .withColumns(flags)
        .drop(guest_chunks, host_chunks)
    )


class Components:
    """Incremental connected components of a tile's rows, each identified by its minimum label.

    A tile emits one label per row instead of its edges, whose number can be quadratic.
    """

    def __init__(self, labels: np.ndarray):
        self.labels = labels.copy()

    def apart(self, row: int, others: np.ndarray) -> np.ndarray:
        """Return a mask of the ``others`` that are in a different component from ``row``."""
        return self.labels[others] != self.labels[row]

    def link(self, row: int, others: np.ndarray) -> None:
        """Merge the components of ``row`` and all ``others``."""
        others = others[self.apart(row, others)]
        if len(others):
            merged_labels = np.append(self.labels[others], self.labels[row])
            self.labels[np.isin(self.labels, merged_labels)] = merged_labels.min()
