"""Helpers for building small test corpora from synthetic words."""

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

SYLLABLES = [
    "ba",
    "de",
    "fi",
    "go",
    "ku",
    "la",
    "me",
    "ni",
    "po",
    "ru",
    "sa",
    "té",
    "vo",
    "zu",
]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate ``num_words`` random words of one to three syllables each."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with new ones."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def table(
    spark: SparkSession, schema: str, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the given number of partitions."""
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, num_partitions), schema
    )


def sort_rows(rows) -> list[tuple]:
    """Return the rows of a DataFrame or iterable as tuples in a null-safe sort order."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=repr)


def find_component_roots(
    ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the lowest ID in its connected component."""
    roots = {node: node for node in ids}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots
