"""Mix sources to target weights using balanced sampling of their documents.

A source sampled for 1.4 epochs contributes each document once, and a second time with probability
0.4. Independent sampling would randomly miss the target; the cube method keeps both the word and
document counts in line with their expected values. The flight phase runs on blocks of bounded size,
then on blocks of the remaining undecided units. The landing phase runs once per source.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm import cube
from tillworks.llm.rows import wrap_rows, materialize_lookup, unwrap_rows
from tillworks.operators.generated import explode_range
from tillworks.operators.joins import join_lookup
from tillworks.operators.keys import union_all
from tillworks.operators.ordered import GroupSum, RowNumber, RunningSum, in_order
from tillworks.storage.scratch import materialize, materialize_with_metric

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_UNITS = 4096


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = documents.select("source").distinct()
    numbered = in_order(
        sources, [], [F.col("source").isNull(), "source"], place=RowNumber()
    )
    weight = F.get(
        F.lit(list(weight_cycle)),
        ((F.col("place") - 1) % len(weight_cycle)).cast("int"),
    )
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    epochs: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    block_units: int = BLOCK_UNITS,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    A budget of ``epochs`` times the total word count is split across sources by ``weights``
    (``source``, ``weight``); see ``compute_source_targets``. Each output row also has ``doc_id``,
    ``source``, ``size`` in words, ``source_size``, the source's ``target``, and a ``fingerprint``
    that ``apply_mix`` uses as a join key. ``copies`` is the source's epoch count rounded up or down.

    The plan is deterministic for given rows and seed, regardless of partitioning or row order. A
    null source is its own group, null or empty text has zero words, documents are never truncated,
    and other columns are ignored. Rows with the same ID (including null), source and text are
    sampled as one unit, but each gets its own output row. Empty input returns an empty plan.
    """
    if block_units < 2 * cube.LANDING_UNITS:
        raise ValueError(f"a block must hold at least {2 * cube.LANDING_UNITS} units")
    word_count = (
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size")
    )
    doc_sizes = documents.select(
        "doc_id", "source", _fingerprint().alias("fingerprint"), word_count
    )
    units = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("rows"))
    )

    sources = units.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"),
        F.ceil(F.count("*") / block_units).alias("blocks"),
    )
    targets = compute_source_targets(sources, weights, epochs, max_epochs)
    sampling_rate = _source_epochs()
    units = join_lookup(units, targets, ["source"], nulls_match=True).withColumns(
        {
            "copies": F.floor(sampling_rate),
            "chance": sampling_rate - F.floor(sampling_rate),
            "draw": F.xxhash64("doc_id", "fingerprint", F.lit(seed)),
        }
    )
    sampled = _draw_balanced_sample(units, block_units // cube.LANDING_UNITS)
    sampled = sampled.withColumn(
        "copies", F.col("copies") + F.col("chance").cast("long")
    )
    rows = _repeat_rows(sampled, F.col("rows"))
    return rows.select(
        "doc_id", "source", "size", "source_size", "target", "copies", "fingerprint"
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document row, with all its columns, according to the plan built from them.

    For most rows, the copy count is the source's epoch count rounded to the nearest integer. Only
    these per-source defaults and their overrides are joined to the documents, not the full plan.
    """
    join_keys = ["doc_id", "fingerprint"]
    source_hash = F.xxhash64(F.col("source").isNull(), "source")
    plan = plan.withColumns(
        {"origin": source_hash, "usual": F.round(_source_epochs()).cast("long")}
    )
    defaults = materialize_lookup(plan.select("origin", "usual").distinct())
    overrides = materialize_lookup(
        plan.filter("copies != usual").select(*join_keys, "copies").distinct()
    )

    rows = wrap_rows(
        documents,
        doc_id=F.col("doc_id"),
        fingerprint=_fingerprint(),
        origin=source_hash,
    )
    rows = join_lookup(rows, defaults, ["origin"], nulls_match=True)
    rows = join_lookup(rows, overrides, join_keys, "left", nulls_match=True)
    return unwrap_rows(_repeat_rows(rows, F.coalesce("copies", "usual")))


def compute_source_targets(
    sources: DataFrame, weights: DataFrame, epochs: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` word count to each (``source``, ``source_size``) row.

    Targets are capped at ``max_epochs`` times the source size. The excess is redistributed by weight
    until no source exceeds its cap or all have reached it. Sources without a positive weight get a
    zero target, and multiple weights for the same source are summed.

    This is water-filling: sources reach their caps in order of size / weight. For each source, the
    words per unit of weight are computed assuming all earlier sources are capped. The maximum of
    these values is the actual allocation rate.
    """
    if epochs < 0 or max_epochs < 0:
        raise ValueError("epochs cannot be negative")
    size = F.col("source_size")
    weight = F.col("weight")
    source_weights = weights.groupBy("source").agg(
        F.sum(weight.cast("double")).alias("weight")
    )
    weighted = join_lookup(
        sources, source_weights, ["source"], "left", nulls_match=True
    )
    weighted = weighted.withColumn("weight", F.greatest(weight, F.lit(0.0)))
    ordered = in_order(
        weighted,
        [],
        [weight == 0, F.try_divide(size, weight), "source"],
        size_so_far=RunningSum(size),
        weight_so_far=RunningSum(weight),
        all_sizes=GroupSum(size),
        all_weights=GroupSum(weight),
    )
    remaining_words = epochs * F.col("all_sizes") - max_epochs * (
        F.col("size_so_far") - size
    )
    remaining_weight = F.col("all_weights") - F.col("weight_so_far") + weight
    words_per_weight = F.max(
        F.when(weight > 0, F.try_divide(remaining_words, remaining_weight))
    )
    ordered, words_per_weight = materialize_with_metric(ordered, words_per_weight)
    target = F.least(float(max_epochs) * size, (words_per_weight or 0.0) * weight)
    return ordered.select(*sources.columns, target.alias("target"))


def _source_epochs() -> Column:
    return F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))


def _fingerprint() -> Column:
    return F.xxhash64(F.col("source").isNull(), "source", "text")


def _repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    return explode_range(df, "repeat", F.lit(1), num_copies)


def _draw_balanced_sample(units: DataFrame, fan_in: int) -> DataFrame:
    """Resolve every unit's ``chance`` to 0 or 1. Each pass divides the block count by ``fan_in``."""
    is_undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    decided = [units.filter(~is_undecided)]
    remaining = True
    while remaining:
        blocks = units.filter(is_undecided).withColumn(
            "block", F.pmod("draw", "blocks")
        )
        sampled = blocks.groupBy("source", "block").applyInArrow(
            _sample_block, blocks.schema
        )
        units, remaining = materialize_with_metric(
            sampled.drop("block"), F.count_if(is_undecided)
        )
        decided.append(units.filter(~is_undecided))
        units = units.withColumn("blocks", F.ceil(F.col("blocks") / fan_in))
    return union_all(decided)


def _sample_block(block: pa.Table) -> pa.Table:
    """Run the flight phase on a block, then the landing phase if it is the source's only block."""
    block = block.sort_by("draw")
    counts = block["rows"].to_numpy().astype(float)
    sizes = block["size"].to_numpy() * counts
    num_blocks = block["blocks"][0].as_py()
    rng = np.random.default_rng([block["draw"][0].as_py() % 2**64, num_blocks])
    probabilities = cube.run_flight_phase(
        block["chance"].to_numpy(), sizes, counts, rng
    )
    if num_blocks == 1:
        probabilities = cube.land(probabilities, sizes, counts)
    return block.set_column(
        block.schema.get_field_index("chance"), "chance", [probabilities]
    )
