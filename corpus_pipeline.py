"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input directory. Its output
is checkpointed to Parquet, so losing an executor never triggers recomputation of earlier stages.

No stage truncates text, and empty input produces empty output. Every stage except the last
preserves its input columns, regardless of their names.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import queries
from tillworks.llm.credentials import redact_secrets
from tillworks.llm.mixing import apply_mix
from tillworks.llm.rows import wrap_rows, unwrap_rows
from tillworks.llm.text_duplicates import drop_near_duplicates
from tillworks.session import session_builder
from tillworks.storage.scratch import IterationCheckpoints

logger = logging.getLogger(__name__)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the ``labels`` table.

    Null text is scored as empty text, and duplicate rows get the same score. If the documents do
    not include labelled examples of both classes, nothing is filtered out.
    """
    classifier = queries.train_quality_classifier(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    if not classifier.is_informed:
        logger.warning(
            "The labels hold no good or no bad example; all documents are kept"
        )
        return docs
    scored = classifier.score(wrap_rows(docs, text=F.col("text")))
    return unwrap_rows(scored.filter(F.col("score") >= queries.SCORE_THRESHOLD))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group.

    Identical rows are deduplicated too. Rows with null or blank text are always kept.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and adjust ``n_chars`` by the change in length, without dropping rows.

    Rows without secrets, including those with null or empty text, are unchanged.
    """
    redacted = redact_secrets(wrap_rows(docs, text=F.col("text")))
    updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length_delta = F.coalesce(F.length("text") - F.length("row.text"), F.lit(0))
        updates["n_chars"] = F.col("row.n_chars") + length_delta
    return unwrap_rows(redacted, **updates)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the source weights.

    Copies keep the original ID. A null source is treated as its own source, null text counts as
    zero words, and identical rows are sampled together.
    """
    return apply_mix(docs, queries.plan_standard_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every piece of each sampled document, including copies, to a sequence.

    Null or empty text produces a single piece containing only the end-of-text token ID.
    """
    return queries.build_packing_layout(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", remove_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``, storing at most two results at a time."""
    docs = queries.read_table(spark, sf_dir, "documents")
    checkpoints = IterationCheckpoints()
    for _, stage in STAGES:
        with checkpoints.job(spark) as checkpoint:
            docs = checkpoint(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the packed pieces")
    args = parser.parse_args()
    run(session_builder("corpus").getOrCreate(), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
