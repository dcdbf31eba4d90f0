"""Queries that run the corpus operators with default settings on a directory of Parquet tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.chats import ChatTemplate, format_chats, extract_loss_text
from tillworks.llm.credentials import CREDENTIAL_PATTERNS, find_secrets
from tillworks.llm.mixing import assign_cyclic_weights, plan_mix
from tillworks.llm.packing import pack_pieces
from tillworks.llm.quality import QualityClassifier, fit_quality
from tillworks.llm.search import quantize, top_inner_products
from tillworks.llm.text_duplicates import find_near_duplicate_groups
from tillworks.llm.tokens import Vocabulary, tokenize_documents
from tillworks.llm.toxicity import fit_toxicity
from tillworks.llm.url_rules import ALLOW, BLOCK, apply_url_rules
from tillworks.llm.vector_duplicates import find_near_duplicate_vectors
from tillworks.operators.generated import create_literal_df

SOURCE_WEIGHTS = (5, 2, 1)
EPOCHS = 1.5
MAX_EPOCHS = 2.0

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

MIN_COSINE = 0.98
QUANTIZATION, QUERY_EVERY, NEIGHBOURS = 256, 50, 5

# Minimum score at which a classifier predicts label 1.
SCORE_THRESHOLD = 0.7

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 0
SEQUENCE_LENGTH = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count ``taken`` from each document to approximate its source's target."""
    plan = plan_standard_mix(read_table(spark, data_dir, "documents"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page."""
    rules = create_literal_df(
        spark, "host string, path string, verdict string", URL_RULES
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of strong secret matches, plus all spans as text."""
    findings = find_secrets(read_table(spark, data_dir, "documents"))
    strong_kinds = [pattern.name for pattern in CREDENTIAL_PATTERNS if not pattern.weak]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return findings.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edge count, duplicate group within its label and ``kept`` flag."""
    groups = find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE
    )
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every 50th embedding."""
    vector = quantize(F.col("embedding"), QUANTIZATION).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_inner_products(
        vectors.filter(vectors.vec_id % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, holding out a quarter of the labels from training."""
    documents = read_table(spark, data_dir, "documents")
    classifier = train_quality_classifier(
        documents, read_table(spark, data_dir, "labels")
    )
    return _select_predictions(classifier.score(documents), _is_quality_holdout())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels from training."""
    documents = read_table(spark, data_dir, "documents")
    is_holdout = _in_fold(1, of=3)
    labels = _select_training_labels(
        read_table(spark, data_dir, "labels"), "toxic", is_holdout
    )
    return _select_predictions(
        fit_toxicity(documents, labels).score(documents), is_holdout
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packed sequence and offset of each document piece."""
    return build_packing_layout(read_table(spark, data_dir, "documents"))


def plan_standard_mix(documents: DataFrame) -> DataFrame:
    """Plan a data mix of 1.5 epochs, capping each source at two epochs."""
    return plan_mix(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS), EPOCHS, MAX_EPOCHS
    )


def train_quality_classifier(
    documents: DataFrame, labels: DataFrame
) -> QualityClassifier:
    """Train a classifier on ``labels.quality``, excluding the holdout labels."""
    training_labels = _select_training_labels(labels, "quality", _is_quality_holdout())
    return fit_quality(documents, training_labels)


def build_packing_layout(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    vocabulary = Vocabulary.from_file(path, END_ID, by_word=True)
    pieces = tokenize_documents(documents, vocabulary, SEQUENCE_LENGTH)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format whole conversations, then hash the turns and loss text parsed from the output."""
    template = ChatTemplate()
    formatted = format_chats(turns, template, turns_per_part=None).select(
        "conv_id",
        template.parse(F.col("text")).alias("turns"),
        extract_loss_text(F.col("text"), F.col("loss_spans")).alias("learned"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    eol = F.lit("\n")
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["role"], eol, turn["text"], eol)
    )
    return formatted.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _is_quality_holdout() -> Column:
    return _in_fold(2, of=4)


def _select_training_labels(
    labels: DataFrame, label_col: str, is_holdout: Column
) -> DataFrame:
    return labels.filter(~is_holdout).select("doc_id", F.col(label_col).alias("label"))


def _select_predictions(scored: DataFrame, is_holdout: Column) -> DataFrame:
    predicted = (F.col("score") >= SCORE_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_holdout.alias("held_out"), "score", predicted)
