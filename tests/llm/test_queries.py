"""Integration tests for the built-in corpus queries and the pipeline, using the sample tables."""

import re
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import assert_tables_equal
from tests.llm.corpus import sort_rows, table
from tillworks.llm import queries, queries_sql
from tillworks.llm.credentials import find_secrets
from tillworks.llm.text_duplicates import find_near_duplicate_groups
from tillworks.storage.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(queries.url_verdicts, queries_sql.URL_VERDICTS, id="url_verdicts"),
        pytest.param(
            queries.vector_duplicates, queries_sql.VECTOR_DUPLICATES, id="vector_links"
        ),
        pytest.param(
            queries.nearest_vectors, queries_sql.NEAREST_VECTORS, id="nearest_vectors"
        ),
        pytest.param(
            queries.text_duplicates, queries_sql.TEXT_DUPLICATES, id="text_duplicates"
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        assert_tables_equal(
            query(spark, sample_dir).toArrow(), pa.table(connection.sql(statement))
        )


def test_source_mix_is_within_tolerance_of_targets(spark, sample_dir):
    mix = queries.source_mix(spark, sample_dir).toPandas()
    sources = mix.groupby("source").agg(
        {"taken": "sum", "size": "sum", "target": "first"}
    )
    assert sources.target.sum() == pytest.approx(1.5 * sources["size"].sum())
    assert list(sources.taken) == pytest.approx(list(sources.target), rel=0.02)
    assert (mix.taken <= 2 * mix["size"]).all()


def test_secret_digest_matches_strong_spans(spark, sample_dir):
    rows = queries.secret_spans(spark, sample_dir).collect()
    assert any(row.spans for row in rows)
    for row in rows:
        strong_spans = re.findall(r"((assign|access|hex):\d+:\d+)", row.spans)
        kind_counts = Counter(kind for _, kind in strong_spans)
        assert row[1:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert (
            row.base_sha256
            == sha256(",".join(span for span, _ in strong_spans).encode()).hexdigest()
        )


@pytest.mark.parametrize(
    "query, label, fold, folds",
    [
        (queries.quality_scores, "quality", 2, 4),
        (queries.toxicity_scores, "toxic", 1, 3),
    ],
)
def test_held_out_recall_is_high_for_both_classes(
    spark, large_sample_dir, query, label, fold, folds
):
    labels = queries.read_table(spark, large_sample_dir, "labels")
    scored = query(spark, large_sample_dir).join(labels, "doc_id").toPandas()
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % n) % folds == fold for n in scored.doc_id
    ]
    held_out = scored[scored.held_out]
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().min() >= 0.9


def test_packing_overhead_is_within_one_percent(spark, sample_dir):
    pieces = queries.packed_pieces(spark, sample_dir).toPandas()
    assert pieces.groupby("sequence_id").length.sum().max() <= 2048
    assert pieces.sequence_id.nunique() <= 1.01 * pieces.length.sum() / 2048


def test_each_stage_transforms_previous_stage_output(spark, sample_dir):
    stage_dfs = [queries.read_table(spark, sample_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir)))
    raw, filtered, deduplicated, redacted, mixed, packed = stage_dfs
    assert all(df.dtypes == raw.dtypes for df in stage_dfs[:-1])

    labels = queries.read_table(spark, sample_dir, "labels")
    label_counts = (
        df.join(labels, "doc_id").groupBy("quality").count() for df in (raw, filtered)
    )
    before, after = (Counter(dict(counts.collect())) for counts in label_counts)
    assert after[1] >= 0.98 * before[1] and after[0] <= 0.1 * before[0]
    component_ids = (
        find_near_duplicate_groups(filtered).select("component_id").distinct()
    )
    assert sort_rows(deduplicated.select("doc_id")) == sort_rows(component_ids)
    docs_with_secrets = find_secrets(deduplicated).where(F.size("spans") > 0)
    assert redacted.exceptAll(deduplicated).count() == docs_with_secrets.count() > 0
    assert (
        find_secrets(redacted)
        .where("size(spans) > 0 OR n_chars != length(text)")
        .isEmpty()
    )
    copy_counts = Counter(
        {
            row.doc_id: row.copies
            for row in queries.plan_standard_mix(redacted).collect()
        }
    )
    assert Counter(row.doc_id for row in mixed.collect()) == copy_counts
    assert (
        Counter(row.doc_id for row in packed.where("piece = 0").collect())
        == copy_counts
    )


def test_quality_filter_keeps_all_documents_without_training_labels(spark, sample_dir):
    documents = table(
        spark, DOCUMENTS_SCHEMA, [(-1, "unlabelled", "en", "s", 10), (None,) * 5]
    )
    filtered = corpus_pipeline.keep_good_quality(spark, documents, sample_dir)
    assert sort_rows(filtered) == sort_rows(documents)


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, empty):
    # This is a fake password.
    rows = [(1, "a password=madeup99 b", "en", "s", 21)] * 2
    rows += [(2, "long text " * 50_000, None, "s", None)]
    rows += [(None,) * 5, (3, "", "en", None, 0)]
    conflicting_columns = {
        name: F.lit("x") for name in ("score", "row", "spans", "size", "root", "offset")
    }
    documents = table(spark, DOCUMENTS_SCHEMA, [] if empty else rows).withColumns(
        conflicting_columns
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [] if empty else [(1, 1, None), (2, 1, 0), (3, 1, 0), (None, None, None)]
    table(spark, LABELS_SCHEMA, labels).write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {row.doc_id for row in packed.collect()} == (set() if empty else {1, 2})
