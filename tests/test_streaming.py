"""Micro-batch tests for the streaming jobs: late data, updates, restarts and replays."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.tables import FETCHED_AT, at, make_df, to_sorted_tuples
from tillworks.sources.pages import PageArchive
from tillworks.sources.schemas import INPUT_SCHEMAS
from tillworks.streaming.batches import backfill, foreach_batch


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to the named inputs, then run a streaming job over all available data."""

    def run(job, **rows_by_input):
        streams = []
        for name, rows in rows_by_input.items():
            make_df(spark, name, rows).write.mode("append").parquet(
                str(tmp_path / name)
            )
            streams.append(
                spark.readStream.schema(INPUT_SCHEMAS[name]).parquet(
                    str(tmp_path / name)
                )
            )
        run_stream_to_completion(job(*streams), tmp_path)

    return run


def run_stream_to_completion(writer, base_dir):
    writer = writer.option("checkpointLocation", str(base_dir / "checkpoint"))
    writer.trigger(availableNow=True).start().awaitTermination()


def item(seq, item_id, sku, order_id="o"):
    return seq, 1, FETCHED_AT, item_id, order_id, sku


def order(seq, order_id, ordered_at, total="$1.00"):
    return seq, 1, FETCHED_AT, order_id, "c", "s", ordered_at, total


def test_backfill_reads_files_in_place_in_bounded_batches(spark, tmp_path):
    rows = [item(n, f"i{n}", "TEA") for n in range(60)]
    feed_dir = tmp_path / "item_feed.parquet"
    make_df(spark, "item_feed", rows).repartition(6).write.parquet(str(feed_dir))
    seqs_by_file = [
        sorted(pq.read_table(path)["seq"].to_pylist())
        for path in feed_dir.glob("*.parquet")
    ]
    batches = []

    def job(stream):
        return foreach_batch(
            stream,
            lambda batch_df: batches.append(
                [seq for (seq,) in to_sorted_tuples(batch_df, "seq")]
            ),
        )

    backfill(job, spark, str(tmp_path), "item_feed", max_batch_bytes=1)
    assert sorted(batches) == sorted(seqs_by_file)
