"""Helpers for processing rows without modifying input columns or colliding with their names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.words import SLICE_BYTES
from tillworks.storage.scratch import materialize_with_metric

# With a few numeric columns per row, this limit gives a hash table of about 75 MB.
MAX_BROADCAST_ROWS = 500_000


def wrap_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest each input row in a ``row`` struct and add the given derived columns."""
    return rows.select(F.struct("*").alias("row"), *_alias_columns(columns))


def unwrap_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Reverse ``wrap_rows`` and add ``results``, replacing any columns with the same name."""
    names = rows.schema["row"].dataType.names
    input_columns = {
        name.lower() if name.lower() in results else name: F.col("row")[name]
        for name in names
    }
    return rows.select(*_alias_columns(input_columns | results))


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize and count a narrow lookup table for joining to texts.

    Tables of up to ``MAX_BROADCAST_ROWS`` rows are broadcast to avoid shuffling the texts. Larger
    tables use a regular shuffle join.
    """
    table, row_count = materialize_with_metric(rows, F.count("*"))
    return F.broadcast(table) if row_count <= MAX_BROADCAST_ROWS else table


def prepare_text_for_udf(rows: DataFrame) -> Column:
    """Return the full ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD.

    As a side effect, this lowers the session's Arrow batch size limit, which does not affect
    results. A default text batch is tens of megabytes, and a task holds several copies off-heap.
    """
    rows.sparkSession.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", SLICE_BYTES
    )
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
