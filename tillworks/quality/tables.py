"""Table-level quality checks: column profiling, referential integrity and money validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, TimestampType

from tillworks.functions.money import zero_if_null, parse_money
from tillworks.operators.generated import create_literal_df
from tillworks.operators.joins import join_lookup
from tillworks.operators.keys import exact_column, union_all
from tillworks.sources.endpoints import ORIGIN, SHOP_TABLES
from tillworks.sources.inputs import Shop
from tillworks.storage.dataset import Dataset
from tillworks.storage.scratch import materialize

# Rule name -> (referencing table, referencing column, referenced table, referenced column).
REFERENCE_RULES = {
    "order_customer": ("orders", "customer_id", "customers", "id"),
    "order_store": ("orders", "store_id", "stores", "id"),
    "item_order": ("items", "order_id", "orders", "id"),
    "item_supply": ("items", "sku", "supplies", "sku"),
    "order_items": ("orders", "id", "items", "order_id"),
}

MONEY_COLUMNS = {"orders": "order_total", "supplies": "cost"}
UNREADABLE_MONEY = "unreadable_money"


def find_broken_references(shop: Shop) -> DataFrame:
    """Return one row per referential integrity violation, labeled ``null`` or ``unmatched``."""
    problem = (
        F.when(F.col("reference").isNull(), "null")
        .otherwise("unmatched")
        .alias("problem")
    )
    violations = []
    for rule, (table, column, target_table, target_column) in REFERENCE_RULES.items():
        source_keys = shop.table(table).select("id", F.col(column).alias("reference"))
        target_keys = shop.table(target_table).select(
            F.col(target_column).alias("reference")
        )
        if target_column != "id":
            target_keys = target_keys.distinct()
        unmatched = join_lookup(source_keys, target_keys, ["reference"], "left_anti")
        violations.append(
            unmatched.select(F.lit(rule).alias("rule"), "id", "reference", problem)
        )
    return union_all(violations)


def find_sku_variants(shop: Shop) -> DataFrame:
    """Find SKUs that differ from the canonical ``usual_sku`` only in case, spaces or symbols.

    Reports match SKUs exactly, so a variant splits a product's sales or fails to join to supplies.
    The canonical spelling has the most items, with ties broken by supply count, then sort order.
    """
    occurrences = union_all(
        shop.table(name).select("sku", F.lit(True).alias(name))
        for name in ("items", "supplies")
    )
    sku_counts = (
        occurrences.groupBy("sku")
        .agg(F.count("items").alias("items"), F.count("supplies").alias("supplies"))
        .withColumn("letters", F.upper(F.regexp_replace("sku", r"[^\p{L}\p{N}]", "")))
    )
    sku_counts = materialize(sku_counts).filter(F.col("letters") != "")
    most_frequent_sku = F.min_by(
        "sku", F.struct(-F.col("items"), -F.col("supplies"), "sku")
    )
    canonical = sku_counts.groupBy("letters").agg(most_frequent_sku.alias("usual_sku"))
    variants = join_lookup(sku_counts, canonical, ["letters"]).filter(
        F.col("sku") != F.col("usual_sku")
    )
    return variants.select("sku", "usual_sku", "items", "supplies")


def profile_tables(shop: Shop, tables: tuple[str, ...] = SHOP_TABLES) -> DataFrame:
    """Compute row, null, exact distinct and most-frequent-value counts for each column.

    String columns also get a blank count and maximum length. Each table is scanned once.
    """
    table_dfs = {name: shop.table(name) for name in tables}
    fields = [(name, field) for name, df in table_dfs.items() for field in df.schema]
    # Tag each cell with an integer column id; table and column names would double its size.
    column_ids = {
        (name, field.name): index for index, (name, field) in enumerate(fields)
    }
    column_metadata = create_literal_df(
        table_dfs[tables[0]].sparkSession,
        "number int, table_name string, column_name string, is_text boolean",
        [
            (column_ids[name, f.name], name, f.name, f.dataType == StringType())
            for name, f in fields
        ],
    )
    cells = union_all(
        df.select(
            F.inline(
                F.array(*(_encode_cell(column_ids[name, f.name], f) for f in df.schema))
            )
        )
        for name, df in table_dfs.items()
    )

    value, frequency = F.col("value"), F.col("count")
    column_stats = (
        cells.groupBy("number", "value")
        .count()
        .groupBy("number")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(value.isNull(), frequency)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.when(value.isNotNull(), frequency)).alias("top_count"),
            F.sum(F.when(F.trim(value) == "", frequency)).alias("blank_count"),
            F.max(F.length(value)).alias("max_length"),
        )
    )
    count_columns = ("row_count", "null_count", "distinct_count", "top_count")
    is_text = F.col("is_text")
    return column_metadata.join(column_stats, "number", "left").select(
        "table_name",
        "column_name",
        *(zero_if_null(name).alias(name) for name in count_columns),
        F.when(is_text, zero_if_null("blank_count")).alias("blank_count"),
        F.when(is_text, F.col("max_length")).alias("max_length"),
    )


def describe_columns(dataset: Dataset, tables: Sequence[str]) -> DataFrame:
    """Return each table's column names, positions, types and row count via ``Dataset.sql``.

    Source lineage columns are excluded.
    """

    def describe_table(table: str) -> DataFrame:
        schema_df = dataset.sql(f"DESCRIBE `{table}`").filter(
            ~F.col("col_name").isin(*ORIGIN)
        )
        # DESCRIBE returns one row per column, in schema order.
        position = F.row_number().over(Window.orderBy(F.monotonically_increasing_id()))
        row_count = dataset.sql(f"SELECT count(*) FROM `{table}`").first()[0]
        return schema_df.select(
            F.lit(table).alias("table_name"),
            F.col("col_name").alias("column_name"),
            position.alias("position"),
            "data_type",
            F.lit(row_count).cast("bigint").alias("row_count"),
        )

    return union_all(map(describe_table, tables))


def clean_money(shop: Shop, dataset: Dataset) -> DataFrame:
    """Parse each money value into an ``amount`` with a ``status`` of ok, missing or unreadable.

    Malformed values are also saved to the dataset's ``unreadable_money`` table.
    """
    raw_values = union_all(
        shop.table(table).select(
            F.lit(table).alias("table_name"), "id", F.col(column).alias("raw")
        )
        for table, column in MONEY_COLUMNS.items()
    )
    status = (
        F.when(F.col("amount").isNotNull(), "ok")
        .when(F.col("raw").isNull(), "missing")
        .otherwise("unreadable")
    )
    parsed = raw_values.withColumn("amount", parse_money("raw")).withColumn(
        "status", status
    )
    malformed = parsed.filter(F.col("status") == "unreadable")
    dataset.save(UNREADABLE_MONEY, malformed.select(*raw_values.columns))
    return parsed


def _encode_cell(column_id: int, field: StructField) -> Column:
    """Build a struct of the column id and its value as a string, preserving distinctness."""
    value = exact_column(field.name)
    if isinstance(field.dataType, TimestampType):
        value = F.unix_micros(value)
    return F.struct(
        F.lit(column_id).alias("number"), value.cast("string").alias("value")
    )
