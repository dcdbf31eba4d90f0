"""Recommend products that a customer has not bought yet but is likely to buy."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.times import utc_midnight
from tillworks.operators.generated import explode_range
from tillworks.operators.joins import join_lookup
from tillworks.operators.keys import all_not_null
from tillworks.operators.ordered import RowNumber, in_order
from tillworks.operators.ranking import ranking_order, top_n_per_group
from tillworks.operators.tasks import spread
from tillworks.reports.sales import get_sales
from tillworks.session import run_concurrently
from tillworks.sources.inputs import Shop
from tillworks.storage.scratch import materialize, materialize_with_metric

# Weight of the global popularity prior, as a pseudo-count of customers who share a favourite.
PRIOR_FAN_COUNT = 10


def recommend(
    shop: Shop, cutoff: date, count: int = 5, favourite_count: int = 3
) -> DataFrame:
    """Return the top ``count`` unpurchased products for each customer with sales before the cutoff.

    A customer's favourites are their top ``favourite_count`` products by units bought, weighted by
    log inverse popularity. A product's score is the number of its buyers whose favourites include
    the customer's top favourite, plus a small popularity prior. All purchases are used, and
    purchase histories are never compared pairwise.

    The result is exact for this score: if a customer has bought n products, their best new ones are
    within the top n + ``count`` of their favourite's ranking and of the popularity ranking.
    """
    sales = get_sales(shop).filter(F.col("ordered_at") < utc_midnight(cutoff))
    purchase_key = ["customer_id", "sku"]
    pair_key = ["favourite", "sku"]
    purchases = spread(
        sales.filter(all_not_null(*purchase_key)), purchase_key, shop.items.count()
    )
    history, purchase_count = materialize_with_metric(
        purchases.groupBy(*purchase_key).agg(F.count("*").alias("units")), F.count("*")
    )
    sku_counts = history.groupBy("customer_id").agg(F.count("*").alias("owned"))
    buyer_counts = history.groupBy("sku").agg(F.count("*").alias("buyers"))
    (sku_counts, customer_count), buyer_counts = run_concurrently(
        history.sparkSession,
        [
            lambda: materialize_with_metric(sku_counts, F.count("*")),
            lambda: materialize(buyer_counts),
        ],
    )

    popularity = F.col("buyers") / max(customer_count, 1)
    affinities = join_lookup(history, buyer_counts, ["sku"]).select(
        "customer_id",
        F.col("sku").alias("favourite"),
        (-F.col("units") * F.log(popularity)).alias("liking"),
    )
    favourites = materialize(
        top_n_per_group(
            affinities,
            favourite_count,
            ["customer_id"],
            ranking_order("liking", ["favourite"]),
        )
    )
    pairs = join_lookup(history, favourites, ["customer_id"])
    pair_counts = (
        spread(pairs, pair_key, favourite_count * purchase_count)
        .groupBy(*pair_key)
        .count()
    )
    favourite_scores = join_lookup(pair_counts, buyer_counts, ["sku"]).select(
        "favourite",
        "sku",
        (F.col("count") + PRIOR_FAN_COUNT * popularity).alias("score"),
    )
    popularity_scores = buyer_counts.select(
        "sku", (PRIOR_FAN_COUNT * popularity).alias("score")
    )

    top_favourites = favourites.filter(F.col("rank") == 1).join(
        sku_counts, "customer_id"
    )
    positions = explode_range(top_favourites, "place", F.lit(1), F.col("owned") + count)
    personalized = _lookup_ranked_entries(
        positions, materialize(favourite_scores), ["favourite"]
    )
    candidates = personalized.unionByName(
        _lookup_ranked_entries(positions, popularity_scores, [])
    )
    # A candidate appears in at most two rankings, so map-side aggregation would only waste memory.
    scored = (
        spread(candidates, purchase_key, 2 * (purchase_count + count * customer_count))
        .groupBy(*purchase_key)
        .agg(F.max("score").alias("score"))
        .join(history, purchase_key, "left_anti")
    )
    top_products = top_n_per_group(
        scored, count, ["customer_id"], ranking_order("score", ["sku"])
    )
    return top_products.select("customer_id", "rank", "sku")


def _lookup_ranked_entries(
    positions: DataFrame, scores: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Rank each partition by descending score and look up the SKU and score at each position."""
    ranked = in_order(scores, partition_by, [-F.col("score"), "sku"], place=RowNumber())
    return join_lookup(positions, ranked, [*partition_by, "place"]).select(
        "customer_id", "sku", "score"
    )
