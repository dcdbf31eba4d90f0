"""Customer segmentation and repeat-purchase prediction."""

import logging
from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.times import (
    MICROS_PER_DAY,
    micros_between,
    utc_date,
    utc_midnight,
)
from tillworks.operators.keys import all_not_null
from tillworks.reports.sales import with_order_amount
from tillworks.storage.scratch import materialize_with_metric

logger = logging.getLogger(__name__)

_CLUSTER_FEATURES = ["log_orders", "log_value", "log_recency"]
_RECENT_DAYS = (30, 90)


def cluster_customers(
    orders: DataFrame, as_of: date, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Assign customers a k-means ``cluster`` by standardized log order count, value and recency."""
    paid_orders = with_order_amount(orders).filter(
        (F.col("amount") > 0) & (F.col("ordered_at") < utc_midnight(as_of))
    )
    by_customer = paid_orders.filter(all_not_null("customer_id")).groupBy("customer_id")
    features = by_customer.agg(
        F.log(F.count("*")).alias("log_orders"),
        F.log(F.sum("amount").cast("double") / F.count("*")).alias("log_value"),
        F.log1p(F.datediff(F.lit(as_of), utc_date(F.max("ordered_at")))).alias(
            "log_recency"
        ),
    )
    feature_struct = F.struct(*_CLUSTER_FEATURES)
    features, has_variance = materialize_with_metric(
        features, F.min(feature_struct) < F.max(feature_struct)
    )
    if not has_variance:
        return features.withColumn("cluster", F.lit(0))

    vectors = VectorAssembler(
        inputCols=_CLUSTER_FEATURES, outputCol="traits"
    ).transform(features)
    scaler = StandardScaler(inputCol="traits", outputCol="features", withMean=True).fit(
        vectors
    )
    scaled_vectors = scaler.transform(vectors)
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster"
    )
    return (
        k_means.fit(scaled_vectors)
        .transform(scaled_vectors)
        .select(*features.columns, "cluster")
    )


def predict_repeat_purchases(
    orders: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Predict each customer's probability of ordering again within the horizon.

    A logistic regression is trained on a snapshot from one horizon earlier, whose labels were all
    known by the cutoff. Later orders only populate ``returned``, the actual outcome.

    If the history is too short to contain both classes, fall back to a recency heuristic: the
    probability decreases with the time since the last order, reaching 0.5 after one horizon.
    """
    training_features = _build_customer_features(
        orders, cutoff - timedelta(horizon_days), horizon_days
    )
    examples, counts = materialize_with_metric(
        training_features.select(
            "features", F.col("returned").cast("double").alias("label")
        ),
        F.struct(
            F.count("*").alias("all"), F.count_if(F.col("label") > 0).alias("returned")
        ),
    )
    scoring_features = _build_customer_features(orders, cutoff, horizon_days)
    if 0 < counts.returned < counts.all:
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=1e-4, tol=1e-3, predictionCol="probability"
        )
        predictions = regression.fit(examples).transform(scoring_features)
    else:
        logger.warning(
            "The history lacks returning or lost customers; ranking by absence instead"
        )
        recency_score = horizon_days / (horizon_days + F.col("idle_days"))
        predictions = scoring_features.withColumn("probability", recency_score)
    return predictions.select(
        "customer_id", "past_orders", "last_order_at", "returned", "probability"
    )


def _build_customer_features(
    orders: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build ``features`` and the ``returned`` label for customers with orders before the cutoff."""
    horizon_start = utc_midnight(cutoff)
    horizon_end = utc_midnight(cutoff + timedelta(horizon_days))
    ordered_at = F.col("ordered_at")
    age_days = F.when(
        ordered_at < horizon_start,
        micros_between(ordered_at, horizon_start) / MICROS_PER_DAY,
    )
    summary = (
        orders.filter(F.col("customer_id").isNotNull() & (ordered_at < horizon_end))
        .groupBy("customer_id")
        .agg(
            F.count(age_days).alias("past_orders"),
            F.max(F.when(ordered_at < horizon_start, ordered_at)).alias(
                "last_order_at"
            ),
            F.bool_or(ordered_at >= horizon_start).alias("returned"),
            F.min(age_days).alias("idle_days"),
            F.max(age_days).alias("known_days"),
            *(
                F.count_if(age_days <= days).alias(f"orders_{days}d")
                for days in _RECENT_DAYS
            ),
        )
        .filter(F.col("past_orders") > 0)
    )
    # Expected number of orders since the last one, at the customer's historical order rate. Pad the
    # active period by 30 days so that a single order does not inflate the rate.
    idle_days = F.col("idle_days")
    expected_orders = (
        idle_days * F.col("past_orders") / (F.col("known_days") - idle_days + 30)
    )
    count_columns = [
        "past_orders",
        "idle_days",
        "known_days",
        *(f"orders_{d}d" for d in _RECENT_DAYS),
    ]
    log_features = {f"log_{name}": F.log1p(name) for name in count_columns} | {
        "log_overdue": F.log1p(expected_orders)
    }
    assembler = VectorAssembler(inputCols=list(log_features), outputCol="features")
    return assembler.transform(summary.withColumns(log_features))
