"""Purchase behaviour models: repeat purchase prediction and customer segmentation.

Models are trained with MLlib and scored with SQL expressions that inline their few parameters.
This keeps scoring within Spark codegen and avoids serializing models to the executors.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.measures import order_totals
from tarnhouse.functions.sql import not_null
from tarnhouse.learning.evaluation import EvaluationResult
from tarnhouse.runtime import materialize_with_metrics
from tarnhouse.silver.current import load_orders

logger = logging.getLogger(__name__)

HORIZON_MONTHS = 3
# Training snapshot offsets, in months before the cutoff: the previous quarter, and the target
# quarter one year earlier to account for seasonality.
TRAINING_LAGS = (3, 12)
# Number of probability bins for ROC AUC. Predictions in the same bin count as ties.
ROC_STEPS = 10_000

NUM_CLUSTERS = 5
SEED = 7


def predict_repeat_purchase(orders: DataFrame, cutoff: date) -> EvaluationResult:
    """Predict each customer's probability of ordering in the three months from ``cutoff``.

    Trains a logistic regression on earlier snapshots whose labels were known by ``cutoff``.
    Later orders are used only to populate ``bought_again`` and compute evaluation metrics.
    """
    features, training_counts = materialize_with_metrics(
        _build_customer_features(orders, cutoff),
        examples="count_if(lag > 0)",
        repeats="count_if(lag > 0 AND bought_again)",
    )
    if 0 < training_counts["repeats"] < training_counts["examples"]:
        train_df = features.where("lag > 0").select(
            array_to_vector(F.col("features")).alias("features"),
            F.expr("int(bought_again) AS label"),
        )
        model = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-3).fit(train_df)
        terms = [
            f"{weight}D * features[{i}]" for i, weight in enumerate(model.coefficients)
        ]
        probability_sql = f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))"
    else:
        probability_sql = (
            f"{training_counts['repeats'] + 1} / {training_counts['examples'] + 2}"
        )
    predictions = features.where("lag = 0").selectExpr(
        "customer_id",
        "past_orders",
        "last_order_at",
        "bought_again",
        f"{probability_sql} AS probability",
    )
    return EvaluationResult(predictions, _compute_evaluation_metrics(predictions))


def _build_customer_features(orders: DataFrame, cutoff: date) -> DataFrame:
    """Build features and labels per customer as of the cutoff (``lag`` 0) and each training lag."""
    lags = ", ".join(map(str, (0, *TRAINING_LAGS)))
    orders_by_lag = (
        orders.where(not_null("customer_id", "ordered_at"))
        .selectExpr("customer_id", "ordered_at", f"explode(array({lags})) AS lag")
        .selectExpr(
            "*",
            f"datediff(add_months(DATE '{cutoff}', -lag), ordered_at) AS age",
            f"date(ordered_at) < add_months(DATE '{cutoff}', {HORIZON_MONTHS} - lag) AS in_reach",
        )
    )
    feature_exprs = [
        "count_if(age > 0)",
        "count_if(age BETWEEN 1 AND 90)",
        "count_if(age BETWEEN 1 AND 365)",
        "min(age) FILTER (WHERE age > 0)",
        "max(age)",
    ]
    return (
        orders_by_lag.groupBy("customer_id", "lag")
        .agg(
            F.expr("count_if(age > 0) AS past_orders"),
            F.expr("max(ordered_at) FILTER (WHERE age > 0) AS last_order_at"),
            F.expr("bool_or(age <= 0 AND in_reach) AS bought_again"),
            F.expr(
                f"array({', '.join(f'log1p({expr})' for expr in feature_exprs)}) AS features"
            ),
        )
        .where("past_orders > 0")
    )


def _compute_evaluation_metrics(predictions: DataFrame) -> dict[str, float | None]:
    """Compute ROC AUC and calibration from a fixed-size histogram to avoid a global sort."""
    histogram = predictions.groupBy(F.expr(f"int(probability * {ROC_STEPS})")).agg(
        F.count_if("bought_again"),
        F.expr("count_if(NOT bought_again)"),
        F.sum("probability"),
    )
    positives = negatives = concordant_pairs = probability_sum = 0
    for _, bin_positives, bin_negatives, bin_probability_sum in sorted(
        histogram.collect()
    ):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
        probability_sum += bin_probability_sum
    customer_count = positives + negatives
    return {
        "roc_area": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
        "mean_probability": (
            probability_sum / customer_count if customer_count else None
        ),
        "true_share": positives / customer_count if customer_count else None,
    }


def segment_customers(orders: DataFrame, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Cluster customers by k-means on their standardised recency, frequency and revenue (RFM)."""
    customers, metrics = materialize_with_metrics(
        orders.where(not_null("customer_id", "ordered_at"))
        .groupBy("customer_id")
        .agg(F.expr("unix_date(date(max(ordered_at))) AS last_day"), *order_totals()),
        last_day="coalesce(max(last_day), 0)",
    )
    customers = customers.selectExpr(
        "customer_id",
        f"{metrics['last_day']} - last_day AS recency_days",
        "order_count",
        "revenue",
    )
    feature_exprs = [
        "log1p(recency_days)",
        "log1p(order_count)",
        "log1p(greatest(revenue, 0))",
    ]
    feature_stats = customers.selectExpr(
        *[f"struct(avg({e}), stddev_pop({e}))" for e in feature_exprs]
    ).first()
    scaled_exprs = [
        f"({expr} - {mean}D) / {stddev}D"
        for expr, (mean, stddev) in zip(feature_exprs, feature_stats)
        if stddev is not None and stddev > 1e-9
    ]
    if not scaled_exprs:
        return customers.withColumn("cluster_no", F.lit(0))

    feature_vector = array_to_vector(F.array(*map(F.expr, scaled_exprs)))
    train_df = customers.select(feature_vector.alias("features"))
    distance_exprs = [
        " + ".join(
            f"pow({expr} - {coord}D, 2)" for expr, coord in zip(scaled_exprs, centroid)
        )
        for centroid in KMeans(k=num_clusters, seed=SEED, tol=0.02)
        .fit(train_df)
        .clusterCenters()
    ]
    return customers.selectExpr(
        "*", f"array({', '.join(distance_exprs)}) AS distances"
    ).selectExpr(
        *customers.columns,
        "int(array_position(distances, array_min(distances)) - 1) AS cluster_no",
    )


def learn_repeat_purchase(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 4, 1)
) -> DataFrame:
    """Predict repeat purchases in the quarter from ``cutoff`` and log the evaluation metrics."""
    result = predict_repeat_purchase(load_orders(spark, data_dir), cutoff)
    logger.info("Repeat purchases, held-out quarter: %s", result.quality)
    return result.predictions


def learn_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive five customer segments from purchase behaviour."""
    return segment_customers(load_orders(spark, data_dir))
