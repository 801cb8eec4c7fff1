"""Product category classification from names and descriptions."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.sql import not_null
from tarnhouse.functions.text import normalize_text
from tarnhouse.learning.evaluation import (
    NUM_FOLDS,
    EvaluationResult,
    assign_fold,
    score_accuracy,
)
from tarnhouse.operators.modelling import union_all
from tarnhouse.runtime import collect_bounded, run_concurrently, materialize
from tarnhouse.silver.current import load_products
from tarnhouse.silver.products import with_category
from tarnhouse.sources.datasets import load

logger = logging.getLogger(__name__)

# These limits bound the model size regardless of product count and vocabulary size.
# Feature hashing maps every token to a bucket, so no tokens are dropped.
WORD_BUCKETS = 2**15
MAX_CATEGORIES = 1_000


def predict_categories(products: DataFrame) -> EvaluationResult:
    """Predict a category for every product, training on those with a ``known_category_id``.

    Uses k-fold cross-validation: each fold is predicted by a naive Bayes model trained on the
    other folds. This prevents label leakage, so accuracy is measured out of sample and a
    high-confidence mismatch suggests a mislabelled product.
    """
    tokens = F.split(
        normalize_text(F.concat_ws(" ", "product_name", "blurb")), r"[^\p{L}\p{N}]+"
    )
    buckets = F.transform(
        tokens, lambda t: F.pmod(F.hash(t), F.lit(WORD_BUCKETS)).cast("string")
    )
    tokenized = materialize(
        products.select(
            "sku", "known_category_id", assign_fold("sku"), buckets.alias("buckets")
        )
    )
    # The vocabulary fits all buckets. Only empty buckets are dropped, because smoothing over them
    # would bias the model against rare categories.
    vectorizer = CountVectorizer(
        inputCol="buckets", outputCol="features", vocabSize=WORD_BUCKETS
    )
    examples = vectorizer.fit(tokenized).transform(tokenized)

    fold_labels = (
        tokenized.select("fold", "known_category_id")
        .where(not_null("known_category_id"))
        .distinct()
    )
    fold_labels = collect_bounded(
        fold_labels, NUM_FOLDS * MAX_CATEGORIES, "pairs of fold and category"
    )
    fold_jobs = [
        partial(
            _predict_fold,
            examples,
            fold,
            sorted({c for f, c in fold_labels if f != fold}),
        )
        for fold in range(NUM_FOLDS)
    ]
    predictions = union_all(run_concurrently(products.sparkSession, *fold_jobs))
    return score_accuracy(predictions, "known_category_id", "predicted_category_id")


def _predict_fold(examples: DataFrame, number: int, categories: list[int]) -> DataFrame:
    """Predict held-out fold ``number``, given the ``categories`` present in the training folds."""
    test_df = examples.where(f"fold = {number}")
    category = F.lit(None).cast("bigint")
    confidence = F.lit(None).cast("double")
    if categories:
        categories_sql = (
            f"array({', '.join(f'{category_id}L' for category_id in categories)})"
        )
        train_df = examples.where(f"fold != {number} AND known_category_id IS NOT NULL")
        label_sql = f"array_position({categories_sql}, known_category_id) - 1 AS label"
        test_df = (
            NaiveBayes()
            .fit(train_df.selectExpr("features", label_sql))
            .transform(test_df)
        )
        category = F.expr(f"{categories_sql}[int(prediction)]")
        confidence = F.array_max(vector_to_array(F.col("probability")))
    return test_df.select(
        "sku",
        "known_category_id",
        category.alias("predicted_category_id"),
        confidence.alias("confidence"),
    )


def learn_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product and log the cross-validated accuracy."""
    categories = load(spark, data_dir, "product_categories")
    products = with_category(load_products(spark, data_dir), categories)
    result = predict_categories(
        products.withColumnRenamed("category_id", "known_category_id")
    )
    logger.info("Product categories, held out: %s", result.quality)
    return result.predictions
