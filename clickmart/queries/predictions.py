"""ML scoring, classification, recommendation and segmentation. Holdout metrics are logged."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from clickmart.learning import product_types, propensity, segments
from clickmart.learning.recommendations import Recommender
from clickmart.queries.common import read_events, read_unique_products

# Default training cutoff: models are trained on events before this timestamp.
CUTOFF = datetime(2024, 1, 22, tzinfo=timezone.utc)


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return each device's purchase probability and outcome for the two weeks from the cutoff."""
    predictions = propensity.purchase_propensity(read_events(spark, data_dir), cutoff)
    propensity.area_under_roc(predictions)
    return predictions


def infer_product_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's type from its name."""
    predictions = product_types.infer_product_types(
        read_unique_products(spark, data_dir)
    )
    product_types.held_out_accuracy(predictions)
    return predictions


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Recommend ten previously unviewed products for each device."""
    recommender = Recommender(read_events(spark, data_dir), cutoff)
    recommendations = recommender.recommend()
    recommender.hit_rates(recommendations)
    return recommendations


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster registered customers into five behavioural segments."""
    return segments.customer_segments(read_events(spark, data_dir))
