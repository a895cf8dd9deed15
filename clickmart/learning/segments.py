"""Customer segmentation by browsing and purchase behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart import kinds
from clickmart.functions.columns import has_text
from clickmart.operators.staging import select_distinct_events
from clickmart.sources.scratch import Scratch

_BEHAVIOUR_FEATURES = {
    "views": kinds.PRODUCT_VIEW,
    "selections": kinds.OPTION_SELECTION,
    "cart_adds": kinds.CART_ADD,
    "purchases": kinds.PURCHASE,
}


def customer_segments(
    events: DataFrame, segment_count: int = 5, seed: int = 0
) -> DataFrame:
    """Return each registered customer's event counts and k-means `segment`.

    Counts are log1p-transformed so that a few heavy users do not form their own clusters. Many
    customers have identical counts, so k-means is fitted on the distinct feature vectors, weighted
    by frequency.
    """
    spark = events.sparkSession
    counts = [
        F.count_if(F.col("collection") == kind).alias(n)
        for n, kind in _BEHAVIOUR_FEATURES.items()
    ]
    behaviour = (
        select_distinct_events(
            events.where(has_text("customer_id")), "customer_id", "collection"
        )
        .groupBy("customer_id")
        .agg(*counts)
    )
    customers, customer_count = Scratch(spark).save_measured(behaviour, F.count("*"))
    if not customer_count:
        return customers.withColumn("segment", F.lit(0))

    features = array_to_vector(F.array(*map(F.log1p, _BEHAVIOUR_FEATURES)))
    with Scratch(spark) as scratch:
        weighted_points = scratch.save(customers.groupBy(*_BEHAVIOUR_FEATURES).count())
        k_means = KMeans(
            k=segment_count,
            seed=seed,
            maxIter=100,
            weightCol="count",
            predictionCol="segment",
        )
        model = k_means.fit(weighted_points.withColumn("features", features))
    return model.transform(customers.withColumn("features", features)).drop("features")
