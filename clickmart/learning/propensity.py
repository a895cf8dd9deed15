"""Purchase propensity scoring per device."""

import logging
from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart import kinds
from clickmart.functions.columns import has_text, sum_or_zero
from clickmart.functions.times import DAY, epoch_seconds
from clickmart.operators.journeys import device_events
from clickmart.operators.staging import select_distinct_events
from clickmart.sources.scratch import Scratch

log = logging.getLogger(__name__)

_COUNTED_KINDS = (
    kinds.PRODUCT_VIEW,
    kinds.OPTION_SELECTION,
    kinds.CART_ADD,
    kinds.CART_VIEW,
    kinds.CHECKOUT,
    kinds.PURCHASE,
)


def purchase_propensity(
    events_df: DataFrame, cutoff: datetime, horizon_days: int = 14
) -> DataFrame:
    """Predict the purchase probability within the horizon for each device seen before the cutoff.

    A logistic regression is trained on a snapshot one horizon earlier, whose labels are known by
    the cutoff, and applied to the same features as of the cutoff. `bought` is the ground-truth
    label for evaluation; events after the cutoff never leak into the score.
    """
    snapshots_df = (
        _daily_activity(events_df, cutoff)
        .groupBy("device_id")
        .agg(
            _feature_snapshot(0, horizon_days).alias("now"),
            _feature_snapshot(-horizon_days, horizon_days).alias("then"),
        )
    )
    is_training = F.col("then.past_events") > 0
    devices_df, train_count, positive_count = Scratch(
        events_df.sparkSession
    ).save_measured(
        snapshots_df.where(F.col("now.past_events") > 0),
        F.count_if(is_training),
        F.count_if(is_training & F.col("then.bought")),
    )
    if 0 < positive_count < train_count:
        probability = _fit_logistic_regression(
            devices_df.where(is_training).select("then.*")
        )
    else:
        # Training needs both classes, so fall back to the smoothed base rate for every device.
        probability = F.lit((positive_count + 1) / (train_count + 2))
    # Round to hide floating-point differences from nondeterministic summation order across tasks.
    score = F.round(probability, 6).alias("score")
    return devices_df.select("device_id", "now.*").select(
        "device_id", "past_events", "bought", score
    )


def _fit_logistic_regression(examples_df: DataFrame) -> Column:
    """Fit `bought` on `features` and return the predicted probability as a column expression."""
    features = F.col("features")
    train_df = examples_df.select(
        array_to_vector(features).alias("features"),
        F.col("bought").cast("double").alias("label"),
    )
    # With so few features, reweighted least squares needs far fewer passes than gradient descent.
    model = GeneralizedLinearRegression(family="binomial", regParam=0.05, tol=1e-3).fit(
        train_df
    )
    terms = [
        features[i] * float(weight)
        for i, weight in enumerate(model.coefficients.toArray())
    ]
    return 1 / (1 + F.exp(-(sum(terms) + model.intercept)))


def area_under_roc(scored_df: DataFrame) -> float:
    """Return the ROC AUC of `score` against `bought`: 0.5 is random and 1 is perfect."""
    labelled_df = scored_df.select(
        "score", F.col("bought").cast("double").alias("label")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        labelled_df
    )
    log.info("purchase propensity: area under the ROC curve %.3f", auc)
    return auc


def _daily_activity(events_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Count distinct events per device and `day`, where day 0 starts at the cutoff."""
    day = F.floor((F.col("second") - epoch_seconds(cutoff)) / DAY).alias("day")
    logged_in = has_text("customer_id").alias("logged_in")
    return (
        select_distinct_events(
            device_events(events_df), "device_id", day, "collection", logged_in
        )
        .groupBy("device_id", "day")
        .agg(
            F.count("*").alias("events"),
            F.count_if("logged_in").alias("logged_in"),
            *[
                F.count_if(F.col("collection") == kind).alias(kind)
                for kind in _COUNTED_KINDS
            ],
        )
    )


def _feature_snapshot(as_of_day: int, horizon_days: int) -> Column:
    """Aggregate a device's features before `as_of_day` and its purchase label over the horizon."""
    days_ago = as_of_day - F.col("day")
    is_past = days_ago > 0

    def sum_where(name: str, condition: Column = is_past) -> Column:
        return sum_or_zero(F.when(condition, F.col(name)))

    raw_features = [
        sum_where("events"),
        sum_where("logged_in"),
        *map(sum_where, _COUNTED_KINDS),
        sum_where("events", days_ago.between(1, horizon_days)),
        F.count_if(is_past),
        F.min(F.when(is_past, days_ago)),
    ]
    return F.struct(
        sum_where("events").alias("past_events"),
        (sum_where(kinds.PURCHASE, days_ago.between(1 - horizon_days, 0)) > 0).alias(
            "bought"
        ),
        F.array(*map(F.log1p, raw_features)).alias("features"),
    )
