"""Predict product types for products whose only known attribute is their page heading."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.columns import has_text
from clickmart.operators.skew import join_lookup
from clickmart.sources.scratch import Scratch

log = logging.getLogger(__name__)

_TEST_SPLIT_MODULUS = 5
_SMOOTHING = 0.5


def infer_product_types(products_df: DataFrame) -> DataFrame:
    """Predict a product type from the name of each named row of `deduplicate_products`.

    A hash of the product ID holds out a fifth of the labelled products as the 'test' `split`.
    The model is naive Bayes over all lowercase tokens, stored as counts by token and type.
    It considers only types that share a token with the name, falling back to the majority class.
    """
    known_type = F.nullif("product_type", F.lit(""))
    split = (
        F.when(known_type.isNull(), "unlabelled")
        .when(F.pmod(F.xxhash64("product_id"), F.lit(_TEST_SPLIT_MODULUS)) == 0, "test")
        .otherwise("train")
    )
    is_training = F.col("split") == "train"
    scratch = Scratch(products_df.sparkSession)
    named_df, train_count = scratch.save_measured(
        products_df.where(has_text("product_name")).select(
            "product_id",
            "product_name",
            known_type.alias("known_type"),
            split.alias("split"),
        ),
        F.count_if(is_training),
    )
    if not train_count:
        return named_df.withColumn("predicted_type", F.lit(None).cast("string"))

    tokens = F.regexp_extract_all(F.lower("product_name"), F.lit(r"[\p{L}\p{M}]+"), 0)
    tokens_df = named_df.withColumn("word", F.explode(tokens))
    label = F.col("known_type").alias("type")
    counts_df = scratch.save(
        tokens_df.where(is_training).groupBy("word", label).count()
    )
    priors_df = (
        named_df.where(is_training).groupBy(label).agg(F.count("*").alias("products"))
    )
    types_df = priors_df.join(
        counts_df.groupBy("type").agg(F.sum("count").alias("words")), "type"
    )
    vocab_df = counts_df.select("word").distinct()

    # Sparse log-likelihood: penalize each in-vocabulary token as if it were unseen in the type,
    # then add a count-based gain for the tokens that were seen.
    known_tokens_df = join_lookup(
        tokens_df.select("product_id", "word"), vocab_df, "word", how="left_semi"
    )
    lengths_df = known_tokens_df.groupBy("product_id").agg(F.count("*").alias("length"))
    gain = F.sum(F.log1p(F.col("count") / _SMOOTHING).cast("decimal(15, 12)")).alias(
        "gain"
    )
    gains_df = (
        join_lookup(known_tokens_df, counts_df, "word")
        .groupBy("product_id", "type")
        .agg(gain)
    )
    unseen_penalty = F.log(F.col("words") / _SMOOTHING + vocab_df.count())
    score = F.log("products") + F.col("gain") - F.col("length") * unseen_penalty
    predictions_df = (
        join_lookup(join_lookup(gains_df, types_df, "type"), lengths_df, "product_id")
        .groupBy("product_id")
        .agg(F.min_by("type", F.struct(-score, "type")).alias("predicted_type"))
    )
    majority_class = priors_df.orderBy(F.desc("products"), "type").first().type
    return join_lookup(named_df, predictions_df, "product_id").fillna(
        majority_class, "predicted_type"
    )


def held_out_accuracy(predictions_df: DataFrame) -> float | None:
    """Return the prediction accuracy on the 'test' split, or None if the split is empty."""
    is_correct = F.col("predicted_type").eqNullSafe(F.col("known_type")).cast("double")
    accuracy = (
        predictions_df.where(F.col("split") == "test").agg(F.avg(is_correct)).first()[0]
    )
    log.info("product types: test accuracy %s", accuracy)
    return accuracy
