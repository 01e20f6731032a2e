"""Logistic regression that returns its prediction as a plain column expression."""

import warnings
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, greatest, least, lit, log

from daybrief.functions.numbers import round_half_even
from daybrief.storage.scratch import ScratchDir

# Probabilities are rounded to this many decimal places and clipped to exclude 0 and 1.
_DECIMAL_PLACES = 6


def fit_logistic(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | int = 1,
) -> Column:
    """Fit a model and return the probability of ``label`` as an expression over ``features``.

    The expression works on any DataFrame on which ``features`` can be evaluated. Identical examples
    are first aggregated into one weighted row, so with coarse features the optimiser iterates over
    a small table regardless of input size. Only the relative values of ``weight`` matter.
    """
    feature_array = array(*(feature.cast("double") for feature in features))
    with ScratchDir(train_df.sparkSession, "examples") as scratch:
        group_keys = (
            feature_array.alias("point"),
            label.alias("outcome"),
            lit(weight).alias("weight"),
        )
        grouped_df = scratch.keep(train_df.groupBy(*group_keys).count())
        max_weight = grouped_df.agg(F.max("weight")).first()[0]
        grouped_df = grouped_df.withColumn(
            "count", col("count") * col("weight") / max_weight
        )
        class_totals = dict(grouped_df.groupBy("outcome").agg(F.sum("count")).collect())
        positives = class_totals.get(True, 0)
        negatives = class_totals.get(False, 0)
        if not (positives and negatives):
            warnings.warn(
                "an outcome never occurs, so only a base rate is learned", stacklevel=2
            )
            return _round_and_clip(lit((positives + 1) / (positives + negatives + 2)))

        estimator = LogisticRegression(
            weightCol="count", regParam=1 / (positives + negatives)
        )
        model = estimator.fit(
            grouped_df.select(
                array_to_vector(col("point")).alias("features"),
                col("outcome").cast("double").alias("label"),
                "count",
            )
        )
    terms = zip(model.coefficients.toArray().tolist(), features, strict=True)
    log_odds = model.intercept + sum(
        coefficient * feature for coefficient, feature in terms
    )
    return _round_and_clip(1 / (1 + exp(-log_odds)))


def logit(probability: Column) -> Column:
    return log(probability / (1 - probability))


def _round_and_clip(probability: Column) -> Column:
    epsilon = 10.0**-_DECIMAL_PLACES
    return least(
        greatest(round_half_even(probability, _DECIMAL_PLACES), lit(epsilon)),
        lit(1 - epsilon),
    )
