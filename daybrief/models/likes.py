"""Predict whether a user will like a post they view for the first time."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnull, lit, when

from daybrief.functions.dates import in_window
from daybrief.functions.labels import is_like, is_view
from daybrief.functions.numbers import round_half_even
from daybrief.models.logistic import fit_logistic, logit
from daybrief.operators.interactions import filter_post_events
from daybrief.operators.skew import HotKeys
from daybrief.storage.scratch import ScratchDir, materialize, new_scratch_path

HORIZON_DAYS = 7

# Prior strength: at this many views, a user's or post's like rate weighs as much as the global one.
_PRIOR_VIEWS = 15

_PAIR_KEYS = ("user_id", "post_id")


def predict_like_probabilities(feed: DataFrame, cutoff: date) -> DataFrame:
    """Score the user-post pairs first viewed in the week starting on ``cutoff``.

    Features are based on the historical like rates of the user and the post. The model trains on
    the week before the cutoff, with features computed as of that week's start, so ``probability``
    uses only events before the cutoff. ``liked`` is the observed outcome.
    """
    horizon = timedelta(HORIZON_DAYS)
    pairs = (
        filter_post_events(feed)
        .filter(col("date") < cutoff + horizon)
        .groupBy(*_PAIR_KEYS)
        .agg(
            F.min(when(is_view(), col("date"))).alias("viewed_on"),
            F.min(when(is_like(), col("date"))).alias("liked_on"),
            bool_or(is_like() & (col("date") >= cutoff)).alias("liked"),
        )
        .filter(col("viewed_on").isNotNull())
    )
    features = [
        col(f"{key}_{suffix}") for key in _PAIR_KEYS for suffix in ("edge", "is_new")
    ]
    with ScratchDir(feed.sparkSession, "viewed-pairs") as scratch:
        pairs = scratch.keep(pairs)
        hot_keys = {key: HotKeys.find(pairs, key) for key in _PAIR_KEYS}
        train_df = _build_week_examples(pairs, cutoff - horizon, hot_keys)
        probability = fit_logistic(train_df, features, _liked_before(cutoff)).alias(
            "probability"
        )
        predictions = _build_week_examples(pairs, cutoff, hot_keys).select(
            *_PAIR_KEYS, "liked", probability
        )
        return materialize(
            predictions, new_scratch_path(feed.sparkSession, "like-probabilities")
        )


def _build_week_examples(
    pairs: DataFrame, week_start: date, hot_keys: dict[str, HotKeys]
) -> DataFrame:
    """Return the pairs first viewed in the week, with user and post features as of its start."""
    history = pairs.filter(col("viewed_on") < week_start)
    like_count = count_if(_liked_before(week_start))
    view_count = count("*")
    global_rate = history.agg((like_count + 1) / (view_count + 2)).first()[0]
    smoothed_rate = (like_count + _PRIOR_VIEWS * global_rate) / (
        view_count + _PRIOR_VIEWS
    )
    # Log-odds relative to the global rate, rounded so that more examples can be grouped in training.
    log_odds_ratio = round_half_even(logit(smoothed_rate) - logit(lit(global_rate)), 1)

    examples = pairs.filter(
        in_window(week_start + timedelta(HORIZON_DAYS), HORIZON_DAYS, "viewed_on")
    )
    for key in _PAIR_KEYS:
        feature_name = f"{key}_edge"
        examples = hot_keys[key].join(
            examples,
            history.groupBy(key).agg(log_odds_ratio.alias(feature_name)),
            key,
            "left",
        )
        examples = examples.withColumn(
            f"{key}_is_new", isnull(feature_name).cast("int")
        ).fillna(0, [feature_name])
    return examples


def _liked_before(cutoff: date) -> Column:
    return (col("liked_on") < cutoff).eqNullSafe(True)
