"""Smooth post like rates by shrinking them towards a prior fit on all posts (empirical Bayes)."""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    lit,
    log,
    log1p,
    when,
)

from daybrief.functions.numbers import safe_divide
from daybrief.functions.rows import explode_records, record
from daybrief.operators.interactions import aggregate_user_posts
from daybrief.operators.sizing import tasks_sized_for
from daybrief.storage.scratch import ScratchDir, materialize, new_scratch_path

# Lower and upper bounds on the prior strength, as the natural log of a viewer count.
_WEAKEST, _STRONGEST = -10.0, 20.0

# Each grid extends this many steps from its centre; the search stops at this step size.
_SEARCH_RADIUS = 16
_SEARCH_TOLERANCE = 1e-5

_STIRLING_SHIFT = 10

# Prior strength to use when the data cannot identify how much like rates vary between posts.
_FALLBACK_PRIOR_STRENGTH = 10.0


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior equivalent to ``strength`` extra viewers per post with like rate ``mean``."""

    mean: float
    strength: float


def smoothed_like_rates(feed: DataFrame) -> DataFrame:
    """Return each viewed post's distinct viewers, how many liked it, and its smoothed like rate."""
    post_counts = (
        aggregate_user_posts(feed)
        .filter(col("views") > 0)
        .groupBy("post_id")
        .agg(count("*").alias("viewers"), count_if(col("likes") > 0).alias("likers"))
    )
    with tasks_sized_for(feed):
        post_counts = materialize(
            post_counts, new_scratch_path(feed.sparkSession, "post-audiences")
        )
    prior = fit_prior(post_counts)
    smoothed_rate = (col("likers") + prior.mean * prior.strength) / (
        col("viewers") + prior.strength
    )
    return post_counts.withColumn("smoothed_ctr", smoothed_rate)


def fit_prior(post_counts: DataFrame) -> BetaPrior:
    """Fit the prior that maximises the beta-binomial likelihood of ``likers`` given ``viewers``.

    Three count histograms are sufficient statistics for the likelihood. Each Spark job evaluates
    it over a grid of priors and returns the best one, which becomes the centre of the next, finer
    grid. A prior is parameterised by the log-odds of its mean and the log of its strength.
    """
    viewers = col("viewers")
    likers = col("likers")
    pooled_rate = (
        post_counts.agg(safe_divide(F.sum(likers), F.sum(viewers))).first()[0] or 0.0
    )
    if not 0 < pooled_rate < 1:
        return BetaPrior(pooled_rate, _FALLBACK_PRIOR_STRENGTH)

    count_columns = {"likers": likers, "others": viewers - likers, "viewers": viewers}
    counts = explode_records(
        *(record(kind=kind, value=value) for kind, value in count_columns.items())
    )
    with ScratchDir(post_counts.sparkSession, "prior") as scratch:
        histograms = scratch.keep(
            post_counts.select(counts).groupBy("kind", "value").count()
        )
        pooled_log_odds = math.log(pooled_rate / (1 - pooled_rate))
        best, step = (
            _PriorCandidate(-math.inf, pooled_log_odds, (_WEAKEST + _STRONGEST) / 2),
            1.0,
        )
        while step > _SEARCH_TOLERANCE:
            centre, best = best, _grid_search(histograms, *best[1:], step)
            max_shift = max(
                abs(new - old) for new, old in zip(best[1:], centre[1:], strict=True)
            )
            # Keep the step size after an improvement at the grid's edge: the optimum may be outside.
            if max_shift < (_SEARCH_RADIUS - 0.5) * step or math.isclose(
                best.fit, centre.fit, rel_tol=1e-12
            ):
                step *= 2 / _SEARCH_RADIUS

        def fits_as_well_as_best(log_odds: float, log_strength: float) -> bool:
            log_likelihood = _grid_search(
                histograms, log_odds, log_strength, step=0.0
            ).fit
            return log_likelihood > best.fit or math.isclose(
                log_likelihood, best.fit, rel_tol=1e-12
            )

        if fits_as_well_as_best(best.log_odds, _WEAKEST):
            return BetaPrior(pooled_rate, _FALLBACK_PRIOR_STRENGTH)
        if fits_as_well_as_best(pooled_log_odds, _STRONGEST):
            return BetaPrior(pooled_rate, math.exp(_STRONGEST))
    return BetaPrior(1 / (1 + math.exp(-best.log_odds)), math.exp(best.log_strength))


class _PriorCandidate(NamedTuple):
    fit: float
    log_odds: float
    log_strength: float


def _grid_search(
    histograms: DataFrame, log_odds: float, log_strength: float, step: float
) -> _PriorCandidate:
    def build_grid_axis(
        centre: float, low: float = -math.inf, high: float = math.inf
    ) -> Column:
        offsets = range(-_SEARCH_RADIUS, _SEARCH_RADIUS + 1)
        return explode(
            lit(sorted({min(max(centre + n * step, low), high) for n in offsets}))
        )

    kind, odds = col("kind"), exp("log_odds")
    mean = odds / (1 + odds)
    prior_share = (
        when(kind == "likers", mean).when(kind == "others", 1 / (1 + odds)).otherwise(1)
    )
    signed_count = when(kind == "viewers", -1).otherwise(1) * col("count")
    log_likelihoods = (
        histograms.withColumn("log_odds", build_grid_axis(log_odds))
        .withColumn("log_strength", build_grid_axis(log_strength, _WEAKEST, _STRONGEST))
        .withColumn("start", prior_share * exp("log_strength"))
        .groupBy("log_odds", "log_strength")
        .agg(
            F.sum(
                signed_count * _log_rising_factorial(col("start"), col("value"))
            ).alias("fit")
        )
    )
    return _PriorCandidate(
        *log_likelihoods.select(*_PriorCandidate._fields)
        .orderBy(desc("fit"), "log_strength")
        .first()
    )


def _log_rising_factorial(x: Column, n: Column) -> Column:
    """Compute ln(gamma(x + n) / gamma(x)) using Stirling's series on shifted arguments.

    The terms are arranged to avoid the catastrophic cancellation of a plain log-gamma difference.
    """
    low = x + _STIRLING_SHIFT
    high = low + n
    series = (low - 0.5) * log1p(n / low) + n * (log(high) - 1)
    series += (1 / high - 1 / low) / 12 - (1 / high**3 - 1 / low**3) / 360
    return series - sum(log1p(n / (x + step)) for step in range(_STIRLING_SHIFT))
