"""Empirical Bayes shrinkage with beta priors, to stabilize rate estimates for small groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bounds on the prior strength, in pseudo-observations. The minimum stops one or two rows from
# dominating a group's estimate. The maximum lets a large group outweigh the prior even when the
# other groups are homogeneous.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 1000.0


def estimate_prior_strength(
    groups: DataFrame, trials: Column, successes: Column, prior_mean: Column
) -> float:
    """Estimate the strength of a beta prior around ``prior_mean`` by the method of moments.

    For a group of n ``trials``, the binomial variance of ``successes`` is n p (1 - p). A beta prior
    of strength s adds n (n - 1) p (1 - p) / (s + 1), so s follows from the observed overdispersion.
    Each group's terms are divided by n, so its weight is linear in its size rather than quadratic.
    """
    bernoulli_variance = prior_mean * (1 - prior_mean)
    excess_variance, scale = groups.agg(
        F.sum(F.pow(successes - trials * prior_mean, 2) / trials - bernoulli_variance),
        F.sum((trials - 1) * bernoulli_variance),
    ).first()
    if not scale or excess_variance <= 0:
        return MAX_PRIOR_STRENGTH
    return min(max(scale / excess_variance - 1, MIN_PRIOR_STRENGTH), MAX_PRIOR_STRENGTH)


def posterior_mean_rate(
    trials: Column, successes: Column, prior_mean: Column, prior_strength: float
) -> Column:
    """Return the posterior mean of a group's rate."""
    return (successes + prior_mean * prior_strength) / (trials + prior_strength)
