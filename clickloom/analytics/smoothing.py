"""Empirical Bayes CTR smoothing: shrink the rates of rarely shown offers toward the prior mean."""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators.reshape import melt
from clickloom.sources.inputs import EVENTS, Inputs
from clickloom.sources.typed import parse_events
from clickloom.sources.workspace import checkpoint

MIN_STRENGTH = 1.0
MAX_STRENGTH = 100_000.0
STRENGTH_GRID_SIZE = 41
GOLDEN_SECTION_STEPS = 45


class BetaPrior(NamedTuple):
    """A beta prior equivalent to ``strength`` impressions at a CTR of ``mean``."""

    mean: float
    strength: float


def fit_prior(counts: DataFrame) -> BetaPrior:
    """Fit a beta prior to ``clicks`` out of ``shown`` by maximizing the beta-binomial likelihood.

    The likelihood depends only on the histograms of click, non-click and impression counts. With
    N total impressions there are fewer than sqrt(2N) + 1 distinct counts, so the three histograms
    stay small for any number of offers. Only the histograms are collected to the driver.
    """
    histograms = melt(counts, [], ["clicks", "shown - clicks", "shown"]).groupBy(
        "slot", "value"
    )
    slots, values, frequencies = (
        column.to_numpy() for column in histograms.count().toArrow().columns
    )
    has_clicks, has_non_clicks = (bool(values[slots == slot].any()) for slot in (0, 1))
    if not (has_clicks and has_non_clicks):
        return BetaPrior(float(has_clicks), MIN_STRENGTH)
    weights = np.where(slots == 2, -frequencies, frequencies)

    def log_likelihood(mean: float, strength: float) -> float:
        shape = (np.array([mean, 1 - mean, 1]) * strength)[slots]
        return float((weights * (_log_gamma(shape + values) - _log_gamma(shape))).sum())

    def fit_mean(strength: float) -> float:
        return _golden_section_search(
            lambda mean: log_likelihood(mean, strength), 0.0, 1.0
        )

    def profile_log_likelihood(strength: float) -> float:
        return log_likelihood(fit_mean(strength), strength)

    # Start with a grid search: the likelihood is concave in the mean but may not be in strength.
    grid = np.geomspace(MIN_STRENGTH, MAX_STRENGTH, STRENGTH_GRID_SIZE).tolist()
    best = max(range(len(grid)), key=lambda i: profile_log_likelihood(grid[i]))
    strength = _golden_section_search(
        profile_log_likelihood,
        grid[max(best - 1, 0)],
        grid[min(best + 1, len(grid) - 1)],
    )
    return BetaPrior(fit_mean(strength), strength)


def smooth_click_rates(events: DataFrame, key: str = "id3") -> DataFrame:
    """Return impressions, clicks, the fitted prior and the posterior mean CTR per ``key``."""
    counts = checkpoint(
        parse_events(events, having=[key])
        .groupBy(key)
        .agg(F.count("*").alias("shown"), F.sum("is_click").alias("clicks"))
    )
    prior = fit_prior(counts)
    return counts.withColumns(
        {"prior_mean": F.lit(prior.mean), "prior_strength": F.lit(prior.strength)}
    ).selectExpr(
        "*",
        "(clicks + prior_mean * prior_strength) / (shown + prior_strength) AS smoothed_ctr",
    )


def smoothed_offer_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed CTR per offer so that small samples do not dominate the ranking."""
    return smooth_click_rates(Inputs(spark, data_dir)[EVENTS])


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Approximate log-gamma using Stirling's series at ``x + 6``, where it is accurate to 1e-9."""
    z = x + 6
    correction = (1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / z**2) / z**2) / z**2) / z
    rising_factorial = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    return (
        (z - 0.5) * np.log(z)
        - z
        + math.log(2 * math.pi) / 2
        + correction
        - np.log(rising_factorial)
    )


def _golden_section_search(
    objective: Callable[[float], float], low: float, high: float
) -> float:
    """Return the argmax of a unimodal function using golden-section search."""
    ratio = (math.sqrt(5) - 1) / 2
    best = low + ratio * (high - low)
    best_value = objective(best)
    for _ in range(GOLDEN_SECTION_STEPS):
        probe = high - ratio * (high - low)
        value = objective(probe)
        if value > best_value:
            high, best, best_value = best, probe, value
        else:
            low, high = high, probe
    return best
