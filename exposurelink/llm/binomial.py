"""Exact binomial CDF as a column expression, computed by summing the probability mass function."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Terms underflow a double beyond this many standard deviations from the mean, plus a margin for small means.
_DEVIATIONS, _MARGIN = 40, 500


def binomial_cdf(successes: Column, trials: Column, p: float) -> Column:
    """Return the probability of at most ``successes`` in ``trials`` independent trials with success probability ``p``."""
    if not 0 < p < 1:
        raise ValueError("chance must lie between 0 and 1")
    half_width = _DEVIATIONS * F.sqrt(trials * p * (1 - p)) + _MARGIN
    upper = F.least(successes, trials, F.ceil(trials * p + half_width))
    lower = F.least(upper, F.greatest(F.floor(trials * p - half_width), F.lit(0)))

    def pmf(k: Column) -> Column:
        log_coefficient = (
            _log_factorial(trials) - _log_factorial(k) - _log_factorial(trials - k)
        )
        return F.exp(log_coefficient + k * math.log(p) + (trials - k) * math.log1p(-p))

    return F.aggregate(
        F.sequence(lower, upper), F.lit(0.0), lambda acc, k: acc + pmf(k)
    )


def _log_factorial(n: Column) -> Column:
    """Compute ``log(n!)``. Above 20, where ``n!`` overflows a bigint, Stirling's series gives double precision."""
    series = (
        1 / (12.0 * n)
        - 1 / (360 * F.pow(n, 3))
        + 1 / (1260 * F.pow(n, 5))
        - 1 / (1680 * F.pow(n, 7))
    )
    stirling = (n + 0.5) * F.log(n) - n + math.log(2 * math.pi) / 2 + series
    return F.when(n <= 20, F.log(F.factorial(n.cast("int")))).otherwise(stirling)
