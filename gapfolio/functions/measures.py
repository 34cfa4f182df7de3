"""Metric formulas used in the reports. A null or zero divisor returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPARISON_DECIMALS = 9


def share(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a fraction of ``total``."""
    return F.try_divide(part, total)


def location_quotient(unit_share: Column | str, baseline_share: Column | str) -> Column:
    """Measure specialisation. Above 1, a concept has a larger share of the unit's output than of the baseline."""
    return F.try_divide(unit_share, baseline_share)


def compound_growth(latest: Column | str, prior: Column | str, periods: int) -> Column:
    """Compute the compound growth rate per period from ``prior`` to ``latest``."""
    return F.pow(F.try_divide(latest, prior), F.lit(1 / periods)) - 1


def gap_score(growth: Column | str, lq: Column | str) -> Column:
    """Multiply a concept's growth by the unit's location quotient shortfall, treating null inputs as 0.

    The score is 0 when the location quotient is at least 1. Otherwise it is negative for a declining concept.
    """
    shortfall = 1 - F.least(F.lit(1.0), F.coalesce(lq, F.lit(0.0)))
    return normalize_negative_zero(F.coalesce(growth, F.lit(0.0)) * shortfall)


def normalize_negative_zero(number: Column) -> Column:
    """Convert -0.0 to 0.0 so that it does not appear in exports."""
    return number + 0.0


def round_for_comparison(number: Column | str) -> Column:
    """Round a number so that floating-point noise does not affect rankings or threshold checks."""
    return F.round(number, COMPARISON_DECIMALS)
