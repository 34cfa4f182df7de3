"""Settings for the harvest, models and reports."""

from dataclasses import dataclass
from datetime import date

from gapfolio.errors import InputError

UNIT_COLUMNS = ("institution_ror", "unit_id_auto")
DENOMINATORS = ("cells", "concepts")


@dataclass(frozen=True)
class Settings:
    """Parameters for computing portfolio metrics.

    Attributes:
        start_date: works published before this date are excluded from the harvest.
        lookback: growth compares a series' latest observed year with its lookback-th latest.
        threshold: the minimum headcount for a unit to have critical mass in a concept.
        rolling_periods: the size of the rolling headcount window, in years.
        levels: the concept levels treated as topics; lower levels are too broad to be actionable.
        unit_column: ``institution_ror`` reports by institution, ``unit_id_auto`` by the unit that
            overrides and alias rules resolve to.
        denominator: how a concept is counted in the yearly baseline total: once per unit active
            in it (``cells``) or once overall (``concepts``).
        as_of: the reference date for "since last year" metrics; defaults to today.
    """

    start_date: date = date(2015, 1, 1)
    lookback: int = 8
    threshold: int = 4
    rolling_periods: int = 4
    levels: tuple[int, ...] = (2, 3)
    unit_column: str = "institution_ror"
    denominator: str = "cells"
    as_of: date | None = None

    def __post_init__(self) -> None:
        for name in ("lookback", "threshold", "rolling_periods"):
            if getattr(self, name) < 1:
                raise InputError(
                    f"{name} must be at least 1, not {getattr(self, name)}"
                )
        if self.unit_column not in UNIT_COLUMNS:
            raise InputError(
                f"unit_column must be one of {UNIT_COLUMNS}, not {self.unit_column!r}"
            )
        if self.denominator not in DENOMINATORS:
            raise InputError(
                f"denominator must be one of {DENOMINATORS}, not {self.denominator!r}"
            )


DEFAULTS = Settings()

# An inclusive (start, end) year range.
Years = tuple[int, int]
