"""Specialisation, growth, critical mass and gap metrics for the latest observed year of each series.

Every window here is partitioned by series, so each partition holds at most one row per year.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gapfolio.functions.measures import compound_growth, gap_score, location_quotient
from gapfolio.operators.panel import PAIR_KEYS, build_panel, global_totals
from gapfolio.operators.relational import top_per_key
from gapfolio.operators.taxonomy import label_concepts
from gapfolio.settings import DEFAULTS, Settings

CRITICAL_MASS_COLUMNS = (
    *PAIR_KEYS,
    "latest_period",
    "active_hits",
    "has_critical_mass",
)
LATEST_COLUMNS = (
    *PAIR_KEYS,
    "concept_label",
    "latest_period",
    "lq",
    "works_latest",
    "has_critical_mass",
)
GAP_COLUMNS = (
    *PAIR_KEYS,
    "concept_label",
    "lq",
    "works_latest",
    "global_growth",
    "gap_score",
)


def latest_first_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by period descending, nulls last."""
    return Window.partitionBy(*keys).orderBy(F.desc_nulls_last("period"))


def nth_latest_value(value_col: str, keys: Sequence[str], n: int) -> Column:
    """Return the value ``n - 1`` rows earlier in the series; ``n=1`` is the current row."""
    return F.lead(value_col, n - 1).over(latest_first_window(keys))


def nth_latest_per_key(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return the n-th latest row per key, dropping keys with fewer than ``n`` rows."""
    return (
        top_per_key(df, keys, [F.desc_nulls_last("period")], n, "_age")
        .filter(F.col("_age") == n)
        .drop("_age")
    )


def latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key, regardless of its age."""
    return nth_latest_per_key(df, keys, 1)


def pair_latest_prior(
    df: DataFrame, keys: Sequence[str], works_col: str, n: int
) -> DataFrame:
    """Return the latest row per key, adding the period and work count of the n-th latest row."""
    endpoint_columns = {
        "latest_period": F.col("period"),
        "works_latest": F.col(works_col),
        "prior_period": nth_latest_value("period", keys, n),
        "works_prior": nth_latest_value(works_col, keys, n),
    }
    return latest_per_key(df.withColumns(endpoint_columns), keys).drop(
        "period", works_col
    )


def with_lq(panel: DataFrame) -> DataFrame:
    """Add the location quotient ``lq`` to panel rows."""
    return panel.withColumn("lq", location_quotient("share_unit", "share_global"))


def _critical_mass_columns(settings: Settings) -> dict[str, Column]:
    hits = F.col("active_author_hits")
    return {"active_hits": hits, "has_critical_mass": hits >= settings.threshold}


def build_scorecard(panel: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute all latest metrics per unit and concept in a single pass over the panel."""
    latest = pair_latest_prior(with_lq(panel), PAIR_KEYS, "works", settings.lookback)
    growth = compound_growth("works_latest", "works_prior", settings.lookback)
    return latest.withColumns(
        {"growth_rate": growth, **_critical_mass_columns(settings)}
    ).select(
        *PAIR_KEYS,
        "latest_period",
        "lq",
        "works_latest",
        "growth_rate",
        "active_hits",
        "has_critical_mass"
    )


def lq_growth(scorecard: DataFrame) -> DataFrame:
    """Select the latest location quotient, latest output and compound growth from the scorecard."""
    return scorecard.select(
        *PAIR_KEYS, "latest_period", "lq", "works_latest", "growth_rate"
    )


def critical_mass(panel: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the latest headcount per unit and concept, and whether it reaches the threshold.

    The only required metric is ``active_author_hits``, so the output of ``with_rolling_author_hits`` also works.
    """
    latest = latest_per_key(panel, PAIR_KEYS).withColumns(
        _critical_mass_columns(settings)
    )
    return latest.withColumnRenamed("period", "latest_period").select(
        *CRITICAL_MASS_COLUMNS
    )


def critical_mass_matrix(scorecard: DataFrame) -> DataFrame:
    """Select the location quotient and headcount from the scorecard."""
    return scorecard.select(*PAIR_KEYS, "lq", F.col("active_hits").alias("headcount"))


def unit_concept_latest(scorecard: DataFrame, labels: DataFrame) -> DataFrame:
    """Build the labelled report of specialisation, output and critical mass from the scorecard."""
    return label_concepts(scorecard, labels).select(*LATEST_COLUMNS)


def concept_momentum(baseline: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute each concept's compound ``global_growth`` in the baseline, keeping the latest and prior values."""
    endpoints = pair_latest_prior(
        global_totals(baseline), ["concept_id"], "global_works", settings.lookback
    )
    return endpoints.withColumn(
        "global_growth",
        compound_growth("works_latest", "works_prior", settings.lookback),
    )


def join_momentum(
    df: DataFrame, baseline: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the concept's ``global_growth`` to each row, regardless of the row's year."""
    return df.join(
        concept_momentum(baseline, settings).select("concept_id", "global_growth"),
        "concept_id",
        "left",
    )


def score_gaps(
    latest: DataFrame, baseline: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add ``global_growth`` and ``gap_score`` to a DataFrame with an ``lq`` column."""
    return join_momentum(latest, baseline, settings).withColumn(
        "gap_score", gap_score("global_growth", "lq")
    )


def build_gap_scorecard(
    facts: DataFrame, baseline: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the scorecard with gap scores directly from fact rows."""
    return score_gaps(
        build_scorecard(build_panel(facts, baseline, settings), settings),
        baseline,
        settings,
    )


def rank_gaps(gaps: DataFrame) -> DataFrame:
    """Sort gaps by score descending, breaking ties by unit and concept."""
    return gaps.orderBy(F.desc_nulls_last("gap_score"), *PAIR_KEYS)


def gaps_portfolio(
    latest: DataFrame, baseline: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank ``unit_concept_latest`` rows so that growing concepts in which a unit is under-represented come first."""
    return rank_gaps(score_gaps(latest, baseline, settings).select(*GAP_COLUMNS))
