"""Time-series metrics for portfolios and concepts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapfolio.functions.measures import (
    compound_growth,
    gap_score,
    share,
    normalize_negative_zero,
)
from gapfolio.operators.metrics import (
    concept_momentum,
    latest_per_key,
    latest_first_window,
    nth_latest_value,
    with_lq,
)
from gapfolio.operators.panel import (
    CELL_KEYS,
    PAIR_KEYS,
    count_works,
    global_totals,
    with_rolling_author_hits,
    filter_topic_rows,
    with_unit_share,
)
from gapfolio.operators.relational import (
    top_unseen_per_owner,
    known,
    join_skewed,
    number_rows,
    zero_if_null,
)
from gapfolio.settings import DEFAULTS, Settings, Years
from gapfolio.sources.storage import materialize

TOP_RISING = 50
FOLLOW_UP_YEARS = 3
SETTINGS_GRID = (2, 4, 6, 8)

BURST_BASE_YEARS = 3
BURST_MIN_WORKS = 5
BURST_FACTOR = 2


def _sum_over_years(
    value_col: str, keys: Sequence[str], start_offset: int, end_offset: int
) -> Column:
    """Sum ``value_col`` per key over a range of calendar years relative to the current row; 0 if empty."""
    year_window = (
        Window.partitionBy(*keys)
        .orderBy(F.col("period").cast("long"))
        .rangeBetween(start_offset, end_offset)
    )
    return zero_if_null(F.sum(value_col).over(year_window))


def calendar_growth(
    facts: DataFrame, years: Years, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute growth and a least-squares trend per unit and concept, treating missing calendar years as zero.

    Missing years contribute nothing to the sums, so no gap filling is needed. Years are centred and
    doubled, which keeps every sum an integer and the slope of a flat trend exactly 0.
    """
    first_year, last_year = years
    num_years = last_year - first_year + 1
    year_sum_squares = sum(
        (2 * year - first_year - last_year) ** 2
        for year in range(first_year, last_year + 1)
    )
    works = F.col("works")
    sums = (
        count_works(facts, CELL_KEYS, settings, years)
        .groupBy(*PAIR_KEYS)
        .agg(
            zero_if_null(F.sum(F.when(F.col("period") == first_year, works))).alias(
                "works_first"
            ),
            zero_if_null(F.sum(F.when(F.col("period") == last_year, works))).alias(
                "works_last"
            ),
            F.count("*").cast("int").alias("active_years"),
            F.sum((2 * F.col("period") - first_year - last_year) * works).alias(
                "covariation"
            ),
            (
                num_years * F.sum(works.cast("double") * works) - F.pow(F.sum(works), 2)
            ).alias("variation"),
        )
    )
    trend_cols = {
        "growth_rate": compound_growth(
            "works_last", "works_first", max(num_years - 1, 1)
        ),
        "slope": F.try_divide(2 * F.col("covariation"), F.lit(year_sum_squares)),
        "r_squared": F.try_divide(
            num_years * F.pow("covariation", 2), year_sum_squares * F.col("variation")
        ),
    }
    return sums.withColumns(trend_cols).drop("covariation", "variation")


def untouched_rising_concepts(
    facts: DataFrame,
    baseline: DataFrame,
    k: int = TOP_RISING,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return, for each unit, the ``k`` fastest-growing concepts in which it has never published."""
    published_pairs = materialize(
        filter_topic_rows(facts, settings).select(*PAIR_KEYS).distinct()
    )
    growing = concept_momentum(baseline, settings).filter(F.col("global_growth") > 0)
    candidates = growing.join(published_pairs, "concept_id", "left_semi").select(
        "concept_id", "global_growth"
    )
    ranked = number_rows(candidates, [F.desc("global_growth"), "concept_id"], "place")
    top_unpublished = top_unseen_per_owner(
        published_pairs.filter(known("unit_id")),
        ranked,
        "unit_id",
        "concept_id",
        k,
        "growth_rank",
    )
    return top_unpublished.select(*PAIR_KEYS, "growth_rank", "global_growth")


def gap_history(
    panel: DataFrame, baseline: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each cell's gap score from the baseline as of its year, plus its works in the next three years."""
    series_keys = ["concept_id"]
    prior_works = nth_latest_value("global_works", series_keys, settings.lookback)
    growth = global_totals(baseline.filter(known("period"))).select(
        F.col("concept_id").alias("grown_concept"),
        F.col("period").alias("valid_from"),
        F.lag("period").over(latest_first_window(series_keys)).alias("valid_until"),
        compound_growth("global_works", prior_works, settings.lookback).alias(
            "growth_then"
        ),
    )
    as_of_condition = (
        (F.col("concept_id") == F.col("grown_concept"))
        & (F.col("period") >= F.col("valid_from"))
        & (F.col("valid_until").isNull() | (F.col("period") < F.col("valid_until")))
    )
    cells = with_lq(panel).withColumn(
        "works_next3", _sum_over_years("works", PAIR_KEYS, 1, FOLLOW_UP_YEARS)
    )
    return cells.join(growth, as_of_condition, "left").select(
        *CELL_KEYS,
        "works",
        "lq",
        "growth_then",
        gap_score("growth_then", "lq").alias("gap_score"),
        "works_next3",
    )


def settings_sensitivity(
    cells: DataFrame,
    thresholds: Sequence[int] = SETTINGS_GRID,
    lookbacks: Sequence[int] = SETTINGS_GRID,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count each unit's staffed, measurable and growing concepts for every threshold and lookback combination."""

    def has_grown(lookback: int) -> Column:
        return F.col("works") > F.nullif(
            nth_latest_value("works", PAIR_KEYS, lookback), F.lit(0)
        )

    growth_flags = F.map_from_arrays(
        F.lit(list(lookbacks)), F.array(*map(has_grown, lookbacks))
    )
    latest = latest_per_key(
        with_rolling_author_hits(cells, settings).withColumn("grown", growth_flags),
        PAIR_KEYS,
    )
    grid = latest.select(
        "*", F.explode(F.lit(list(thresholds))).alias("threshold")
    ).select("*", F.explode("grown").alias("lookback", "growing"))
    is_staffed = F.col("active_author_hits") >= F.col("threshold")
    return grid.groupBy("unit_id", "threshold", "lookback").agg(
        F.count("*").alias("concepts"),
        F.count_if(is_staffed).alias("staffed"),
        F.count("growing").alias("measurable"),
        F.count_if("growing").alias("growing"),
        F.count_if(is_staffed & F.col("growing")).alias("staffed_growing"),
    )


def unit_diversity(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute portfolio concentration (Herfindahl index), entropy and year-over-year ``shift`` per unit and year.

    The shift is the total variation distance: half the sum of absolute changes in share. That equals
    the sum of the increases alone, so concepts that dropped to zero need no rows.
    """
    shares = with_unit_share(count_works(facts, CELL_KEYS, settings))
    unit_share = F.col("share_unit")
    share_gains = shares.withColumn(
        "gain",
        F.greatest(
            unit_share - _sum_over_years("share_unit", PAIR_KEYS, -1, -1), F.lit(0.0)
        ),
    )
    yearly_metrics = share_gains.groupBy("unit_id", "period").agg(
        F.count("*").alias("concepts"),
        F.sum(unit_share * unit_share).alias("concentration"),
        normalize_negative_zero(-F.sum(unit_share * F.ln(unit_share))).alias("entropy"),
        F.min(F.struct(-F.col("works"), "concept_id"))["concept_id"].alias(
            "top_concept_id"
        ),
        F.sum("gain").alias("shift"),
    )
    return yearly_metrics.withColumn(
        "shift",
        F.when(_sum_over_years("concepts", ["unit_id"], -1, -1) > 0, F.col("shift")),
    )


def concept_bursts(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Detect years in which a concept has at least twice the works expected from its share in prior years.

    The concept's prior count uses add-one smoothing, so a new concept also has a non-zero expected count.
    """
    yearly_counts = count_works(facts, ["period"], settings)
    is_current_year = F.col("offset") == 0
    totals = (
        yearly_counts.withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.lit(BURST_BASE_YEARS)))
        )
        .groupBy(F.try_add("period", "offset").alias("period"))
        .agg(
            F.sum(F.when(is_current_year, F.col("works"))).alias("all_now"),
            F.sum(F.when(~is_current_year, F.col("works"))).alias("all_before"),
        )
    )
    concept_counts = count_works(facts, ["concept_id", "period"], settings).withColumns(
        {
            "works_before": _sum_over_years(
                "works", ["concept_id"], -BURST_BASE_YEARS, -1
            ),
            "first_year": F.min("period").over(Window.partitionBy("concept_id")),
        }
    )
    # Scale both sides by all_before to keep the comparison in exact integer arithmetic.
    observed_scaled = F.col("works").cast("decimal(18)") * F.col("all_before").cast(
        "decimal(18)"
    )
    expected_scaled = F.col("all_now").cast("decimal(18)") * (
        F.col("works_before") + 1
    ).cast("decimal(18)")
    bursts = concept_counts.join(totals, "period").filter(
        (F.col("works") >= BURST_MIN_WORKS)
        & (observed_scaled >= BURST_FACTOR * expected_scaled)
    )
    expected = expected_scaled.cast("double") / F.col("all_before")
    return bursts.select(
        "concept_id",
        "period",
        "works",
        "works_before",
        expected.alias("expected"),
        share("works", expected).alias("burst_ratio"),
        "first_year",
    )


def growth_attribution(
    facts: DataFrame, baseline: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose each unit's year-over-year change in works into a product of three factors (shift-share analysis).

    ``general_factor`` is baseline growth across concepts with a defined growth rate: those present in both years and
    above 0 in the first. ``works_expected`` applies each concept's baseline growth to the unit's previous works, falling
    back to general growth where undefined. ``mix_factor`` is the effect of the unit's concept mix relative to general
    growth, and ``own_factor`` is the unit-specific residual.
    """

    def lag_one_year(counts: DataFrame, count_col: str) -> DataFrame:
        return counts.withColumn(
            "period", F.try_add("period", F.lit(1))
        ).withColumnRenamed(count_col, f"{count_col}_previous")

    totals = materialize(global_totals(baseline).filter(known("global_works")))
    previous_totals = lag_one_year(
        totals.filter(F.col("global_works") > 0), "global_works"
    )
    paired_totals = totals.join(previous_totals, ["concept_id", "period"])
    general_factor = (F.sum("global_works") / F.sum("global_works_previous")).alias(
        "general_factor"
    )
    concept_factors = paired_totals.select(
        "concept_id",
        "period",
        share("global_works", "global_works_previous").alias("factor"),
    )

    cells = materialize(count_works(facts, CELL_KEYS, settings))
    previous_cells = join_skewed(
        lag_one_year(cells, "works"), concept_factors, ["concept_id", "period"], "left"
    )
    unit_totals = (
        previous_cells.unionByName(cells, allowMissingColumns=True)
        .groupBy("unit_id", "period")
        .agg(
            F.sum("works_previous").alias("works_previous"),
            zero_if_null(F.sum("works")).alias("works"),
            zero_if_null(F.sum(F.col("works_previous") * F.col("factor"))).alias(
                "from_rated"
            ),
            zero_if_null(
                F.sum(F.when(F.col("factor").isNull(), F.col("works_previous")))
            ).alias("unrated"),
        )
    )
    expected = F.col("from_rated") + F.col("unrated") * F.col("general_factor")
    return join_skewed(
        unit_totals.filter(F.col("works_previous") > 0),
        paired_totals.groupBy("period").agg(general_factor),
        ["period"],
    ).select(
        "unit_id",
        "period",
        "works_previous",
        "works",
        expected.alias("works_expected"),
        "general_factor",
        share(expected, F.col("works_previous") * F.col("general_factor")).alias(
            "mix_factor"
        ),
        share("works", expected).alias("own_factor"),
    )
