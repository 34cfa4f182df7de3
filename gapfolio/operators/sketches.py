"""Approximate aggregations using mergeable sketches, for corpora where exact results would shuffle every row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapfolio.functions.text import non_empty, plain_text
from gapfolio.operators.metrics import with_lq
from gapfolio.operators.panel import CELL_KEYS, PAIR_KEYS, filter_topic_rows
from gapfolio.operators.relational import known, union_all
from gapfolio.settings import DEFAULTS, Settings

# 2^13 HyperLogLog registers: at most about 8 KB per sketch and a standard error near 1.2%.
HLL_BITS = 13
PERCENTILES = (10, 25, 50, 75, 90, 99)
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
FREQUENT_SHARE = 0.002


def _build_hll_sketch(column: str) -> Column:
    # Add a prefix because the sketch ignores empty strings, which are valid IDs.
    return F.hll_sketch_agg(F.concat(F.lit(":"), column), HLL_BITS)


def _estimate_cardinality(sketch: Column | str) -> Column:
    # An unmerged sketch's estimate depends on insertion order. Merging it
    # with itself makes the estimate depend only on the set of items.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def concept_reach(facts: DataFrame) -> DataFrame:
    """Return the exact fact row count and approximate distinct work and author counts per concept and year."""
    return facts.groupBy("concept_id", F.col("year").alias("period")).agg(
        F.count("*").alias("fact_rows"),
        _estimate_cardinality(_build_hll_sketch("work_id")).alias("works_estimate"),
        _estimate_cardinality(_build_hll_sketch("author_id")).alias("authors_estimate"),
    )


def author_sketches(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of the ``authors`` in each cell."""
    return (
        filter_topic_rows(facts, settings, having=CELL_KEYS)
        .groupBy(*CELL_KEYS)
        .agg(_build_hll_sketch("author_id").alias("authors"))
    )


def rolling_headcount(sketches: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Estimate distinct authors per cell over a rolling window of calendar years, using only ``author_sketches``.

    Rows with a null ``unit_id`` hold the rollup across all units.
    """
    merged_sketch = F.hll_union_agg("authors")
    all_units = sketches.groupBy("concept_id", "period").agg(
        merged_sketch.alias("authors"), F.count("*").alias("cells")
    )
    window = (
        Window.partitionBy(*PAIR_KEYS)
        .orderBy(F.col("period").cast("long"))
        .rangeBetween(1 - settings.rolling_periods, 0)
    )
    return union_all([sketches.withColumn("cells", F.lit(1)), all_units]).select(
        *CELL_KEYS,
        F.sum("cells").over(window).alias("cells"),
        _estimate_cardinality(merged_sketch.over(window)).alias("headcount_estimate"),
    )


def lq_quantiles(
    panel: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return the count and approximate percentiles of non-null location quotients per year."""
    estimates = F.percentile_approx(
        "lq", [percentile / 100 for percentile in percentiles], PERCENTILE_ACCURACY
    )
    by_year = with_lq(panel).filter(known("lq")).groupBy("period")
    return (
        by_year.agg(
            F.count("*").alias("cells"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("spread"),
        )
        .select(
            "period", "cells", F.explode("spread").alias("percentile", "lq_estimate")
        )
        .select("period", "percentile", "cells", "lq_estimate")
    )


def frequent_affiliations(
    docs: DataFrame, min_share: float = FREQUENT_SHARE
) -> DataFrame:
    """Return every affiliation with a relative frequency of at least ``min_share``, and none below half of that.

    A single pass builds a frequent-items sketch per task. It is sized to keep the frequency error below
    a quarter of ``min_share``, and the filter threshold is midway between the two bounds.
    """
    raw_affiliations = docs.select(
        F.explode("authorships.raw_affiliation_string").alias("printed")
    )
    affiliations = raw_affiliations.select(
        non_empty(plain_text("printed")).alias("affiliation")
    )
    top_k = F.expr(
        f"approx_top_k(affiliation, {round(2 / min_share) + 1}, {round(16 / min_share)})"
    )
    return (
        affiliations.agg(
            top_k.alias("commonest"), F.count("affiliation").alias("total")
        )
        .select(F.inline("commonest"), "total")
        .toDF("affiliation", "count_estimate", "total")
        .filter(
            known("affiliation")
            & (F.col("count_estimate") >= 0.75 * min_share * F.col("total"))
        )
    )
