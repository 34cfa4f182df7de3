"""Dashboard datasets, computed for all units at once: matrix points, treemap tiles and top gaps."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfolio.functions.measures import round_for_comparison
from gapfolio.functions.text import WHITE_SPACE, first_non_empty, number_or_zero
from gapfolio.operators.panel import PAIR_KEYS
from gapfolio.operators.relational import zero_if_null, top_per_key, union_all
from gapfolio.operators.taxonomy import label_concepts
from gapfolio.settings import DEFAULTS, Settings

TOP_GAPS = 50


def portfolio_treemap(latest: DataFrame) -> DataFrame:
    """Sum each unit's latest work counts by concept label; concepts with the same label share a tile."""
    tiles = latest.groupBy("unit_id", "concept_label").agg(
        F.sum("works_latest").alias("size")
    )
    return tiles.select(
        F.col("concept_label").alias("node"), F.lit(1).alias("level"), "unit_id", "size"
    )


def matrix_extents(matrix: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each unit's concept count per quadrant and its axis maxima, which are at least the quadrant thresholds."""
    is_specialised = round_for_comparison("lq") >= 1
    meets_headcount = F.col("headcount") >= settings.threshold
    return matrix.groupBy("unit_id").agg(
        F.greatest(F.max("lq"), F.lit(1.0)).alias("max_lq"),
        F.greatest(F.max("headcount"), F.lit(settings.threshold)).alias(
            "max_headcount"
        ),
        F.count_if(is_specialised & meets_headcount).alias("strengths"),
        F.count_if(is_specialised & ~meets_headcount).alias("niches"),
        F.count_if(~is_specialised & meets_headcount).alias("broad"),
        F.count_if(~is_specialised & ~meets_headcount).alias("marginal"),
        F.count_if(F.col("lq").isNull()).alias("unrated"),
    )


def top_gaps_per_unit(gaps: DataFrame, k: int = TOP_GAPS) -> DataFrame:
    """Return each unit's top ``k`` gaps by score, ranked in ``gap_rank``; ties are broken by concept ID."""
    return top_per_key(
        gaps,
        ["unit_id"],
        [round_for_comparison(zero_if_null("gap_score")).desc(), "concept_id"],
        k,
        "gap_rank",
    )


def filter_by_unit(report: DataFrame, unit_id: str) -> DataFrame:
    """Return the rows for one unit. The ID is trimmed first, and a blank ID matches no rows."""
    return report.filter(F.col("unit_id") == F.lit(unit_id.strip(WHITE_SPACE) or None))


def coerce_numeric(report: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast the named string columns to the given numeric types; blank or non-numeric values become 0."""
    return report.withColumns(
        {
            name: zero_if_null(number_or_zero(name).try_cast(dtype))
            for name, dtype in column_types.items()
        }
    )


def build_label_lookup(latest: DataFrame) -> DataFrame:
    """Return one ``concept_label`` per concept in an exported report; blank labels fall back to the ID."""
    label = F.max(first_non_empty("concept_label", "concept_id")).alias("concept_label")
    return latest.groupBy("concept_id").agg(label)


def matrix_points(matrix: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the labelled points for the specialisation vs. headcount chart."""
    return label_concepts(matrix, labels).select(
        *PAIR_KEYS, "concept_label", "lq", "headcount"
    )


def gaps_with_headcount(gaps: DataFrame, matrix: DataFrame) -> DataFrame:
    """Add the ``headcount`` for each gap's unit and concept, or null if the pair is missing from the matrix."""
    return gaps.join(matrix.select(*PAIR_KEYS, "headcount"), list(PAIR_KEYS), "left")


def build_unit_dashboard(
    latest: DataFrame,
    matrix: DataFrame,
    treemap: DataFrame,
    gaps: DataFrame,
    unit_id: str,
    k: int = TOP_GAPS,
) -> DataFrame:
    """Build and union one unit's three panels from the four exported reports, read as string columns."""
    unit_matrix = coerce_numeric(
        filter_by_unit(matrix, unit_id), {"lq": "double", "headcount": "long"}
    )
    unit_tiles = coerce_numeric(filter_by_unit(treemap, unit_id), {"size": "long"})
    unit_gaps = coerce_numeric(
        filter_by_unit(gaps, unit_id),
        dict.fromkeys(("lq", "global_growth", "gap_score"), "double"),
    )

    def build_panel(
        name: str, df: DataFrame, item_column: str, label_column: str, *metrics: str
    ) -> DataFrame:
        return df.select(
            F.lit(name).alias("panel"),
            F.col(item_column).alias("item"),
            F.col(label_column).alias("label"),
            *metrics
        )

    point_columns = ("concept_id", "concept_label", "lq", "headcount")
    points = matrix_points(
        unit_matrix, build_label_lookup(filter_by_unit(latest, unit_id))
    )
    top_gaps = gaps_with_headcount(top_gaps_per_unit(unit_gaps, k), unit_matrix)
    return union_all(
        [
            build_panel("matrix", points, *point_columns),
            build_panel("treemap", unit_tiles, "node", "node", "size"),
            build_panel(
                "gaps",
                top_gaps,
                *point_columns,
                "global_growth",
                "gap_score",
                "gap_rank"
            ),
        ]
    )
