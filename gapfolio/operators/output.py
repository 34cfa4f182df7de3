"""Research output aggregations: fractional counts, research groups, rollups, rankings and citation impact."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapfolio.functions.documents import institution_ids, top_level_field
from gapfolio.functions.measures import location_quotient, share
from gapfolio.operators.documents import get_latest_records, with_dates
from gapfolio.operators.panel import (
    CELL_KEYS,
    PAIR_KEYS,
    count_works,
    filter_topic_rows,
)
from gapfolio.operators.relational import (
    grand_total,
    repartition_by_row_count,
    known,
    zero_if_null,
    union_all,
    with_total,
)
from gapfolio.operators.roster import group_memberships
from gapfolio.settings import DEFAULTS, Settings, Years
from gapfolio.sources.storage import materialize

TOP_LEADERS = 10
TOP_CITED_ONE_IN = 10

ROLLUP_KEYS = ("institution_ror", "unit_id_auto", "period")
ROLLUP_GRAINS = {
    "unit_year": ROLLUP_KEYS,
    "institution_year": ("institution_ror", "period"),
    "institution": ("institution_ror",),
    "year": ("period",),
    "total": (),
}
ROLLUP_COUNTS = {"works": "work_id", "authors": "author_id", "concepts": "concept_id"}


def fractional_lq(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute each cell's ``credit`` and location quotient, splitting a weight of 1 evenly over each work's rows."""
    topic_rows = (
        filter_topic_rows(facts, settings, having=[*CELL_KEYS, "work_id"])
        .select(*CELL_KEYS, "work_id", "author_id")
        .distinct()
    )
    with_row_counts = with_total(
        materialize(topic_rows), ["work_id"], F.lit(1), "parts"
    )
    cells = materialize(
        with_row_counts.groupBy(*CELL_KEYS).agg(
            F.sum(1 / F.col("parts")).alias("credit")
        )
    )

    margins = {
        "of_unit": ["unit_id", "period"],
        "of_concept": ["concept_id", "period"],
        "of_year": ["period"],
    }
    cells_with_totals = cells
    for name, keys in margins.items():
        cells_with_totals = cells_with_totals.join(
            cells.groupBy(*keys).agg(F.sum("credit").alias(name)), keys
        )
    lq = location_quotient(share("credit", "of_unit"), share("of_concept", "of_year"))
    return cells_with_totals.select(*CELL_KEYS, "credit", lq.alias("lq"))


def research_group_portfolio(
    facts: DataFrame, roster: DataFrame, years: Years, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute specialisation and critical mass using the roster's research groups as units."""
    cells = materialize(
        filter_topic_rows(facts, settings, having=["work_id"], years=years)
        .join(group_memberships(roster), "author_id")
        .groupBy("research_group", "concept_id")
        .agg(
            F.count_distinct("work_id").alias("works"),
            F.count_distinct("author_id").alias("authors"),
        )
    )
    concept_totals = cells.groupBy("concept_id").agg(F.sum("works").alias("of_concept"))
    cells_with_totals = with_total(cells, ["research_group"], "works", "of_group").join(
        concept_totals, "concept_id"
    )
    lq = location_quotient(
        share("works", "of_group"), share("of_concept", grand_total(cells, "works"))
    )
    return cells_with_totals.select(
        *cells.columns,
        lq.alias("lq"),
        (F.col("authors") >= settings.threshold).alias("has_critical_mass"),
    )


def build_output_rollup(facts: DataFrame) -> DataFrame:
    """Compute exact distinct counts of works, authors and concepts at five grains, from unit-year to grand total.

    Grouping sets with three distinct counts would expand every fact row fifteen times. Instead, IDs are
    deduplicated at the finest grain first, and only those rows are expanded to the coarser grains.
    Rows are partitioned by both institution and ID, so neither a large unit nor a popular concept
    causes skew, and deduplicating the grains within an institution needs no further shuffle.
    """

    def expand_to_grains(
        grains: Sequence[str], varying_keys: Sequence[str]
    ) -> DataFrame:
        def build_grouping_key(grain: str) -> Column:
            key_columns = [
                F.when(F.lit(key in ROLLUP_GRAINS[grain]), F.col(key)).alias(key)
                for key in varying_keys
            ]
            return F.struct(F.lit(grain).alias("grain"), *key_columns)

        return finest_grain_rows.select(
            F.inline(F.array(*map(build_grouping_key, grains))),
            *finest_grain_rows.drop(*varying_keys).columns,
        ).distinct()

    exploded = F.posexplode(F.array(*ROLLUP_COUNTS.values())).alias("kind", "member")
    members = (
        facts.withColumnRenamed("year", "period")
        .select(*ROLLUP_KEYS, exploded)
        .filter(known("member"))
    )
    finest_grain_rows = repartition_by_row_count(
        members, len(ROLLUP_COUNTS) * facts.count(), "institution_ror", "member"
    ).distinct()
    institution_grains = [
        grain for grain, keys in ROLLUP_GRAINS.items() if "institution_ror" in keys
    ]
    institution_rows = expand_to_grains(
        institution_grains, [key for key in ROLLUP_KEYS if key != "institution_ror"]
    )
    global_rows = expand_to_grains(
        [grain for grain in ROLLUP_GRAINS if grain not in institution_grains],
        ROLLUP_KEYS,
    )
    # Emit a grand total row even when the input is empty.
    total_placeholder = facts.sparkSession.range(1).select(
        F.lit("total").alias("grain")
    )
    return (
        union_all([institution_rows, global_rows, total_placeholder])
        .groupBy("grain", *ROLLUP_KEYS)
        .agg(
            *[
                F.count_if(F.col("kind") == kind).alias(name)
                for kind, name in enumerate(ROLLUP_COUNTS)
            ]
        )
    )


def compute_rank_offsets(
    cells: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Per key and ``works`` value, count rows with more works (``ahead``) and sum the key's works (``field_works``).

    Only rows matching ``condition`` contribute. The windows run over distinct values, which are few even for a hot key.
    """
    histogram = cells.groupBy(*keys, "works").agg(F.count_if(condition).alias("rivals"))
    rank_window = Window.partitionBy(*keys).orderBy(F.desc("works"))
    preceding_window = rank_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.select(
        *keys,
        "works",
        zero_if_null(F.sum("rivals").over(preceding_window)).alias("ahead"),
        F.sum(F.col("rivals") * F.col("works")).over(full_window).alias("field_works"),
    )


def rank_concept_leaders(
    facts: DataFrame, k: int = TOP_LEADERS, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top ``k`` units per concept and year, including ties, with their rank in the previous year."""
    cells = materialize(count_works(facts, CELL_KEYS, settings))
    rank_keys = ["concept_id", "period"]
    ranked = cells.join(
        compute_rank_offsets(cells, rank_keys, F.lit(True)), [*rank_keys, "works"]
    ).withColumn("unit_rank", (F.col("ahead") + 1).cast("int"))
    history_window = Window.partitionBy(*PAIR_KEYS).orderBy("period")
    previous_rank = F.when(
        F.lag("period").over(history_window) + 1 == F.col("period"),
        F.lag("unit_rank").over(history_window),
    )
    return ranked.select(
        *rank_keys,
        "unit_id",
        "unit_rank",
        "works",
        share("works", "field_works").alias("share"),
        previous_rank.alias("previous_rank"),
    ).filter(F.col("unit_rank") <= k)


def citation_impact(docs: DataFrame) -> DataFrame:
    """Compute citation impact per institution and year, normalised by field and year.

    ``relative_citations`` is the mean ratio of each work's citations to its field's mean, so 1 is average.
    ``top_works`` counts works whose citations are matched or exceeded by at most 10% of their field. Only works
    whose latest record has a field and a year are included, and each counts in full for all of its institutions.
    """
    field_year_keys = ["field", "period"]
    derived_columns = {
        "field": top_level_field(F.col("concepts")),
        "period": F.col("year"),
        "citations": F.greatest("cited_by_count", F.lit(0)),
        "units": institution_ids(F.col("authorships")),
    }
    latest_docs = get_latest_records(with_dates(docs).withColumns(derived_columns))
    works = materialize(
        latest_docs.filter(known(*field_year_keys)).select(*derived_columns)
    )

    field_window = Window.partitionBy(*field_year_keys)
    work_count = F.col("count")
    mean_citations = F.sum(work_count * F.col("citations")).over(field_window) / F.sum(
        work_count
    ).over(field_window)
    is_top = TOP_CITED_ONE_IN * F.sum(work_count).over(
        field_window.orderBy(F.desc("citations"))
    ) <= F.sum(work_count).over(field_window)
    histogram = works.groupBy(*field_year_keys, "citations").count()
    citation_scores = histogram.withColumns(
        {"relative": share("citations", mean_citations), "is_top": is_top}
    )
    return (
        works.join(citation_scores, [*field_year_keys, "citations"])
        .withColumn("unit_id", F.explode("units"))
        .groupBy("unit_id", "period")
        .agg(
            F.count("*").alias("works"),
            F.sum("citations").alias("citations"),
            F.avg("relative").alias("relative_citations"),
            F.count_if("is_top").alias("top_works"),
        )
    )
