"""Data quality checks that show curators which records the harvest and reports drop or misattribute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfolio.functions.documents import institution_id, is_usable_concept
from gapfolio.functions.measures import share
from gapfolio.functions.text import non_empty
from gapfolio.operators.documents import explode_authorships, with_dates
from gapfolio.operators.relational import (
    max_text_per_key,
    repartition_by_row_count,
    known,
    join_skewed,
    zero_if_null,
)
from gapfolio.operators.rules import (
    match_all_aliases,
    compile_alias_rules,
    rank_alias_rules,
)
from gapfolio.operators.units import with_affiliation
from gapfolio.settings import DEFAULTS, Settings
from gapfolio.sources.storage import materialize


def _find_superseded_records(docs: DataFrame) -> DataFrame:
    versions = docs.filter(F.col("id") != "").select(
        "id", F.struct("fetched_at", "record_id").alias("version")
    )
    latest = versions.groupBy("id").agg(
        F.max("version").alias("newest"), F.count("*").alias("records")
    )
    stale = join_skewed(versions, latest.filter(F.col("records") > 1), ["id"]).filter(
        F.col("version") < F.col("newest")
    )
    return stale.select("version.record_id", F.lit(True).alias("superseded"))


def flag_documents(docs: DataFrame) -> DataFrame:
    """Return documents that fail a quality check, with all their columns and the failed checks in ``problems``."""

    def lacks_institution(authorship: Column) -> Column:
        has_institution = F.exists(
            authorship["institutions"], lambda inst: institution_id(inst).isNotNull()
        )
        return (authorship["author"]["id"] != "") & ~has_institution.eqNullSafe(True)

    author_ids = F.filter("authorships.author.id", lambda author_id: author_id != "")
    checks = {
        "no_id": non_empty("id").isNull(),
        "no_authors": F.get(author_ids, 0).isNull(),
        "repeated_author": F.size(F.array_distinct(author_ids)) < F.size(author_ids),
        "no_institution": F.exists("authorships", lacks_institution),
        "no_concepts": ~F.exists("concepts", is_usable_concept).eqNullSafe(True),
        "no_year": F.col("year").isNull(),
        "year_mismatch": F.col("year") != F.col("publication_year"),
        "superseded": F.col("superseded"),
    }
    problems = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )
    enriched_docs = with_dates(docs).join(
        materialize(_find_superseded_records(docs)), "record_id", "left"
    )
    return enriched_docs.select(*docs.columns, problems.alias("problems")).filter(
        F.size("problems") > 0
    )


def build_fact_quality_report(
    facts: DataFrame, baseline: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count duplicate fact rows, null work IDs, unreported works and concepts without a baseline per year."""
    is_topic = F.col("concept_level").isin(*settings.levels)
    fact_rows = facts.withColumnRenamed("year", "period")
    # Partition by work and author, since null work IDs would otherwise form a hot key.
    repartitioned = repartition_by_row_count(
        fact_rows, facts.count(), "work_id", "author_id"
    )
    per_work = repartitioned.groupBy("period", "work_id").agg(
        F.count("*").alias("fact_rows"),
        F.count_distinct("author_id", "concept_id").alias("needed_rows"),
        F.bool_or(is_topic & known(settings.unit_column)).alias("reported"),
    )
    has_work = known("work_id")
    per_year = per_work.groupBy("period").agg(
        F.sum("fact_rows").alias("fact_rows"),
        zero_if_null(F.sum(F.when(~has_work, F.col("fact_rows")))).alias(
            "no_work_rows"
        ),
        zero_if_null(
            F.sum(F.when(has_work, F.col("fact_rows") - F.col("needed_rows")))
        ).alias("surplus_rows"),
        F.count("work_id").alias("works"),
        F.count_if(has_work & ~F.col("reported")).alias("unreported_works"),
    )
    missing_baseline_counts = (
        fact_rows.filter(is_topic)
        .select("concept_id", "period")
        .distinct()
        .join(
            baseline.filter(F.col("global_works") > 0),
            ["concept_id", "period"],
            "left_anti",
        )
        .groupBy(F.col("period").alias("unrated_period"))
        .agg(F.count("*").alias("unrated"))
    )
    return per_year.join(
        missing_baseline_counts,
        F.col("period").eqNullSafe(F.col("unrated_period")),
        "left",
    ).select(*per_year.columns, zero_if_null("unrated").alias("unrated_concepts"))


def alias_rule_coverage(docs: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count each rule's authorship ``matches`` and top-ranked matches (``wins``), and assign a ``verdict``.

    A ``dead`` rule matches nothing, and a ``shadowed`` rule is always overridden by a higher-priority rule.
    """
    texts = (
        with_affiliation(explode_authorships(docs))
        .groupBy("search_text")
        .agg(F.count("*").alias("authorships"))
    )
    rules = compile_alias_rules(aliases)
    rule_matches = F.posexplode(match_all_aliases(F.col("search_text"), rules)).alias(
        "place", "line_no"
    )
    match_counts = (
        texts.select("authorships", rule_matches)
        .groupBy("line_no")
        .agg(
            F.sum("authorships").alias("matches"),
            F.sum(F.when(F.col("place") == 0, F.col("authorships"))).alias("wins"),
        )
    )
    verdict = (
        F.when(~F.col("usable"), "unusable")
        .when(F.col("matches") == 0, "dead")
        .when(F.col("wins") == 0, "shadowed")
        .otherwise("active")
    )
    coverage = (
        rank_alias_rules(aliases, rules)
        .join(match_counts, "line_no", "left")
        .fillna(0, ["matches", "wins"])
    )
    return coverage.select(
        "line_no", "rule_rank", "matches", "wins", verdict.alias("verdict")
    )


def build_unit_crosswalk(facts: DataFrame) -> DataFrame:
    """Break down each resolved unit's authorships by the institutions that reports group by."""
    valid_rows = facts.filter(known("work_id"))
    authorship_count = F.count_distinct("work_id", "author_id").alias("authorships")
    pair_counts = materialize(
        valid_rows.groupBy("unit_id_auto", "institution_ror").agg(authorship_count)
    )
    unit_names = max_text_per_key(
        valid_rows, ["unit_id_auto"], "unit_name_auto", "unit_name"
    )
    sort_key = F.struct(
        (-F.col("authorships")).alias("most_first"),
        F.col("institution_ror").isNull().alias("null_last"),
        "institution_ror",
    )
    units = pair_counts.groupBy("unit_id_auto").agg(
        F.sum("authorships").alias("total"), F.min(sort_key).alias("main")
    )
    return join_skewed(
        pair_counts, units.join(unit_names, "unit_id_auto"), ["unit_id_auto"]
    ).select(
        "unit_id_auto",
        "institution_ror",
        "unit_name",
        "authorships",
        share("authorships", "total").alias("share"),
        F.col("institution_ror")
        .eqNullSafe(F.col("main.institution_ror"))
        .alias("is_main"),
    )
