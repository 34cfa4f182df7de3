"""Co-occurrence within works: concept pairs, frequent concept sets and collaborating units."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfolio.functions.documents import institution_ids
from gapfolio.functions.measures import round_for_comparison
from gapfolio.operators.documents import get_latest_records
from gapfolio.operators.panel import PAIR_KEYS, filter_topic_rows
from gapfolio.operators.relational import known, spread, top_per_key, with_total
from gapfolio.settings import DEFAULTS, Settings
from gapfolio.sources.storage import materialize, materialize_with_count

SLICE_MEMBERS = 256
TOP_PARTNERS = 3
MIN_ITEMSET_WORKS = 5
MIN_ITEMSET_SUPPORT = Fraction(1, 1000)


def shared_works(
    memberships: DataFrame, slice_members: int = SLICE_MEMBERS
) -> DataFrame:
    """Return the shared ``works`` count and link ``strength`` for each pair of co-occurring members ``a`` < ``b``.

    ``memberships`` is a materialized table of distinct ``work_id`` and ``member`` rows. A work with k members
    adds 1/(k-1) to the strength of each of its pairs. The output requires generating every pair,
    but works with identical members are expanded only once, and large works are split into
    bounded-size slices whose combinations are distributed across tasks.
    """
    slices = _slice_memberships(_with_member_count(memberships), slice_members)
    return _generate_member_pairs(slices, slices, F.col("a") < F.col("b"))


def count_shared_works_between(
    memberships: DataFrame, left_members: DataFrame, right_members: DataFrame
) -> DataFrame:
    """Compute ``shared_works`` only for pairs of ``a`` in ``left_members`` and a different ``b`` in ``right_members``."""
    with_counts = _with_member_count(memberships)
    left, right = (
        _slice_memberships(with_counts.join(side.toDF("member"), "member", "left_semi"))
        for side in (left_members, right_members)
    )
    return _generate_member_pairs(left, right, F.col("a") != F.col("b"))


def _with_member_count(memberships: DataFrame) -> DataFrame:
    return with_total(memberships, ["work_id"], F.lit(1), "size").filter(
        F.col("size") > 1
    )


def _slice_memberships(
    memberships: DataFrame, slice_members: int = SLICE_MEMBERS
) -> DataFrame:
    slice_no = F.pmod(
        F.xxhash64("member"), F.ceil(F.col("size") / slice_members)
    ).alias("slice_no")
    return (
        memberships.groupBy("work_id", "size", slice_no)
        .agg(F.sort_array(F.collect_list("member")))
        .drop("slice_no")
    )


def _generate_member_pairs(
    left: DataFrame, right: DataFrame, pair_filter: Column
) -> DataFrame:
    slice_pairs = (
        left.toDF("work_id", "size", "left")
        .join(right.toDF("work_id", "size", "right"), ["work_id", "size"])
        .groupBy("size", "left", "right")
        .agg(F.count("*").alias("works"))
    )
    return (
        spread(slice_pairs, "size", "left", "right")
        .select("size", "works", "right", F.explode("left").alias("a"))
        .select("size", "works", "a", F.explode("right").alias("b"))
        .filter(pair_filter)
        .groupBy("a", "b")
        .agg(
            F.sum("works").alias("works"),
            F.sum(F.col("works") / (F.col("size") - 1)).alias("strength"),
        )
    )


def get_work_topics(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the distinct ``work_id`` and topic pairs, with the topic aliased as ``member``."""
    topic_rows = filter_topic_rows(facts, settings, having=["work_id"])
    return topic_rows.select("work_id", F.col("concept_id").alias("member")).distinct()


def concept_cooccurrence(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each pair of concepts that share a work, with its Jaccard index and lift."""
    topics = materialize(get_work_topics(facts, settings))
    works_per_topic = topics.groupBy("member").count()
    total_works = topics.agg(F.count_distinct("work_id")).scalar()
    works_both, works_a, works_b = (
        F.col(name).cast("double") for name in ("works", "works_a", "works_b")
    )
    return (
        shared_works(topics)
        .join(works_per_topic.toDF("a", "works_a"), "a")
        .join(works_per_topic.toDF("b", "works_b"), "b")
        .select(
            F.col("a").alias("concept_a"),
            F.col("b").alias("concept_b"),
            F.col("works").alias("works_both"),
            "works_a",
            "works_b",
            (works_both / (works_a + works_b - works_both)).alias("jaccard"),
            (works_both * total_works / (works_a * works_b)).alias("lift"),
        )
    )


def mine_frequent_concept_sets(
    facts: DataFrame,
    min_works: int = MIN_ITEMSET_WORKS,
    min_support: Fraction = MIN_ITEMSET_SUPPORT,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Use FP-growth to find all sets of two or more concepts that meet ``min_works`` and ``min_support``."""
    topic_rows = filter_topic_rows(facts, settings, having=["work_id"])
    baskets, total_works = materialize_with_count(
        topic_rows.groupBy("work_id").agg(F.collect_set("concept_id").alias("items"))
    )
    min_count = max(min_works, math.ceil(total_works * min_support))
    # FP-growth uses ceil(support * total_works); subtracting 0.5 guards against floating-point error.
    support = min(1.0, (min_count - 0.5) / max(total_works, 1))
    itemsets = FPGrowth(minSupport=support).fit(spread(baskets, "work_id")).freqItemsets
    return itemsets.filter((F.size("items") > 1) & (F.col("freq") >= min_count)).select(
        F.array_join(F.sort_array("items"), "|").alias("concept_set"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("works"),
        (F.col("freq") / total_works).alias("support"),
    )


def unit_collaboration(docs: DataFrame) -> DataFrame:
    """Count joint works per institution pair in the latest records, including external co-authors."""
    latest = get_latest_records(
        docs.withColumn("units", institution_ids(F.col("authorships")))
    )
    memberships = materialize(
        latest.select(F.col("id").alias("work_id"), F.explode("units").alias("member"))
    )
    return shared_works(memberships).toDF("unit_a", "unit_b", "joint_works", "strength")


def find_gap_partners(
    facts: DataFrame,
    gaps: DataFrame,
    k: int = TOP_PARTNERS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """For each positive gap, return the top ``k`` collaborators that have critical mass in the concept.

    ``gaps`` is the scorecard with gap scores. Only units with a gap are paired, and only with units
    that have critical mass in some gap's concept. A candidate must both collaborate with the gap's unit and
    have critical mass in its concept. Each gap is joined to the smaller of those two sets first, so
    neither a well-connected unit nor a popular concept causes excessive join fan-out.
    """
    gaps = materialize(gaps)
    positive_gaps = gaps.filter(round_for_comparison("gap_score") > 0)
    eligible_partners = (
        gaps.filter("has_critical_mass")
        .join(positive_gaps.select("concept_id").distinct(), "concept_id", "left_semi")
        .select(
            F.col("unit_id").alias("partner_id"),
            "concept_id",
            F.col("active_hits").alias("partner_hits"),
        )
    )
    memberships = facts.select(
        "work_id", F.col(settings.unit_column).alias("member")
    ).filter(known("work_id", "member"))
    pair_sides = (
        positive_gaps.select("unit_id").distinct(),
        eligible_partners.select("partner_id").distinct(),
    )
    pairs = count_shared_works_between(materialize(memberships.distinct()), *pair_sides)
    collaborations = materialize(
        pairs.select("a", "b", "works").toDF("unit_id", "partner_id", "joint_works")
    )
    flagged_gaps = (
        positive_gaps.join(
            collaborations.groupBy("unit_id").agg(F.count("*").alias("ties")), "unit_id"
        )
        .join(
            eligible_partners.groupBy("concept_id").agg(F.count("*").alias("staffed")),
            "concept_id",
        )
        .select(
            *PAIR_KEYS,
            "gap_score",
            (F.col("ties") <= F.col("staffed")).alias("has_fewer_ties")
        )
    )
    partitioned_gaps = spread(flagged_gaps, *PAIR_KEYS)
    by_unit = (
        partitioned_gaps.filter("has_fewer_ties")
        .join(collaborations, "unit_id")
        .join(eligible_partners, ["partner_id", "concept_id"])
    )
    by_concept = (
        partitioned_gaps.filter("NOT has_fewer_ties")
        .join(eligible_partners, "concept_id")
        .join(collaborations, ["unit_id", "partner_id"])
    )
    rank_order = [F.desc("joint_works"), F.desc("partner_hits"), "partner_id"]
    ranked = top_per_key(
        by_unit.unionByName(by_concept), PAIR_KEYS, rank_order, k, "partner_rank"
    )
    return ranked.select(
        *PAIR_KEYS,
        "partner_id",
        "partner_rank",
        "joint_works",
        "partner_hits",
        "gap_score"
    )
