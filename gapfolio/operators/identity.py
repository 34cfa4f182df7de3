"""Author disambiguation: find missing author IDs and IDs that do not map one-to-one to a person."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapfolio.functions.documents import institution_id, is_usable_concept
from gapfolio.functions.text import name_key, non_blank, strip
from gapfolio.operators.components import build_star_edges, with_component
from gapfolio.operators.documents import explode_authors, get_latest_records
from gapfolio.operators.network import assign_representatives
from gapfolio.operators.relational import (
    broadcast_if_small,
    repartition_by_row_count,
    known,
    join_skewed,
    zero_if_null,
    spread,
    top_per_key,
    union_all,
    with_row_ids,
    with_total,
)
from gapfolio.operators.roster import (
    distinct_author_ids,
    clean_author_id,
    filter_valid_roster_rows,
)
from gapfolio.settings import DEFAULTS, Settings
from gapfolio.sources.storage import materialize, materialize_with_metrics

# Authors with more works than this are treated as skewed keys and never shuffled into a single task.
PROLIFIC_WORKS = 5000
# Clusters with fewer works than this are treated as noise rather than as a separate person.
MIN_CLUSTER_WORKS = 2

_BYLINE_COLUMNS = ("work_id", "stand_in", "alike")
_CANDIDATES_PER_SLICE = 256
# Co-authors per work joined to all of its candidates in the first pass. Affects performance only, not results.
LEADING_COAUTHORS = 32


def find_roster_id_candidates(roster: DataFrame, docs: DataFrame) -> DataFrame:
    """Match roster rows without an author ID to catalogue authors with the same name tokens."""
    missing_ids = roster.filter(clean_author_id().isNull()).select(
        "line_no", name_key("name").alias("name_key")
    )
    authors = docs.select(
        F.col("id").alias("work_id"), F.explode("authorships.author").alias("author")
    )
    name_matches = (
        authors.filter(F.col("author.id") != "")
        .withColumn("name_key", name_key("author.display_name"))
        .join(missing_ids, "name_key", "left_semi")
        .groupBy("name_key", F.col("author.id").alias("candidate_id"))
        .agg(F.count_distinct("work_id").alias("works"))
    )
    roster_ids = roster.select(
        strip("author_id").alias("candidate_id"), F.lit(True).alias("listed")
    ).distinct()
    candidates = missing_ids.join(name_matches, "name_key").join(
        roster_ids, "candidate_id", "left"
    )
    return candidates.select(
        "line_no", "candidate_id", "works", known("listed").alias("already_listed")
    )


def audit_author_profiles(
    docs: DataFrame, roster: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag author IDs that appear to combine several people (``blended``) or duplicate one (``split``).

    The ``reason`` for a blended ID is ``unrelated_works`` if its works form clusters that share no institution,
    topic or co-author, or ``several_orcids`` if the roster maps it to multiple ORCIDs.
    For a split ID it is ``same_name_and_circle`` if IDs with the same name share an institution or a co-author
    (excluding IDs that share a work with a same-name author), or ``same_orcid`` if the roster maps multiple
    IDs to one ORCID.

    ``profiles`` is the number of people in a blended ID, or the number of IDs of a split person.
    ``merge_into`` is the split person's ID with the most works.
    """
    signatures = with_row_ids(_build_signatures(docs, settings), "node")
    authors = materialize(assign_representatives(signatures))
    works = authors.select("author_id", "works")
    # A co-author needs at least two works to link any. Authors with identical works share one representative.
    representatives = authors.filter(
        (F.col("works") > 1) & (F.col("author_id") == F.col("stand_in"))
    )
    represented_counts = authors.groupBy("stand_in").agg(F.count("*").alias("alike"))
    bylines = materialize(
        signatures.join(
            representatives.join(represented_counts, "stand_in"), "author_id"
        ).select(*_BYLINE_COLUMNS, "works")
    )
    orcid = F.nullif(
        F.upper(F.substring_index(non_blank("orcid"), "/", -1)), F.lit("NAN")
    )
    orcids = (
        filter_valid_roster_rows(roster)
        .select("author_id", orcid.alias("person"))
        .filter(known("person"))
        .distinct()
    )

    findings = union_all(
        [
            _find_blended_profiles(
                _cluster_author_works(signatures, bylines, works), "unrelated_works"
            ),
            _find_blended_profiles(orcids, "several_orcids"),
            _find_split_profiles(
                _cluster_same_name_authors(signatures, bylines),
                works,
                "same_name_and_circle",
            ),
            _find_split_profiles(orcids, works, "same_orcid"),
        ]
    )
    on_roster = distinct_author_ids(roster).withColumn("on_roster", F.lit(True))
    return (
        findings.join(works, "author_id", "left")
        .join(on_roster, "author_id", "left")
        .withColumns({"works": zero_if_null("works"), "on_roster": known("on_roster")})
    )


def _build_signatures(docs: DataFrame, settings: Settings) -> DataFrame:
    """Return the name, ``institutions`` and ``topics`` per author and work, using each work's latest record.

    Records are pruned to these fields before the shuffle. ``work_id`` is non-deterministic, so materialize the result.
    """

    def prune_authorship(authorship: Column) -> Column:
        institutions = F.array_compact(
            F.transform(authorship["institutions"], institution_id)
        )
        return F.struct(
            authorship["author"].alias("author"), institutions.alias("institutions")
        )

    topics = F.filter(
        "concepts",
        lambda concept: is_usable_concept(concept)
        & concept["level"].isin(*settings.levels),
    )
    pruned_docs = docs.withColumns(
        {
            "authorships": F.transform("authorships", prune_authorship),
            "topics": topics["id"],
        }
    )
    works = get_latest_records(pruned_docs).select(
        F.monotonically_increasing_id().alias("work_id"), "authorships", "topics"
    )
    return (
        explode_authors(works)
        .filter(F.col("author_id") != "")
        .select(
            "author_id",
            "work_id",
            name_key("authorship.author.display_name").alias("name"),
            F.coalesce("authorship.institutions", F.array()).alias("institutions"),
            F.coalesce("topics", F.array()).alias("topics"),
        )
    )


def _build_shared_attribute_edges(signatures: DataFrame, works: DataFrame) -> DataFrame:
    """Build edges between an author's works that share an institution or topic.

    All but the most prolific authors are repartitioned by author first, so their exploded rows are never shuffled.
    """

    def explode_attributes(df: DataFrame) -> DataFrame:
        return df.select(
            "author_id",
            "node",
            F.explode(F.array_union("institutions", "topics")).alias("trait"),
        )

    group_keys = ["author_id", "trait"]
    prolific = broadcast_if_small(works.filter(F.col("works") > PROLIFIC_WORKS))
    non_skewed = repartition_by_row_count(
        signatures.join(prolific, "author_id", "left_anti"),
        explode_attributes(signatures).count(),
        "author_id",
    )
    edges = (
        explode_attributes(non_skewed)
        .select(F.min("node").over(Window.partitionBy(*group_keys)), "node")
        .toDF("src", "dst")
    )
    return edges.unionByName(
        build_star_edges(
            explode_attributes(signatures.join(prolific, "author_id", "left_semi")),
            group_keys,
        )
    )


def _cluster_author_works(
    signatures: DataFrame, bylines: DataFrame, works: DataFrame
) -> DataFrame:
    """Return one row per author and connected component with at least ``MIN_CLUSTER_WORKS`` of their works.

    Institutions and topics already connect most authors' works, so co-authors are checked only for the rest.
    """
    clustered_works = with_component(
        signatures, _build_shared_attribute_edges(signatures, works)
    )
    clustered_works = materialize(
        clustered_works.select("author_id", "work_id", F.col("component").alias("node"))
    )
    clusters = materialize(
        clustered_works.groupBy("author_id", "node").agg(F.count("*").alias("works"))
    )
    ambiguous_authors = clusters.groupBy("author_id").count().filter(F.col("count") > 1)
    edges = _build_coauthor_edges(
        join_skewed(clustered_works, ambiguous_authors, ["author_id"], "left_semi"),
        "author_id",
        bylines,
    )
    # Co-author edges can merge isolated works into a cluster, so filter by size only after merging.
    merged_clusters = (
        with_component(clusters, edges)
        .groupBy("author_id", "component")
        .agg(F.sum("works").alias("works"))
    )
    return merged_clusters.filter(F.col("works") >= MIN_CLUSTER_WORKS)


def _cluster_same_name_authors(signatures: DataFrame, bylines: DataFrame) -> DataFrame:
    """Cluster same-name author IDs by shared institutions and co-authors, with ``person`` as the cluster label."""
    named = signatures.filter(known("name")).withColumn("node", F.col("author_id"))
    # Each window partition is bounded by the size of one byline.
    with_name_counts = named.withColumn(
        "namesakes", F.count("*").over(Window.partitionBy("name", "work_id"))
    )
    eligible_ids = (
        with_name_counts.groupBy("name", "node")
        .agg(F.max("namesakes").alias("most"))
        .filter(F.col("most") == 1)
    )
    candidate_ids = materialize(
        with_total(materialize(eligible_ids), ["name"], F.lit(1), "ids").filter(
            F.col("ids") > 1
        )
    )
    candidates = join_skewed(named, candidate_ids, ["name", "node"], "left_semi")
    institution_edges = build_star_edges(
        candidates.withColumn("place", F.explode("institutions")), ["name", "place"]
    )
    edges = institution_edges.unionByName(
        _build_coauthor_edges(candidates, "name", bylines)
    )
    return with_component(candidate_ids.select("node").distinct(), edges).toDF(
        "author_id", "person"
    )


def _build_coauthor_edges(
    candidates: DataFrame, scope: str, bylines: DataFrame
) -> DataFrame:
    """Build edges between ``node`` values in the same ``scope`` whose works share a co-author at any byline position.

    The first pass joins candidates to only the most prolific co-authors of each work. That covers a typical byline
    in full, and enough of a very large one to link a collaboration's works. If a scope with a longer byline still has
    multiple components, a second pass reads the full bylines of all but the largest (by total byline size). Any missing
    edge must involve one of their co-authors, so only those are looked up in the largest component.
    """
    byline_sizes = bylines.groupBy("work_id").agg(F.count("*").alias("size"))
    with_sizes = join_skewed(
        candidates.select(F.col(scope).alias("scope"), "node", "author_id", "work_id"),
        byline_sizes,
        ["work_id"],
    )
    is_long = F.col("size") > LEADING_COAUTHORS
    candidate_rows, (long_byline_count,) = materialize_with_metrics(
        with_sizes, F.count_if(is_long)
    )
    top_coauthors = top_per_key(
        bylines, ["work_id"], [F.desc("works"), "stand_in"], LEADING_COAUTHORS, "place"
    )
    coauthors = _get_distinct_coauthors(
        _join_candidates_to_bylines(candidate_rows, top_coauthors)
    )
    if long_byline_count:
        clustered = materialize(
            with_component(
                candidate_rows, build_star_edges(coauthors, ["scope", "stand_in"])
            )
        )
        components = clustered.groupBy("scope", "component").agg(
            F.sum("size").alias("weight"), F.max("size").alias("size")
        )
        largest_component = F.max(F.struct("weight", "component"))["component"].alias(
            "heaviest"
        )
        scopes = components.groupBy("scope").agg(
            largest_component,
            ((F.count("*") > 1) & F.bool_or(is_long)).alias("is_open"),
        )
        unresolved = materialize(
            join_skewed(clustered, scopes.filter("is_open"), ["scope"])
        )
        in_largest = F.col("component") == F.col("heaviest")
        other_coauthors = _get_distinct_coauthors(
            _join_candidates_to_bylines(unresolved.filter(~in_largest), bylines)
        )
        lookup_keys = spread(
            other_coauthors.select("scope", "stand_in").distinct(), "scope", "stand_in"
        )
        matches = lookup_keys.join(
            unresolved.filter(in_largest & is_long), "scope"
        ).join(bylines, ["work_id", "stand_in"])
        coauthors = union_all(
            [coauthors, other_coauthors, _get_distinct_coauthors(matches)]
        )
    return build_star_edges(coauthors, ["scope", "stand_in"])


def _join_candidates_to_bylines(candidates: DataFrame, bylines: DataFrame) -> DataFrame:
    """Join each candidate to every byline row of its work, slicing a large work's candidates across tasks."""
    with_counts = with_total(candidates, ["work_id"], F.lit(1), "suspects")
    slice_no = F.pmod(
        F.xxhash64("author_id"), F.ceil(F.col("suspects") / _CANDIDATES_PER_SLICE)
    ).alias("slice_no")
    candidate = F.struct("scope", "node", "author_id")
    slices = with_counts.groupBy("work_id", slice_no).agg(
        F.collect_list(candidate).alias("slice")
    )
    return spread(
        join_skewed(bylines, slices, ["work_id"]), *_BYLINE_COLUMNS, "slice_no"
    ).select(*_BYLINE_COLUMNS, F.inline("slice"))


def _get_distinct_coauthors(pairs: DataFrame) -> DataFrame:
    is_other_author = (F.col("stand_in") != F.col("author_id")) | (F.col("alike") > 1)
    return materialize(
        pairs.filter(is_other_author).select("scope", "stand_in", "node").distinct()
    )


def _find_blended_profiles(identities: DataFrame, reason: str) -> DataFrame:
    counts = identities.groupBy("author_id").agg(
        *_finding_columns("blended", reason), F.count("*").alias("profiles")
    )
    return counts.filter(F.col("profiles") > 1)


def _find_split_profiles(
    identities: DataFrame, works: DataFrame, reason: str
) -> DataFrame:
    canonical_id = F.min(F.struct(-zero_if_null("works"), "author_id"))["author_id"]
    split_persons = (
        identities.join(works, "author_id", "left")
        .groupBy("person")
        .agg(
            F.struct(
                F.count("*").alias("profiles"), canonical_id.alias("merge_into")
            ).alias("ids")
        )
        .filter(F.col("ids.profiles") > 1)
    )
    largest_clusters = (
        join_skewed(identities, split_persons, ["person"])
        .groupBy("author_id")
        .agg(F.max("ids").alias("ids"))
    )
    return largest_clusters.select(
        "author_id", *_finding_columns("split", reason), "ids.*"
    )


def _finding_columns(finding: str, reason: str) -> tuple[Column, Column]:
    return F.lit(finding).alias("finding"), F.lit(reason).alias("reason")
