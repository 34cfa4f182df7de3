"""Concept labels and the curated taxonomy: seed staging, keyword tagging and hierarchy rollups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfolio.functions.text import non_empty, strip, words
from gapfolio.operators.documents import get_latest_records
from gapfolio.operators.panel import with_unit_and_period
from gapfolio.operators.relational import (
    first_per_key,
    max_text_per_key,
    join_exploded,
    known,
    join_skewed,
    zero_if_null,
)
from gapfolio.settings import DEFAULTS, Settings
from gapfolio.sources.storage import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# The taxonomy's array columns and their delimiters in the CSV seed.
LIST_SEPARATORS = {
    "parents": ",",
    "synonyms": "|",
    "include_keywords": "|",
    "exclude_keywords": "|",
}

# Prefix lengths for the keyword-to-text join key. Each keyword uses the longest that fits.
_ANCHOR_LENGTHS = (6, 3, 1)


def flatten_taxonomy(nodes: DataFrame) -> DataFrame:
    """Serialize the nodes' array columns as delimited strings for the CSV seed."""
    list_cols = [
        F.concat_ws(separator, name).alias(name)
        for name, separator in LIST_SEPARATORS.items()
    ]
    return nodes.select("id", "label", "level", *list_cols)


def stage_taxonomy(seed: DataFrame) -> DataFrame:
    """Resolve CSV's null/empty ambiguity: missing IDs and labels become null, missing lists empty strings."""
    list_cols = [F.coalesce(name, F.lit("")).alias(name) for name in LIST_SEPARATORS]
    return seed.select(
        non_empty("id").alias("id"),
        non_empty("label").alias("label"),
        "level",
        *list_cols
    )


def find_invalid_ids(taxonomy: DataFrame) -> DataFrame:
    """Return null or duplicate IDs, each with its ``problem`` and number of ``nodes``."""
    counts = taxonomy.groupBy("id").agg(F.count("*").alias("nodes"))
    problem = F.when(F.col("id").isNull(), "null_id").when(
        F.col("nodes") > 1, "repeated_id"
    )
    return counts.select("id", problem.alias("problem"), "nodes").filter(
        known("problem")
    )


def concepts_dim(facts: DataFrame) -> DataFrame:
    """Build the concept dimension, using each concept's maximum non-empty name as ``harvested_label``."""
    return max_text_per_key(
        facts, ["concept_id"], non_empty("concept_name"), "harvested_label"
    )


def concept_labels(facts: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Pick a display label for each concept in the facts: curated first, then harvested, then the ID."""
    curated = taxonomy.groupBy(F.col("id").alias("concept_id")).agg(
        F.max(non_empty("label")).alias("curated")
    )
    source = (
        F.when(known("curated"), "taxonomy")
        .when(known("harvested_label"), "harvest")
        .otherwise("id")
    )
    return (
        concepts_dim(facts)
        .join(curated, "concept_id", "left")
        .select(
            "concept_id",
            "harvested_label",
            F.coalesce("curated", "harvested_label", "concept_id").alias(
                "concept_label"
            ),
            source.alias("label_source"),
        )
    )


def label_concepts(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``concept_label``, falling back to the ID for concepts missing from ``labels``."""
    labelled = df.join(
        labels.select("concept_id", "concept_label"), "concept_id", "left"
    )
    return labelled.withColumn(
        "concept_label", F.coalesce("concept_label", "concept_id")
    )


def extract_keywords(nodes: DataFrame) -> DataFrame:
    """Return each node's distinct keywords with the prefix (``needle``) a matching phrase must start with.

    The needle is the keyword's tokens joined by spaces. A trailing space enforces a word boundary
    unless the keyword ends in the wildcard "*".
    """
    keyword_lists = F.create_map(
        F.lit(False), "include_keywords", F.lit(True), "exclude_keywords"
    )
    keywords = (
        nodes.filter(known("id"))
        .select(
            F.col("id").alias("node_id"),
            F.explode(keyword_lists).alias("excludes", "entries"),
        )
        .select("node_id", "excludes", F.explode("entries").alias("keyword"))
        .distinct()
        .withColumn("words", words("keyword"))
        .filter(F.size("words") > 0)
    )
    search_prefix = F.concat(
        F.array_join("words", " "),
        F.when(strip("keyword").endswith("*"), "").otherwise(" "),
    )
    return keywords.select(
        "node_id",
        "excludes",
        "keyword",
        search_prefix.alias("needle"),
        F.size("words").alias("word_count"),
    )


def tag_texts(
    texts: DataFrame, key_col: str, text_col: str, nodes: DataFrame
) -> DataFrame:
    """Tag each text with the nodes for which it matches an include keyword and no exclude keyword.

    Many nodes exclude the same common words, so exclusions are checked only for nodes that
    already have an include match.
    """
    keywords, (max_words,) = materialize_with_metrics(
        extract_keywords(nodes), F.max("word_count")
    )
    matches = materialize(
        _match_keywords(texts, key_col, text_col, keywords, max_words or 1)
    )
    included = matches.join(keywords.filter("NOT excludes"), "needle")
    exclusions = included.select(key_col, "node_id").join(
        keywords.filter("excludes"), "node_id"
    )
    hit_counts = included.groupBy(key_col, "node_id").agg(
        F.count("*").cast("int").alias("keyword_hits")
    )
    return hit_counts.join(
        exclusions.join(matches, [key_col, "needle"], "left_semi"),
        [key_col, "node_id"],
        "left_anti",
    )


def _match_keywords(
    texts: DataFrame, key_col: str, text_col: str, keywords: DataFrame, max_words: int
) -> DataFrame:
    """Return distinct (text key, ``needle``) pairs for the keywords found in each text.

    A phrase of up to ``max_words`` tokens is built at every token position. Phrases are equi-joined
    to keywords on a short prefix, which avoids a cross join of texts and keywords.
    """
    phrase = F.concat(
        F.array_join(F.slice("words", F.col("place") + 1, max_words), " "), F.lit(" ")
    )
    phrases = (
        texts.select(key_col, words(text_col).alias("words"))
        .select("*", F.posexplode_outer("words").alias("place", "word"))
        .select(key_col, phrase.alias("phrase"))
        .withColumn(
            "anchor",
            F.explode(F.array(*[F.substring("phrase", 1, n) for n in _ANCHOR_LENGTHS])),
        )
    )
    join_key = F.coalesce(
        *[
            F.when(F.length("needle") >= n, F.substring("needle", 1, n))
            for n in _ANCHOR_LENGTHS
        ]
    )
    candidates = join_exploded(
        phrases,
        keywords.select("needle", join_key.alias("anchor")).distinct(),
        "anchor",
    )
    return (
        candidates.filter(F.col("phrase").startswith(F.col("needle")))
        .select(key_col, "needle")
        .distinct()
    )


def keyword_tags(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Tag each work with the taxonomy nodes whose keywords match its latest title."""
    return tag_texts(
        get_latest_records(docs).withColumnRenamed("id", "work_id"),
        "work_id",
        "title",
        nodes,
    )


def concept_links(
    docs: DataFrame, nodes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Link each harvested topic to the node with the most similar set of keyword-tagged works, if any overlap.

    ``overlap`` is the Jaccard similarity of the two sets, and ties go to the lowest ``node_id``. ``is_curated``
    flags concepts whose own ID is in the taxonomy, currently the only way curated labels reach the reports.
    """
    topics = F.filter(
        "concepts",
        lambda concept: concept["level"].isin(*settings.levels) & (concept["id"] != ""),
    )
    projected = docs.select(
        "id",
        "fetched_at",
        "record_id",
        "title",
        F.array_distinct(topics["id"]).alias("concept_ids"),
    )
    works = materialize(get_latest_records(projected))
    tags = materialize(tag_texts(works, "id", "title", nodes).select("id", "node_id"))
    concept_id = F.explode("concept_ids").alias("concept_id")
    concept_counts = materialize(
        works.select(concept_id).groupBy("concept_id").agg(F.count("*").alias("works"))
    )

    # Keep the concepts as an array through the join, then explode and aggregate to limit shuffle volume.
    cooccurrences = tags.join(works, "id").select("node_id", concept_id)
    shared_counts = cooccurrences.groupBy("concept_id", "node_id").agg(
        F.count("*").alias("shared_works")
    )
    node_counts = tags.groupBy("node_id").agg(F.count("*").alias("node_works"))
    jaccard = F.col("shared_works") / (
        F.col("works") + F.col("node_works") - F.col("shared_works")
    )
    scored = (
        join_skewed(shared_counts, node_counts, ["node_id"])
        .join(concept_counts, "concept_id")
        .withColumn("overlap", jaccard)
    )
    best_matches = first_per_key(
        scored.drop("works"), ["concept_id"], [F.desc("overlap"), "node_id"]
    )
    curated = nodes.select(
        F.col("id").alias("concept_id"), F.lit(True).alias("curated")
    ).distinct()
    linked = concept_counts.join(best_matches, "concept_id", "left").join(
        curated, "concept_id", "left"
    )
    metric_cols = (
        zero_if_null("shared_works").alias("shared_works"),
        "overlap",
        known("curated").alias("is_curated"),
    )
    return linked.select("concept_id", "works", "node_id", *metric_cols)


def build_ancestor_closure(nodes: DataFrame) -> DataFrame:
    """Build the transitive closure: each node (``concept_id``) paired with itself and its ancestors (``node_id``).

    Each iteration doubles the maximum path length and the loop stops at a fixed point, so deep
    hierarchies need few iterations and cycles are safe.
    """
    valid_nodes = nodes.filter(known("id"))
    self_and_parents = F.array_append(F.coalesce("parents", F.array()), F.col("id"))
    edges = valid_nodes.select(
        F.col("id").alias("concept_id"), F.explode(self_and_parents).alias("node_id")
    )
    edges = edges.join(
        valid_nodes.select(F.col("id").alias("node_id")), "node_id", "left_semi"
    )
    paths, path_count = materialize_with_count(edges.distinct())
    while True:
        extended_paths = paths.withColumnRenamed("node_id", "via").join(
            paths.withColumnRenamed("concept_id", "via"), "via"
        )
        paths, new_path_count = materialize_with_count(
            extended_paths.drop("via").distinct()
        )
        if new_path_count == path_count:
            return paths
        path_count = new_path_count


def taxonomy_rollup(
    facts: DataFrame, nodes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up each unit's yearly works and authors to every node, without double counting across paths."""
    direct_work = F.when(F.col("concept_id") == F.col("node_id"), F.col("work_id"))
    return (
        with_unit_and_period(facts, settings)
        .filter(known("unit_id", "period", "work_id"))
        .join(build_ancestor_closure(nodes), "concept_id")
        .groupBy("unit_id", "node_id", "period")
        .agg(
            F.count_distinct("work_id").alias("works"),
            F.count_distinct("author_id").alias("authors"),
            F.count_distinct(direct_work).alias("direct_works"),
        )
    )
