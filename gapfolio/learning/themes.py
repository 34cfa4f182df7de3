"""Discover themes in work titles to find topics missing from the curated taxonomy.

Titles are too short for topic modeling, so this module uses co-word analysis: word stems that frequently
co-occur in titles are clustered by modularity, which also determines the number of themes. Stems are
weighted rather than dropped: numbers and stems that occur in every title or only one get minimal weight.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfolio.functions.documents import institution_ids
from gapfolio.functions.measures import share
from gapfolio.functions.text import words
from gapfolio.operators.documents import get_latest_records
from gapfolio.operators.modularity import Graph
from gapfolio.operators.relational import (
    first_per_key,
    known,
    join_skewed,
    spread,
    top_per_key,
    with_total,
)
from gapfolio.operators.taxonomy import tag_texts
from gapfolio.sources import files
from gapfolio.sources.storage import materialize, materialize_with_count

THEMES = "themes"
TERMS_PER_THEME = 8

# Weights are quantized to integers, with this many steps per unit of inverse document frequency.
_WEIGHT_STEPS = 50
# Common English suffixes, stripped only if at least four letters remain.
_SUFFIX_PATTERN = r"(?<=\p{L}{4})(al|ations?|ed|ical|ics?|ings?|ites?|s)\z"


def discover_themes(
    docs: DataFrame, taxonomy_nodes: DataFrame, output_dir: str
) -> DataFrame:
    """Return each institution's count and ``share`` of titled works per theme, assigning works by total stem weight.

    A ``theme`` is named after its most distinctive stem and described by ``terms``. Works whose stems never
    co-occur with another stem in any title are counted under a null theme, which preserves unit totals.
    ``untagged_share`` is the fraction of a theme's works that match no taxonomy keyword, and ``new_terms``
    lists those works' most distinctive stems as prefix keywords. When that share is high, they are
    candidate keywords for a new taxonomy node. The themes are also written to ``output_dir``.
    """
    latest_docs = get_latest_records(
        docs.withColumn("units", institution_ids(F.col("authorships")))
    )
    titled_works = latest_docs.filter(F.col("title") != "").select(
        F.col("id").alias("work_id"), "title", "units"
    )
    works, work_count = materialize_with_count(spread(titled_works, "work_id"))
    terms = _weighted_terms(works, work_count)
    occurrences = join_skewed(
        terms, materialize(Graph.of(terms).communities()), ["node"]
    )

    community_scores = occurrences.groupBy("work_id", "community").agg(
        F.sum("mass").alias("votes")
    )
    work_themes = materialize(
        works.join(
            first_per_key(
                community_scores, ["work_id"], [F.desc("votes"), "community"]
            ),
            "work_id",
            "left",
        )
        .join(
            tag_texts(works, "work_id", "title", taxonomy_nodes)
            .groupBy("work_id")
            .count(),
            "work_id",
            "left",
        )
        .select(
            "work_id",
            "units",
            F.coalesce("community", F.lit(0)).alias("community"),
            ~known("count"),
        )
        .toDF("work_id", "units", "community", "untagged")
    )
    in_theme_occurrences = occurrences.join(work_themes, ["work_id", "community"])
    themes = materialize(
        work_themes.groupBy("community")
        .agg(F.avg(F.col("untagged").cast("int")).alias("untagged_share"))
        .join(_top_terms(in_theme_occurrences, "terms"), "community", "left")
        .join(
            _top_terms(in_theme_occurrences.filter("untagged"), "new_terms"),
            "community",
            "left",
        )
        .withColumn("theme", F.substring_index("terms", "*", 1))
    )
    description_cols = ("terms", "untagged_share", "new_terms")
    files.write_dataset(
        themes.select("theme", *description_cols), f"{output_dir}/{THEMES}"
    )

    by_unit_theme = work_themes.select(
        F.explode("units").alias("unit_id"), "community"
    ).groupBy("unit_id", "community")
    unit_theme_counts = with_total(
        by_unit_theme.agg(F.count("*").alias("works")), ["unit_id"], "works", "total"
    )
    return join_skewed(unit_theme_counts, themes, ["community"]).select(
        "unit_id",
        "theme",
        "works",
        share("works", "total").alias("share"),
        *description_cols,
    )


def _weighted_terms(works: DataFrame, work_count: int) -> DataFrame:
    """Return each work's distinct stems (``node``) with their document frequency (``term_works``) and weight (``mass``)."""
    stop_words = F.split(
        F.lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    stems = F.transform(
        F.array_except(words("title"), stop_words),
        lambda word: F.regexp_replace(word, _SUFFIX_PATTERN, ""),
    )
    work_stems = works.select("work_id", F.array_distinct(stems).alias("stems"))
    terms = materialize(
        work_stems.select(
            "work_id", F.size("stems").alias("length"), F.explode("stems").alias("node")
        )
    )
    idf = F.log(work_count / F.col("term_works"))
    rare_term_discount = 1 - 1 / F.col("term_works")
    # Normalize by title length so that every title contributes about the same total edge weight.
    weight = F.when(
        F.col("node").rlike(r"\p{L}{3}"), idf * rare_term_discount / F.col("length")
    )
    quantized_weight = F.greatest(
        F.round(_WEIGHT_STEPS * weight).cast("long"), F.lit(1)
    )
    return materialize(
        with_total(terms, ["node"], F.lit(1), "term_works").withColumn(
            "mass", quantized_weight
        )
    )


def _top_terms(occurrences: DataFrame, output_col: str) -> DataFrame:
    """Return each community's most distinctive stems: those frequent in its works and rare elsewhere."""
    term_stats = occurrences.groupBy("community", "node", "term_works").agg(
        (F.sum("mass") * F.count("*")).alias("presence")
    )
    distinctiveness = F.col("presence") / F.col("term_works")
    top_terms = top_per_key(
        term_stats,
        ["community"],
        [distinctiveness.desc(), "node"],
        TERMS_PER_THEME,
        "place",
    )
    keywords = F.collect_list(
        F.struct("place", F.concat("node", F.lit("*")).alias("keyword"))
    )
    return top_terms.groupBy("community").agg(
        F.array_join(F.sort_array(keywords)["keyword"], "|").alias(output_col)
    )
