"""Cluster units into portfolio archetypes so that each can be compared with its peers."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gapfolio.functions.measures import COMPARISON_DECIMALS, share
from gapfolio.operators.panel import PAIR_KEYS, count_works
from gapfolio.operators.relational import number_rows, with_total
from gapfolio.settings import DEFAULTS, Settings
from gapfolio.sources import files
from gapfolio.sources.storage import cached, materialize, materialize_with_count

ARCHETYPES = 8
MEAN_PORTFOLIOS = "mean_portfolios"

# K-means converges to a local optimum, so fit with several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)
_MAX_ITERATIONS = 100
_UNITS_PER_TASK = 2_000


def cluster_unit_archetypes(
    facts: DataFrame,
    output_dir: str,
    k: int = ARCHETYPES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each unit's cluster, identified by its minimum unit ID, and the unit's squared distance to the centroid.

    A portfolio is a unit's work counts per concept, normalized to sum to 1. The cluster centroids
    (mean portfolios) are written under ``output_dir``.
    """
    total_works = F.sum("works").over(Window.partitionBy("unit_id"))
    portfolios = materialize(
        count_works(facts, PAIR_KEYS, settings).select(
            *PAIR_KEYS, share("works", total_works).alias("share")
        )
    )
    clusters = _cluster(portfolios, k)
    archetypes = clusters.groupBy("cluster").agg(
        F.min("unit_id").alias("archetype_id"), F.count("*").alias("units")
    )
    members = portfolios.join(clusters.join(archetypes, "cluster"), "unit_id")

    mean_portfolios = members.groupBy("archetype_id", "concept_id").agg(
        (F.sum("share") / F.max("units")).alias("mean_share")
    )
    centroids = files.store(mean_portfolios, f"{output_dir}/{MEAN_PORTFOLIOS}")
    unit_share = F.col("share")
    mean_share = F.col("mean_share")
    absent_concepts_term = F.greatest(
        F.max("mean_norm") - F.sum(mean_share * mean_share), F.lit(0.0)
    )
    return (
        members.join(
            with_total(
                centroids, ["archetype_id"], mean_share * mean_share, "mean_norm"
            ),
            ["archetype_id", "concept_id"],
        )
        .groupBy("unit_id", "archetype_id")
        .agg(
            F.count("*").alias("concepts"),
            (F.sum((unit_share - mean_share) ** 2) + absent_concepts_term).alias(
                "squared_distance"
            ),
        )
        .select("unit_id", "concepts", "archetype_id", "squared_distance")
    )


def _cluster(portfolios: DataFrame, k: int) -> DataFrame:
    """Assign each unit a k-means ``cluster``, using sparse feature vectors over the observed concepts."""
    concepts, num_features = materialize_with_count(
        portfolios.select("concept_id").distinct()
    )
    if not num_features:
        return portfolios.select("unit_id", F.lit(0).alias("cluster"))
    entries, num_units = materialize_with_count(
        portfolios.join(number_rows(concepts, ["concept_id"], "number"), "concept_id")
        .groupBy("unit_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct((F.col("number") - 1).alias("index"), "share"))
            ).alias("entries")
        )
    )
    # K-means draws random numbers per partition, so it is deterministic only if partition
    # contents and row order depend solely on the units.
    sorted_entries = entries.repartition(
        math.ceil(num_units / _UNITS_PER_TASK), "unit_id"
    ).sortWithinPartitions("unit_id")
    features = _sparse_vector(
        num_features, F.col("entries.index"), F.col("entries.share")
    )
    with cached(
        sorted_entries.select("unit_id", features.alias("features"))
    ) as unit_features:
        k_means = KMeans(
            k=k, maxIter=_MAX_ITERATIONS, tol=1e-9, predictionCol="cluster"
        )
        models = [k_means.setSeed(seed).fit(unit_features) for seed in _SEEDS]
        best_model = min(
            models,
            key=lambda model: round(model.summary.trainingCost, COMPARISON_DECIMALS),
        )
        return materialize(
            best_model.transform(unit_features).select("unit_id", "cluster")
        )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse MLlib vector by parsing its JSON form, since no built-in function creates one."""
    fields = (
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    vector_json = F.to_json(F.struct(F.struct(*fields).alias("vector")))
    return F.from_json(
        vector_json, StructType().add("vector", VectorUDT()), {"mode": "FAILFAST"}
    )["vector"]
