"""Exact edit-distance similarity join: link texts within two edits without a cross join.

Two edits change at most two of a text's non-overlapping chunks, so at least one of any three appears
unchanged at a nearby offset in the other text (the pigeonhole filter of Li et al., "Pass-Join", 2011).
Each text uses its three least frequent chunks as blocking keys, and the resulting candidate pairs
are verified by Levenshtein distance.

Texts that are too short for three chunks, or whose rarest chunks are still too frequent, skip pairwise
comparison. They are instead grouped by wildcard patterns ``head?middle?tail``, where ``?`` matches zero
or one character. All texts with the same pattern are within two edits of each other, so one edge per
text connects the group regardless of its size.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapfolio.operators.components import build_star_edges
from gapfolio.operators.relational import join_skewed, spread, top_per_key
from gapfolio.sources.storage import materialize

MAX_EDITS = 2
CHUNK_LENGTH = 6

# Feasible (length difference, chunk shift) pairs: edits before and after the chunk total at most MAX_EDITS.
_DISPLACEMENTS = [
    (length_diff, shift)
    for length_diff in range(-MAX_EDITS, MAX_EDITS + 1)
    for shift in range(-MAX_EDITS, MAX_EDITS + 1)
    if abs(shift) + abs(length_diff - shift) <= MAX_EDITS
]


def build_edit_distance_edges(texts: DataFrame) -> DataFrame:
    """Build ``src``-``dst`` edges that transitively connect texts within two edits in the same scope.

    ``texts`` must have a unique ``node`` for each distinct ``scope`` and ``text``. It is scanned
    several times, so it should be materialized.
    """
    texts = spread(texts, "node").withColumn("length", F.length("text"))
    rare_chunks = materialize(_rarest_chunks(texts))
    candidates = _generate_candidate_pairs(texts, rare_chunks)
    for side in ("src", "dst"):
        candidates = candidates.join(
            texts.select(
                F.col("node").alias(side), F.col("text").alias(f"{side}_text")
            ),
            side,
        )
    verified_edges = candidates.filter(
        F.levenshtein("src_text", "dst_text", MAX_EDITS) >= 0
    ).select("src", "dst")

    patterns = materialize(
        _hash_edit_patterns(materialize(texts.join(rare_chunks, "node", "left_anti")))
    )
    return verified_edges.unionByName(
        build_star_edges(patterns, ["head", "middle", "tail"])
    )


def _hash_chunks(texts: DataFrame, step: int) -> DataFrame:
    """Return a hashed ``chunk`` for every ``step``-th ``start`` position of each text."""
    starts = F.sequence(F.lit(1), F.col("length") - CHUNK_LENGTH + 1, F.lit(step))
    return (
        texts.filter(F.col("length") >= CHUNK_LENGTH)
        # Slicing an array takes constant time, whereas substring scans from the start of the string.
        .withColumn("characters", F.split("text", ""))
        .withColumn("start", F.explode(starts))
        .select(
            "node",
            "length",
            "start",
            F.xxhash64("scope", F.slice("characters", "start", CHUNK_LENGTH)).alias(
                "chunk"
            ),
        )
    )


def _rarest_chunks(texts: DataFrame) -> DataFrame:
    """Select each text's three least frequent ``chunks`` among texts of similar length.

    A text of length n has at most about 2n^2 wildcard patterns. It is omitted, and falls back to
    pattern matching, if its total chunk frequency exceeds that or it has fewer than three chunks.
    Either way, the cost per text is bounded by a function of its length.
    """
    similar_length_window = (
        Window.partitionBy("chunk")
        .orderBy("length")
        .rangeBetween(-MAX_EDITS, MAX_EDITS)
    )
    counts = _hash_chunks(texts, step=1).groupBy("chunk", "length").count()
    frequencies = counts.withColumn(
        "sharers", F.sum("count").over(similar_length_window)
    )
    chunks = _hash_chunks(texts, step=CHUNK_LENGTH).join(
        _disable_broadcast(frequencies), ["chunk", "length"]
    )
    return (
        top_per_key(chunks, ["node"], ["sharers", "start"], MAX_EDITS + 1, "place")
        .groupBy("node", "length")
        .agg(
            F.collect_list(F.struct("start", "chunk")).alias("chunks"),
            F.sum("sharers").alias("sharers"),
        )
        .filter(
            (F.size("chunks") > MAX_EDITS)
            & (F.col("sharers") <= 2 * F.pow("length", 2))
        )
    )


def _generate_candidate_pairs(texts: DataFrame, rare_chunks: DataFrame) -> DataFrame:
    """Return pairs ``src`` < ``dst`` where one text contains a rare chunk of the other at a nearby offset."""

    def blocking_key(length_diff: int, shift: int) -> Column:
        return F.xxhash64(
            "chunk", F.col("length") + length_diff, F.col("start") + shift
        )

    keys = F.explode(
        F.array(*[blocking_key(*displacement) for displacement in _DISPLACEMENTS])
    ).alias("key")
    probes = _disable_broadcast(
        rare_chunks.select("node", "length", F.inline("chunks")).select("node", keys)
    )
    # Index only the probed keys. They come from rare chunks, so the collected lists stay small.
    inverted_index = (
        _hash_chunks(texts, step=1)
        .select(F.col("node").alias("other"), blocking_key(0, 0).alias("key"))
        .join(probes, "key", "left_semi")
        .groupBy("key")
        .agg(F.collect_list("other").alias("others"))
    )
    return (
        spread(probes.join(inverted_index, "key"), "node")
        .select("node", F.explode("others").alias("other"))
        .filter(F.col("node") != F.col("other"))
        .select(
            F.least("node", "other").alias("src"),
            F.greatest("node", "other").alias("dst"),
        )
        .distinct()
    )


def _disable_broadcast(exploded: DataFrame) -> DataFrame:
    """Hint a sort-merge join, because the planner's size estimate ignores the rows added by explode."""
    return exploded.hint("merge")


def _hash_edit_patterns(texts: DataFrame) -> DataFrame:
    """Hash the ``head``, ``middle`` and ``tail`` of each text's wildcard patterns.

    Two texts first differ after their common prefix and last differ before their common suffix, so
    wildcards are needed only at those branch points. Prefix and suffix can overlap when the texts
    differ only by insertions; two adjacent wildcards cover that case.
    """
    remaining_length = F.col("length") - F.col("head")
    middle_length = remaining_length - F.col("tail")
    middles = [
        F.substring("text", F.col("head") + 1 + a, middle_length - a - b)
        for a in (0, 1)
        for b in (0, 1)
    ]
    branch_points = texts.join(
        _find_branch_points(texts, F.left, "heads"), "node"
    ).join(_find_branch_points(texts, F.right, "tails"), "node")
    return (
        spread(branch_points, "text")
        .withColumn("head", F.explode("heads"))
        .withColumn(
            "tail",
            F.explode(
                F.array_union(
                    "tails", F.sequence(remaining_length - MAX_EDITS, remaining_length)
                )
            ),
        )
        .filter(F.col("tail").between(0, remaining_length))
        .select(
            "node",
            F.xxhash64("scope", F.left("text", "head")).alias("head"),
            F.explode(F.array_distinct(F.array(*map(F.xxhash64, middles)))).alias(
                "middle"
            ),
            F.xxhash64(F.right("text", "tail")).alias("tail"),
        )
    )


def _find_branch_points(
    texts: DataFrame, affix_fn: Callable[..., Column], output_col: str
) -> DataFrame:
    """Collect the prefix (or suffix) lengths at which each text diverges from another in the same scope."""
    affixes = texts.withColumn(
        "kept", F.explode(F.sequence(F.lit(0), "length"))
    ).select(
        "node",
        "kept",
        F.xxhash64("scope", affix_fn("text", "kept")).alias("shared"),
        F.xxhash64(affix_fn("text", F.col("kept") + 1)).alias("continued"),
    )
    branch_points = (
        affixes.groupBy("shared")
        .agg((F.min("continued") != F.max("continued")).alias("forks"))
        .filter("forks")
    )
    return (
        join_skewed(affixes, branch_points, ["shared"], "left_semi")
        .groupBy("node")
        .agg(F.collect_list("kept").alias(output_col))
    )
