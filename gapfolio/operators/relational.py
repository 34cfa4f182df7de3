"""Join, aggregation and partitioning helpers that tolerate data skew."""

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapfolio.sources.storage import materialize

SortOrder = Sequence[Column | str]

BROADCAST_ROWS = 500_000
PORTION_ROWS = 500_000
# Minimum number of rows that justifies the overhead of a separate task.
_BROADCAST_ROW_THRESHOLD = 10_000
# The Bloom filter has at most 2**20 64-bit words, and each key sets three bits in one word.
_SIEVE_WORD_BITS, _SIEVE_PROBES = 20, 3


def known(*columns: str) -> Column:
    """Return a predicate that all columns are non-null. Unlike ``dropna``, it is pushed down to the Parquet scan."""
    return reduce(
        operator.and_, [F.col(column).isNotNull() for column in columns], F.lit(True)
    )


def zero_if_null(number: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int, rank: str
) -> DataFrame:
    """Return the top ``k`` rows per key, with a 1-based row number in the column named by ``rank``.

    Spark also applies the limit map-side, so at most ``k`` rows per key and task are shuffled,
    regardless of skew.
    """
    ranked = df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank) <= k)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given sort order."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key exists in ``other``, using a null-safe left semi join."""
    return _filter_by_keys(df, other, keys, "left_semi")


def without_keys(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key does not exist in ``other``, using a null-safe left anti join."""
    return _filter_by_keys(df, other, keys, "left_anti")


def bloom_semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Approximate ``semi_join`` with a Bloom filter to avoid shuffling ``df``. May return false positives."""
    return _with_bloom_match(df, other, keys).filter("_may_match").drop("_may_match")


def without_rare_keys(
    stored: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join like ``without_keys``, optimized for a large table in which few rows match.

    ``stored`` is read twice, but rows that the Bloom filter rules out are not shuffled.
    """
    unmatched = (
        _with_bloom_match(stored, other, keys)
        .filter("NOT _may_match")
        .drop("_may_match")
    )
    return unmatched.unionByName(
        without_keys(bloom_semi_join(stored, other, keys), other, keys)
    )


def _with_bloom_match(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``_may_match`` using a broadcast Bloom filter; false means the key is definitely not in ``other``.

    The filter's size is bounded. With five million keys, the false positive rate is about 1 in 70.
    """
    key_hash = F.xxhash64(*[F.col(key).cast(df.schema[key].dataType) for key in keys])
    word_idx = F.shiftrightunsigned("_lot", 64 - _SIEVE_WORD_BITS)
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_lot, {6 * n}) & 63))"
            for n in range(_SIEVE_PROBES)
        )
    )
    bloom = (
        other.select(key_hash.alias("_lot"))
        .groupBy(word_idx.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    joined = df.withColumn("_lot", key_hash).join(
        F.broadcast(bloom), word_idx == F.col("_word"), "left"
    )
    return joined.select(
        *df.columns,
        (zero_if_null("_bits").bitwiseAND(mask) == mask).alias("_may_match"),
    )


def _filter_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    distinct_keys = other.select(
        *[F.col(key).alias(f"_{key}") for key in keys]
    ).distinct()
    return df.join(
        distinct_keys, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys], how
    )


def join_skewed(
    df: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a skewed DataFrame to one that was just aggregated by the join keys.

    Adaptive query execution (AQE) splits a skewed partition only if both join sides come directly
    from a shuffle, but the aggregated side would reuse its existing partitioning. Wrapping its keys
    in a no-op expression hides that partitioning from the planner, so it is shuffled (or, if small,
    broadcast) and skew join optimization can apply.
    """
    return df.join(
        aggregated.withColumns({key: F.greatest(key, key) for key in keys}),
        list(keys),
        how,
    )


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Hint a broadcast join for a narrow, materialized table if its row count is small, else a sort-merge join."""
    return (
        F.broadcast(stored)
        if stored.count() <= BROADCAST_ROWS
        else stored.hint("merge")
    )


def join_exploded(exploded: DataFrame, stored: DataFrame, *keys: str) -> DataFrame:
    """Join exploded rows to a materialized table, broadcasting the table if its row count is small.

    The planner cannot estimate the fan-out of an explode and might otherwise broadcast the exploded side.
    """
    return exploded.join(broadcast_if_small(stored), list(keys))


def join_by_key_frequency(
    exploded: DataFrame, stored: DataFrame, key: str, *extra_keys: str
) -> DataFrame:
    """Join like ``join_exploded``, given a ``uses`` column in ``stored`` with the exploded row count per ``key``.

    If the table is large, the hot keys with the most uses per stored row are still broadcast, up to
    ``BROADCAST_ROWS`` rows in total. Only the exploded rows of the remaining keys are shuffled.
    """
    join_keys = [key, *extra_keys]
    if stored.count() <= BROADCAST_ROWS:
        return exploded.join(F.broadcast(stored), join_keys)
    key_counts = stored.groupBy(key, "uses").count()
    is_hot_key = F.col("uses") / grand_total(
        key_counts, "uses"
    ) * BROADCAST_ROWS >= F.col("count")
    hot_keys = F.broadcast(materialize(key_counts.filter(is_hot_key).select(key)))
    cold_matches = exploded.join(hot_keys, key, "left_anti").join(
        stored.hint("merge"), join_keys
    )
    return exploded.join(
        F.broadcast(stored.join(hot_keys, key, "left_semi")), join_keys
    ).unionByName(cold_matches)


def with_total(
    df: DataFrame, keys: Sequence[str], value: Column | str, name: str
) -> DataFrame:
    """Add the per-key sum of ``value`` to each row. Keys must not be null.

    Uses partial aggregation and a join, because a window would send all rows of a key to one task.
    """
    return join_skewed(df, df.groupBy(*keys).agg(F.sum(value).alias(name)), keys)


def max_text_per_key(
    df: DataFrame, keys: Sequence[str], text: Column | str, name: str
) -> DataFrame:
    """Return the maximum string per key in code point order, or null if the key has none.

    Spark uses sort aggregation for a string maximum. Deduplicating first with a hash aggregate leaves only
    the few distinct strings to sort; the repartition stops the optimizer from merging the two steps.
    """
    distinct_texts = (
        df.select(*keys, text).toDF(*keys, name).distinct().repartition(*keys)
    )
    return distinct_texts.groupBy(*keys).agg(F.max(name).alias(name))


def grand_total(df: DataFrame, value: Column | str) -> Column:
    """Return the sum of ``value`` over all of ``df`` as a scalar subquery usable in any other DataFrame."""
    return df.agg(F.sum(value)).scalar()


def spread(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that is expensive relative to its input size.

    AQE sizes partitions by input bytes and would otherwise coalesce them into a few tasks.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns
    )


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Hash partition by key, targeting at most ``PORTION_ROWS`` rows per partition, before memory-intensive steps.

    AQE sizes partitions by compressed bytes, which can mean millions of rows for repetitive IDs, and never exceeds
    the session's shuffle partition count. Aggregations and windows that include the keys need no further shuffle.
    """
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism,
        row_count // _BROADCAST_ROW_THRESHOLD,
    )
    return df.repartition(
        max(math.ceil(row_count / PORTION_ROWS), parallelism, 2), *keys
    )


def with_row_ids(df: DataFrame, name: str) -> DataFrame:
    """Add a unique, arbitrary ID to each row and materialize the result so the IDs are stable."""
    return materialize(df.withColumn(name, F.monotonically_increasing_id()))


def number_rows(df: DataFrame, order_by: SortOrder, name: str) -> DataFrame:
    """Add a global 1-based row number in the given order, using a distributed sort instead of a single task."""
    position_columns = {
        "_range": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_columns))
    partition_stats = sorted_df.groupBy("_range").agg(
        F.count("*").alias("_size"), F.min("_row").alias("_first")
    )
    # This unpartitioned window processes only one row per sort partition.
    preceding_rows = F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")
    offsets = partition_stats.select(
        "_range", (preceding_rows - F.col("_first") + 1).alias("_offset")
    )
    with_offsets = sorted_df.join(F.broadcast(offsets), "_range")
    return with_offsets.select(
        *df.columns, (F.col("_row") + F.col("_offset")).alias(name)
    )


def top_unseen_per_owner(
    seen: DataFrame, ranked: DataFrame, owner_col: str, item_col: str, k: int, rank: str
) -> DataFrame:
    """Return the top ``k`` ranked items that each owner in ``seen`` does not already have.

    ``seen`` holds distinct (owner, item) pairs; ``ranked`` holds each item's 1-based rank in ``place``.
    For an owner with n ranked items, the top k unseen items are within the first n + k ranks, so only
    those are candidates. This avoids a cross join of owners with the full ranking.
    """
    seen_ranks = seen.join(ranked.select(item_col, "place"), item_col, "left").select(
        owner_col, "place"
    )
    rank_limits = seen_ranks.groupBy(owner_col).agg(
        (F.count("place") + k).alias("depth")
    )
    candidates = rank_limits.select(
        owner_col, F.explode(F.sequence(F.lit(1).cast("long"), "depth")).alias("place")
    )
    unseen = candidates.join(seen_ranks, [owner_col, "place"], "left_anti").join(
        ranked, "place"
    )
    return top_per_key(unseen, [owner_col], ["place"], k, rank).drop("place")
