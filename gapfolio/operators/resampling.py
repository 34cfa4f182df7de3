"""Estimate gap score stability with a Poisson bootstrap over works.

Each resample assigns every work a Poisson(1) weight. The weight is derived from a hash of the work and the resample,
so tasks can compute it independently and the result depends on neither row order nor partitioning.
Rows are not exploded by resample: each aggregate stores one ``vector`` with a value per resample. Most cells have far
fewer works than there are resamples, so they store only the work hashes (``lots``) and weights are drawn on demand.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from gapfolio.functions.measures import COMPARISON_DECIMALS
from gapfolio.operators.metrics import build_gap_scorecard
from gapfolio.operators.panel import (
    CELL_KEYS,
    PAIR_KEYS,
    join_globals,
    filter_topic_rows,
)
from gapfolio.operators.relational import (
    broadcast_if_small,
    repartition_by_row_count,
    zero_if_null,
    union_all,
    with_total,
)
from gapfolio.settings import DEFAULTS, Settings
from gapfolio.sources.storage import (
    materialize,
    materialize_with_count,
    release_scratch_tables,
)

RESAMPLES = 400
ROWS_PER_BATCH = 2048
TILE_LOTS = 50_000
# Cumulative probabilities of weights 0, 1, 2, ..., scaled by 2**64.
_POISSON_CDF_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(15)]) * 2.0**64
).astype(np.uint64)
# Maps the top 16 bits of a draw to its weight, or to -1 for the few buckets that contain a CDF threshold.
_POISSON_LOOKUP_TABLE = np.searchsorted(
    _POISSON_CDF_THRESHOLDS, np.arange(1 << 16, dtype=np.uint64) << 48
).astype(np.int32)
_POISSON_LOOKUP_TABLE[_POISSON_CDF_THRESHOLDS >> 48] = -1

BatchVectorizer = Callable[[pa.RecordBatch], np.ndarray]
Reduction = Callable[[np.ndarray, np.ndarray], np.ndarray]


def bootstrap_gap_stability(
    facts: DataFrame,
    baseline: DataFrame,
    settings: Settings = DEFAULTS,
    resamples: int = RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Return the gap score, ``gap_chance`` (P(score > 0)) and ``mean_score`` for each unit and growing concept.

    Each resample is scored like the actual report: cells without works drop out, so an older cell may become the
    latest, and unit and baseline totals change. A pair that drops out scores 0. Rows without a work are not resampled.
    The standard error of ``gap_chance`` is at most 0.5 / sqrt(``resamples``).
    """
    gaps = materialize(
        build_gap_scorecard(facts, baseline, settings).filter(
            F.col("global_growth") > 0
        )
    )
    cells = materialize(_resample_cells(facts, baseline, settings, resamples, seed))
    growing_cells = cells.join(
        gaps.select(*PAIR_KEYS, "global_growth"), list(PAIR_KEYS)
    )
    scales = materialize(_compute_lq_scales(cells, settings, resamples))
    estimates = _estimate_gap_statistics(growing_cells, scales, resamples)
    result = materialize(
        gaps.select(*PAIR_KEYS, "works_latest", "global_growth", "gap_score").join(
            estimates, list(PAIR_KEYS)
        )
    )
    release_scratch_tables(gaps, cells, scales, estimates)
    return result


def draw_poisson_weights(work_hashes: np.ndarray, resamples: int) -> np.ndarray:
    """Draw a weight per work and resample, using one SplitMix64 stream per 64-bit work hash."""
    draws = work_hashes.astype(np.uint64)[:, None] + np.arange(
        resamples, dtype=np.uint64
    ) * np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        draws ^= draws >> shift
        draws *= np.uint64(multiplier)
    weights = _POISSON_LOOKUP_TABLE.take((draws >> 48).view(np.int64))
    unresolved = np.flatnonzero(weights < 0)
    weights.flat[unresolved] = np.searchsorted(
        _POISSON_CDF_THRESHOLDS, draws.flat[unresolved] ^ draws.flat[unresolved] >> 31
    )
    return weights


def _resample_cells(
    facts: DataFrame, baseline: DataFrame, settings: Settings, resamples: int, seed: int
) -> DataFrame:
    """Return each cell's works, ``global_works`` and ``anchored`` flag (true if any row has a null work ID).

    Works are stored as hashes (``lots``) or, if shorter, as a ``vector`` of summed weights per resample.
    """
    rows = filter_topic_rows(facts, settings, having=CELL_KEYS)
    hashed = rows.select(
        *CELL_KEYS,
        F.xxhash64(F.lit(seed), "work_id").alias("lot"),
        F.isnull("work_id").alias("anchored"),
    )
    works, row_count = materialize_with_count(
        repartition_by_row_count(hashed, rows.count(), *CELL_KEYS, "lot").distinct()
    )
    anchored = F.bool_or("anchored").alias("anchored")
    large_cells = materialize(
        works.groupBy(*CELL_KEYS)
        .agg(anchored, F.count("*").alias("size"))
        .filter(F.col("size") > resamples)
    )
    large_keys = broadcast_if_small(large_cells.select(*CELL_KEYS))

    def draw_batch_weights(batch: pa.RecordBatch) -> np.ndarray:
        return draw_poisson_weights(
            batch["lot"].to_numpy(), resamples
        ) * ~_to_column_vector(batch, "anchored")

    # Range partitioning spreads a skewed cell across many tasks.
    large_cell_works = works.join(large_keys, list(CELL_KEYS), "left_semi").orderBy(
        *CELL_KEYS, "lot"
    )
    cell_vectors = (
        _sum_vectors_by_key(large_cell_works, CELL_KEYS, draw_batch_weights)
        .join(large_cells.drop("size"), list(CELL_KEYS))
        .withColumn("lots", F.array())
    )
    small_cell_works = repartition_by_row_count(
        works.join(large_keys, list(CELL_KEYS), "left_anti"), row_count, *CELL_KEYS
    )
    cell_hashes = small_cell_works.groupBy(*CELL_KEYS).agg(
        F.collect_list(F.when(~F.col("anchored"), F.col("lot"))).alias("lots"), anchored
    )
    return join_globals(union_all([cell_hashes, cell_vectors]), baseline).withColumn(
        "global_works", zero_if_null("global_works")
    )


def _count_resampled_works(cells: pa.RecordBatch, resamples: int) -> np.ndarray:
    """Count each cell's works per resample, vectorizing the draws across cells one hash position at a time."""
    works = np.zeros((len(cells), resamples))
    work_hashes = cells["lots"].flatten().to_numpy()
    sizes = cells["lots"].value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    for offset in range(sizes.max()):
        rows = np.flatnonzero(sizes > offset)
        works[rows] += draw_poisson_weights(
            work_hashes[starts[rows] + offset], resamples
        )
    if len(vector_rows := pc.indices_nonzero(cells["vector"].is_valid())):
        works[vector_rows.to_numpy()] = _to_matrix(cells.take(vector_rows))
    return works


def _compute_lq_scales(
    cells: DataFrame, settings: Settings, resamples: int
) -> DataFrame:
    """Compute ``scale`` (baseline total / unit total) per unit and year; LQ = scale * works / baseline works."""

    def partition_and_sort(*keys: str) -> DataFrame:
        return repartition_by_row_count(
            cells, cells.count(), *keys
        ).sortWithinPartitions(*keys)

    def count_unit_and_baseline_works(batch: pa.RecordBatch) -> np.ndarray:
        works = _count_resampled_works(batch, resamples)
        return np.hstack(
            [
                works,
                _is_cell_present(batch, works)
                * _to_column_vector(batch, "global_works"),
            ]
        )

    def select_baseline(vectorizer: BatchVectorizer) -> BatchVectorizer:
        return lambda batch: vectorizer(batch)[:, resamples:]

    unit_year_keys = ["unit_id", "period"]
    concept_year_keys = ["period", "concept_id"]
    unit_totals = materialize(
        _reduce_adjacent_rows(
            partition_and_sort(*unit_year_keys),
            unit_year_keys,
            count_unit_and_baseline_works,
            _sum_segments,
        )
    )
    if settings.denominator == "cells":
        year_totals = _sum_vectors_by_key(
            unit_totals.sortWithinPartitions("period"),
            ["period"],
            select_baseline(_to_matrix),
        )
    else:
        count_baseline_works = select_baseline(count_unit_and_baseline_works)
        concepts = _reduce_adjacent_rows(
            partition_and_sort(*concept_year_keys),
            concept_year_keys,
            count_baseline_works,
            np.maximum.reduceat,
        )
        year_totals = _sum_vectors_by_key(concepts, ["period"], _to_matrix)

    def compute_scale(batch: pa.RecordBatch) -> np.ndarray:
        return _to_matrix(batch, "year_total") / np.maximum(
            _to_matrix(batch)[:, :resamples], 1
        )

    joined_totals = unit_totals.join(
        F.broadcast(year_totals.withColumnRenamed("vector", "year_total")), "period"
    )
    return _reduce_adjacent_rows(
        joined_totals, unit_year_keys, compute_scale, _sum_segments
    ).withColumnRenamed("vector", "scale")


def _estimate_gap_statistics(
    cells: DataFrame, scales: DataFrame, resamples: int
) -> DataFrame:
    """Estimate each pair's ``gap_chance`` and ``mean_score`` in tiles of whole pairs, sending each scale once per tile.

    Large units are salted by concept, and small units share a tile. A tile receives only the scales it needs.
    """
    row_cost = F.size("lots") + 1
    salt = F.pmod(F.xxhash64("concept_id"), F.ceil(F.col("unit_lots") / TILE_LOTS))
    with_unit_cost = materialize(with_total(cells, ["unit_id"], row_cost, "unit_lots"))
    (total_cost,) = with_unit_cost.agg(zero_if_null(F.sum(row_cost))).first()
    tile_id = F.pmod(F.xxhash64("unit_id", salt), F.lit(total_cost // TILE_LOTS + 1))
    unit_year = F.concat_ws(" ", "period", "unit_id")
    tiled_cells = with_unit_cost.withColumns({"tile": tile_id, "unit_year": unit_year})
    required_scales = (
        tiled_cells.select("tile", "unit_id", "period", "unit_year")
        .distinct()
        .join(scales, ["unit_id", "period"])
    )

    def estimate_tile(tile: pa.Table, tile_scales: pa.Table) -> pa.Table:
        scale_matrix = _to_matrix(tile_scales, "scale")
        unit_years = tile_scales["unit_year"].combine_chunks()

        def score_batch(batch: pa.RecordBatch) -> np.ndarray:
            return _score_cells(
                batch,
                scale_matrix[pc.index_in(batch["unit_year"], unit_years).to_numpy()],
            )

        latest_first = tile.sort_by([(key, "descending") for key in CELL_KEYS])
        output_batches = []
        for pairs, latest_scores in _runs(
            latest_first.to_batches(), PAIR_KEYS, score_batch, _first_non_nan
        ):
            values = np.nan_to_num(latest_scores)
            stats = (values.round(COMPARISON_DECIMALS) > 0).mean(axis=1), values.mean(
                axis=1
            )
            output_batches.append(
                pa.record_batch(
                    [*pairs.columns, *stats], [*PAIR_KEYS, "gap_chance", "mean_score"]
                )
            )
        return pa.Table.from_batches(output_batches)

    def group_by_tile(df: DataFrame) -> GroupedData:
        return repartition_by_row_count(
            df.toDF(*df.columns), total_cost, "tile"
        ).groupBy("tile")

    schema = "unit_id STRING, concept_id STRING, gap_chance DOUBLE, mean_score DOUBLE"
    estimates = materialize(
        group_by_tile(tiled_cells)
        .cogroup(group_by_tile(required_scales))
        .applyInArrow(estimate_tile, schema)
    )
    release_scratch_tables(with_unit_cost)
    return estimates


def _score_cells(batch: pa.RecordBatch, scales: np.ndarray) -> np.ndarray:
    """Return each cell's gap score per resample, or NaN if absent. As in the report, an unknown LQ is treated as 0."""
    works = _count_resampled_works(batch, scales.shape[1])
    global_works = _to_column_vector(batch, "global_works")
    lq = works * scales / np.where(global_works > 0, global_works, np.inf)
    return np.where(
        _is_cell_present(batch, works),
        _to_column_vector(batch, "global_growth") * (1 - np.minimum(lq, 1)),
        np.nan,
    )


def _is_cell_present(batch: pa.RecordBatch, works: np.ndarray) -> np.ndarray:
    return (works > 0) | _to_column_vector(batch, "anchored")


def _sum_segments(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum each row segment. Equivalent to ``np.add.reduceat``, which is much slower as it iterates column by column."""
    return np.array([segment.sum(axis=0) for segment in np.split(values, starts[1:])])


def _first_non_nan(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the first non-NaN value in each column of each row segment."""
    result = values[starts]
    sizes = np.diff(starts, append=len(values))
    for offset in range(1, sizes.max()):
        segments = np.flatnonzero(sizes > offset)
        previous = result[segments]
        result[segments] = np.where(
            np.isnan(previous), values[starts[segments] + offset], previous
        )
    return result


def _sum_vectors_by_key(
    df: DataFrame, keys: Sequence[str], vectorizer: BatchVectorizer
) -> DataFrame:
    """Sum vectors by key. Adjacent rows are pre-aggregated before the shuffle, and no step buffers a whole group."""
    partial_sums = _reduce_adjacent_rows(df, keys, vectorizer, _sum_segments)
    return _reduce_adjacent_rows(
        partial_sums.repartition(*keys).sortWithinPartitions(*keys),
        keys,
        _to_matrix,
        _sum_segments,
    )


def _reduce_adjacent_rows(
    df: DataFrame,
    keys: Sequence[str],
    vectorizer: BatchVectorizer,
    reduction: Reduction,
) -> DataFrame:
    """Return the keys and reduced ``vector`` for each run of consecutive rows with equal keys."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, values in _runs(batches, keys, vectorizer, reduction):
            yield _append_vector_column(rows, values)

    return df.mapInArrow(
        reduce_partition, df.select(*keys).schema.add("vector", "binary")
    )


def _runs(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    vectorizer: BatchVectorizer,
    reduction: Reduction,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    pending_key, pending_values = [], []
    for batch in (
        source[offset : offset + ROWS_PER_BATCH]
        for source in batches
        for offset in range(0, len(source), ROWS_PER_BATCH)
    ):
        rows = pa.concat_batches([*pending_key, batch.select(keys)])
        codes = np.array(
            [column.dictionary_encode().indices for column in rows.columns]
        )
        starts = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))
        rows, values = rows.take(starts), reduction(
            np.vstack([*pending_values, vectorizer(batch)]), starts
        )
        pending_key = [rows[-1:]]
        pending_values = [values[-1:]]
        if len(rows) > 1:
            yield rows[:-1], values[:-1]
    yield from zip(pending_key, pending_values)


def _append_vector_column(rows: pa.RecordBatch, values: np.ndarray) -> pa.RecordBatch:
    data = np.ascontiguousarray(values, "<f8")
    binary_vectors = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(data[0].nbytes), len(data), [None, pa.py_buffer(data)]
    )
    return rows.append_column("vector", binary_vectors.cast(pa.binary()))


def _to_matrix(batch: pa.RecordBatch | pa.Table, column: str = "vector") -> np.ndarray:
    return np.frombuffer(b"".join(batch[column].to_pylist()), "<f8").reshape(
        len(batch), -1
    )


def _to_column_vector(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch[column].to_numpy(zero_copy_only=False)[:, None]
