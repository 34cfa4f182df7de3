"""Group the spelling variants in a corpus under their canonical form.

Two words are *neighbours* if their edit distance is 1: one code point inserted, deleted or substituted. The vocabulary is
split into *blocks* of bounded size, each with a variable-length gram index. Initially, a block holds the
words of lengths n and n - 1. An edit affects one half of a word and leaves the other unchanged, so an
oversized block is split recursively, using each half as a blocking key. Each neighbour pair is emitted by exactly one block.
"""

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfolio.llm.batches import sizes_to_offsets, run_starts, slices
from gapfolio.llm.columns import to_valid_utf8
from gapfolio.llm.variable_grams import (
    CODE_POINT_BITS,
    GramConfig,
    StringBatch,
    find_near_pairs,
)
from gapfolio.operators.relational import (
    known,
    join_skewed,
    zero_if_null,
    spread,
    union_all,
)
from gapfolio.sources.storage import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release_scratch_tables,
)

LETTERS = r"A-Za-zÀ-ÿ"
MIN_CHARS = 7
MIN_COUNT = 2
DOMINANCE_RATIO = 10
MAX_BLOCK_CHARS = 1 << 14
CHARS_PER_BATCH = 1 << 18

# The edit falls in the window of ``width`` code points at ``start``; ``context`` is the text outside that window.
BLOCKING_KEYS = ("width", "start", "context")
END_OF_WORD = (1 << CODE_POINT_BITS) - 1


def extract_word_occurrences(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_chars: int = MIN_CHARS,
    letters: str = LETTERS,
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_chars`` letters, with A-Z lowercased.

    Null and empty texts yield no rows, and input rows are not deduplicated. Each text must fit in a task's memory.
    """
    matches = F.explode(
        F.regexp_extract_all(
            to_valid_utf8(text), F.lit(f"[{letters}]{{{max(min_chars, 1)},}}+"), 0
        )
    )
    words_df = docs.select(F.col(doc_id).alias("doc_id"), matches.alias("word"))
    return words_df.withColumn(
        "word", F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    )


def count_words(
    occurrences: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT
) -> DataFrame:
    """Build the vocabulary: each ``word`` with at least ``min_chars`` code points and count ``n`` >= ``min_count``."""
    counts_df = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    return counts_df.filter((F.col("n") >= min_count) & (F.length("word") >= min_chars))


def group_spelling_variants(
    vocabulary: DataFrame,
    dominance_ratio: int = DOMINANCE_RATIO,
    cell_chars: int = MAX_BLOCK_CHARS,
    gram_config: GramConfig = GramConfig(),
) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each ``word`` with count ``n``.

    ``form`` is the word's most frequent neighbour (ties broken by code point order) if that neighbour's count is both
    greater than ``n`` and at least ``dominance_ratio`` times ``n``; otherwise null. ``root`` is the end of the chain of forms,
    or the word itself if it has no form. Counts of duplicate words are summed; null words and counts below 1 are dropped.
    """
    valid_df = vocabulary.filter(known("word") & (F.col("n") > 0))
    words_df = materialize(
        valid_df.groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    )
    blocks_df, scratch_tables = _build_blocks(words_df, cell_chars)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _aggregate_neighbours(batch, gram_config)
            for rows in _rebatch_by_block(batches)
            for batch in _iter_search_batches(rows)
        )

    sorted_df = spread(blocks_df, *BLOCKING_KEYS).sortWithinPartitions(
        *BLOCKING_KEYS, "short"
    )
    edit_windows_df = sorted_df.withColumn(
        "part", F.substring("word", F.col("start") + 1, F.col("width") + 1)
    )
    partial_agg_df = edit_windows_df.mapInArrow(
        search_partition, "word STRING, n_near BIGINT, best STRING, best_n BIGINT"
    )
    top_neighbour = F.min(F.struct((-F.col("best_n")).alias("minus_n"), "best"))
    neighbours_df = partial_agg_df.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), top_neighbour.alias("top")
    )

    form_n = -F.col("top.minus_n")
    is_variant = (form_n >= dominance_ratio * F.col("n")) & (form_n > F.col("n"))
    forms_df = materialize(
        words_df.join(neighbours_df, "word", "left").select(
            "word",
            F.when(is_variant, F.col("top.best")).alias("form"),
            "n",
            zero_if_null("n_near").alias("n_near"),
            F.when(is_variant, form_n).alias("form_n"),
        )
    )
    release_scratch_tables(words_df, *scratch_tables)
    # Use the word itself as the join key when it has no form, since null keys would all skew into one task.
    with_roots_df = join_skewed(
        forms_df.withColumn("link", F.coalesce("form", "word")),
        _resolve_form_roots(forms_df),
        ["link"],
        "left",
    )
    return with_roots_df.select(
        "word",
        "form",
        F.coalesce("root", "link").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _build_blocks(
    words_df: DataFrame, cell_chars: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign words to blocks of at most ``cell_chars`` code points or of width 1; also return the backing scratch tables."""
    start = F.col("start")
    width = F.col("width")
    short_flag = F.col("short").cast("int")
    exploded_df = words_df.withColumn("short", F.explode(F.lit([False, True])))
    initial_keys = {
        "width": F.length("word") + short_flag,
        "start": F.lit(0),
        "context": F.lit(""),
    }
    members_df = exploded_df.withColumns(initial_keys).filter(width > 0)
    finished_dfs = []
    scratch_tables = []

    def make_window(offset: Column, size: Column) -> Column:
        return F.struct(offset.alias("start"), size.alias("width"))

    half_width = F.shiftright(width, 1)
    half_windows = F.inline(
        F.array(
            make_window(start, half_width),
            make_window(start + half_width, width - half_width),
        )
    )
    context = F.concat(
        F.left("word", start),
        F.substring("word", start + width - short_flag + 1, F.length("word")),
    )
    while True:
        block_sizes_df = members_df.groupBy(*BLOCKING_KEYS).count()
        is_oversized = (
            (F.col("count") > 1) & (width > 1) & (F.col("count") * width > cell_chars)
        )
        oversized_df, n_oversized = materialize_with_count(
            block_sizes_df.filter(is_oversized).select(*BLOCKING_KEYS)
        )
        scratch_tables.append(oversized_df)
        if not n_oversized:
            return union_all([*finished_dfs, members_df]), scratch_tables
        finished_dfs.append(
            join_skewed(members_df, oversized_df, BLOCKING_KEYS, "left_anti")
        )
        split_df = join_skewed(
            members_df, oversized_df, BLOCKING_KEYS, "left_semi"
        ).select("word", "n", "short", half_windows)
        members_df = materialize(split_df.withColumn("context", context))
        scratch_tables.append(members_df)


def _rebatch_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no block spans two batches."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        last_block_start = np.flatnonzero(_find_block_starts(rows))[-1]
        yield rows[:last_block_start]
        carryover = [rows[last_block_start:]]
    yield from carryover


def _iter_search_batches(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield bounded-size batches of equal-width blocks, skipping blocks with only one word."""
    block_sizes = np.diff(np.flatnonzero(_find_block_starts(rows)), append=len(rows))
    rows = rows.filter(np.repeat(block_sizes > 1, block_sizes))
    offsets = sizes_to_offsets(block_sizes[block_sizes > 1])
    widths = rows["width"].to_numpy()[offsets[:-1]]
    for start, stop in pairwise([*np.flatnonzero(run_starts(widths)), len(widths)]):
        for block_slice in slices(
            np.diff(offsets[start : stop + 1]) * widths[start], CHARS_PER_BATCH
        ):
            yield rows[
                offsets[start + block_slice.start] : offsets[start + block_slice.stop]
            ]


def _find_block_starts(rows: pa.RecordBatch) -> np.ndarray:
    return np.any(
        [
            run_starts(rows[name].dictionary_encode().indices.to_numpy())
            for name in BLOCKING_KEYS
        ],
        axis=0,
    )


def _aggregate_neighbours(
    rows: pa.RecordBatch, gram_config: GramConfig
) -> pa.RecordBatch:
    """For each word with neighbours in these blocks, count them and return the most frequent one with its frequency."""
    char_mask = (
        np.arange(rows["width"][0].as_py() + 1)
        < pc.utf8_length(rows["part"]).to_numpy()[:, None]
    )
    code_points = np.full(char_mask.shape, END_OF_WORD, np.int32)
    code_points[char_mask] = np.frombuffer(
        "".join(rows["part"].to_pylist()).encode("utf-32-le"), "<i4"
    )
    strings = StringBatch(
        code_points,
        rows["short"].to_numpy(zero_copy_only=False),
        np.cumsum(_find_block_starts(rows)),
    )

    frequency_order = pc.sort_indices(
        rows, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    rank = np.argsort(frequency_order)
    neighbour_counts = np.zeros(len(rows), np.int64)
    best_rank = np.full(len(rows), len(rows))
    for pair in find_near_pairs(strings, gram_config):
        for word_indices, neighbour_indices in (pair, pair[::-1]):
            np.add.at(neighbour_counts, word_indices, 1)
            np.minimum.at(best_rank, word_indices, rank[neighbour_indices])
    matched_indices = np.flatnonzero(neighbour_counts)
    top_neighbours = rows.take(frequency_order[best_rank[matched_indices]])
    return pa.record_batch(
        {
            "word": rows["word"].take(matched_indices),
            "n_near": neighbour_counts[matched_indices],
            "best": top_neighbours["word"],
            "best_n": top_neighbours["n"],
        }
    )


def _resolve_form_roots(forms_df: DataFrame) -> DataFrame:
    """Find the ``root`` of each ``link`` (a form that has its own form). Pointer jumping doubles the hops on each pass."""
    variants_df = forms_df.filter(known("form"))
    links_df = variants_df.join(
        variants_df.select(F.col("form").alias("word")).distinct(), "word"
    )
    roots_df, n_updated = materialize_with_count(
        links_df.select(F.col("word").alias("link"), F.col("form").alias("root"))
    )
    while n_updated:
        next_hop_df = join_skewed(
            roots_df, roots_df.toDF("root", "next"), ["root"], "left"
        )
        updated_df = next_hop_df.select(
            "link",
            F.coalesce("next", "root").alias("root"),
            known("next").alias("moved"),
        )
        materialized_df, (n_updated,) = materialize_with_metrics(
            updated_df, F.count_if("moved")
        )
        roots_df = materialized_df.drop("moved")
    return roots_df
