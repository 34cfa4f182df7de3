"""Detect benchmark contamination in training documents, so that models are not evaluated on their training data.

Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. A *window* is a word
n-gram from a benchmark item; an item shorter than the window size counts as a single window.
Windows are broadcast to the executors as Wu-Manber tables, so the search itself does not shuffle documents.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfolio.llm.batches import (
    binary_array,
    expand_ranges,
    flatten_to_bytes,
    apply_text_udf,
    share,
    struct_array,
)
from gapfolio.llm.columns import (
    bind,
    text_bytes,
    unique_column_name,
    to_valid_utf8,
    with_struct_fields,
)
from gapfolio.llm.words import ASCII_NON_ALPHANUMERIC, Words, split_words
from gapfolio.llm.wu_manber import PatternSet
from gapfolio.operators.relational import first_per_key, join_skewed, union_all
from gapfolio.sources.storage import (
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
BLOCK_WORDS = 2_000_000

WORD_PATTERN = r"[0-9A-Za-z[^\x00-\x7F]]+"
WINDOWS_PER_PASSAGE = 1024
MATCHES_SCHEMA = "n_words BIGINT, hits ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, item_ids ARRAY<STRING>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark``, which has ``item_id`` and ``text`` columns.

    Adds ``n_words``; ``hits``, the word ranges (zero-based, end-exclusive) covered by matching
    windows; ``n_hit``, the number of words covered by any hit; ``item_ids``, the matching items' IDs
    as distinct sorted strings; and ``contaminated``, true if there is at least one hit and the hits
    cover at least ``min_hit_percent`` percent of the words.

    Null and empty texts in either input have no words. An item with a null ID produces hits but is not
    listed. A benchmark larger than ``block_words`` words is hash-partitioned into blocks of about that size.
    Each block takes one pass over the documents and materializes only its hits, keyed by text digest.
    ``hits`` from different blocks may overlap. Each individual text must fit in task memory.
    """
    result_col = unique_column_name(docs, "contamination")
    result_df = _with_contamination_result(
        docs, benchmark, result_col, text, window_words, min_hit_percent, block_words
    )
    return with_struct_fields(result_df, F.col(result_col)).drop(result_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, leaving the rest unchanged."""
    result_col = unique_column_name(docs, "contamination")
    result_df = _with_contamination_result(
        docs, benchmark, result_col, text, window_words, min_hit_percent, block_words
    )
    return result_df.filter(~F.col(result_col).contaminated).drop(result_col)


def _with_contamination_result(
    docs: DataFrame,
    benchmark: DataFrame,
    result_col: str,
    text: str,
    window_words: int,
    min_hit_percent: float,
    block_words: int,
) -> DataFrame:
    """Add the contamination result to ``docs`` as the struct column ``result_col``."""
    passages, (total_words,) = materialize_with_metrics(
        _split_into_passages(benchmark, window_words), F.sum("weight")
    )
    num_blocks = max(1, math.ceil((total_words or 0) / block_words))

    def broadcast_index(block_id: int) -> Broadcast:
        block_passages = passages.filter(
            F.pmod(F.xxhash64("item_id", "passage"), F.lit(num_blocks)) == block_id
        ).toArrow()
        return share(docs.sparkSession, WindowIndex(block_passages, window_words))

    def find_matches(index: Broadcast) -> Column:
        return apply_text_udf(
            lambda texts: index.value.search(texts), text, MATCHES_SCHEMA
        )

    if num_blocks == 1:
        result_df = docs.withColumn(result_col, find_matches(broadcast_index(0)))
    else:
        digest = F.sha2(text_bytes(text), 256)
        join_key = unique_column_name(docs, "digest")
        prior_col = unique_column_name(docs, "earlier")
        block_hits = []
        for index in map(broadcast_index, range(1, num_blocks)):
            matches_df = docs.select(
                digest.alias(join_key), find_matches(index).alias(prior_col)
            )
            block_hits.append(
                materialize(matches_df.filter(F.size(F.col(prior_col).hits) > 0))
            )
            index.destroy()
        joined_df = join_skewed(
            docs.withColumn(join_key, digest),
            materialize(_collect_hits(block_hits, join_key, prior_col)),
            [join_key],
            "left",
        )
        combined_df = joined_df.withColumn(result_col, find_matches(broadcast_index(0)))
        result_df = combined_df.withColumn(
            result_col, _merge_matches(F.col(prior_col), F.col(result_col))
        ).drop(join_key, prior_col)
        release_scratch_tables(*block_hits)
    release_scratch_tables(passages)
    return result_df.withColumn(
        result_col, _evaluate_contamination(F.col(result_col), min_hit_percent)
    )


def _split_into_passages(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Split items into overlapping passages that preserve every window, so a long item cannot overflow a block."""
    words = F.regexp_extract_all(to_valid_utf8("text"), F.lit(WORD_PATTERN), 0)
    items = benchmark.select(
        F.col("item_id").cast("string"), words.alias("words")
    ).filter(F.size("words") > 0)
    starts = F.sequence(
        F.lit(1),
        F.greatest(F.size("words") - window_words + 1, F.lit(1)),
        F.lit(WINDOWS_PER_PASSAGE),
    )
    chunks = F.transform(
        starts,
        lambda start: F.slice("words", start, WINDOWS_PER_PASSAGE + window_words - 1),
    )
    exploded_df = items.select("item_id", F.explode(chunks).alias("words"))
    passage = F.array_join("words", " ")
    # Count at least one word per eight bytes, so block size stays bounded even with very long words.
    weight = F.greatest(F.size("words"), F.floor(F.octet_length(passage) / 8))
    return exploded_df.select(
        "item_id", passage.alias("passage"), weight.alias("weight")
    ).distinct()


def _collect_hits(block_hits: Sequence[DataFrame], key: str, name: str) -> DataFrame:
    """Aggregate all blocks' hits into one row per text, deduplicating first to collect at most one entry per block."""
    deduped_df = union_all(
        first_per_key(block_df, [key], [key]) for block_df in block_hits
    )
    agg_exprs = [
        F.flatten(F.collect_list(F.col(name)[field])).alias(field)
        for field in ("hits", "item_ids")
    ]
    return deduped_df.groupBy(key).agg(F.struct(*agg_exprs).alias(name))


def _merge_matches(prior: Column, current: Column) -> Column:
    hits = F.array_sort(F.concat(F.coalesce(prior.hits, F.array()), current.hits))
    item_ids = F.array_union(F.coalesce(prior.item_ids, F.array()), current.item_ids)
    return F.struct(
        current.n_words.alias("n_words"), hits.alias("hits"), item_ids.alias("item_ids")
    )


def _evaluate_contamination(matches: Column, min_hit_percent: float) -> Column:
    def accumulate_coverage(acc: Column, hit: Column) -> Column:
        max_end = F.greatest(acc.reach, hit.end)
        return F.struct(
            (acc.words + max_end - F.greatest(acc.reach, hit.start)).alias("words"),
            max_end.alias("reach"),
        )

    def build_result(n_hit: Column) -> Column:
        return F.struct(
            matches.n_words.alias("n_words"),
            matches.hits.alias("hits"),
            n_hit.alias("n_hit"),
            F.sort_array(matches.item_ids).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= min_hit_percent * matches.n_words)).alias(
                "contaminated"
            ),
        )

    initial_state = F.struct(
        F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("reach")
    )
    return bind(
        F.aggregate(matches.hits, initial_state, accumulate_coverage).words,
        build_result,
    )


def _tokenize_lowercase(texts: pa.Array) -> Words:
    # Avoid Arrow's ascii_lower, which corrupts a sliced array that has been cast to string.
    data, offsets = flatten_to_bytes(texts)
    return split_words(
        binary_array(np.frombuffer(data.tobytes().lower(), np.uint8), offsets),
        ASCII_NON_ALPHANUMERIC,
    )


class WindowIndex:
    """Search index for one benchmark block, with its vocabulary and one pattern set per window length.

    Separate sets prevent a one-word item from limiting every Wu-Manber shift to one word.
    """

    def __init__(self, passages: pa.Table, window_words: int):
        self.item_ids = passages["item_id"].to_pylist()
        words = _tokenize_lowercase(passages["passage"].combine_chunks())
        encoded = words.values.dictionary_encode()
        self.vocabulary = encoded.dictionary
        token_ids = encoded.indices.to_numpy()
        lengths = np.minimum(words.counts(), window_words)
        self.pattern_sets = []
        for length in np.unique(lengths).tolist():
            passage_ids = np.flatnonzero(lengths == length)
            range_indices, starts = expand_ranges(
                words.bounds[passage_ids], words.bounds[passage_ids + 1] - length + 1
            )
            self.pattern_sets.append(
                PatternSet(token_ids, starts, passage_ids[range_indices], length)
            )

    def search(self, texts: pa.Array) -> pa.StructArray:
        """Search for benchmark windows and return one ``MATCHES_SCHEMA`` struct per text."""
        words = _tokenize_lowercase(texts)
        token_ids = (
            pc.index_in(words.values, self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )
        text_ids = words.owners()
        # Pad each text by one position so that hits in adjacent texts are not merged.
        coverage_deltas = np.zeros(len(token_ids) + len(texts) + 1, np.int32)
        items_per_text = [set() for _ in range(len(texts))]
        for pattern_set in self.pattern_sets:
            starts, patterns = pattern_set.find(token_ids)
            in_same_text = text_ids[starts] == text_ids[starts + pattern_set.length - 1]
            starts = starts[in_same_text]
            patterns = patterns[in_same_text]
            coverage_deltas[starts + text_ids[starts]] += 1
            coverage_deltas[starts + text_ids[starts] + pattern_set.length] -= 1
            hit_text_ids, first_indices = np.unique(text_ids[starts], return_index=True)
            for text_id, matched_patterns in zip(
                hit_text_ids, np.split(patterns, first_indices[1:])
            ):
                passage_ids = np.unique(
                    pattern_set.owners_of(np.unique(matched_patterns))
                )
                items_per_text[text_id].update(
                    self.item_ids[passage_id] for passage_id in passage_ids
                )

        edges = np.flatnonzero(np.diff(np.cumsum(coverage_deltas) > 0, prepend=False))
        text_offsets = words.bounds + np.arange(len(texts) + 1)
        hit_bounds = np.searchsorted(edges[::2], text_offsets)
        base_offsets = np.repeat(text_offsets[:-1], np.diff(hit_bounds))
        hits = pa.ListArray.from_arrays(
            hit_bounds,
            struct_array(
                start=edges[::2] - base_offsets, end=edges[1::2] - base_offsets
            ),
        )
        item_ids = pa.array(
            [list(ids - {None}) for ids in items_per_text], pa.list_(pa.string())
        )
        return struct_array(n_words=words.counts(), hits=hits, item_ids=item_ids)
