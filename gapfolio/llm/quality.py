"""Quality filters for documents that are too short or too repetitive.

Words are split on ASCII whitespace. A suffix array over each document's words finds maximal
repeats of any length, whereas n-gram rules would only detect a few fixed lengths.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfolio.llm.batches import apply_text_udf, struct_array
from gapfolio.llm.columns import (
    bind,
    unique_column_name,
    to_valid_utf8,
    with_struct_fields,
)
from gapfolio.llm.repeats import find_maximal_repeats
from gapfolio.llm.words import ASCII_WHITE_SPACE, split_words

SYMBOL_PATTERN = "[#*$%&|<>]"
PHRASE_WORDS = 3
REPETITION_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT, "
    "passage_chars BIGINT, longest_repeat BIGINT"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    A *phrase* is a repeat of three or more words, and a *passage* is a repeat of ``passage_words`` or more.
    Every occurrence of a repeat counts, including the first, and occurrences may overlap.
    """

    min_words: int = 50
    max_phrase_percent: float = 50
    passage_words: int = 20
    max_passage_percent: float = 30
    max_repeat_words: int = 500

    def fails_basics(self, metrics: Column) -> Column:
        """Check whether a document has too few words or too high a share of words in repeated phrases."""
        is_repetitive = (
            100 * metrics.n_repeat_words > self.max_phrase_percent * metrics.n_words
        )
        return (metrics.n_words < self.min_words) | is_repetitive

    def keeps(self, metrics: Column) -> Column:
        """Check whether a document meets the basic rules and the limits on passage coverage and repeat length."""
        return (
            ~self.fails_basics(metrics)
            & (
                100 * metrics.passage_chars
                <= self.max_passage_percent * metrics.word_chars
            )
            & (metrics.longest_repeat <= self.max_repeat_words)
        )


def measure_quality(
    docs: DataFrame, text: str = "text", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and the ``base_failed`` and ``kept`` flags to each document.

    The metrics are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the occurrences
    of any of ``#*$%&|<>``; ``n_dup_lines``, the non-blank lines that duplicate an earlier line;
    ``n_repeat_words``, the words in repeated phrases; ``passage_chars``, the code points of words in
    repeated passages; and ``longest_repeat``, in words. For null or empty text, all are 0 and ``kept`` is false.
    Each text must fit in a task's memory, at about 100 bytes per word.
    """
    metrics_col = unique_column_name(docs, "measures")
    metrics_df = docs.withColumn(metrics_col, _repetition_metrics(text, rules))
    metrics = F.col(metrics_col)
    result = (
        metrics.withField(
            "n_symbols",
            F.regexp_count(to_valid_utf8(text), F.lit(SYMBOL_PATTERN)).cast("long"),
        )
        .withField("base_failed", rules.fails_basics(metrics))
        .withField("kept", rules.keeps(metrics))
    )
    return with_struct_fields(metrics_df, result).drop(metrics_col)


def drop_low_quality(
    docs: DataFrame, text: str = "text", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that ``measure_quality`` would flag as ``kept``."""
    return docs.filter(bind(_repetition_metrics(text, rules), rules.keeps))


def _repetition_metrics(text: str, rules: QualityRules) -> Column:
    passage_words = rules.passage_words
    return apply_text_udf(
        lambda texts: _measure_repetition(texts, passage_words),
        text,
        REPETITION_SCHEMA,
        slice_bytes=1 << 19,
    )


def _measure_repetition(texts: pa.Array, passage_words: int) -> pa.StructArray:
    words = split_words(texts, ASCII_WHITE_SPACE)
    encoded = words.values.dictionary_encode()
    text_indices = words.owners()
    # Give each text a disjoint symbol range, so the batch shares one suffix array and no repeat crosses texts.
    starts, lengths = find_maximal_repeats(
        text_indices * len(encoded.dictionary) + encoded.indices.to_numpy()
    )

    def build_repeat_mask(min_length: int) -> np.ndarray:
        ends = np.zeros(len(text_indices), np.int64)
        ends[starts] = np.where(lengths >= min_length, starts + lengths, 0)
        return np.maximum.accumulate(ends) > np.arange(len(ends))

    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_indices[starts], lengths)
    word_lengths = pc.utf8_length(words.values.view(pa.large_string())).to_numpy()
    return struct_array(
        n_words=words.counts(),
        word_chars=words.sums(word_lengths),
        n_dup_lines=np.array(
            [_count_duplicate_lines(text) for text in texts.to_pylist()], np.int64
        ),
        n_repeat_words=words.sums(build_repeat_mask(PHRASE_WORDS)),
        passage_chars=words.sums(word_lengths * build_repeat_mask(passage_words)),
        longest_repeat=longest_repeat,
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(ASCII_WHITE_SPACE)]
    return len(lines) - len(set(lines))
