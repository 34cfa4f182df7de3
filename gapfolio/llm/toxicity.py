"""Score documents for toxicity using a factorization machine over hashed terms.

Unlike a linear model, a factorization machine captures pairwise interactions, such as a harsh word and a
group name that are harmless separately but toxic together. Features come only from the text: its lowercase
words and their stems. The model is trained on a bounded sample of labelled documents and then applied to
full texts without a shuffle.

Each text is split into overlapping word windows and gets the maximum window score, so surrounding clean text
cannot dilute a toxic passage. Labels are per document, so training takes two passes: the first treats every window
of a toxic document as toxic, and the second keeps only the higher-scoring half of each toxic document's windows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfolio.llm.batches import (
    expand_ranges,
    sizes_to_offsets,
    apply_text_udf,
    share,
    struct_array,
)
from gapfolio.llm.columns import to_valid_utf8
from gapfolio.llm.factorization import (
    MODEL_SCHEMA,
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
)
from gapfolio.llm.words import ASCII_NON_ALPHANUMERIC, split_words, hash_words
from gapfolio.operators.relational import first_per_key, spread, union_all
from gapfolio.sources.storage import materialize, release_scratch_tables

EXAMPLES_PER_CLASS = 5_000
MAX_TERMS = 8_000_000
HASH_BITS = 24
STEM_CHARS = (4, 6)
OTHER_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]+"
SMOOTHING_WORDS = 50
WINDOW_WORDS = 192
DEFAULT_TRAINING = TrainingConfig(learning_rate=0.25)
EXAMPLES_SCHEMA = "features ARRAY<INT>, values ARRAY<FLOAT>, window_terms ARRAY<BIGINT>"


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    examples_per_class: int = EXAMPLES_PER_CLASS,
    max_terms: int = MAX_TERMS,
    config: TrainingConfig = DEFAULT_TRAINING,
) -> DataFrame:
    """Train a model on the documents labelled 0 or 1 in ``labels`` and return it as a single-row DataFrame.

    Up to ``examples_per_class`` whole documents per class are sampled by ID hash, and the sample is then capped
    at ``max_terms`` terms in total. Training runs in a single task. Null labels and null IDs are ignored,
    conflicting labels resolve to toxic, and texts are deduplicated by ID. Unless both classes are present,
    the model always predicts the smoothed fraction of toxic examples (0.5 if there are no examples).
    """
    texts_df = docs.select(F.col(doc_id).alias("id"), to_valid_utf8(text).alias("text"))
    valid_labels_df = labels.select(
        F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    doc_labels_df = valid_labels_df.groupBy("id").agg(F.max("label").alias("label"))
    matched_labels_df = materialize(
        doc_labels_df.join(texts_df.select("id").distinct(), "id")
    )
    class_dfs = [matched_labels_df.filter(F.col("label") == value) for value in (0, 1)]
    sample_df = union_all(
        class_df.orderBy(F.xxhash64("id")).limit(examples_per_class)
        for class_df in class_dfs
    )
    examples_df = spread(
        first_per_key(
            texts_df.join(F.broadcast(sample_df), "id"), ["id"], [F.xxhash64("text")]
        ),
        "id",
    )
    terms = apply_text_udf(_featurize_examples, "text", EXAMPLES_SCHEMA)
    features_df = examples_df.select(
        F.hash("id").alias("lot"), "id", "label", terms.alias("terms")
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield fit_window_model(
            *_collect_training_examples(batches, max_terms), config
        ).to_arrow()

    # Add an all-null row so the training task runs even if there are no examples.
    train_df = features_df.unionByName(
        docs.sparkSession.range(1).select(), allowMissingColumns=True
    ).repartition(1)
    model = materialize(
        train_df.sortWithinPartitions("lot", "id")
        .select("label", "terms.*")
        .mapInArrow(fit_partition, MODEL_SCHEMA)
    )
    release_scratch_tables(matched_labels_df)
    return model


def score_toxicity(docs: DataFrame, model: DataFrame, text: str = "text") -> DataFrame:
    """Add a ``score`` column between 0 and 1 using a model returned by ``fit_toxicity``.

    Texts with no words get the model's base rate. Each individual text must fit in task memory.
    """
    shared_model = share(
        docs.sparkSession, FactorizationMachine.from_arrow(model.limit(1).toArrow())
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(predict_max_window_scores(shared_model.value, texts))

    return docs.withColumn("score", apply_text_udf(score_batch, text, "DOUBLE"))


def predict_max_window_scores(
    model: FactorizationMachine, texts: pa.Array
) -> np.ndarray:
    """Return the maximum predicted probability over the windows of each UTF-8 text."""
    windows, offsets = build_hashed_features(texts)
    return np.maximum.reduceat(model.probabilities(windows), offsets[:-1])


def fit_window_model(
    windows: SparseRows, offsets: np.ndarray, labels: np.ndarray, config: TrainingConfig
) -> FactorizationMachine:
    """Train a window-level model from per-text labels. Text ``i`` has windows ``offsets[i]:offsets[i + 1]``."""
    if len(np.unique(labels)) < 2:
        return FactorizationMachine.fit(windows.take(offsets[:-1]), labels, config)
    text_idx = np.repeat(np.arange(len(labels)), np.diff(offsets))
    initial_model = FactorizationMachine.fit(windows, labels[text_idx], config)
    toxic_idx = np.flatnonzero(labels[text_idx])
    clean_idx = np.flatnonzero(labels[text_idx] == 0)
    ranked_idx = toxic_idx[
        np.lexsort(
            (-initial_model.probabilities(windows.take(toxic_idx)), text_idx[toxic_idx])
        )
    ]
    in_top_half = (
        2 * (toxic_idx - offsets[text_idx[toxic_idx]])
        < np.diff(offsets)[text_idx[toxic_idx]]
    )
    train_idx = np.concatenate([ranked_idx[in_top_half], clean_idx])
    return FactorizationMachine.fit(
        windows.take(train_idx), labels[text_idx[train_idx]], config
    )


def build_hashed_features(
    texts: pa.Array, stride: int = WINDOW_WORDS // 2
) -> tuple[SparseRows, np.ndarray]:
    """Return hashed term features for each window and the offsets of each text's windows.

    A feature's value is the square root of its smoothed relative term frequency. Windows start every ``stride``
    words, except that the last is aligned to the end of the text. A text with no words has one empty window.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts.cast(pa.large_string())), OTHER_SEPARATORS, " "
    )
    words = split_words(normalized, ASCII_NON_ALPHANUMERIC)
    last_starts = np.maximum(words.counts() - WINDOW_WORDS, 0)
    window_counts = 1 + (last_starts + stride - 1) // stride
    text_idx, idx_in_text = expand_ranges(np.zeros_like(window_counts), window_counts)
    starts = words.bounds[text_idx] + np.minimum(
        idx_in_text * stride, last_starts[text_idx]
    )
    sizes = np.minimum(words.counts(), WINDOW_WORDS)[text_idx]
    window_idx, word_idx = expand_ranges(starts, starts + sizes)

    encoded = words.values.view(pa.large_string()).dictionary_encode()
    codes = encoded.indices.to_numpy()[word_idx]
    window_bits = window_idx << HASH_BITS
    lengths = pc.utf8_length(encoded.dictionary).to_numpy()[codes]
    keys = [window_bits | _hash_terms(encoded.dictionary, 0)[codes]]
    for stem_len in STEM_CHARS:
        stems = pc.utf8_slice_codeunits(
            encoded.dictionary, 0, stem_len
        ).dictionary_encode()
        keys.append(
            (
                window_bits
                | _hash_terms(stems.dictionary, stem_len)[stems.indices.to_numpy()][
                    codes
                ]
            )[lengths >= stem_len]
        )
    keys, term_counts = np.unique(np.concatenate(keys), return_counts=True)
    window_idx = keys >> HASH_BITS
    features = (keys % (1 << HASH_BITS)).astype(np.int32)
    values = np.sqrt(term_counts / (sizes[window_idx] + SMOOTHING_WORDS)).astype(
        np.float32
    )
    return SparseRows(
        np.searchsorted(window_idx, np.arange(len(sizes) + 1)), features, values
    ), sizes_to_offsets(window_counts)


def _hash_terms(terms: pa.Array, seed: int) -> np.ndarray:
    return (hash_words(terms, seed) % (1 << HASH_BITS)).astype(np.int64)


def _featurize_examples(texts: pa.Array) -> pa.StructArray:
    """Return one ``EXAMPLES_SCHEMA`` row per text. Training windows do not need to overlap."""
    windows, offsets = build_hashed_features(texts, WINDOW_WORDS)
    features, values = (
        pa.ListArray.from_arrays(windows.bounds[offsets], column)
        for column in windows[1:]
    )
    window_terms = pa.ListArray.from_arrays(offsets, np.diff(windows.bounds))
    return struct_array(features=features, values=values, window_terms=window_terms)


def _collect_training_examples(
    batches: Iterator[pa.RecordBatch], max_terms: int
) -> tuple[SparseRows, np.ndarray, np.ndarray]:
    """Collect labelled rows up to ``max_terms`` total terms and return their windows, window offsets and labels."""
    chunks = [
        [
            np.zeros(0, dtype)
            for dtype in (np.int32, np.float32, np.int64, np.int32, np.int32)
        ]
    ]
    for batch in map(pa.RecordBatch.drop_null, batches):
        term_counts = pc.list_value_length(batch["features"]).to_numpy()
        capped_batch = batch[
            : np.searchsorted(np.cumsum(term_counts), max_terms, "right")
        ]
        max_terms -= term_counts.sum()
        if len(capped_batch):
            flat_columns = [
                capped_batch[name].flatten().to_numpy()
                for name in ("features", "values", "window_terms")
            ]
            windows_per_text = pc.list_value_length(
                capped_batch["window_terms"]
            ).to_numpy()
            chunks.append(
                [*flat_columns, windows_per_text, capped_batch["label"].to_numpy()]
            )
    features, values, window_terms, window_counts, labels = map(
        np.concatenate, zip(*chunks)
    )
    return (
        SparseRows(sizes_to_offsets(window_terms), features, values),
        sizes_to_offsets(window_counts),
        labels,
    )
