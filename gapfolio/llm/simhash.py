"""Group near-duplicate documents by their SimHash fingerprints.

Words are split on ASCII whitespace, with A-Z lowercased. A shingle is a word n-gram joined by spaces;
a text with fewer words forms a single shingle. A fingerprint bit is set if it is set in more than half of the
shingles' XXH64 hashes, so all texts without words hash to zero. Grouping shuffles fingerprints rather than
texts, and deduplicates them before searching for similar pairs.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfolio.llm.batches import apply_text_udf
from gapfolio.llm.columns import text_bytes, unique_column_name
from gapfolio.llm.hamming import find_pairs_within_distance
from gapfolio.operators.components import with_component
from gapfolio.operators.relational import broadcast_if_small, first_per_key, join_skewed
from gapfolio.sources.storage import (
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash as a long."""

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(content, shingle_words) for content in texts.to_pylist()],
            pa.int64(),
        )

    return apply_text_udf(hash_batch, text, "BIGINT")


def group_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and ``component_id`` is the smallest ID
    in the connected component. Rows are grouped by text only, so rows that share an ID may be in different
    groups. The minimum ignores null IDs; a group with only null IDs has a null ``component_id``.
    Each text must fit in a task's memory.
    """
    members_df = _assign_components(
        docs.select(F.col(doc_id).alias("doc_id"), fingerprint(text, shingle_words)),
        max_distance,
    )
    min_ids_df = members_df.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_skewed(members_df, min_ids_df, ["component"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per ``group_near_duplicates`` group: the one with the smallest ID.

    Null IDs sort last. Ties are broken by a hash of the text, then by a hash of the remaining columns.
    The texts are not shuffled as long as the keys of the dropped rows are small enough to broadcast;
    otherwise they are shuffled once.
    """
    digest = F.xxhash64(text_bytes(text))
    keyed_df = docs.select(
        F.col(doc_id).alias("doc_id"),
        digest.alias("digest"),
        fingerprint(text, shingle_words),
    )
    key_col = unique_column_name(docs, "key")
    keep_col = unique_column_name(docs, "stays")
    members_df = _assign_components(keyed_df, max_distance)
    exceptions_df, (n_tied_keys,) = materialize_with_metrics(
        _find_dedup_exceptions(members_df).toDF(key_col, keep_col), F.count_if(keep_col)
    )
    release_scratch_tables(members_df)

    keyed_docs_df = docs.withColumn(key_col, F.concat_ws(" ", digest, doc_id))
    deduped_df = keyed_docs_df.join(
        broadcast_if_small(exceptions_df), key_col, "left_anti"
    )
    if n_tied_keys:
        tiebreak_cols = [
            F.col(f"`{name.replace('`', '``')}`").cast("string")
            for name in docs.columns
            if name != text
        ]
        tied_df = keyed_docs_df.join(
            exceptions_df.filter(F.col(keep_col)), key_col, "left_semi"
        )
        deduped_df = deduped_df.union(
            first_per_key(
                tied_df, [key_col], [F.col(text).isNull(), F.xxhash64(*tiebreak_cols)]
            )
        )
    return deduped_df.drop(key_col)


def _find_dedup_exceptions(members_df: DataFrame) -> DataFrame:
    """Return the keys to drop (flagged false) and the canonical keys shared by multiple rows (flagged true)."""
    key = F.concat_ws(" ", "digest", "doc_id")
    key_counts_df = members_df.groupBy("component", key.alias("key")).count()
    canonical_df = first_per_key(
        members_df, ["component"], [F.asc_nulls_last("doc_id"), "digest"]
    )
    canonical_keys_df = canonical_df.select("component", key.alias("winner"))
    is_canonical = F.col("key") == F.col("winner")
    return (
        join_skewed(key_counts_df, canonical_keys_df, ["component"])
        .filter(~is_canonical | (F.col("count") > 1))
        .select("key", is_canonical)
    )


def _assign_components(keyed_df: DataFrame, max_distance: int) -> DataFrame:
    """Rename the last column to ``fingerprint`` and add its connected component as ``component``."""
    fingerprints_df = materialize(keyed_df.toDF(*keyed_df.columns[:-1], "fingerprint"))
    distinct_df = materialize(fingerprints_df.select("fingerprint").distinct())
    edges_df = find_pairs_within_distance(distinct_df, max_distance)
    components_df = materialize(
        with_component(distinct_df.toDF("node"), edges_df).toDF(
            "fingerprint", "component"
        )
    )
    members_df = materialize(
        join_skewed(fingerprints_df, components_df, ["fingerprint"])
    )
    release_scratch_tables(fingerprints_df, distinct_df, edges_df, components_df)
    return members_df


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, start, None) for start in range(shingle_size)])
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    while chunk := b"".join(islice(hashes, SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(chunk, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1).tobytes(),
        "big",
        signed=True,
    )
