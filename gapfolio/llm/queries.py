"""Queries that run each corpus operator on the full tables of a data directory, replacing large outputs with digests.

The directory contains ``documents`` (doc_id, text, ...), ``benchmark`` (item_id, text), ``labels`` (doc_id, toxic)
and ``pages`` (page_id, url, html), each as ``<name>.parquet``. Digests let two runs be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfolio.llm.archive_reader import read_archives, resolve_revisits
from gapfolio.llm.archive_writer import write_archives
from gapfolio.llm.columns import format_spans, text_bytes
from gapfolio.llm.decontamination import find_contamination
from gapfolio.llm.exact_dedup import exact_duplicate_groups
from gapfolio.llm.pieces import encode_pieces
from gapfolio.llm.pii import find_pii
from gapfolio.llm.quality import measure_quality
from gapfolio.llm.secret_scan import find_secrets
from gapfolio.llm.simhash import group_near_duplicates
from gapfolio.llm.substring_dedup import remove_repeated_passages
from gapfolio.llm.token_alignment import align_tokens, count_links, score_links
from gapfolio.llm.token_output import read_token_files, write_token_files
from gapfolio.llm.toxicity import fit_toxicity, score_toxicity
from gapfolio.sources.storage import freeing_shuffles, materialize, temporary_dir

END_OF_DOCUMENT = 2
TOXICITY_THRESHOLD = 0.7
FOLDS, HELD_OUT_FOLD = 3, 1


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matching items."""
    contamination_df = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through web archives, resolving each revisit record to the original response's payload."""
    path = temporary_dir(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), path)
    records_df = read_archives(spark, path).select(
        "record_id",
        "record_type",
        "refers_to",
        F.col("headers")["page-id"].cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    return resolve_revisits(materialize(records_df)).select(
        "page_id",
        *[
            F.coalesce(f"original.{name}", name).alias(name)
            for name in ("payload_bytes", "payload_digest")
        ],
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` fold (a third of the labels)."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    scored_df = score_toxicity(docs, fit_toxicity(docs, labels.filter(~is_held_out)))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip documents through token files and return each one's offset, token count and checksum."""
    path = temporary_dir(spark, "tokens")
    with freeing_shuffles(spark):
        write_token_files(read_corpus_table(spark, data_dir), path, END_OF_DOCUMENT)
    tokens_df = read_token_files(spark, path, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts by kind, a digest of the base spans, and all spans."""
    spans = F.col("secrets")
    return find_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *[_count_spans_of_kind(spans, kind) for kind in ("assign", "access", "hex")],
        _sha256(
            format_spans(F.filter(spans, lambda span: span.kind != "literal"))
        ).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        _count_spans_of_kind(spans, "literal"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics and whether it passes the quality rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    metrics_df = measure_quality(read_corpus_table(spark, data_dir))
    return metrics_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "passage_chars", "longest_repeat"
    )


def pii_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII: counts and a digest of the base spans, plus all spans."""
    base_spans = F.filter("pii", lambda span: span.base)
    return find_pii(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *[
            _count_spans_of_kind(base_spans, kind)
            for kind in ("email", "ip", "card", "phone")
        ],
        _sha256(format_spans(base_spans)).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a digest of the remaining text."""
    n_bytes = F.length(text_bytes("text")).cast("long")
    return remove_repeated_passages(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        _sha256("kept").alias("kept_sha256"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece IDs and of the decoded text."""
    return encode_pieces(read_corpus_table(spark, data_dir), round_trip=True).select(
        "doc_id", *token_digest_columns()
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups_df = group_near_duplicates(read_corpus_table(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level BPE and SentencePiece tokens and score the links by corpus frequency."""
    aligned_df = materialize(
        align_tokens(read_corpus_table(spark, data_dir).select("doc_id", "text")).drop(
            "text"
        )
    )
    digest = F.when(F.col("n_groups") > 0, _sha256("notation")).otherwise("")
    return score_links(aligned_df, count_links(aligned_df), notation=True).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        digest.alias("groups_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, in which the document with the largest ID is retained."""
    return exact_duplicate_groups(read_corpus_table(spark, data_dir))


def token_digest_columns() -> list[Column]:
    """Build the ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` columns from ``ids`` and ``decoded``."""
    return [
        _array_size("ids").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    ]


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)


def _array_size(items: Column | str) -> Column:
    return F.size(items).cast("long")


def _count_spans_of_kind(spans: Column, kind: str) -> Column:
    return _array_size(F.filter(spans, lambda span: span.kind == kind)).alias(
        f"n_{kind}"
    )
