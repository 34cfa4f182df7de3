"""Five-stage pipeline that converts raw documents into token IDs for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of the
previous stage. All but the last preserve their input columns. Null text is treated as empty, null IDs and duplicate
rows are allowed, and empty input yields empty output. Text is never truncated, so the longest document must fit in a task.
Extra columns pass through regardless of name until the last stage drops them. This module belongs to ``gapfolio.llm``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfolio.llm.columns import unique_column_name
from gapfolio.llm.decontamination import drop_contaminated
from gapfolio.llm.pieces import encode_pieces
from gapfolio.llm.pii import redact_pii
from gapfolio.llm.quality import drop_low_quality
from gapfolio.llm.queries import token_digest_columns, read_corpus_table
from gapfolio.llm.simhash import drop_near_duplicates
from gapfolio.sources.storage import materialize, release_scratch_tables


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are repetitive or too short, including null and empty ones."""
    return drop_low_quality(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group (nulls last)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark table. Empty documents are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags such as ``[EMAIL]`` and update ``n_chars`` where the text changed. No rows are dropped."""
    if "n_chars" not in docs.columns:
        return redact_pii(docs)
    original_col = unique_column_name(docs, "original")
    new_length = F.when(
        F.col("text") != F.col(original_col),
        F.length("text").cast(docs.schema["n_chars"].dataType),
    )
    redacted = redact_pii(docs.withColumn(original_col, F.col("text")))
    return redacted.withColumn("n_chars", F.coalesce(new_length, "n_chars")).drop(
        original_col
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the ``doc_id``, token count, round-trip digests and SentencePiece ``ids`` of each row."""
    return encode_pieces(docs, round_trip=True).select(
        "doc_id", *token_digest_columns(), "ids"
    )


STAGES = [
    ("quality_rules", keep_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", decontaminate),
    ("pii", mask_personal_data),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release_scratch_tables(previous_docs)
    return docs
