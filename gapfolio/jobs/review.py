"""Jobs that produce datasets for manual data quality review."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfolio.operators.affiliations import SAMPLE_SIZE, sample_for_review
from gapfolio.operators.quality import flag_documents
from gapfolio.sources import files
from gapfolio.sources.storage import materialize

log = logging.getLogger(__name__)

FLAGGED = "flagged_documents"
ISSUE_COUNTS = "problem_counts"
SAMPLE = "affiliation_sample"


def validate_documents(docs: DataFrame, review_dir: str) -> DataFrame:
    """Write the invalid documents and the count per issue, and return one row per record and issue."""
    flagged = files.store(flag_documents(docs), f"{review_dir}/{FLAGGED}")
    issues = flagged.select(
        "record_id",
        F.explode("problems").alias("problem"),
        F.col("id").alias("work_id"),
    )
    counts = files.store(
        issues.groupBy("problem").count(), f"{review_dir}/{ISSUE_COUNTS}"
    )
    log.info("Documents per problem: %s", dict(sorted(counts.collect())))
    return issues


def draw_affiliation_sample(
    facts: DataFrame, review_dir: str, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Write a deterministic sample of each unit's authorships as CSV, and return it."""
    sample = materialize(sample_for_review(facts, size, seed))
    files.write_dataset(
        sample.orderBy("unit_id_auto", "work_id", "author_id"),
        f"{review_dir}/{SAMPLE}",
        "csv",
    )
    return sample
