"""Streaming job over saved catalogue responses: hourly health metrics for a running harvest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfolio.functions.dates import truncate_to_utc_hour
from gapfolio.operators.pages import OUTCOMES, classify_page_outcome
from gapfolio.operators.relational import union_all
from gapfolio.sources.keyed_table import KeyedTable
from gapfolio.streaming.runner import StreamJob, deduplicate_members, for_each_batch

HOURLY_HEALTH_SCHEMA = """
    hour_start TIMESTAMP, requests BIGINT, good BIGINT, broken BIGINT, retryable BIGINT, refused BIGINT,
    authors BIGINT, failure_rate DOUBLE
"""


def fetch_health(pages: DataFrame, output_dir: str) -> StreamJob:
    """Maintain request counts by outcome, the distinct author count and the failure rate per UTC hour."""
    table = KeyedTable(
        pages.sparkSession, f"{output_dir}/hours", HOURLY_HEALTH_SCHEMA, ("hour_start",)
    )
    with_hour_df = pages.withColumn("hour_start", truncate_to_utc_hour("fetched_at"))
    requests_df = with_hour_df.select(
        "hour_start", classify_page_outcome().alias("outcome")
    )
    metrics_df = (
        union_all(
            [
                requests_df,
                deduplicate_members(
                    with_hour_df, ["hour_start"], {"author": "author_id"}
                ),
            ]
        )
        .groupBy("hour_start")
        .agg(
            F.count("outcome").alias("requests"),
            *[
                F.count_if(F.col("outcome") == outcome).alias(outcome)
                for outcome in OUTCOMES
            ],
            F.count("member").alias("authors"),
        )
        .withColumn(
            "failure_rate", (F.col("requests") - F.col("good")) / F.col("requests")
        )
    )
    return StreamJob(
        for_each_batch(
            metrics_df, lambda batch_df, batch_id: table.upsert(batch_id, batch_df)
        ),
        output_dir,
        table.read,
    )
