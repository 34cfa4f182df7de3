"""Streaming jobs over work documents: fact rows, current works and the concept baseline."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfolio.errors import InputError
from gapfolio.functions.documents import is_usable_concept
from gapfolio.operators.documents import get_latest_records, with_dates
from gapfolio.operators.harvest import build_harvest_list, work_concept_rows
from gapfolio.operators.relational import known, union_all
from gapfolio.operators.roster import validate_roster
from gapfolio.operators.rules import compile_alias_rules
from gapfolio.settings import DEFAULTS
from gapfolio.sources import files, schemas
from gapfolio.sources.curated import Curation
from gapfolio.sources.keyed_table import KeyedTable, keyed_table_exists
from gapfolio.sources.storage import cached, archive_output
from gapfolio.streaming.runner import StreamJob, for_each_batch

WITHOUT_ID = "without_id"

CURRENT_WORKS_SCHEMA = """
    work_id STRING, record_id BIGINT, fetched_at TIMESTAMP, title STRING, cited_by_count BIGINT,
    versions BIGINT, first_fetched_at TIMESTAMP
"""
_COUNTED_WORKS_SCHEMA = "id STRING, record_id BIGINT, fetched_at TIMESTAMP, period INT, concept_ids ARRAY<STRING>"


def harvest_facts(
    docs: DataFrame,
    curation: Curation,
    output_dir: str,
    start: date = DEFAULTS.start_date,
) -> StreamJob:
    """Append each incoming document's fact rows, with its ``record_id``, exactly once.

    The roster and alias rules are validated and captured when the job is built; edits take effect on restart.
    """
    validate_roster(curation.roster)
    path = f"{output_dir}/facts"
    if keyed_table_exists(docs.sparkSession, path):
        raise InputError(
            f"{path} holds a stored fact table, which a stream cannot append to; choose another folder."
        )
    authors_df = build_harvest_list(curation.roster, curation.overrides)
    facts_df = work_concept_rows(
        docs,
        authors_df,
        compile_alias_rules(curation.aliases),
        start,
        carry=["record_id"],
    )
    return StreamJob(
        facts_df.writeStream.format("parquet").option("path", path),
        output_dir,
        lambda: files.read_dataset(
            docs.sparkSession, path, f"record_id BIGINT, {schemas.FACTS}"
        ),
    )


def current_works(docs: DataFrame, output_dir: str) -> StreamJob:
    """Maintain the latest record for each work, with its version count and first fetch time.

    A late-arriving older record counts as a version but does not replace the latest one. Records without an
    ID are quarantined under ``without_id``.
    """
    table = KeyedTable(
        docs.sparkSession, f"{output_dir}/works", CURRENT_WORKS_SCHEMA, ("work_id",)
    )

    def upsert_works(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_path = f"{output_dir}/{WITHOUT_ID}/batch={batch_id}"
        archive_output(batch_df.sparkSession, quarantine_path)
        batch_df.filter(known("whole_record")).select("whole_record.*").write.mode(
            "append"
        ).parquet(quarantine_path)
        valid_df = batch_df.filter(known("work_id")).drop("whole_record")
        merged_df = (
            union_all([valid_df, table.rows_for(valid_df, before=batch_id)])
            .groupBy("work_id")
            .agg(
                F.max(
                    F.struct("fetched_at", "record_id", "title", "cited_by_count")
                ).alias("newest"),
                F.sum("versions").alias("versions"),
                F.min("first_fetched_at").alias("first_fetched_at"),
            )
        )
        table.upsert(batch_id, merged_df.select("*", "newest.*"))

    records_df = docs.select(
        F.col("id").alias("work_id"),
        "record_id",
        "fetched_at",
        "title",
        "cited_by_count",
        F.lit(1).alias("versions"),
        F.col("fetched_at").alias("first_fetched_at"),
        F.when(F.col("id").isNull(), F.struct(*docs.columns)).alias("whole_record"),
    )
    return StreamJob(for_each_batch(records_df, upsert_works), output_dir, table.read)


def concept_counts(docs: DataFrame, output_dir: str) -> StreamJob:
    """Maintain work counts per concept and year, using only the latest record for each work.

    A state table stores the concepts and year each work was counted under, so an update can retract them.
    A count that falls to 0 is deleted.
    """
    spark = docs.sparkSession
    state_table = KeyedTable(
        spark, f"{output_dir}/counted_works", _COUNTED_WORKS_SCHEMA, ("id",)
    )
    counts_table = KeyedTable(
        spark, f"{output_dir}/counts", schemas.BASELINE, ("concept_id", "period")
    )

    def build_deltas(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            F.explode("concept_ids").alias("concept_id"),
            "period",
            F.lit(sign).alias("global_works"),
        )

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        previous_df = state_table.rows_for(batch_df, before=batch_id)
        state_table.upsert(
            batch_id, get_latest_records(batch_df.unionByName(previous_df))
        )
        deltas_df = union_all(
            [
                build_deltas(state_table.read(since=batch_id), 1),
                build_deltas(previous_df, -1),
            ]
        )
        total = F.sum("global_works").alias("global_works")
        with cached(
            deltas_df.groupBy(*counts_table.keys)
            .agg(total)
            .filter(F.col("global_works") != 0)
        ) as changes_df:
            totals_df = (
                changes_df.unionByName(
                    counts_table.rows_for(changes_df, before=batch_id)
                )
                .groupBy(*counts_table.keys)
                .agg(total)
            )
            counts_table.upsert(batch_id, totals_df, delete_where="global_works = 0")

    concept_ids = F.array_distinct(F.filter("concepts", is_usable_concept)["id"])
    works_df = with_dates(docs.filter(known("id"))).select(
        "id",
        "record_id",
        "fetched_at",
        F.col("year").alias("period"),
        concept_ids.alias("concept_ids"),
    )
    return StreamJob(
        for_each_batch(works_df, upsert_counts), output_dir, counts_table.read
    )
