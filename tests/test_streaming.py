"""Tests that streams match their batch definitions regardless of arrival order, batch boundaries and restarts."""

import os
import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gapfolio.plans import streams
from gapfolio.plans.definitions import definition
from gapfolio.sources.keyed_table import KeyedTable
from gapfolio.sources.tables import stream_landing
from gapfolio.streaming import documents, facts
from tests.builders import make_arrow_table, at, concept, doc, make_fact
from tests.comparing import assert_matches_sql, assert_rows

OLD_TIMESTAMP = 1_500_000_000
STREAM_SOURCE_TABLES = {
    "stream_harvest_facts": "work_docs",
    "stream_work_upsert": "work_docs",
    "stream_concept_counts": "work_docs",
    "stream_unit_cells": "work_facts",
    "stream_critical_mass_alerts": "work_facts",
    "stream_late_works": "fact_updates",
    "stream_fetch_health": "result_pages",
}


@pytest.mark.parametrize(("name", "table"), STREAM_SOURCE_TABLES.items())
def test_out_of_order_arrival_with_mid_batch_failure(
    spark, odd_dir, tmp_path, monkeypatch, name, table
):
    data_dir = shutil.copytree(
        odd_dir, tmp_path / "data", ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    landing_dir = data_dir / f"{table}.parquet"
    landing_dir.mkdir()
    rows = pq.read_table(f"{odd_dir}/{table}.parquet")
    shuffled_indices = random.Random(1).sample(range(len(rows)), len(rows))
    original_upsert = KeyedTable.upsert

    def run_stream():
        return getattr(streams, name)(spark, str(data_dir), str(tmp_path / "out"))

    def fail_after_upsert(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise ConnectionError("stopped for the test")

    pq.write_table(rows.take(shuffled_indices[::2]), landing_dir / "first.parquet")
    run_stream()
    pq.write_table(rows.take(shuffled_indices[1::2]), landing_dir / "second.parquet")
    os.utime(landing_dir / "second.parquet", (OLD_TIMESTAMP, OLD_TIMESTAMP))
    if name != "stream_harvest_facts":
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            patch.setattr(KeyedTable, "upsert", fail_after_upsert)
            run_stream()
    assert_matches_sql(run_stream(), definition(name), odd_dir)


def append_and_read_stream(spark, landing_dir, table, rows):
    """Write the rows to a new Parquet file in the landing directory and return a stream over that directory."""
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
    )
    return stream_landing(spark, str(landing_dir), table)


def test_revision_retracts_counts_and_stale_record_is_ignored(spark, tmp_path):
    def ingest_and_get_counts(*rows):
        return documents.concept_counts(
            append_and_read_stream(spark, tmp_path / "in", "work_docs", rows),
            str(tmp_path),
        ).catch_up()

    original = doc(1, "w", concepts=[concept("CA"), concept("CB")], fetched_at=at(1))
    assert_rows(ingest_and_get_counts(original), [("CA", None, 1), ("CB", None, 1)])
    revised = doc(
        2, "w", concepts=[concept("CA")], fetched_at=at(1), publication_year=2020
    )
    assert_rows(
        ingest_and_get_counts(revised, doc(3, "w", concepts=[concept("CC")])),
        [("CA", 2020, 1)],
    )


def test_records_without_id_are_quarantined(spark, tmp_path):
    stream = append_and_read_stream(
        spark,
        tmp_path / "in",
        "work_docs",
        [doc(1, None, title="Nameless"), doc(2, "w")],
    )
    assert_rows(
        documents.current_works(stream, str(tmp_path)).catch_up().select("work_id"),
        [("w",)],
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / documents.WITHOUT_ID)).select("title"),
        [("Nameless",)],
    )


def test_late_row_corrects_alert_for_author_first_seen_after_threshold(spark, tmp_path):
    def ingest_and_get_alerts(*rows):
        return facts.critical_mass_alerts(
            append_and_read_stream(spark, tmp_path / "in", "work_facts", rows),
            str(tmp_path),
        ).catch_up()

    initial_rows = [
        make_fact("w", f"a{hour}", harvested_at=at(hour)) for hour in range(1, 7)
    ]
    assert_rows(
        ingest_and_get_alerts(*initial_rows), [("u1", "CA", at(1), at(4), "a4", 6)]
    )
    assert_rows(
        ingest_and_get_alerts(make_fact(None, "a6", harvested_at=at(0))),
        [("u1", "CA", at(0), at(3), "a3", 6)],
    )
