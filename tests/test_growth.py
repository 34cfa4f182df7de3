"""Scalability tests that bound shuffle volume, write volume and rows per task. All data is synthetic."""

import csv
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gapfolio.jobs import cells
from gapfolio.jobs.fact_store import store_facts
from gapfolio.jobs.upkeep import merge_updates, reassign_units
from gapfolio.learning import recommend
from gapfolio.learning.text_classifier import TextClassifier
from gapfolio.operators import (
    history,
    identity,
    output,
    panel,
    people,
    quality,
    relational,
    resampling,
    restatement,
    similarity,
    upkeep,
)
from gapfolio.sources import csv_records, files, schemas
from gapfolio.sources.keyed_table import KeyedTable
from gapfolio.sources.storage import materialize
from tests.builders import at, authorship, concept, doc, make_df
from tests.comparing import assert_rows
from tests.metering import metered

# The text is unique per row so that shuffle compression cannot hide its size.
LONG_TEXT = "sha2(string(id), 512) || sha2(string(-id), 512)"
LONG_BYTES = 256


@pytest.fixture
def large(spark):
    """Return a session with automatic broadcast joins disabled, so queries are planned as if tables were large."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture
def small_portions(monkeypatch):
    monkeypatch.setattr(relational, "PORTION_ROWS", 2000)


def generate_facts(spark, num_rows, **columns):
    """Generate facts with four concepts per work. ``columns`` adds or overrides SQL expressions over the row ``id``."""
    defaults = {
        "work_id": "string(id div 4)",
        "published_date": "'2023-01-01'",
        "year": "2023",
        "author_id": "string(id div 8)",
        "raw_affiliation": "'somewhere'",
        "unit_id_auto": "'u'",
        "unit_name_auto": "'U'",
        "institution_ror": "'u'",
        "concept_id": "string(id % 40)",
        "concept_level": "2",
        "concept_name": "'topic'",
        "harvested_at": "timestamp_seconds(1)",
    }
    return materialize(
        spark.range(num_rows).select(
            *[F.expr(sql).alias(name) for name, sql in (defaults | columns).items()]
        )
    )


def test_tokens_shared_by_all_labels_do_not_cross_join_texts_and_labels(
    large, tmp_path, monkeypatch
):
    monkeypatch.setattr(relational, "BROADCAST_ROWS", 0)
    label = F.least("id", F.lit(1500)).cast("string")
    text = F.concat(F.lit("department of studies "), label)
    examples_df = large.range(3000).select(text.alias("text"), label.alias("label"))
    model = TextClassifier.train(examples_df, "text", "label", str(tmp_path / "model"))
    with metered(large, tmp_path) as metrics:
        assert (
            model.predict(examples_df, "text").filter("confidence > 0").count() == 3000
        )
    assert metrics.shuffled_rows < 1500 * 1500 / 3


def test_recommendations_avoid_author_concept_cross_join_and_are_independent_of_block_size(
    large, tmp_path, monkeypatch
):
    # One work links all 300 concepts; another 4,000 authors have one concept each.
    id_expr = "string(greatest(id, 299))"
    facts_df = generate_facts(
        large, 4300, work_id=id_expr, author_id=id_expr, concept_id="string(id % 300)"
    )
    with metered(large, tmp_path) as metrics:
        recommendations = recommend.recommend_concepts(
            facts_df, 2024, str(tmp_path / "one"), k=2
        ).collect()
    assert len(recommendations) == 2 * 4000 and metrics.shuffled_rows < 4000 * 300 / 2
    monkeypatch.setattr(recommend, "BAND_CONCEPTS", 128)
    assert_rows(
        recommend.recommend_concepts(facts_df, 2024, str(tmp_path / "several"), k=2),
        recommendations,
    )


def test_read_after_upsert_shuffles_only_updated_and_requested_rows(large, tmp_path):
    def make_key_value_df(step, value):
        return large.range(0, 60_000, step).selectExpr(
            "string(nullif(id, 0)) AS key", f"{value} AS value"
        )

    table = KeyedTable(
        large,
        str(tmp_path / "table"),
        "key STRING, value INT",
        ("key",),
        rows_per_file=10_000,
    )
    table.replace(make_key_value_df(1, 0))
    table.upsert(1, make_key_value_df(200, 1))
    with metered(large, tmp_path) as metrics:
        assert_rows(table.read().groupBy("value").count(), [(0, 59_700), (1, 300)])
        assert_rows(
            table.rows_for(make_key_value_df(100, 0)).groupBy("value").count(),
            [(0, 300), (1, 300)],
        )
    assert metrics.shuffled_rows < 10_000


def test_finds_duplicate_authorships_without_shuffling_full_rows(large, tmp_path):
    facts_df = generate_facts(
        large,
        20_000,
        raw_affiliation=LONG_TEXT,
        concept_id="string(greatest(id, 1) % 40)",
    )
    with metered(large, tmp_path) as metrics:
        assert_rows(
            upkeep.find_duplicate_authorships(facts_df).select("work_id"), [("0",)] * 4
        )
    assert metrics.shuffled_bytes < 20_000 * LONG_BYTES / 4


def test_merge_detects_changes_without_shuffling_text_columns(
    large, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "gapfolio.jobs.fact_store.KeyedTable",
        lambda *args: KeyedTable(*args, rows_per_file=10_000),
    )
    store_path = str(tmp_path / "store")
    text_columns = {"raw_affiliation": LONG_TEXT}
    store_facts(
        generate_facts(
            large,
            20_000,
            **text_columns,
            unit_name_auto="'u'",
            institution_ror="string(null)",
        ),
        store_path,
    )
    # One row differs only in which of two adjacent columns is null.
    updates_df = generate_facts(
        large, 20_000, **text_columns, unit_name_auto="if(id = 9, null, 'u')"
    )
    updates_df = updates_df.withColumn(
        "institution_ror", F.when(F.isnull("unit_name_auto"), "u")
    )
    with metered(large, tmp_path) as metrics:
        assert merge_updates(updates_df, store_path) == {
            "inserted": 0,
            "replaced": 1,
            "unchanged": 4999,
            "stale": 0,
        }
    assert metrics.shuffled_bytes < 20_000 * LONG_BYTES


def test_initial_cell_build_shuffles_facts_once(large, tmp_path, monkeypatch):
    facts_df = generate_facts(large, 20_000)
    # Make the job fail at the merge step so that only the initial build is measured.
    monkeypatch.setattr(cells, "merge_updates", None)
    with metered(large, tmp_path) as metrics, pytest.raises(TypeError):
        cells.refresh_cells(facts_df, facts_df.limit(0), str(tmp_path / "store"))
    assert_rows(
        cells.cell_store(large, str(tmp_path / "store")).read().select("works"),
        [(500,)] * 40,
    )
    # Each fact is written, aggregated, and written again as two membership rows.
    assert metrics.shuffled_rows < 4.5 * 20_000


def test_all_three_cell_counts_share_one_shuffle(large, tmp_path):
    facts_df = generate_facts(large, 20_000)
    with metered(large, tmp_path) as metrics:
        assert_rows(
            panel.concept_period_facts(facts_df).select("works", "authors_touching"),
            [(500, 500)] * 40,
        )
    assert metrics.shuffled_rows < 1.1 * 20_000


def test_facts_round_trip_through_compressed_csv(large, tmp_path):
    facts_df = generate_facts(large, 100, raw_affiliation="'a, \"b\"\\nc'").select(
        *schemas.FACT_COLUMNS
    )
    files.write_dataset(
        facts_df, str(tmp_path), "csv", compression="gzip", maxRecordsPerFile=10
    )
    assert len(list(tmp_path.glob("*.csv.gz"))) >= 10
    assert_rows(
        files.scan_csv_typed(large, str(tmp_path), schemas.FACTS), facts_df.collect()
    )


def test_small_cells_are_resampled_without_shuffling_a_value_per_resample(
    large, tmp_path, monkeypatch
):
    facts_df = generate_facts(
        large,
        10_000,
        institution_ror="string(id div 1000)",
        concept_id="string(id % 1000)",
    )
    baseline_exprs = (
        "string(id % 1000) AS concept_id",
        "int(2016 + id div 1000) AS period",
        "1 + id AS global_works",
    )
    baseline_df = large.range(8000).selectExpr(*baseline_exprs)
    with metered(large, tmp_path) as metrics:
        stability_rows = resampling.bootstrap_gap_stability(
            facts_df, baseline_df
        ).collect()
    assert (
        len(stability_rows) == 10_000
        and metrics.shuffled_bytes < 2 * 10_000 * resampling.RESAMPLES
    )
    monkeypatch.setattr(resampling, "TILE_LOTS", 700)
    assert_rows(
        resampling.bootstrap_gap_stability(facts_df, baseline_df), stability_rows
    )


def test_rollup_bounds_rows_per_task(large, tmp_path, small_portions):
    facts_df = generate_facts(
        large, 8000, institution_ror="string(id % 7)", work_id="string(id div 8)"
    )
    with metered(large, tmp_path) as metrics:
        totals = [
            row[-3:]
            for row in output.build_output_rollup(facts_df).collect()
            if row.grain == "total"
        ]
    assert totals == [(1000, 1000, 40)] and metrics.largest_task < 25_000


def test_building_validity_intervals_shuffles_facts_once(large, tmp_path):
    facts_df = generate_facts(large, 20_000)
    with metered(large, tmp_path) as metrics:
        assert (
            materialize(
                history.build_validity_intervals(
                    history.get_fact_observations(facts_df)
                )
            ).count()
            == 20_000
        )
    assert metrics.shuffled_rows < 1.1 * 20_000


def test_work_membership_comparison_is_partitioned_by_cell(large, small_portions):
    intervals_df = generate_facts(
        large, 20_000, valid_from="timestamp_seconds(1)", valid_to="timestamp(null)"
    )
    membership_df = restatement.compare_work_membership(intervals_df, at(0)).withColumn(
        "task", F.spark_partition_id()
    )
    partition_counts = membership_df.groupBy("concept_id", "task").count().collect()
    assert [row["count"] for row in partition_counts] == [500] * 40 and len(
        {row.task for row in partition_counts}
    ) > 4


def test_common_tokens_are_not_shuffled_when_model_is_too_large_to_broadcast(
    large, tmp_path, monkeypatch
):
    common_text = "rethinking probabilistic thermodynamics throughout experimental crystallography alongside metallurgy"
    examples_df = large.range(1000).selectExpr(
        f"'{common_text} ' || id AS text", "string(id % 3 div 2) AS label"
    )
    model = TextClassifier.train(examples_df, "text", "label", str(tmp_path / "model"))
    expected = model.predict(examples_df, "text").collect()
    monkeypatch.setattr(relational, "BROADCAST_ROWS", 500)
    with metered(large, tmp_path) as metrics:
        assert_rows(model.predict(examples_df, "text"), expected)
    assert metrics.shuffled_rows < 1000 * 60


def test_staff_candidates_avoid_author_gap_cross_join_and_are_independent_of_block_size(
    large, tmp_path, monkeypatch
):
    # One work links all 300 concepts; another 4,000 authors each have one of the first ten. The rest are gaps.
    id_expr = "string(greatest(id, 299))"
    facts_df = generate_facts(
        large,
        4300,
        work_id=id_expr,
        author_id=id_expr,
        concept_id="string(if(id < 300, id, id % 10))",
    )
    gaps_df = large.range(10, 300).selectExpr(
        "'u' AS unit_id", "string(id) AS concept_id", "1d AS gap_score"
    )
    with metered(large, tmp_path) as metrics:
        candidates = recommend.gap_staff_candidates(
            facts_df, gaps_df, (2022, 2025)
        ).collect()
    assert len(candidates) == 3 * 290 and {row.author_id for row in candidates} == {
        "1000",
        "1001",
        "1002",
    }
    assert metrics.shuffled_rows < 4000 * 290 / 2
    monkeypatch.setattr(recommend, "BAND_CONCEPTS", 128)
    monkeypatch.setattr(recommend, "TEAM_AUTHORS", 100)
    assert_rows(
        recommend.gap_staff_candidates(facts_df, gaps_df, (2022, 2025)), candidates
    )


def test_vectorized_csv_field_split_matches_per_record_parsing():
    # All strings of up to seven of these characters; most are intentionally malformed records.
    records = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('é,"', repeat=length)
    ]
    parsed_records = csv_records._split_fields(
        pa.array(['"skipped', *records])[1:]
    ).to_pylist()
    for record, parsed in zip(records, parsed_records, strict=True):
        assert parsed["fields"] == [
            field or None for field in next(csv.reader([record]))
        ]
        assert parsed["is_unclosed"] == (len(list(csv.reader([record, "next"]))) == 1)


def test_headcount_bounds_rows_per_task(large, tmp_path, small_portions):
    facts_df = generate_facts(large, 20_000)
    with metered(large, tmp_path) as metrics:
        assert_rows(
            people.distinct_headcount(facts_df).select("headcount"), [(500,)] * 40
        )
    assert metrics.largest_task < 2400


def test_profile_audit_shuffles_per_topic_rows_only_for_prolific_authors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(identity, "PROLIFIC_WORKS", 20)
    # Each of the eleven authors has two unrelated clusters of works; the last author is prolific.
    topics = [[concept(f"{cluster}-{n}") for n in range(200)] for cluster in range(2)]
    docs = [
        doc(n, f"w{n}", [authorship(f"a{min(n // 20, 10)}")], topics[n % 2])
        for n in range(222)
    ]
    with metered(spark, tmp_path) as metrics:
        audit_df = identity.audit_author_profiles(
            make_df(spark, "work_docs", docs), make_df(spark, "roster", [])
        )
        assert_rows(
            audit_df.select("reason", "profiles"), [("unrelated_works", 2)] * 11
        )
    assert metrics.shuffled_rows < 222 * 200 / 2


def test_similar_author_ranking_bounds_rows_per_task(large, tmp_path, small_portions):
    facts_df = generate_facts(large, 4000)
    with metered(large, tmp_path) as metrics:
        assert_rows(
            similarity.similar_authors(facts_df).select("similarity"),
            [(1.0,)] * 5 * 500,
        )
    assert metrics.largest_task < 10_000


def test_unit_reassignment_shuffles_only_affected_facts(large, tmp_path):
    store_path = str(tmp_path / "store")
    store_facts(generate_facts(large, 20_000), store_path)
    rule_dfs = make_df(large, "unit_aliases", []), make_df(
        large, "author_overrides", [(1, "7", "v")]
    )
    with metered(large, tmp_path) as metrics:
        assert_rows(reassign_units(*rule_dfs, store_path), [("7", "u", "v", 8, 2)])
    assert metrics.shuffled_rows < 1000


def test_merge_preview_shuffles_only_superseded_facts(large, tmp_path):
    merged_df = upkeep.preview_merge(
        generate_facts(large, 20_000), generate_facts(large, 400, year="2024")
    )
    with metered(large, tmp_path) as metrics:
        assert_rows(merged_df.groupBy("year").count(), [(2023, 19_600), (2024, 400)])
    assert metrics.shuffled_rows < 2000


def test_quality_report_bounds_rows_per_task(large, tmp_path, small_portions):
    facts_df = generate_facts(
        large, 20_000, work_id="string(id div 50)", author_id="'a'"
    )
    with metered(large, tmp_path) as metrics:
        report_df = quality.build_fact_quality_report(
            facts_df, make_df(large, "concept_baseline", [])
        )
        assert_rows(report_df, [(2023, 20_000, 0, 4000, 400, 0, 40)])
    assert metrics.largest_task < 4000
