"""End-to-end batch job tests, mostly through the CLI, covering reruns, interruptions and empty input."""

import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gapfolio import InputError, cli
from gapfolio.jobs import reports, review, seed, upkeep, warehouse
from gapfolio.jobs.fact_store import read_facts
from gapfolio.sources.schemas import FACT_COLUMNS
from tests.builders import (
    make_arrow_table,
    at,
    authorship,
    concept,
    doc,
    make_fact,
    make_df,
    work,
)
from tests.comparing import assert_rows

SPECIAL_CHARS_LABEL = ' Odd, "quoted"\nlabel é '
WORKS = [
    ("w1", "2021", "a1", "u1", ["CA", "CB"]),
    ("w2", "2023", "a1", "u1", ["CA"]),
    ("w3", "2023", "a1", "u1", ["CA"]),
    ("w4", "2023", "a2", "u2", ["CA", "CB"]),
    ("w5", "2023", "a2", "u2", ["CB"]),
    ("w6", "2009", "a2", "u2", ["CB"]),
]


def write_documents(base_dir: Path, works) -> None:
    documents = [
        work(
            id_,
            [authorship(author, None, (unit, None, None))],
            list(map(concept, concepts)),
            publication_date=year,
        )
        for id_, year, author, unit, concepts in works
    ]
    (base_dir / "documents").mkdir(exist_ok=True)
    (base_dir / "documents/works.json").write_text(
        "\n".join(map(json.dumps, documents))
    )


@pytest.fixture
def inputs(tmp_path):
    write_documents(tmp_path, WORKS)
    (tmp_path / "roster.csv").write_text(
        "Name,StaffID\nAda King,a1\nBo Lind,a2\nCy Moor,nan\n"
    )
    (tmp_path / "taxonomy.json").write_text(
        "\n".join(
            map(json.dumps, [{"id": "CA", "label": SPECIAL_CHARS_LABEL}, {"id": "CA"}])
        )
    )
    return tmp_path


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and parses each line of its stdout as JSON."""

    def run(command):
        capsys.readouterr()
        cli.main(command.split())
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run


def build_harvest_options(inputs):
    roster_options = f"--roster {inputs}/roster.csv --rename StaffID author_id"
    return f"--documents {inputs}/documents {roster_options} --output {inputs}/out"


def read_exported_rows(export_dir: Path) -> list[dict]:
    rows = []
    for part_file in sorted(export_dir.glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def test_refresh_resumes_after_failure_and_reruns_only_changed_steps(
    inputs, run, monkeypatch
):
    command = f"refresh {build_harvest_options(inputs)} --taxonomy {inputs}/taxonomy.json --lookback 2"
    export_reports = reports.export_reports

    def list_fact_files():
        return set(inputs.glob("out/facts/**/part-*"))

    def fail_after_partial_export(report_dfs, export_dir):
        export_reports({reports.LATEST: report_dfs[reports.LATEST]}, export_dir)
        raise ConnectionError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(reports, "export_reports", fail_after_partial_export)
        run(command)
    with pytest.raises(SystemExit, match="critical_mass_matrix"):
        run(f"dashboard --exports {inputs}/out/exports --unit u2")

    harvested_files = list_fact_files()
    assert run(command) == [
        {
            "facts": 7,
            "baseline": 4,
            "taxonomy_seed": 2,
            **dict.fromkeys(reports.REPORTS, 4),
        }
    ]
    assert harvested_files and list_fact_files() == harvested_files
    gaps = read_exported_rows(inputs / "out/exports" / reports.GAPS)
    assert [row["unit_id"] + row["concept_id"] for row in gaps] == [
        "u2CA",
        "u1CA",
        "u1CB",
        "u2CB",
    ]
    assert gaps[0]["concept_label"] == SPECIAL_CHARS_LABEL
    assert float(gaps[0]["gap_score"]) == pytest.approx(
        (3**0.5 - 1) * (1 - (1 / 3) / (3 / 8))
    )
    assert read_exported_rows(inputs / "out" / seed.INVALID_IDS) == [
        {"id": "CA", "problem": "repeated_id", "nodes": "2"}
    ]
    panels = run(f"dashboard --exports {inputs}/out/exports --unit u2")
    assert [row["panel"] for row in panels] == ["gaps"] * 2 + ["matrix"] * 2 + [
        "treemap"
    ] * 2

    (inputs / "roster.csv").write_text("StaffID\na1\n")
    assert run(command) == [
        {
            "facts": 4,
            "baseline": 3,
            "taxonomy_seed": 2,
            **dict.fromkeys(reports.REPORTS, 2),
        }
    ]


def test_invalid_roster_fails_before_any_write(inputs, run):
    (inputs / "roster.csv").write_text("Name,StaffID\nAda King,nan\n")
    with pytest.raises(SystemExit, match="no usable author_id"):
        run(
            f"refresh {build_harvest_options(inputs)} --taxonomy {inputs}/taxonomy.json"
        )
    assert not (inputs / "out").exists()


def test_empty_harvest_overwrites_outputs_and_preserves_schemas(spark, inputs, run):
    assert run(f"harvest {build_harvest_options(inputs)} --start-date 2000-01-01") == [
        {"facts": 8, "baseline": 5}
    ]
    assert run(f"harvest {build_harvest_options(inputs)} --start-date 2040-01-01") == [
        {"facts": 0, "baseline": 0}
    ]
    facts = read_facts(spark, f"{inputs}/out")
    assert tuple(facts.columns) == FACT_COLUMNS and facts.isEmpty()

    run(f"seed --taxonomy {inputs}/taxonomy.json --output {inputs}/out")
    table_options = f"--facts {inputs}/out/facts --baseline {inputs}/out/baseline --seed {inputs}/out/taxonomy_seed"
    assert run(f"export {table_options} --exports {inputs}/exports") == [
        dict.fromkeys(reports.REPORTS, 0)
    ]
    assert_rows(
        reports.audit_export(spark, f"{inputs}/exports"),
        [(name, 0, 0, 0, 0) for name in reports.REPORTS],
    )
    assert_rows(reports.read_dashboard(spark, f"{inputs}/exports", " "), [])
    with pytest.raises(InputError, match="Run the export job first"):
        reports.read_dashboard(spark, f"{inputs}/elsewhere", "u1")


def test_models_from_csv_can_be_queried_by_name_in_new_session(spark, inputs, run):
    run(f"harvest {build_harvest_options(inputs)} --format csv")
    run(f"seed --taxonomy {inputs}/taxonomy.json --output {inputs}/out")
    (counts,) = run(
        f"models --facts {inputs}/out/facts --baseline {inputs}/out/baseline --seed {inputs}/out/taxonomy_seed"
        f" --format csv --roster {inputs}/roster.csv --rename StaffID author_id --threshold 2 --output {inputs}/models"
    )
    assert counts == dict(zip(warehouse.MODELS, [7, 4, 3, 2, 2, 5, 5, 4, 4, 4, 4, 4]))
    new_session = spark.newSession()
    warehouse.open_warehouse(new_session, f"{inputs}/models")
    assert_rows(
        new_session.sql(
            "SELECT unit_id, concept_id FROM critical_mass WHERE has_critical_mass"
        ),
        [("u1", "CA")],
    )
    assert run(f"load --files {inputs}/out/facts --output {inputs}/loaded") == [
        {"facts": 7, "rejected": 0}
    ]


def test_rejected_fact_file_fails_models_job_before_any_write(inputs, run):
    (inputs / "facts").mkdir()
    (inputs / "facts/whole.csv").write_text(",".join(FACT_COLUMNS))
    (inputs / "facts/short.csv").write_text(
        ",".join(FACT_COLUMNS).replace("institution_ror", "ror")
    )
    table_options = f"--facts {inputs}/facts --baseline {inputs}/none --seed {inputs}/none --format csv"
    with pytest.raises(
        SystemExit, match=r"short.csv lacks the columns \['institution_ror'\]"
    ):
        run(
            f"models {table_options} --roster {inputs}/roster.csv --output {inputs}/models"
        )
    assert not (inputs / "models").exists()
    (totals,) = run(f"check-files --files {inputs}/facts --output {inputs}/checked")
    assert (totals["sound"], totals["refused"]) == (1, 1)


@pytest.fixture
def updates(inputs):
    """Write an incremental harvest that removes a concept from one work and adds a new work."""
    rows = [
        make_fact("w4", "a2", "u2", concept_name="Ca"),
        make_fact("w7", "a1", "u1", "CB", concept_name="Cb"),
    ]
    pq.write_table(
        make_arrow_table("work_facts", [*rows, make_fact(None, "a1")]),
        inputs / "updates.parquet",
    )
    (inputs / "overrides.csv").write_text("author_id,unit_id\na2,unit:moved\n")
    return f"--updates {inputs}/updates.parquet"


def test_in_place_harvest_merge_reassign_and_export_match_full_rebuild(
    spark, inputs, updates, run, monkeypatch
):
    def read_reports(export_dir):
        return {
            name: sorted(map(str, read_exported_rows(inputs / export_dir / name)))
            for name in reports.REPORTS
        }

    metric_options = "--lookback 2 --unit-column unit_id_auto"
    store_option = f"--store {inputs}/out"
    run(f"harvest {build_harvest_options(inputs)}")
    upkeep.merge_updates(
        spark.read.parquet(f"{inputs}/updates.parquet"), f"{inputs}/out"
    )
    assert run(f"reassign --overrides {inputs}/overrides.csv {store_option}") == [
        {"moves": 1}
    ]
    run(f"seed --taxonomy {inputs}/taxonomy.json --output {inputs}/out")
    table_options = f"--facts {inputs}/out/facts --baseline {inputs}/out/baseline --seed {inputs}/out/taxonomy_seed"
    run(f"export {table_options} --exports {inputs}/stepwise {metric_options}")
    (rerun_counts,) = run(f"merge {updates} {store_option}")
    assert rerun_counts == {
        "inserted": 0,
        "replaced": 1,
        "unchanged": 1,
        "stale": 0,
        "baseline": 4,
    }

    shared_options = f"--overrides {inputs}/overrides.csv --taxonomy {inputs}/taxonomy.json {metric_options}"
    upkeep_command = f"upkeep {build_harvest_options(inputs).replace('--output', '--store')}-kept {updates} {shared_options}"
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(upkeep, "write_baseline", None)
        run(upkeep_command)
    assert read_facts(spark, f"{inputs}/out-kept").count() == 7
    assert run(upkeep_command) == [
        {"facts": 7, "baseline": 4, "moves": 1, **dict.fromkeys(reports.REPORTS, 4)}
    ]

    write_documents(
        inputs,
        [
            *WORKS[:3],
            (*WORKS[3][:4], ["CA"]),
            WORKS[4],
            ("w7", "2023", "a1", "u1", ["CB"]),
        ],
    )
    run(f"refresh {build_harvest_options(inputs)}-rebuilt {shared_options}")
    assert (
        read_reports("stepwise")
        == read_reports("out-kept/exports")
        == read_reports("out-rebuilt/exports")
    )


def test_cli_roster_sync_and_history(inputs, updates, run):
    store_option = f"--store {inputs}/out"
    run(f"harvest {build_harvest_options(inputs)}")
    with pytest.raises(SystemExit, match="cannot append"):
        run(f"harvest-stream {build_harvest_options(inputs)}")
    (inputs / "roster.csv").write_text("author_id\na1\na3\n")
    (counts,) = run(f"sync-roster --roster {inputs}/roster.csv {store_option}")
    assert counts == {"facts": 4, "baseline": 3, "authors_to_fetch": 1}
    (expired_baseline,) = run(f"expired {store_option}")
    assert "/out/_replaced/baseline-" in expired_baseline
    assert run(f"history {updates} {store_option}") == [{"intervals": 2}]
    as_of_command = (
        f"facts-at {store_option} --instant {at(0).isoformat()} --output {inputs}/then"
    )
    assert run(as_of_command) == [{"facts": 2, "baseline": 2}] and run(
        f"{as_of_command} --since 2025-12-31"
    ) == [{"changes": 2}]
    restate_command = f"restate {store_option} --instant 2025-12-31 --baseline {inputs}/out/baseline --output {inputs}/restated"
    assert run(restate_command) == [{"restated_gaps": 2}]


def test_streaming_harvest_processes_each_file_once(spark, inputs, run):
    for _ in range(2):
        run(f"harvest-stream {build_harvest_options(inputs)}")
    assert read_facts(spark, f"{inputs}/out").count() == 7


def test_cli_named_queries(spark, small_dir, tmp_path, run, capsys):
    options = f"--data {small_dir} --output {tmp_path}"
    (counts,) = run(f"query concept_experts {options} --years 2020 2020")
    result = spark.read.parquet(str(tmp_path / "result"))
    assert_rows(
        result.groupBy("last_year").count(), [(2020, counts["concept_experts"])]
    )
    with pytest.raises(SystemExit, match="takes no years"):
        run(f"query author_moves {options} --years 2020 2020")
    with pytest.raises(SystemExit, match="no query"):
        run(f"query nonsense {options}")
    cli.main(["list"])
    assert "gaps_portfolio: The main report" in capsys.readouterr().out


def test_validation_writes_flagged_records_and_counts(spark, tmp_path):
    valid_fields = ([authorship("a1", None, ("I1", None, None))], [concept("CA")])
    docs = [
        doc(1, "w", *valid_fields, publication_year=2020),
        doc(2, "w", *valid_fields, publication_year=2020),
        doc(3, "", *valid_fields),
    ]
    issues = review.validate_documents(make_df(spark, "work_docs", docs), str(tmp_path))
    assert_rows(issues, [(1, "superseded", "w"), (3, "no_id", ""), (3, "no_year", "")])
    assert_rows(
        spark.read.parquet(str(tmp_path / review.FLAGGED)).select("record_id"),
        [(1,), (3,)],
    )
    counts = spark.read.parquet(str(tmp_path / review.ISSUE_COUNTS))
    assert_rows(counts, [("superseded", 1), ("no_id", 1), ("no_year", 1)])
