"""Test validation and loading of submitted CSV fact files against Python's csv.reader."""

import csv
import io
import random
import re

import pyarrow.parquet as pq

from gapfolio.jobs import upkeep
from gapfolio.operators.fact_files import validate_fact_records, parse_fact_files
from gapfolio.plans.upkeep import fact_file_gate, load_fact_files
from gapfolio.sources.csv_records import split_into_lines, scan_lines
from gapfolio.sources.schemas import FACT_COLUMNS, MODEL_COLUMNS
from tests.builders import make_df
from tests.comparing import assert_rows

HEADER = "author_id,concept_id,concept_level,year"
NUMBER_PATTERN = r"-?[0-9]{1,9}(\.0)?"


def read_records(text):
    """Return the complete CSV records and whether the text ends inside an unclosed quote."""
    records = []
    try:
        for record in csv.reader(
            io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline=""),
            strict=True,
        ):
            records += [record] if record else []
    except csv.Error as error:
        assert "unexpected end of data" in str(error)
        return records, True
    return records, False


def compute_expected_verdict(file_id, text):
    records, has_unclosed_quote = read_records(text)
    header, *body = records or [[]]
    is_truncated = bool(has_unclosed_quote and records)
    rows = [
        dict(reversed(list(zip(header, record))))
        for record in body
        if len(record) == len(header)
    ]
    numbers = [
        row[name] for row in rows for name in ("year", "concept_level") if row.get(name)
    ]
    error_counts = len(body) - len(rows) + is_truncated, sum(
        not re.fullmatch(NUMBER_PATTERN, number) for number in numbers
    )
    missing_columns = ",".join(name for name in MODEL_COLUMNS if name not in header)
    verdict = (
        "refused" if missing_columns else "flawed" if any(error_counts) else "sound"
    )
    return file_id, verdict, missing_columns, len(body) + is_truncated, *error_counts


def parse_valid_records(file_id, text):
    records, _ = read_records(text)
    for record in records[1:]:
        if len(record) != len(records[0]):
            continue
        row = {
            name: value or None
            for name, value in reversed(list(zip(records[0], record)))
        }
        numbers = {
            name: row[name] for name in ("year", "concept_level") if row.get(name)
        }
        is_parseable = all(
            re.fullmatch(NUMBER_PATTERN, number) for number in numbers.values()
        )
        if is_parseable and all(
            row.get(name) for name in ("author_id", "concept_id", "concept_level")
        ):
            row.update({name: int(float(number)) for name, number in numbers.items()})
            yield file_id, *map(row.get, FACT_COLUMNS)


def test_loaded_sample_files_match_python_csv_reader(spark, medium_dir):
    input_files = pq.read_table(f"{medium_dir}/fact_files.parquet").to_pylist()
    expected = [
        row
        for file in input_files
        for row in parse_valid_records(file["file_id"], file["csv_text"])
    ]
    assert_rows(load_fact_files(spark, medium_dir), expected)


def test_random_fields_round_trip_exactly(spark):
    rng = random.Random(1)
    names = [
        "".join(rng.choices('a",\n\r\\ é$', k=rng.randint(1, 8))) for _ in range(400)
    ] + ['x"\n' * 50_000]
    buffer = io.StringIO()
    writer = csv.writer(buffer)
    writer.writerow(["concept_name", "author_id", "concept_level", "concept_id"])
    writer.writerows([name, "a", 2, name] for name in names)
    parsed_df = parse_fact_files(
        split_into_lines(
            make_df(spark, "fact_files", [(1, "f.csv", buffer.getvalue())]),
            block_lines=7,
        )
    )
    validated_df = validate_fact_records(parsed_df).select(
        "reason", "concept_name", "concept_id"
    )
    assert_rows(validated_df, [(None, name, name) for name in names])


def test_errors_other_than_unclosed_quotes_reject_only_one_record(spark, tmp_path):
    # Intentionally malformed input.
    reason_by_record = {
        "a1,C,2,2021.0": None,
        "a2,C,2": "field_count",
        "a3,C,2,2021,": "field_count",
        '5" disk,C,2,': None,
        "a5,C,2, 2021": "unreadable_year",
        "a6,C,2.5,2021": "unreadable_concept_level",
        '"",C,2,2021': "missing_author_id",
        'a8,C,2,"20""\na9,C,2,2021': "unclosed_quote",
    }
    input_files = [
        (1, "faulty.csv", "\n\r\n".join(["", HEADER, *reason_by_record])),
        (2, "empty.csv", ""),
        (3, "header.csv", f"{HEADER}\n"),
        (4, "twice.csv", f'"author_id",{HEADER}\nfirst,second,C,0,'),
    ]
    counts = upkeep.load_fact_files(
        split_into_lines(make_df(spark, "fact_files", input_files)), str(tmp_path)
    )
    assert counts == {"facts": 3, "rejected": 6}
    loaded_df = spark.read.parquet(str(tmp_path / upkeep.FACTS))
    assert_rows(
        loaded_df.select("author_id", "year"),
        [("a1", 2021), ('5" disk', None), ("first", None)],
    )
    rejected_df = spark.read.parquet(str(tmp_path / upkeep.REJECTED)).select(
        "file_name", "record", "reason"
    )
    assert_rows(
        rejected_df,
        [
            ("faulty.csv", record, reason)
            for record, reason in reason_by_record.items()
            if reason
        ],
    )


def test_file_with_bare_carriage_returns_is_rejected_not_parsed_as_header(spark):
    files_df = make_df(
        spark, "fact_files", [(1, "old.csv", f"{HEADER}\ra1,C,2,2021\r")]
    )
    validated_df = validate_fact_records(parse_fact_files(split_into_lines(files_df)))
    assert_rows(
        validated_df.select("file_name", "reason"),
        [("old.csv", "bare_carriage_return")],
    )


def test_sample_file_verdicts_match_python_csv_reader(spark, medium_dir):
    input_files = pq.read_table(f"{medium_dir}/fact_files.parquet").to_pylist()
    expected = [
        compute_expected_verdict(file["file_id"], file["csv_text"])
        for file in input_files
    ]
    assert {row[1] for row in expected} == {"sound", "flawed", "refused"}
    assert_rows(fact_file_gate(spark, medium_dir), expected)


def test_each_file_in_directory_is_validated_against_its_own_header(spark, tmp_path):
    required_header = "author_id,concept_id,concept_level,concept_name,institution_ror,published_date,work_id,year"
    invalid_header = required_header.replace("work_id", "WORK_ID").replace("_ror", "")
    # Intentionally malformed input.
    expected_by_content = {
        f"extra,{required_header},year\nx,a,C,2,,,,w,2021.0,junk\n": (
            "sound",
            "",
            1,
            0,
            0,
        ),
        required_header: ("sound", "", 0, 0, 0),
        f'{required_header}\na,C,x,,,,w,y\na,C,x\n,,,,,,,\na,"C,2\na,C,2,,,,w,1': (
            "flawed",
            "",
            4,
            2,
            2,
        ),
        f"{invalid_header}\na": ("refused", "institution_ror,work_id", 1, 1, 0),
        f'{required_header},"open\na': ("refused", required_header, 0, 0, 0),
        "": ("refused", required_header, 0, 0, 0),
    }
    (tmp_path / "in").mkdir()
    for file_index, text in enumerate(expected_by_content):
        (tmp_path / "in" / f"{file_index}.csv").write_text(text)
    results_df = upkeep.validate_fact_files(
        scan_lines(spark, str(tmp_path / "in")), str(tmp_path)
    )
    assert [row[2:] for row in results_df.orderBy("file_name").collect()] == list(
        expected_by_content.values()
    )
    expected_totals = {
        "sound": 2,
        "flawed": 1,
        "refused": 3,
        "malformed_records": 3,
        "unreadable_numbers": 2,
    }
    assert upkeep.summarize_validation_results(results_df) == expected_totals
