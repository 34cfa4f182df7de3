"""Test edge cases of the column expressions."""

import sys
from datetime import date

import pytest
from pyspark.sql import functions as F

from gapfolio.functions import dates, documents, measures, text
from tests.builders import at, authorship, doc, make_df


def check(spark, column_fn, cases, schema="value STRING"):
    df = make_df(
        spark, schema, [case if isinstance(case, tuple) else (case,) for case in cases]
    )
    actual = [row[0] for row in df.select(column_fn(*map(F.col, df.columns))).collect()]
    assert dict(zip(cases, actual)) == cases


def test_whitespace_matches_python_isspace_except_control_separators():
    python_whitespace = {
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    }
    assert set(text.WHITE_SPACE) == python_whitespace - set("\x1c\x1d\x1e\x1f")


def test_non_blank_trims_only_leading_and_trailing_unicode_whitespace(spark):
    check(
        spark,
        text.non_blank,
        {"\t a\xa0b\N{IDEOGRAPHIC SPACE}\n": "a\xa0b", "\xa0": None, None: None},
    )


def test_written_year_accepts_only_valid_dates_in_supported_formats(spark):
    valid = [
        "2020",
        "2020-03",
        "20200304",
        "2020-02-29",
        "2020-12-31T23:30:00-05:00",
        "2020-01-01T\nx",
    ]
    invalid = [
        "2020-02-30",
        "20210229",
        "2020-3-4",
        " 2020",
        "2020\n",
        "2020-13",
        "0000",
        "20200304T1",
        "n/a",
        "",
        None,
    ]
    check(
        spark,
        dates.written_year,
        {**dict.fromkeys(valid, 2020), **dict.fromkeys(invalid), "0001-01-01": 1},
    )


def test_published_since_uses_full_date_when_available(spark):
    cases = {
        ("2018-05-31", 2018): False,
        ("20180601", 2018): True,
        ("2018", 2018): True,
        ("n/a", 2017): False,
        (None, None): True,
    }
    check(
        spark,
        lambda day, year: dates.published_since(day, year, date(2018, 6, 1)),
        cases,
        "day STRING, year INT",
    )


def test_utc_functions_ignore_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    timestamp = F.lit(at(-0.25))
    row = (
        session.range(1)
        .select(
            dates.utc_year(timestamp),
            F.unix_seconds(dates.truncate_to_utc_hour(timestamp)),
        )
        .first()
    )
    assert tuple(row) == (2025, at(-1).timestamp())


def test_derives_concept_names_from_ids(spark):
    names = {
        "x/animal_health": "Animal Health",
        "x/3d_foo-BAR": "3D Foo-Bar",
        "état": "État",
        "x/": "",
        "": None,
    }
    check(spark, documents.humanize_concept_id, names)


def test_parses_numbers_from_strings(spark):
    unparseable = [None, "", "abc", "NaN", "inf", "1,204", "1e999", "1d", "0x10", "٣"]
    numbers = {"36.0": 36, "\xa036": 36, "3.6e+01": 36, "-.5": -0.5}
    check(spark, text.number_or_zero, {**numbers, **dict.fromkeys(unparseable, 0)})
    check(
        spark,
        text.whole_number,
        {"2021.0": 2021, "-3": -3, "2.5": None, " 2": None, "2147483648": None},
    )


def test_is_json_object_accepts_only_a_single_well_formed_object(spark):
    # Intentionally invalid input.
    invalid = [
        '{"a":1} x',
        "{'a':1}",
        '[{"a":1}]',
        "null",
        "",
        None,
        '{"a":NaN}',
        '{"m":{"a":1}',
        "{},{}",
        "{}]",
    ]
    invalid += ['{"a":1},{"end":"reached"}] junk']
    valid = [" {} ", '{"end":[5]}', '{"a":1,"a":2}', '{"meta":"of another type"}']
    check(
        spark,
        text.is_json_object,
        {**dict.fromkeys(invalid, False), **dict.fromkeys(valid, True)},
    )


def test_text_keys_ignore_case_and_punctuation_but_not_accents(spark):
    check(
        spark,
        text.name_key,
        {
            "KING, Ada": "ada king",
            "ada-king ada": "ada king",
            "Áda 2": "áda",
            "...": None,
        },
    )
    check(
        spark, text.plain_text, {" R&D,\tUniversité 2 ": "r d université 2", "?!": ""}
    )


def test_gap_score_treats_nulls_as_zero_and_avoids_negative_zero(spark):
    cases = {
        (-0.5, 0.5): "-0.25",
        (-0.5, 2.0): "0.0",
        (0.2, None): "0.2",
        (None, 0.5): "0.0",
    }
    check(
        spark,
        lambda growth, lq: measures.gap_score(growth, lq).cast("string"),
        cases,
        "growth DOUBLE, lq DOUBLE",
    )


@pytest.mark.parametrize("people", [3, 20_000])
def test_deduplicate_authorships_keeps_first_entry_per_author(spark, people):
    authorships = [authorship(f"a{n % people}", str(n)) for n in range(2 * people)]
    docs_df = make_df(spark, "work_docs", [doc(1, "w", [None, *authorships, None])])
    positions = docs_df.select(
        documents.deduplicate_authorships(F.col("authorships"))[
            "raw_affiliation_string"
        ]
    ).first()[0]
    assert sorted(int(position) for position in positions if position) == list(
        range(people)
    )
