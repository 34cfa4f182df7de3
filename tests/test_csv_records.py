"""Test the shared CSV parser against Python's csv.reader across split sizes. Malformed input is synthetic."""

import csv
import io
import random
import re
from itertools import count
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from gapfolio import InputError
from gapfolio.sources import files, schemas
from gapfolio.sources.csv_records import scan_lines
from tests.builders import make_df
from tests.comparing import assert_rows

KEY_VALUE_SCHEMA = "key STRING, value INT"
FRAGMENTS = [
    "a",
    "é",
    "7",
    " ",
    "\\",
    ",",
    ",",
    '"',
    '""',
    ',"',
    '",',
    "\n",
    "\r",
    "\r\n",
    ',12\n"',
]


def write_file(path: Path, content: str) -> str:
    path.write_bytes(content.encode())
    return str(path)


def create_session_with_split_size(spark, split_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.maxPartitionNum", 12)
    return session


@settings(
    max_examples=3,
    deadline=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(seed=st.integers(), split_bytes=st.integers(7, 200))
def test_random_input_matches_python_csv_reader_at_any_split_size(
    spark, tmp_path_factory, seed, split_bytes
):
    rng, input_dir, records, malformed_count = (
        random.Random(seed),
        tmp_path_factory.mktemp("csv"),
        [],
        0,
    )
    for file_index in range(30):
        text = (
            "key,value"
            + rng.choice(["\n", "\r", "\r\n"])
            + "".join(rng.choices(FRAGMENTS, k=80))
            + "z"
        )
        write_file(input_dir / f"{file_index}.csv", text)
        _, *data_rows = filter(None, csv.reader(io.StringIO(text, newline="")))
        *_, last_row = csv.reader(io.StringIO(f"{text}\nend", newline=""))
        malformed_count += sum(len(row) != 2 for row in data_rows) + (
            last_row != ["end"] and len(data_rows[-1]) == 2
        )
        records += [[*row, ""][:2] for row in data_rows]

    def try_parse_int(text):
        return int(text) if re.fullmatch(r"\s*[0-9]{1,9}\s*", text) else None

    unparseable_count = sum(
        bool(value.strip()) and try_parse_int(value) is None for _, value in records
    )
    for session in (spark, create_session_with_split_size(spark, split_bytes)):
        typed_df, error_counts = files.convert_csv(
            session, str(input_dir), KEY_VALUE_SCHEMA
        )
        assert_rows(
            typed_df, [(key or None, try_parse_int(value)) for key, value in records]
        )
        assert error_counts == {
            "value": unparseable_count,
            files.MALFORMED_RECORDS: malformed_count,
        }


def test_line_endings_terminate_records_but_are_preserved_in_quotes(spark, tmp_path):
    path = write_file(
        tmp_path / "a b é%.csv", 'key,value\rx,1\r"x\r\ny",2\r\n"x\ry",3\n"x\n\ny",4\r'
    )
    assert_rows(
        files.scan_csv_typed(spark, path, KEY_VALUE_SCHEMA),
        [("x", 1), ("x\r\ny", 2), ("x\ry", 3), ("x\n\ny", 4)],
    )


def test_csv_round_trip_preserves_special_characters_and_doubles(spark, tmp_path):
    texts = [
        "a,b",
        '"q"',
        "l\nb",
        "c\r\nr",
        "end\r",
        " outer ",
        "#hash",
        "b\\",
        'b\\"c',
        "é\N{GRINNING FACE}",
        None,
    ]
    rows = [(text, n / 7e9, text) for n, text in enumerate(texts)]
    schema = "first STRING, number DOUBLE, last STRING"
    assert files.write_dataset(
        make_df(spark, schema, rows), str(tmp_path), "csv"
    ) == len(rows)
    assert set(
        map(tuple, files.scan_csv_typed(spark, str(tmp_path), schema).collect())
    ) == set(rows)


@pytest.mark.parametrize("split_bytes", [64 << 20, 9], ids=["whole", "split"])
def test_csv_maps_columns_by_header_and_counts_unparseable_values(
    spark, tmp_path, split_bytes
):
    content = "\N{BYTE ORDER MARK}Global_Works,extra,Topic,period\r\n36.0,x,CA,\r\nmany,y,CB,2020\r\n"
    path = write_file(tmp_path / "b.csv", content)
    renames = {"TOPIC": "concept_id"}
    typed_df, error_counts = files.convert_csv(
        create_session_with_split_size(spark, split_bytes),
        path,
        schemas.BASELINE,
        renames,
    )
    assert_rows(typed_df, [("CA", None, 36), ("CB", 2020, None)])
    assert error_counts == {"global_works": 1}


def test_missing_column_raises_unless_it_is_descriptive(spark, tmp_path):
    required_columns = [
        name for name in schemas.FACT_COLUMNS if name not in schemas.DESCRIPTIVE_COLUMNS
    ]
    path = write_file(
        tmp_path / "facts.csv",
        ",".join(required_columns).replace("author_id", "writer") + "\n",
    )
    with pytest.raises(
        InputError, match=r"facts.csv lacks the columns \['author_id'\]"
    ):
        files.scan_csv_typed(spark, path, schemas.FACTS)
    assert_rows(
        files.scan_csv_typed(spark, path, schemas.FACTS, {"writer": "author_id"}), []
    )


def test_columns_are_mapped_by_header_per_file(spark, tmp_path):
    write_file(tmp_path / "one.csv", "key,value\na,1\n")
    write_file(
        tmp_path / "two.csv", '\n\n"a header\nof three\nlines",value,key\n,2,b\n'
    )
    assert_rows(
        files.scan_csv_typed(
            create_session_with_split_size(spark, 5), str(tmp_path), KEY_VALUE_SCHEMA
        ),
        [("a", 1), ("b", 2)],
    )
    write_file(tmp_path / "empty.csv", "")
    with pytest.raises(
        InputError, match=r"empty.csv lacks the columns \['key', 'value'\]"
    ):
        files.scan_csv_typed(spark, str(tmp_path), KEY_VALUE_SCHEMA)


def test_large_csv_file_is_read_in_multiple_partitions(spark, tmp_path):
    rng = random.Random(3)
    keys = [
        "".join(rng.choices('ab",\n\n\\ é', k=rng.randint(1, 12))) for _ in range(1500)
    ] + ['x",\n' * 3000]
    rng.shuffle(keys)
    with open(tmp_path / "large.csv", "w", newline="") as file:
        csv.writer(file).writerows([("key", "value"), *zip(keys, count())])
    session = create_session_with_split_size(spark, 2000)
    session.conf.set("spark.sql.files.maxPartitionNum", 100)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    assert scan_lines(session, str(tmp_path)).rdd.getNumPartitions() > 10
    assert_rows(
        files.scan_csv_typed(session, str(tmp_path), KEY_VALUE_SCHEMA),
        zip(keys, count()),
    )
