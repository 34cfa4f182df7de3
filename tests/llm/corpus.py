"""Small test corpora. All names, addresses, numbers and credentials are synthetic."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = "ka lo mi ne su ta ri vo pe dé zu ßa ño".split()
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "n_words kept score ids decoded pii secrets removed fingerprint component contaminated hits digest payload "
    "content original spans doc variant label id _key _doc _fields _measures _contamination _spans _original a.b "
    "word n row shard suspect keep_id group_size alignment notation n_groups _digest _suspect _content"
).split()


def generate_text(seed: int, n_words: int = 80) -> str:
    """Generate synthetic words deterministically from the seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def make_docs_df(spark, docs):
    """Build a documents DataFrame from (doc_id, text) pairs."""
    return spark.createDataFrame(
        _make_arrow_table(docs, doc_id=pa.int64(), text=pa.string())
    )


def assert_same_rows(df, expected) -> None:
    """Assert that the leading columns of ``df`` hold exactly the expected rows, in any order."""
    expected = list(expected)
    n_columns = len(expected[0]) if expected else 0
    assert Counter(tuple(row)[:n_columns] for row in df.collect()) == Counter(expected)


ITEMS = [
    (1, generate_text(900, 30)),
    (10, generate_text(900, 30)),
    (2, "Short, SHORT item"),
    (3, "lonely"),
    (None, generate_text(901, 13)),
    (4, None),
    (5, " ... "),
    (6, generate_text(902, 2500)),
    (2, "Short, SHORT item"),
]
DOCS = [
    *[(doc_id, generate_text(doc_id)) for doc_id in range(12)],
    (20, None),
    (21, ""),
    (22, " \t\n\v\f\r "),
    (23, "one"),
    (24, "Two words\x1c only"),
    (25, generate_text(3)),
    (25, generate_text(3)),
    (26, generate_text(4) + " " + generate_text(40)),
    (26, generate_text(40) + " " + generate_text(41)),
    (None, generate_text(5)),
    (None, generate_text(42)),
    (None, generate_text(42)),
    (None, None),
    (-7, generate_text(6)[40:300]),
    (2**62, generate_text(7).upper()),
    (30, generate_text(43, 60_000) + " mail: last@far.example"),
    (31, generate_text(43, 60_000) + " another end"),
    (32, "-" * 3000 + " ab" * 2000),
    (33, "x " + "-" * 70 + " ab" * 30 + "\0\0\0" * 30),
    (34, "\0" * 200),
    (
        35,
        f"{generate_text(44)} {generate_text(900, 30).replace(' ', ', ')} short short ITEM; lonely",
    ),
    (36, f"{generate_text(45, 400)} {generate_text(901, 13)}"),
    (37, " ".join(generate_text(902, 2500).split()[1000:1060])),
    (38, "a line\nanother line\na line\n\n \n\na line\r\n" * 3 + "#*$%&|<>"),
    (
        39,
        f"😀 {generate_text(46)} é@x.example a@b.example_c@d.example.. 10.0.0.255.7 300.1.1.1 0000255.1.1.1",
    ),
    (39, "+1 (555) 010-0199"),
    (
        40,
        "4111 1111 1111 1111, 4111-1111-1111-1112; 41111111111111110000 +12 34, +1234567890123456 "
        + "7 " * 3000,
    ),
    (
        41,
        f"é PassWord': 'made-up1' api_key=short toKen = {'0123456789abcdef' * 2} AKIA{'X' * 16} AKIA1",
    ),
    (41, "ſecret=abcdefg"),
    (42, "  <|endoftext|> <s> ▁▁x  \n\n   y's  it's　   z 𐍈𐍈 日本語 é é" + " " * 45),
]
LARGE_HTML = f"<html>{generate_text(50, 200)}\r\n\r\nWARC/1.1\r\n</html>"
PAGES = [
    (1, "https://www.site.example/a?b=1", LARGE_HTML),
    (9, "http://site.example/with space\r\nWARC-Type: forged", LARGE_HTML),
    (9, "http://site.example/again", LARGE_HTML),
    (3, None, LARGE_HTML),
    (3, None, LARGE_HTML),
    (None, "", LARGE_HTML),
    (4, "http://bücher.example/é", "é" * 500),
    (5, "http://site.example/5", "é" * 500),
    (6, "http://site.example/6", "x" * 999),
    (7, "http://site.example/7", "x" * 999),
    (10, "http://site.example/10", None),
    (11, "http://site.example/11", ""),
    (None, None, generate_text(51, 300)),
    (None, None, generate_text(51, 300)),
    (12, "http://site.example/huge", generate_text(52, 400_000)),
]
LABELS = [
    *[(doc_id, doc_id % 2) for doc_id in range(12)],
    (3, 0),
    (20, 1),
    (25, None),
    (26, 1),
    (None, 1),
    (99, 0),
]


def write_data_folder(
    data_dir: Path, docs=DOCS, items=ITEMS, pages=PAGES, labels=LABELS
) -> str:
    """Write the rows as Parquet tables with ``CONFLICTING_COLUMNS`` appended, and return the directory path."""
    int64, string = pa.int64(), pa.string()
    doc_rows = [(*doc, None, "src", doc[1] and len(doc[1]) or None) for doc in docs]
    tables = {
        "documents": _make_arrow_table(
            doc_rows,
            doc_id=int64,
            text=string,
            lang=string,
            source=string,
            n_chars=int64,
        ),
        "benchmark": _make_arrow_table(items, item_id=int64, text=string),
        "pages": _make_arrow_table(pages, page_id=int64, url=string, html=string),
        "labels": _make_arrow_table(labels, doc_id=int64, toxic=pa.int32()),
    }
    for name, table in tables.items():
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array(["extra"] * len(table), string)
            )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def _make_arrow_table(rows, **column_types) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
