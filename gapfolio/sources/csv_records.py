"""Distributed CSV parser for files of any size, with multiple tasks per file and per-file headers.

Quoted fields may contain line breaks, so Spark's reader assigns such a file to a single task. It also applies one
header to all files and cannot distinguish a short record from one with empty fields. However, a line starts either
inside or outside quotes, and it preserves, toggles or resets that state. Each block of lines is therefore scanned
locally for both initial states, the results are chained per file, and only multi-line records are shuffled.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from gapfolio.errors import InputError
from gapfolio.operators.relational import broadcast_if_small, known, join_skewed
from gapfolio.sources.storage import materialize

# A quote only opens at the start of a field. An unclosed quote consumes the rest of the file.
# Arrow's regex engine does not backtrack, so it runs in linear time and long fields cannot overflow the stack.
_QUOTED_TEXT = r'(?:[^"]|"")*'
_UNQUOTED_TEXT = r'(?:[^",][^,]*)?'
_OPEN_AT_END = rf'(?:(?:"{_QUOTED_TEXT}")?{_UNQUOTED_TEXT},)*"{_QUOTED_TEXT}\z'
_ENDS_INSIDE_QUOTES = (
    rf"\A{_OPEN_AT_END}",
    rf'\A{_QUOTED_TEXT}(?:\z|"{_UNQUOTED_TEXT},{_OPEN_AT_END})',
)
_REGULAR_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",]*)'
_REGULAR_RECORD = rf"\A{_REGULAR_FIELD}(?:,{_REGULAR_FIELD})*\z"
# Captures a field's opening quote, quoted text, closing quote and remainder. All are optional, so it never backtracks.
_ANY_FIELD = re.compile(r',(?:(")((?:[^"]+|"")*)("?))?([^,]*)')
_NOT_UTF8 = b"\xff"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"
BLOCK_LINES = 1 << 16

_INITIAL_QUOTE_STATES = {"if_outside": False, "if_inside": True}
_QUOTE_STATE_TYPE = "STRUCT<before: BOOLEAN, after: BOOLEAN, records: BIGINT>"
_FIELDS_SCHEMA = "fields ARRAY<STRING>, is_unclosed BOOLEAN"


class ParsedCsv(NamedTuple):
    """Headers and records parsed from CSV files.

    Attributes:
        files: ``file_id``, ``file_name``, the ``header`` line and its ``names`` (empty without a valid header).
        records: ``file_id``, 1-based ``record_no``, the raw ``record``, the requested columns in the ``text``
            struct (null if empty or missing), and a ``fault``: ``unclosed_quote``, ``field_count`` or null.
        scratch: the materialized tables backing both, to pass to ``storage.release_scratch_tables``.
    """

    files: DataFrame
    records: DataFrame
    scratch: tuple[DataFrame, ...]


def scan_lines(
    spark: SparkSession, path: str, bare_cr: bool = False, **options: object
) -> DataFrame:
    """Read files in order as one row per ``line``, with its ``ending``, ``file_id``, ``file_name`` and ``block``.

    LF and CRLF end a line, as does a lone CR if ``bare_cr`` is set. Files are split across tasks only at LF, so a
    file without one must fit in a single task. An empty file yields one empty line, and invalid UTF-8 becomes U+FFFD.
    """
    text_df = spark.read.options(**options).text(path, lineSep="\n")
    if not (paths := text_df.inputFiles()):
        raise InputError(f"There are no CSV files at {path}.")
    paths_df = spark.createDataFrame(pa.table({"path": paths}))
    content_df = text_df.select(
        "_metadata.file_path", "_metadata.file_block_start", F.make_valid_utf8("value")
    )
    chunks = content_df.union(
        paths_df.coalesce(1).select("path", F.lit(-1), F.lit(""))
    ).toDF("path", "block", "chunk")
    name = F.replace("path", F.lit(":///"), F.lit(":/"))
    return _chunks_to_lines(
        chunks.withColumns({"file_id": F.xxhash64(name), "file_name": name}), bare_cr
    )


def split_into_lines(files: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Split rows of ``file_id``, ``file_name`` and ``csv_text`` into lines with the same schema as ``scan_lines``."""
    text = F.regexp_replace(F.coalesce("csv_text", F.lit("")), _BYTE_ORDER_MARK, "")
    chunks = files.select(
        "file_id", "file_name", F.posexplode(F.split(text, "\n")).alias("at", "chunk")
    )
    return _chunks_to_lines(
        chunks.withColumn("block", F.expr(f"at div {block_lines}")), bare_cr=False
    )


def parse_csv(
    lines: DataFrame,
    columns: Sequence[str],
    normalize_header: Callable[[Column], Column] = lambda header: header,
) -> ParsedCsv:
    """Parse headers and records, binding each of ``columns`` to the first header ``normalize_header`` maps to it.

    Empty lines and a byte-order mark are skipped. Embedded quotes are escaped by doubling, and values are not trimmed.
    """
    line_states = materialize(_with_quote_states(lines), "zstd")
    blocks = materialize(_resolve_block_states(line_states))
    header_blocks = blocks.filter(
        (F.col("earlier") == 0) | ((F.col("earlier") == 1) & F.col("inside"))
    )
    header_candidates = line_states.filter(
        (F.col("if_outside.records") <= 1) | (F.col("if_inside.records") <= 1)
    )
    headers = _assemble_records(header_candidates, header_blocks).filter(
        F.col("record_no") == 0
    )
    names = F.when(
        ~F.col("is_unclosed"),
        F.transform("fields", lambda header: normalize_header(header)),
    )
    files = materialize(
        line_states.filter(known("file_name"))
        .groupBy("file_id")
        .agg(F.min("file_name").alias("file_name"))
        .join(headers, "file_id", "left")
        .select(
            "file_id",
            "file_name",
            F.col("record").alias("header"),
            F.coalesce(names, F.array()).alias("names"),
        )
    )

    positions = F.array(
        *[F.array_position("names", name).cast("int") - 1 for name in columns]
    )
    layouts = files.select(
        "file_id", F.size("names").alias("width"), positions.alias("places")
    )
    rows = join_skewed(
        _assemble_records(line_states, blocks).filter(F.col("record_no") > 0),
        layouts,
        ["file_id"],
    )
    text_cols = [
        F.get("fields", F.col("places")[i]).alias(name)
        for i, name in enumerate(columns)
    ]
    error = F.when(F.col("is_unclosed"), "unclosed_quote").when(
        F.size("fields") != F.col("width"), "field_count"
    )
    records = rows.select(
        "file_id",
        "record_no",
        "record",
        F.struct(*text_cols).alias("text"),
        error.alias("fault"),
    )
    return ParsedCsv(files, records, (line_states, blocks, files))


def _chunks_to_lines(chunks: DataFrame, bare_cr: bool) -> DataFrame:
    """Convert each LF-delimited ``chunk`` into lines and their line endings."""
    is_crlf = F.col("chunk").endswith("\r")
    line = F.when(is_crlf, F.left("chunk", F.length("chunk") - 1)).otherwise(
        F.col("chunk")
    )
    ending = F.when(is_crlf, "\r\n").otherwise("\n")
    lines = chunks.select(
        "file_id", "file_name", "block", line.alias("line"), ending.alias("ending")
    )
    if not bare_cr:
        return lines
    parts = F.when(F.col("line").contains("\r"), F.split("line", "\r")).otherwise(
        F.array("line")
    )
    split_df = lines.withColumn("line", parts)
    exploded = split_df.withColumn("last", F.size("line") - 1).select(
        "*", F.posexplode_outer("line").alias("at", "piece")
    )
    ending = F.when(F.col("at") < F.col("last"), "\r").otherwise(F.col("ending"))
    return exploded.withColumns({"line": F.col("piece"), "ending": ending}).select(
        *lines.columns
    )


def _with_quote_states(lines: DataFrame) -> DataFrame:
    """Add each line's start and end quote states and a running record count, for both initial states of its block.

    ``file_name`` is retained only on the first lines of each block.
    """

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        current_block, carry = None, {}
        for batch in batches:
            *keys, line = batch.flatten()
            ends_inside = [
                pc.match_substring_regex(line, pattern)
                for pattern in _ENDS_INSIDE_QUOTES
            ]
            columns = *keys, *ends_inside, pc.not_equal(line, "")
            file_ids, block_ids, *flags = (
                column.to_numpy(zero_copy_only=False) for column in columns
            )
            boundaries = (
                np.flatnonzero((np.diff(file_ids) != 0) | (np.diff(block_ids) != 0)) + 1
            )
            parts = []
            for start, stop in pairwise([0, *boundaries, len(batch)]):
                if current_block != (file_ids[start], block_ids[start]):
                    current_block, carry = (file_ids[start], block_ids[start]), {
                        name: (_INITIAL_QUOTE_STATES[name], 0)
                        for name in _INITIAL_QUOTE_STATES
                    }
                scans = {
                    name: _scan_quote_states(
                        *carry[name], *(flag[start:stop] for flag in flags)
                    )
                    for name in _INITIAL_QUOTE_STATES
                }
                carry = {
                    name: (after[-1], record_counts[-1])
                    for name, (_, after, record_counts) in scans.items()
                }
                structs = [
                    pa.StructArray.from_arrays(scan, ["before", "after", "records"])
                    for scan in scans.values()
                ]
                parts.append(
                    pa.StructArray.from_arrays(structs, list(_INITIAL_QUOTE_STATES))
                )
            yield pa.concat_arrays(parts)

    scan_udf = F.arrow_udf(
        scan_batches,
        ", ".join(f"{name} {_QUOTE_STATE_TYPE}" for name in _INITIAL_QUOTE_STATES),
    ).asNondeterministic()
    line_states = lines.withColumn(
        "traces", scan_udf(F.struct("file_id", "block", "line"))
    )
    pruned = line_states.withColumn(
        "file_name", F.when(F.col("traces.if_outside.records") <= 1, F.col("file_name"))
    )
    return pruned.select(
        *lines.columns, "traces.*", F.monotonically_increasing_id().alias("at")
    )


def _scan_quote_states(
    in_quotes: bool,
    records: int,
    from_outside: np.ndarray,
    from_inside: np.ndarray,
    is_non_empty: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return whether each line starts and ends inside quotes, plus the running record count.

    Each state is the value set by the most recent reset, inverted once for every toggle since.
    """
    is_reset = np.append(True, from_outside == from_inside)
    reset_states = np.append(in_quotes, from_outside)
    toggled = np.logical_xor.accumulate(np.append(False, from_outside & ~from_inside))
    states = (reset_states ^ toggled)[
        np.maximum.accumulate(np.arange(len(is_reset)) * is_reset)
    ] ^ toggled
    return states[:-1], states[1:], records + np.cumsum(~states[:-1] & is_non_empty)


def _resolve_block_states(line_states: DataFrame) -> DataFrame:
    """Compute whether each block starts ``inside`` quotes and how many records start ``earlier`` in its file."""
    end_states = [
        F.max_by(f"{name}.after", "at").alias(f"after_{name}")
        for name in _INITIAL_QUOTE_STATES
    ]
    counts = [
        F.max(f"{name}.records").alias(f"records_{name}")
        for name in _INITIAL_QUOTE_STATES
    ]
    file_window = Window.partitionBy("file_id").orderBy("block")
    record_count = F.when(F.col("inside"), F.col("records_if_inside")).otherwise(
        F.col("records_if_outside")
    )
    return (
        line_states.groupBy("file_id", "block")
        .agg(*end_states, *counts)
        .withColumn("inside", _begins_inside_quotes(file_window))
        .withColumn("earlier", F.sum(record_count).over(file_window) - record_count)
    )


def _begins_inside_quotes(file_window: WindowSpec) -> Column:
    """Apply the ``_scan_quote_states`` logic across a file's blocks, starting outside quotes."""
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    from_outside = F.col("after_if_outside")
    from_inside = F.col("after_if_inside")
    toggled = F.count_if(from_outside & ~from_inside).over(preceding) % 2 == 1
    reset_state = F.last(
        F.when(from_outside == from_inside, from_outside != toggled), ignorenulls=True
    ).over(preceding)
    return F.coalesce(reset_state, F.lit(False)) != toggled


def _assemble_records(line_states: DataFrame, blocks: DataFrame) -> DataFrame:
    """Assemble lines into ``record`` strings with a 0-based ``record_no`` and the columns from ``_split_fields``."""
    state = F.when(F.col("inside"), F.col("if_inside")).otherwise(F.col("if_outside"))
    numbered = (
        line_states.join(
            broadcast_if_small(blocks.select("file_id", "block", "inside", "earlier")),
            ["file_id", "block"],
        )
        .filter(state.before | (F.col("line") != ""))
        .withColumn("record_no", F.col("earlier") + state.records - 1)
    )
    key = ["file_id", "record_no"]
    is_partial = state.before | state.after
    fragments = F.sort_array(F.collect_list(F.struct("block", "at", "line", "ending")))
    parts = F.transform(
        "pieces",
        lambda fragment, i: F.concat_ws(
            "", F.get("pieces", i - 1).ending, fragment.line
        ),
    )
    multiline = (
        numbered.filter(is_partial)
        .groupBy(*key)
        .agg(fragments.alias("pieces"))
        .select(*key, F.array_join(parts, ""))
    )
    records = (
        numbered.filter(~is_partial)
        .select(*key, F.col("line").alias("record"))
        .union(multiline)
    )

    split_udf = F.arrow_udf(_split_fields, _FIELDS_SCHEMA).asNondeterministic()
    return records.withColumn("split", split_udf("record")).select(
        *records.columns, "split.*"
    )


def _split_fields(records: pa.Array) -> pa.Array:
    """Split each record into unquoted ``fields`` (null if empty) and flag whether the last one ``is_unclosed``.

    In a well-formed record, a comma is a delimiter exactly when an even number of quotes precede it, so the split
    can be vectorized over the whole batch.
    """
    is_unclosed = np.zeros(len(records), bool)
    is_irregular = pc.invert(pc.match_substring_regex(records, _REGULAR_RECORD))
    if irregular := records.filter(is_irregular).to_pylist():
        normalized, is_unclosed[is_irregular.to_numpy(zero_copy_only=False)] = zip(
            *map(_normalize_quotes, irregular)
        )
        records = pc.replace_with_mask(
            records, is_irregular, pa.array(normalized, records.type)
        )

    raw = records.cast(pa.large_binary())
    data = np.frombuffer(raw.buffers()[2], np.uint8).copy()
    offsets = np.frombuffer(raw.buffers()[1], np.int64)[
        raw.offset : raw.offset + len(raw) + 1
    ]
    text = data[offsets[0] : offsets[-1]]
    commas, quotes = (np.flatnonzero(text == ord(char)) for char in ',"')
    text[commas[np.searchsorted(quotes, commas) & 1 == 0]] = ord(_NOT_UTF8)
    delimited = pa.Array.from_buffers(
        raw.type, len(raw), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    fields = pc.split_pattern(delimited, _NOT_UTF8)

    values = fields.values.view(pa.large_string())
    is_quoted = pc.starts_with(values, '"')
    unquoted = pc.utf8_slice_codeunits(values.filter(is_quoted), 1, -1)
    values = pc.replace_with_mask(
        values, is_quoted, pc.replace_substring(unquoted, '""', '"')
    )
    nullable_values = pc.if_else(
        pc.greater(pc.binary_length(values), 0), values, None
    ).cast(records.type)
    columns = pa.ListArray.from_arrays(fields.offsets, nullable_values), pa.array(
        is_unclosed
    )
    return pa.StructArray.from_arrays(columns, ["fields", "is_unclosed"])


def _normalize_quotes(record: str) -> tuple[str, bool]:
    """Return the record as well-formed CSV with the same fields, and whether its last quote was unclosed."""
    fields = _ANY_FIELD.findall(f",{record}")
    values = [
        quoted + remainder.replace('"', '""') for _, quoted, _, remainder in fields
    ]
    open_quote, _, close_quote, _ = fields[-1]
    return ",".join(f'"{value}"' for value in values), open_quote != close_quote
