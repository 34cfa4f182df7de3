"""Parse and validate CSV fact tables whose schemas vary by file. Header names must match exactly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfolio.functions.text import whole_number
from gapfolio.operators.relational import known, join_skewed, zero_if_null, union_all
from gapfolio.sources.csv_records import ParsedCsv, parse_csv
from gapfolio.sources.schemas import FACT_COLUMNS, MODEL_COLUMNS

INTEGER_COLUMNS = ("year", "concept_level")
NON_NULL_COLUMNS = ("author_id", "concept_id", "concept_level")


def parse_fact_files(lines: DataFrame) -> ParsedCsv:
    """Parse the output of ``scan_lines`` or ``split_into_lines`` without loading a whole file into memory."""
    return parse_csv(lines, FACT_COLUMNS)


def validate_fact_records(parsed: ParsedCsv) -> DataFrame:
    """Return every data record with its typed fact columns and a rejection ``reason``, which is null if it is valid.

    Only LF and CRLF terminate a record. A file with bare CRs would parse as one long header, so it is also rejected.
    """
    reason = F.when(known("fault"), F.col("fault"))
    for name in INTEGER_COLUMNS:
        reason = reason.when(_is_invalid_integer(name), f"unreadable_{name}")
    for name in NON_NULL_COLUMNS:
        reason = reason.when(F.col(name).isNull(), f"missing_{name}")
    integer_casts = {name: whole_number(F.col(name)) for name in INTEGER_COLUMNS}
    records = parsed.records.select("*", "text.*").withColumns(
        {**integer_casts, "reason": reason}
    )

    bare_cr_headers = parsed.files.filter(F.col("header").contains("\r")).select(
        "file_id", F.col("header").alias("record")
    )
    rejected_headers = bare_cr_headers.withColumns(
        {"record_no": F.lit(0), "reason": F.lit("bare_carriage_return")}
    )
    with_file_names = join_skewed(
        union_all([records, rejected_headers]),
        parsed.files.select("file_id", "file_name"),
        ["file_id"],
    )
    return with_file_names.select(
        "file_id", "file_name", "record_no", "record", "reason", *FACT_COLUMNS
    )


def file_verdicts(parsed: ParsedCsv) -> DataFrame:
    """Return each file's validation ``verdict`` and supporting metrics.

    A file is ``refused`` if its header lacks a column required by the models, ``flawed`` if it has malformed
    records or unparseable integers in well-formed records, and ``sound`` otherwise.
    """
    invalid_integer_count = sum(
        _is_invalid_integer(name).cast("long") for name in INTEGER_COLUMNS
    )
    metrics = {
        "records": F.count("*"),
        "malformed_records": F.count("fault"),
        "unreadable_numbers": F.sum(
            F.when(F.col("fault").isNull(), invalid_integer_count)
        ),
    }
    counts = (
        parsed.records.select("*", "text.*")
        .groupBy("file_id")
        .agg(*[expr.alias(name) for name, expr in metrics.items()])
    )
    missing_columns = F.array_join(
        F.array_except(F.lit(list(MODEL_COLUMNS)), "names"), ","
    )
    error_count = F.col("malformed_records") + F.col("unreadable_numbers")
    verdict = (
        F.when(missing_columns != "", "refused")
        .when(error_count > 0, "flawed")
        .otherwise("sound")
    )
    return (
        parsed.files.join(counts, "file_id", "left")
        .withColumns({name: zero_if_null(name) for name in metrics})
        .select(
            "file_id",
            "file_name",
            verdict.alias("verdict"),
            missing_columns.alias("missing_columns"),
            *metrics,
        )
    )


def _is_invalid_integer(name: str) -> Column:
    return known(name) & whole_number(F.col(name)).isNull()
