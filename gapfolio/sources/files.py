"""Readers and writers for JSON, CSV and Parquet job inputs and outputs."""

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from urllib.parse import unquote, urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from gapfolio.errors import InputError
from gapfolio.functions.text import non_blank, strip, whole_number
from gapfolio.sources import schemas, storage
from gapfolio.sources.csv_records import ParsedCsv, parse_csv, scan_lines

log = logging.getLogger(__name__)

# RFC 4180 CSV: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With enforceSchema disabled, a file with a mismatched header fails instead of being silently misread.
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": True, "enforceSchema": False}
_CSV_WRITE_OPTIONS = {**_CSV_OPTIONS, "emptyValue": ""}
MALFORMED_RECORDS = "malformed records"
_MAX_REPORTED_FILES = 10

SUCCESS_MARKER = "_SUCCESS"
_TEMPORARY_FOLDER = "_temporary"
# Always write the success marker on commit, regardless of cluster defaults.
COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
_SPARK_OUTPUT_PATTERN = re.compile(r"\.?(part-|_)|\w+=")

Result = TypeVar("Result")


def require_input(spark: SparkSession, path: str) -> None:
    """Raise ``InputError`` if the path is missing or holds uncommitted output from a running or aborted write."""
    if not storage.exists(spark, path):
        raise InputError(f"There is no file or folder at {path}.")
    if storage.exists(spark, f"{path}/{_TEMPORARY_FOLDER}") and not is_write_complete(
        spark, path
    ):
        raise InputError(
            f"The job that writes {path} has not finished; wait for it or run it again."
        )


def scan_works_json(spark: SparkSession, path: str) -> DataFrame:
    """Read work documents from JSON Lines files. Missing fields are null and unknown fields are ignored."""
    return read_dataset(spark, path, schemas.WORK_DOCS, "json")


def scan_csv_text(
    spark: SparkSession, path: str, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Read CSV files that share a header as string columns. Each file is read in order by a single task.

    Headers are lowercased, and ``renames`` maps source headers to the expected column names.
    """
    require_input(spark, path)
    text = spark.read.options(**_CSV_READ_OPTIONS).csv(path)
    rename_map = {header.lower(): name for header, name in (renames or {}).items()}
    headers = [header.strip().lower() for header in text.columns]
    return text.toDF(*[rename_map.get(header, header) for header in headers])


def scan_csv_typed(
    spark: SparkSession,
    path: str,
    schema: str,
    renames: Mapping[str, str] | None = None,
    required: Sequence[str] | None = None,
    exact_headers: bool = False,
) -> DataFrame:
    """Return the typed table from ``convert_csv`` and log any parse errors."""
    table, error_counts = convert_csv(
        spark, path, schema, renames, required, exact_headers
    )
    if error_counts:
        log.warning(
            "%s has malformed records or unreadable values, which are taken as null: %s",
            path,
            error_counts,
        )
    return table


def convert_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    renames: Mapping[str, str] | None = None,
    required: Sequence[str] | None = None,
    exact_headers: bool = False,
) -> tuple[DataFrame, dict[str, int]]:
    """Parse CSV files once into a typed scratch table and return it with any nonzero error counts.

    Files of all sizes use the same parser and are split across tasks. LF, CRLF and a lone CR end a record but are
    preserved inside quotes. Columns are resolved from each file's own header, case-insensitively unless
    ``exact_headers`` is set. A file missing a ``required`` column raises ``InputError``; by default all columns except
    ``schemas.DESCRIPTIVE_COLUMNS`` are required. Every record yields a row. The counts cover unparseable values per
    column, which become null, and ``MALFORMED_RECORDS``, which have an unclosed quote or the wrong number of fields.
    """
    require_input(spark, path)
    fields = StructType.fromDDL(schema)

    def normalize_header(header: Column) -> Column:
        normalized = F.lower(strip(header))
        renamed = [
            F.when(normalized == old.lower(), new)
            for old, new in (renames or {}).items()
        ]
        return F.coalesce(*renamed, header if exact_headers else normalized)

    parsed = parse_csv(
        scan_lines(spark, path, bare_cr=True), fields.names, normalize_header
    )
    if error_message := describe_missing_columns(
        parsed, _resolve_required_columns(fields, required)
    ):
        raise InputError(f"{error_message} Other headers can be renamed.")

    cast_fields = [field for field in fields if field.dataType != StringType()]
    errors = {
        field.name: _try_cast_field(field).isNull() & non_blank(field.name).isNotNull()
        for field in cast_fields
    }
    errors[MALFORMED_RECORDS] = F.col("_fault").isNotNull()
    text = parsed.records.select("text.*", F.col("fault").alias("_fault"))
    table, counts = storage.materialize_with_metrics(
        conform_to_schema(text, schema, F.array(*errors.values()).alias("_faults")),
        *[F.count_if(F.col("_faults")[i]) for i in range(len(errors))],
    )
    storage.release_scratch_tables(*parsed.scratch)
    return table.drop("_faults"), {
        name: count for name, count in zip(errors, counts) if count
    }


def describe_missing_columns(parsed: ParsedCsv, required: Sequence[str]) -> str:
    """Return a message listing the first files with missing required columns, or an empty string if there are none."""
    missing = F.array_except(
        F.lit(list(required)).cast("array<string>"), "names"
    ).alias("missing")
    invalid_files = parsed.files.select("file_name", missing).filter(
        F.size("missing") > 0
    )
    reported = invalid_files.orderBy("file_name").take(_MAX_REPORTED_FILES)
    summary = (
        [f"In all, {invalid_files.count()} files lack some."]
        if len(reported) == _MAX_REPORTED_FILES
        else []
    )
    return " ".join(
        [f"{name} lacks the columns {columns}." for name, columns in reported] + summary
    )


def _try_cast_field(field: StructField) -> Column:
    if isinstance(field.dataType, IntegralType):
        return whole_number(strip(field.name), field.dataType.simpleString())
    return F.col(field.name).try_cast(field.dataType)


def conform_to_schema(text: DataFrame, schema: str, *extra_cols: Column) -> DataFrame:
    """Cast string columns to ``schema`` and append ``extra_cols``. Missing columns and failed casts become null."""
    typed_cols = [
        (
            _try_cast_field(field)
            if field.name in text.columns
            else F.lit(None).cast(field.dataType)
        ).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return text.select(*typed_cols, *extra_cols)


def read_dataset(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    renames: Mapping[str, str] | None = None,
    required: Sequence[str] | None = None,
) -> DataFrame:
    """Read Parquet, JSON Lines or CSV files, returning the columns of ``schema`` in order.

    A malformed JSON line fails the read with its file name, so records are never silently dropped. A Parquet table
    missing a ``required`` column (see ``convert_csv``) also fails, since Spark would otherwise read it as nulls.
    """
    if file_format == "csv":
        return scan_csv_typed(spark, path, schema, renames, required)
    require_input(spark, path)
    fields = StructType.fromDDL(schema)
    df = spark.read.load(path, file_format, fields, mode="FAILFAST").select(
        *fields.names
    )
    if file_format == "parquet" and not df.isEmpty():
        actual_cols = [name.lower() for name in spark.read.parquet(path).columns]
        if missing := [
            name
            for name in _resolve_required_columns(fields, required)
            if name not in actual_cols
        ]:
            raise InputError(f"{path} lacks the columns {missing}.")
    return df


def _resolve_required_columns(
    fields: StructType, required: Sequence[str] | None
) -> Sequence[str]:
    return (
        [name for name in fields.names if name not in schemas.DESCRIPTIVE_COLUMNS]
        if required is None
        else required
    )


def write_dataset(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: object,
) -> int:
    """Replace the dataset at ``path``, then log and return the row count observed during the write.

    Existing output is archived rather than deleted, so it can be restored after a failed or accidental write.
    ``options``, such as ``compression``, are passed to Spark's writer.
    """
    _require_replaceable(df, path)
    storage.archive_output(df.sparkSession, path)
    observation = Observation()
    options = {
        **COMMIT_OPTIONS,
        **(_CSV_WRITE_OPTIONS if file_format == "csv" else {}),
        **options,
    }
    observed_df = df.observe(observation, F.count("*").alias("rows"))
    observed_df.write.partitionBy(*partition_by).save(
        path, file_format, "append", **options
    )
    row_count = observation.get["rows"]
    if partition_by and not row_count:
        # An empty partitioned write produces no data files, so write one to preserve the schema.
        df.limit(0).write.save(path, file_format, "append", **options)
    log.info("Wrote %d rows to %s", row_count, path)
    return row_count


def _require_replaceable(df: DataFrame, path: str) -> None:
    """Guard against a mistyped output path by refusing to replace unrelated files or an input of ``df``."""

    def normalize_uri(uri: str) -> str:
        return unquote("/".join(urlsplit(uri)[:3])).rstrip("/") + "/"

    if not (entries := storage.list_names(df.sparkSession, path)):
        return
    for entry in entries:
        if not _SPARK_OUTPUT_PATTERN.match(entry):
            raise InputError(
                f"{path} holds {entry}, which is no part of an earlier output; choose another folder."
            )
    target = normalize_uri(storage.qualified_uri(df.sparkSession, path))
    if any(normalize_uri(file).startswith(target) for file in df.inputFiles()):
        raise InputError(
            f"{path} is an input of what would replace it; choose another folder."
        )


def write_datasets(
    datasets: Mapping[str, DataFrame], folder: str, file_format: str = "parquet"
) -> dict[str, int]:
    """Write each independent dataset to ``folder/<name>`` with ``write_dataset`` and return the row counts."""
    return write_concurrently(
        datasets, lambda name, df: write_dataset(df, f"{folder}/{name}", file_format)
    )


def write_concurrently(
    datasets: Mapping[str, DataFrame], write: Callable[[str, DataFrame], Result]
) -> dict[str, Result]:
    """Write independent datasets concurrently so that small writes do not leave the cluster idle."""
    with ThreadPoolExecutor(len(datasets)) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(df.sparkSession)(write), name, df
            )
            for name, df in datasets.items()
        }
    return {name: future.result() for name, future in futures.items()}


def store(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the Parquet dataset at ``path`` and read it back."""
    write_dataset(df, path, partition_by=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains the success marker of a completed write."""
    return storage.exists(spark, f"{path}/{SUCCESS_MARKER}")
