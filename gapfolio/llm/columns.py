"""Column expressions shared by the corpus operators. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_valid_utf8(text: Column | str) -> Column:
    """Convert a column to valid UTF-8, replacing null with an empty string."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def text_bytes(text: Column | str) -> Column:
    """Return the result of ``to_valid_utf8`` cast to binary."""
    return to_valid_utf8(text).cast("binary")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column with the same name."""
    tmp_col = unique_column_name(df, "fields")
    tmp_df = df.withColumn(tmp_col, struct)
    return tmp_df.withColumns(
        {name: F.col(tmp_col)[name] for name in tmp_df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan (running totals) of an array using an associative ``combine``.

    The stride doubles on each pass, for O(n log n) work. Appending to an array would be O(n^2).
    """

    def scan_step(totals: Column, stride: Column) -> Column:
        return F.transform(
            totals,
            lambda total, i: F.when(i < stride, total).otherwise(
                combine(totals[i - stride], total)
            ),
        )

    def run_scan(initial: Column) -> Column:
        passes = F.sequence(
            F.lit(0), F.floor(F.log2(F.greatest(F.size(initial), F.lit(1)))).cast("int")
        )
        return F.aggregate(
            F.transform(passes, lambda exponent: F.pow(2, exponent).cast("int")),
            initial,
            scan_step,
        )

    return bind(values, run_scan)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
