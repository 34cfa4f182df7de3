"""Clean and validate the manually maintained roster of authors to harvest and their attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfolio.errors import InputError
from gapfolio.functions.text import non_blank, non_empty, number_or_zero, strip
from gapfolio.operators.relational import first_per_key, known, with_total

CAREER_METRICS = ("h_index", "i10_index", "works_count", "total_citations")
GROUP_COLUMNS = ("rg1", "rg2", "rg3", "rg4")
LEAVING_APPOINTMENTS = ("retired", "visiting")


def clean_author_id() -> Column:
    """Return the trimmed author ID, or null if it is blank or the "nan" left by spreadsheet exports."""
    return F.nullif(non_blank("author_id"), F.lit("nan"))


def filter_valid_roster_rows(roster: DataFrame) -> DataFrame:
    """Keep roster rows with a valid author ID and trim that ID. Rows are not deduplicated."""
    if "author_id" not in roster.columns:
        raise InputError(
            f"The roster has no author_id column; its columns are {roster.columns}."
        )
    return roster.withColumn("author_id", clean_author_id()).filter(known("author_id"))


def distinct_author_ids(roster: DataFrame) -> DataFrame:
    """Return the distinct valid author IDs."""
    return filter_valid_roster_rows(roster).select("author_id").distinct()


def validate_roster(roster: DataFrame) -> None:
    """Raise ``InputError`` if there are no valid author IDs, so a bad roster cannot empty the outputs."""
    if filter_valid_roster_rows(roster).isEmpty():
        raise InputError(
            "The roster has no usable author_id: the column is absent or every value is blank or 'nan'."
        )


def roster_ids(roster: DataFrame) -> DataFrame:
    """Validate the roster and return its valid rows, with the row count per author ID as ``listings``."""
    validate_roster(roster)
    valid_rows = filter_valid_roster_rows(roster).select("line_no", "author_id")
    return with_total(valid_rows, ["author_id"], F.lit(1), "listings").select(
        "line_no", "author_id", "listings"
    )


def stage_authors(roster: DataFrame) -> DataFrame:
    """Convert every roster row to an author row, parsing career metrics as numbers (0 if unparseable)."""
    return roster.select(
        "line_no",
        non_empty("name").alias("name"),
        non_empty("author_id").alias("author_id"),
        F.lit("").alias("affiliation"),
        *[number_or_zero(metric).alias(metric) for metric in CAREER_METRICS],
    )


def group_memberships(roster: DataFrame) -> DataFrame:
    """Return the distinct pairs of author and lowercased research group across all of an author's rows."""
    groups = F.array(*[F.lower(non_blank(column)) for column in GROUP_COLUMNS])
    pairs = filter_valid_roster_rows(roster).select(
        "author_id", F.explode(groups).alias("research_group")
    )
    return pairs.filter(known("research_group")).distinct()


def leaving_authors(roster: DataFrame) -> DataFrame:
    """Return the authors whose last roster row marks them as retired or visiting."""
    last_rows = first_per_key(
        filter_valid_roster_rows(roster), ["author_id"], [F.desc("line_no")]
    )
    return last_rows.filter(
        F.lower(strip("appointment")).isin(*LEAVING_APPOINTMENTS)
    ).select("author_id")
