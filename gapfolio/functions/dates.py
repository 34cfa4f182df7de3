"""Date expressions for catalogue data. Date strings are parsed without time zone conversion."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Validate the format first: Spark's cast would also accept "2020-3-4", " 2020" and "2020-03-04 or so".
_FULL_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(T|\z)"
_COMPACT_DATE = r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z"
_YEAR_OR_MONTH = r"\A(?!0000)[0-9]{4}(-(0[1-9]|1[0-2]))?\z"

_SECONDS_PER_HOUR = 60 * 60
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def parse_iso_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, optionally followed by "T" and a time. Return null if it is invalid."""
    return F.when(text.rlike(_FULL_DATE), F.substring(text, 1, 10)).try_cast("date")


def parse_iso_or_compact_date(text: Column) -> Column:
    """Parse a date like ``parse_iso_date``, but also accept yyyyMMdd."""
    return parse_iso_date(
        F.when(
            F.length(text) == 8, F.regexp_replace(text, _COMPACT_DATE, "$1-$2-$3")
        ).otherwise(text)
    )


def written_year(text: Column) -> Column:
    """Extract the year from a valid full date, yyyy-MM or yyyy string. Return null for anything else."""
    return F.when(
        text.rlike(_YEAR_OR_MONTH), F.substring(text, 1, 4).try_cast("int")
    ).otherwise(F.year(parse_iso_or_compact_date(text)))


def published_since(published_date: Column, year: Column, start_date: date) -> Column:
    """Return false only if the work is known to predate ``start_date``, using its date or falling back to its year."""
    year_in_range = F.coalesce(year >= start_date.year, F.lit(True))
    if (start_date.month, start_date.day) == (1, 1):
        return year_in_range
    return F.coalesce(
        parse_iso_or_compact_date(published_date) >= F.lit(start_date), year_in_range
    )


def start_of_previous_year(as_of: date | None) -> Column:
    """Return 1 January of the year before ``as_of``, using the current date if it is None."""
    return F.add_months(
        F.trunc(F.lit(as_of) if as_of else F.current_date(), "year"), -12
    )


def utc_year(timestamp: Column | str) -> Column:
    """Extract the UTC year of a timestamp, regardless of the session time zone."""
    return F.year(
        F.date_from_unix_date(
            F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
        )
    )


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(_SECONDS_PER_HOUR)))
