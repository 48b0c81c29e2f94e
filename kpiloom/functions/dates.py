"""Column expressions for parsing dates and indexing calendar periods."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST_FORMAT = "dd-MM-yyyy"
DAY_FIRST_REGEX = r"\A[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
DAYS_PER_GRAIN = {"day": 1, "week": 7}
MONTHS_PER_GRAIN = {"month": 1, "quarter": 3, "year": 12}


def is_day_first(text: Column) -> Column:
    """Check whether text matches the dd-MM-yyyy format, without validating the date."""
    return text.rlike(DAY_FIRST_REGEX)


def parse_day_first(text: Column) -> Column:
    """Parse a strict dd-MM-yyyy date, returning null for other formats and invalid dates."""
    day = text.substr(1, 2)
    month = text.substr(4, 2)
    year = text.substr(7, 4)
    iso_date = F.concat_ws("-", year, month, day).try_cast("date")
    return F.when(is_day_first(text) & (year != "0000"), iso_date)


def parse_date(text: Column, pattern: str | None = None) -> Column:
    """Parse a date using a Spark datetime pattern (ISO by default), returning null on failure."""
    return (
        parse_day_first(text)
        if pattern == DAY_FIRST_FORMAT
        else F.try_to_date(text, pattern)
    )


def period_index(period_start: Column | str, grain: str) -> Column:
    """Return a consecutive integer index for each day, week, month, quarter or year."""
    if grain in DAYS_PER_GRAIN:
        return F.floor(F.unix_date(period_start) / DAYS_PER_GRAIN[grain])
    return F.floor(
        (F.year(period_start) * 12 + F.month(period_start) - 1)
        / MONTHS_PER_GRAIN[grain]
    )
