"""Date parsing and wall-clock arithmetic that is independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, expr, lit, regexp_replace, when

from starwright.functions.columns import ColumnLike, as_column

# The calendar has no year zero.
YEAR_PATTERN = "(?!0000)[0-9]{4}"

# Date formats for ``parse_date``: regexes with named groups for the year, month and day.
ISO_DATE = rf"(?<y>{YEAR_PATTERN})-(?<m>[0-9]{{2}})-(?<d>[0-9]{{2}})"
YEAR_MONTH_DAY = rf"(?<y>{YEAR_PATTERN})-(?<m>[0-9]{{1,2}})-(?<d>[0-9]{{1,2}})"
DAY_MONTH_YEAR = rf"(?<d>[0-9]{{1,2}})/(?<m>[0-9]{{1,2}})/(?<y>{YEAR_PATTERN})"


def parse_date(text: ColumnLike, layouts: Sequence[str] = (ISO_DATE,)) -> Column:
    """Parse text with the first of ``layouts`` that fully matches and yields a valid date, or return null."""
    text = as_column(text)
    patterns = [rf"^{layout}\z" for layout in layouts]
    candidates = [
        when(
            text.rlike(pattern),
            regexp_replace(text, pattern, "${y}-${m}-${d}").try_cast("date"),
        )
        for pattern in patterns
    ]
    return coalesce(*candidates)


def parse_month(text: ColumnLike) -> Column:
    """Parse ``YYYY-MM`` as the first day of that month, or return null if invalid."""
    return parse_date(concat(as_column(text), lit("-01")))


def date_key(column: str) -> Column:
    """Convert a date or timestamp column to an integer YYYYMMDD date key."""
    return expr(f"year({column}) * 10000 + month({column}) * 100 + day({column})")


def elapsed(start: ColumnLike, end: ColumnLike, unit: str) -> Column:
    """Return the whole ``SECOND``s, ``MINUTE``s, ``HOUR``s or ``DAY``s between two ``timestamp_ntz`` values.

    Avoids ``timestampdiff``, which converts both to the session time zone and is affected by daylight saving time.
    """
    return (as_column(end) - as_column(start)).cast(f"INTERVAL {unit}").cast("bigint")
