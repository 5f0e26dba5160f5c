"""Parse ambiguous day-first or month-first timestamp strings into candidate timestamps."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    expr,
    regexp_replace,
    struct,
    transform,
    when,
)

from starwright.functions.dates import YEAR_PATTERN

_DAY = "(?<d>[0-9]{1,2})"
_MONTH = "(?<m>0?[1-9]|1[0-2])"
_YEAR = f"(?<y>{YEAR_PATTERN})"
_MINUTE = "(?<i>[0-5]?[0-9])"

# Supported formats, e.g. 13/01/2024 14:05, 01/13/2024 14:05 and 01-13-2024 02:05 PM.
_DAY_FIRST = f"{_DAY}/{_MONTH}/{_YEAR} +(?<h>[01]?[0-9]|2[0-3]):{_MINUTE}"
_MONTH_FIRST = f"{_MONTH}/{_DAY}/{_YEAR} +(?<h>[01]?[0-9]|2[0-3]):{_MINUTE}"
_TWELVE_HOUR = f"{_MONTH}-{_DAY}-{_YEAR} +(?<h>0?[1-9]|1[0-2]):{_MINUTE} +[AaPp][Mm]"


@cache
def timestamp_readings(column: str) -> Column:
    """Return a string column's valid candidates as an array of ``(preference, reading)`` structs, in preference order.

    ``reading`` is a ``timestamp_ntz``. Preference 0 is day-first with slashes or month-first with dashes. Preference 1
    is month-first with slashes, included only if it differs. Surrounding whitespace is ignored, and unparseable text
    returns an empty array.
    """
    hour_offset = f"IF(contains(upper({column}), 'PM'), 12, 0) - IF(contains({column}, ' 12:'), 12, 0)"
    twelve_hour_ts = _parse_timestamp(column, _TWELVE_HOUR) + expr(
        f"make_dt_interval(0, {hour_offset})"
    )
    timestamps = array_distinct(
        array(
            coalesce(_parse_timestamp(column, _DAY_FIRST), twelve_hour_ts),
            _parse_timestamp(column, _MONTH_FIRST),
        )
    )
    candidates = transform(
        timestamps,
        lambda ts, index: struct(index.alias("preference"), ts.alias("reading")),
    )
    return F.filter(candidates, lambda candidate: candidate["reading"].isNotNull())


def _parse_timestamp(column: str, layout: str) -> Column:
    pattern = rf"(?U)^\s*{layout}\s*\z"
    iso_text = regexp_replace(column, pattern, "${y}-${m}-${d} ${h}:${i}")
    return when(col(column).rlike(pattern), iso_text.try_cast("timestamp_ntz"))


def get_preferred_timestamp(candidates: str) -> Column:
    """Return the timestamp with preference 0, or null if there is none, as a fixed-format parser would."""
    return expr(
        f"IF(get({candidates}, 0).preference = 0, get({candidates}, 0).reading, NULL)"
    )


def get_unambiguous_timestamp(candidates: str) -> Column:
    """Return the timestamp if there is exactly one candidate, otherwise null."""
    return expr(f"IF(size({candidates}) = 1, get({candidates}, 0).reading, NULL)")
