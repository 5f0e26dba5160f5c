"""Resolve ambiguous departure, arrival and booking timestamps by checking them against each other."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    concat_ws,
    expr,
    flatten,
    inline,
    struct,
    transform,
    when,
)

from starwright.functions.columns import ColumnLike, alias_columns
from starwright.functions.dates import elapsed
from starwright.functions.readings import timestamp_readings
from starwright.functions.text import is_blank

EVENTS = ("departure", "arrival", "booking")
TIME_COLUMNS = tuple(f"{event}_ts" for event in EVENTS)
RESOLUTION_COLUMNS = ("candidates", "residual_min", "lead_days")
MINUTES_PER_DAY = 24 * 60

# Plausible ranges for the booking lead time and the residual (elapsed flight time minus duration and delay).
LEAD_DAYS_RANGE = (1, 121)
RESIDUAL_MINUTES_RANGE = (-10, 25)


def _parse_event_candidates(event: str) -> Column:
    return timestamp_readings(f"raw_{event}_datetime")


def with_timestamp_candidates(conformed_df: DataFrame) -> DataFrame:
    """Add each event's candidate timestamps as the array columns ``departures``, ``arrivals`` and ``bookings``."""
    return conformed_df.withColumns(
        {f"{event}s": _parse_event_candidates(event) for event in EVENTS}
    )


def explode_timestamp_candidates(raw_df: DataFrame) -> DataFrame:
    """Return one row per source row, datetime column and valid candidate timestamp."""
    unpivoted_df = raw_df.unpivot(
        "file_pos", [f"{event}_datetime" for event in EVENTS], "column_name", "text"
    )
    return unpivoted_df.select(
        "file_pos", "column_name", inline(timestamp_readings("text"))
    )


def residual_minutes(departure: ColumnLike, arrival: ColumnLike) -> Column:
    """Return the minutes from departure to arrival, minus the row's duration and delay."""
    return (
        elapsed(departure, arrival, "MINUTE") - col("duration_min") - col("delay_min")
    )


def lead_days(booking: ColumnLike, departure: ColumnLike) -> Column:
    """Return the fractional days from booking to departure."""
    return elapsed(booking, departure, "MINUTE") / MINUTES_PER_DAY


def resolve_timestamps(conformed_df: DataFrame) -> DataFrame:
    """Add the best-matching ``TIME_COLUMNS``, their residual and lead time, and the number of valid ``candidates``.

    A combination of timestamps is valid if its lead time and residual are in range. A cancelled flight has no arrival,
    so its raw arrival, duration and delay must be blank. The timestamps are null if no combination is valid.

    There are at most eight combinations per row, so they are evaluated with array functions, with no explode or shuffle.
    """
    resolved_df = conformed_df.withColumn(
        "_fits", _find_valid_combinations()
    ).withColumn("_best", array_min("_fits"))
    return resolved_df.select(
        expr("* EXCEPT (_fits, _best)"), *_build_resolution_columns()
    )


@cache
def _build_resolution_columns() -> list[Column]:
    departure, arrival, booking = timestamps = [
        f"_best.{event}.reading" for event in EVENTS
    ]
    metrics = [
        "size(_fits)",
        residual_minutes(departure, arrival).cast("int"),
        lead_days(booking, departure),
    ]
    return alias_columns(
        dict(zip(TIME_COLUMNS + RESOLUTION_COLUMNS, timestamps + metrics, strict=True))
    )


@cache
def _find_valid_combinations() -> Column:
    is_cancelled = col("status").eqNullSafe("CANCELLED")
    has_no_flight_data = is_blank(
        concat_ws("", "raw_arrival_datetime", "raw_duration_min", "raw_delay_min")
    )
    null_arrival = expr(
        "array(struct(0 AS preference, CAST(NULL AS timestamp_ntz) AS reading))"
    )
    arrivals = (
        when(~is_cancelled, _parse_event_candidates("arrival"))
        .when(has_no_flight_data, null_arrival)
        .otherwise(array())
    )
    # Wrap the candidates in a single-element array so they are parsed once per row, not once per inner iteration.
    candidates = alias_columns(
        {
            "departures": _parse_event_candidates("departure"),
            "arrivals": arrivals,
            "bookings": _parse_event_candidates("booking"),
        }
    )
    return _flat_map(
        array(struct(*candidates)),
        lambda row: _flat_map(
            row.departures,
            lambda departure: _find_combinations_for_departure(
                departure, row.arrivals, row.bookings
            ),
        ),
    )


def _find_combinations_for_departure(
    departure: Column, arrivals: Column, bookings: Column
) -> Column:
    """Return the valid combinations for one departure, as structs that sort by absolute residual, then preference."""

    def is_plausible_arrival(arrival: Column) -> Column:
        residual_in_range = residual_minutes(
            departure.reading, arrival.reading
        ).between(*RESIDUAL_MINUTES_RANGE)
        return arrival.reading.isNull() | (
            (arrival.reading >= departure.reading) & residual_in_range
        )

    def build_combination(arrival: Column, booking: Column) -> Column:
        fields = {
            "misfit": F.abs(residual_minutes(departure.reading, arrival.reading)),
            "preferences": departure.preference
            + booking.preference
            + arrival.preference,
            "departure": departure,
            "booking": booking,
            "arrival": arrival,
        }
        return struct(*alias_columns(fields))

    valid_bookings = F.filter(
        bookings,
        lambda booking: lead_days(booking.reading, departure.reading).between(
            *LEAD_DAYS_RANGE
        ),
    )
    return _flat_map(
        F.filter(arrivals, is_plausible_arrival),
        lambda arrival: transform(
            valid_bookings, lambda booking: build_combination(arrival, booking)
        ),
    )


def _flat_map(items: Column, func: Callable[[Column], Column]) -> Column:
    return flatten(transform(items, func))
