"""Analytical queries over denormalized flight facts, including cancelled flights. Each scans its input once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, desc, expr, isnull, lit, when

from starwright.flights.star import MONTH_NAMES, PASSENGER_COLUMNS
from starwright.flights.times import MINUTES_PER_DAY
from starwright.flights.transform import STATUSES
from starwright.functions.columns import ColumnLike, assign_band, alias_columns
from starwright.functions.dates import elapsed
from starwright.functions.numbers import (
    money_sum,
    percent,
    rounded_mean,
    rounded_quotient,
)
from starwright.operators.breakdowns import (
    aggregate_by_dimensions,
    top_k,
    with_percentage,
)
from starwright.operators.dedup import keep_first

# Reporting bands with inclusive bounds: booking lead time in calendar days, and age in years.
LEAD_BANDS = {
    "01. 0-7 días": (0, 7),
    "02. 8-30 días": (8, 30),
    "03. 31-60 días": (31, 60),
    "04. 61-90 días": (61, 90),
}
OVERFLOW_LEAD_BAND = "05. Más de 90 días"
UNKNOWN_AGE = "00. DESCONOCIDA"
AGE_BANDS = {
    "01. MENOR DE 18": (0, 17),
    "02. 18-25": (18, 25),
    "03. 26-35": (26, 35),
    "04. 36-45": (36, 45),
    "05. 46-60": (46, 60),
}
OVERFLOW_AGE_BAND = "06. MAYOR DE 60"
UNKNOWN_NATIONALITY = "DESCONOCIDA"

# Data quality violations that must not occur in loaded facts.
FAULT_COUNTS = {
    "arrival_before_departure": "count_if(arrival_ts < departure_ts)",
    "booking_after_departure": "count_if(booking_ts > departure_ts)",
    "same_airports": "count_if(origin_airport = destination_airport)",
    "checked_above_total": "count_if(bags_checked > bags_total)",
    "negative_prices": "count_if(ticket_price < 0 OR ticket_price_usd_est < 0)",
}

FLIGHT_NATURAL_KEY = (
    "airline_code",
    "flight_number",
    "origin_airport",
    "destination_airport",
    "departure_ts",
)
USD = "ticket_price_usd_est"

_RECORDS = {"records": "count(*)"}
_STATUS_COUNTS = {
    status.lower(): f"count_if(status = '{status}')" for status in STATUSES
}


def _usd_aggregates() -> dict[str, ColumnLike]:
    return {"total_usd": money_sum(USD), "avg_usd": rounded_mean(USD)}


def _identity_mapping(*columns: str) -> dict[str, str]:
    return {name: name for name in columns}


def summary(facts: DataFrame, passenger: str = "passenger_id") -> DataFrame:
    """Return one row with record counts, distinct passengers and flights, revenue and averages."""
    measures = {
        **_RECORDS,
        "record_ids": "count(DISTINCT record_id)",
        "passengers": f"count(DISTINCT {passenger})",
        "flights": f"count(DISTINCT {', '.join(FLIGHT_NATURAL_KEY)})",
        **_usd_aggregates(),
        "avg_duration_min": rounded_mean("duration_min"),
        "avg_delay_min": rounded_mean("delay_min"),
    }
    return facts.agg(*alias_columns(measures))


def shares(facts: DataFrame) -> DataFrame:
    """Return record counts, percentages and revenue by status, airline, sales channel and payment method."""
    dimensions = _identity_mapping(
        "status", "airline_code", "sales_channel", "payment_method"
    )
    aggregated = aggregate_by_dimensions(
        facts, dimensions, {**_RECORDS, "total_usd": money_sum(USD)}
    )
    return with_percentage(aggregated, "records").select(
        "dimension", "member", "records", "pct", "total_usd"
    )


def top_airports(facts: DataFrame, k: int = 5) -> DataFrame:
    """Rank the top destinations and origins by record count, and destinations by revenue. Ties go to the lower code."""
    roles = {"destination": "destination_airport", "origin": "origin_airport"}
    airports = with_percentage(
        aggregate_by_dimensions(facts, roles, {**_RECORDS, **_usd_aggregates()}),
        "records",
    )
    rankings = """CASE dimension WHEN 'origin' THEN array('origin_by_records')
                                 ELSE array('destination_by_records', 'destination_by_usd') END"""
    candidates = airports.selectExpr(
        "*", "member AS airport", f"explode({rankings}) AS ranking"
    )
    score = expr("IF(ranking = 'destination_by_usd', total_usd, records)")
    ranked = top_k(candidates, [score.desc(), "airport"], k, by=["ranking"])
    return ranked.select(
        "ranking", "place", "airport", "records", "pct", "total_usd", "avg_usd"
    )


def top_routes(facts: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` routes by record count. Each direction is a separate route."""
    route_cols = ["origin_airport", "destination_airport"]
    measures = {
        **_RECORDS,
        "total_usd": money_sum(USD),
        "avg_duration_min": rounded_mean("duration_min"),
    }
    ranked = top_k(
        facts.groupBy(*route_cols).agg(*alias_columns(measures)),
        [desc("records"), *route_cols],
        k,
    )
    return ranked.select(
        "place", *route_cols, concat_ws(" -> ", *route_cols).alias("route"), *measures
    )


def airline_punctuality(facts: DataFrame) -> DataFrame:
    """Return status counts, on-time and cancellation rates, and delay statistics per airline."""
    delay = "IF(status = 'DELAYED', delay_min, NULL)"
    measures = {
        **_RECORDS,
        **_STATUS_COUNTS,
        "punctuality_pct": percent(_STATUS_COUNTS["on_time"], "count(*)"),
        "cancellation_pct": percent(_STATUS_COUNTS["cancelled"], "count(*)"),
        "avg_delay_min": rounded_mean(delay),
        "min_delay_min": f"min({delay})",
        "max_delay_min": f"max({delay})",
    }
    return facts.groupBy("airline_code", "airline_name").agg(*alias_columns(measures))


def revenue(facts: DataFrame) -> DataFrame:
    """Return revenue by airline, cabin class and currency. Original-currency amounts appear only in currency rows."""
    original_currency_measures = {
        "total_original": money_sum("ticket_price"),
        "avg_original": rounded_mean("ticket_price"),
    }
    measures = {
        **_RECORDS,
        "cancelled": _STATUS_COUNTS["cancelled"],
        **_usd_aggregates(),
        **original_currency_measures,
    }
    aggregated = aggregate_by_dimensions(
        facts, _identity_mapping("airline_code", "cabin_class", "currency"), measures
    )
    return aggregated.withColumns(
        {
            name: expr(f"IF(dimension = 'currency', {name}, NULL)")
            for name in original_currency_measures
        }
    )


def monthly_trend(facts: DataFrame) -> DataFrame:
    """Return status counts and revenue per departure month."""
    by_month = facts.groupBy(
        *alias_columns({"anio": "year(departure_ts)", "mes": "month(departure_ts)"})
    )
    measures = {**_RECORDS, **_STATUS_COUNTS, "total_usd": money_sum(USD)}
    month_name = f"element_at(array{MONTH_NAMES}, mes) AS nombre_mes"
    return by_month.agg(*alias_columns(measures)).selectExpr(
        "anio", "mes", month_name, *measures
    )


def booking_lead(facts: DataFrame) -> DataFrame:
    """Bucket records by booking lead time in calendar days. The mean lead time is computed from elapsed minutes."""
    bucket = assign_band(
        "datediff(departure_ts, booking_ts)", LEAD_BANDS, OVERFLOW_LEAD_BAND
    ).alias("bucket")
    total_minutes = F.sum(elapsed("booking_ts", "departure_ts", "MINUTE"))
    mean_days = rounded_quotient(
        total_minutes, f"count(*) * {MINUTES_PER_DAY}", precision=10
    )
    return facts.groupBy(bucket).agg(
        *alias_columns({**_RECORDS, "avg_lead_days": mean_days})
    )


def baggage(facts: DataFrame) -> DataFrame:
    """Return record counts and average checked bags by total number of bags."""
    return facts.groupBy("bags_total").agg(
        *alias_columns({**_RECORDS, "avg_checked": rounded_mean("bags_checked")})
    )


def aircraft_usage(facts: DataFrame) -> DataFrame:
    """Return the record count, average duration and average price per aircraft type."""
    measures = {
        **_RECORDS,
        "avg_duration_min": rounded_mean("duration_min"),
        "avg_usd": rounded_mean(USD),
    }
    return facts.groupBy("aircraft_type").agg(*alias_columns(measures))


def passenger_totals(facts: DataFrame) -> DataFrame:
    """Return each passenger's first-seen attributes and ``records`` count, for facts that are not yet loaded."""
    return keep_first(
        facts.select("file_pos", *PASSENGER_COLUMNS),
        ["passenger_id"],
        "file_pos",
        _RECORDS,
    )


def passenger_mix(passengers: DataFrame) -> DataFrame:
    """Aggregate per-passenger ``records`` counts into totals and percentages by gender, nationality and age band."""
    age_band = when(isnull("passenger_age"), UNKNOWN_AGE).otherwise(
        assign_band("passenger_age", AGE_BANDS, OVERFLOW_AGE_BAND)
    )
    nationality = coalesce("passenger_nationality", lit(UNKNOWN_NATIONALITY))
    dimensions = {
        "gender": "passenger_gender",
        "nationality": nationality,
        "age": age_band,
    }
    return with_percentage(
        aggregate_by_dimensions(passengers, dimensions, {"records": "sum(records)"}),
        "records",
    )


def quality_control(facts: DataFrame) -> DataFrame:
    """Return one row counting records, distinct record ids and each violation. Violation counts should be 0."""
    return facts.agg(
        *alias_columns(
            {**_RECORDS, "record_ids": "count(DISTINCT record_id)", **FAULT_COUNTS}
        )
    )
