"""Reconcile a completed load against its staging data."""

from pyspark.sql import DataFrame

from starwright.errors import MissingOutputError
from starwright.flights.analytics import FAULT_COUNTS, USD
from starwright.flights.conform import standardize_fields
from starwright.flights.star import Star
from starwright.flights.times import TIME_COLUMNS
from starwright.flights.warehouse import FlightWarehouse
from starwright.functions.columns import alias_columns
from starwright.operators.compare import combine_summaries

# These four columns should all be null for cancelled flights and all be non-null otherwise.
_NULL_DETAIL_COUNT = " + ".join(
    f"int({name} IS NULL)"
    for name in ("arrival_ts", "duration_min", "delay_min", "seat")
)

_RECORD_COUNTS = {
    "staging_rows": "sum(staged)",
    "fact_rows": "sum(facts)",
    "record_ids": "count_if(facts > 0)",
    "staging_without_fact": "sum(IF(facts = 0 OR record_id IS NULL, staged, 0))",
    "facts_without_staging": "sum(IF(staged = 0 OR record_id IS NULL, facts, 0))",
}
_FACT_NULLS = {
    "null_seats": "count_if(seat IS NULL)",
    "null_arrivals": "count_if(arrival_ts IS NULL)",
}
_PASSENGER_NULLS = {
    "null_ages": "count_if(passenger_age IS NULL)",
    "null_nationalities": "count_if(passenger_nationality IS NULL)",
}
_CONSISTENCY_METRICS = {
    "cancelled": "count_if(status = 'CANCELLED')",
    "cancelled_consistent": f"count_if(status = 'CANCELLED' AND {_NULL_DETAIL_COUNT} = 4)",
    "flown_with_nulls": f"count_if(status <> 'CANCELLED' AND {_NULL_DETAIL_COUNT} > 0)",
    **FAULT_COUNTS,
}
_DATE_METRICS = {
    "dim_date": "count(*)",
    "first_date": "min(fecha)",
    "last_date": "max(fecha)",
}
_CODE_DIMENSIONS = {
    "dim_airline": "airline_code",
    "dim_airport": "airport",
    "dim_aircraft": "aircraft_type",
    "dim_cabin": "cabin_class",
    "dim_status": "status",
    "dim_channel": "sales_channel",
    "dim_payment": "payment_method",
    "dim_currency": "currency",
}
_DIMENSION_METRICS = (
    "dim_date",
    "dim_airline",
    "dim_airport",
    "dim_passenger",
    "dim_aircraft",
    "dim_cabin",
    "dim_status",
    "dim_channel",
    "dim_payment",
    "dim_currency",
    "first_date",
    "last_date",
)


def reconcile(warehouse: FlightWarehouse) -> DataFrame:
    """Reconcile the last successful run's staging data against the fact table.

    Return a single row of record counts, expected null counts, violation counts and dimension sizes.
    """
    run_id = warehouse.audit.last_success()
    if run_id is None:
        raise MissingOutputError("the warehouse has no successful run to reconcile")
    star = warehouse.star()
    facts = star.facts(
        *TIME_COLUMNS,
        "status",
        "origin_airport",
        "destination_airport",
        "seat",
        "duration_min",
        "delay_min",
        "bags_total",
        "bags_checked",
        "ticket_price",
        USD,
    )
    member_counts = {
        name: f"count_if(dimension = '{dimension}')"
        for name, dimension in _CODE_DIMENSIONS.items()
    }
    return combine_summaries(
        _reconcile_record_counts(warehouse.staging(run_id), star),
        facts.agg(*alias_columns(_FACT_NULLS | _CONSISTENCY_METRICS)),
        star.table("dim_passenger").agg(
            *alias_columns({"dim_passenger": "count(*)", **_PASSENGER_NULLS})
        ),
        star.table("dim_codes").agg(*alias_columns(member_counts)),
        star.table("dim_date").agg(*alias_columns(_DATE_METRICS)),
    ).select(
        *_RECORD_COUNTS,
        *_FACT_NULLS,
        *_PASSENGER_NULLS,
        *_CONSISTENCY_METRICS,
        *_DIMENSION_METRICS,
    )


def _reconcile_record_counts(staging: DataFrame, star: Star) -> DataFrame:
    """Count staging and fact rows per record ID in one aggregation to find unmatched records on either side."""
    staging_ids = standardize_fields(staging).selectExpr(
        "record_id", "1 AS staged", "0 AS facts"
    )
    fact_ids = star.table("fact_flight").selectExpr(
        "record_id", "0 AS staged", "1 AS facts"
    )
    counts_by_id = (
        staging_ids.union(fact_ids)
        .groupBy("record_id")
        .agg(*alias_columns({"staged": "sum(staged)", "facts": "sum(facts)"}))
    )
    return counts_by_id.agg(*alias_columns(_RECORD_COUNTS))
