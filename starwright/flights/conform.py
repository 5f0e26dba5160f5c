"""Conversion of raw flight strings to typed, canonical values. Rows are not filtered or validated here."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, upper

from starwright.functions.columns import alias_columns
from starwright.functions.numbers import parse_decimal, parse_integer
from starwright.functions.text import (
    canonical_uuid,
    empty_to_null,
    map_codes,
    null_to_empty,
    strip,
)
from starwright.operators.joins import enrich

# The header of the flight file.
RAW_COLUMNS = (
    "record_id",
    "airline_code",
    "airline_name",
    "flight_number",
    "origin_airport",
    "destination_airport",
    "departure_datetime",
    "arrival_datetime",
    "duration_min",
    "status",
    "delay_min",
    "aircraft_type",
    "cabin_class",
    "seat",
    "passenger_id",
    "passenger_gender",
    "passenger_age",
    "passenger_nationality",
    "booking_datetime",
    "sales_channel",
    "payment_method",
    "ticket_price",
    "currency",
    "ticket_price_usd_est",
    "bags_total",
    "bags_checked",
)
RAW_SCHEMA = ", ".join(["file_pos bigint", *(f"{name} string" for name in RAW_COLUMNS)])
CONFORMED_COLUMNS = tuple(
    name for name in RAW_COLUMNS if not name.endswith("_datetime")
)

# The accepted gender spellings, and the placeholder for a missing sales channel.
GENDERS = {
    "m": "M",
    "masculino": "M",
    "f": "F",
    "femenino": "F",
    "x": "X",
    "nobinario": "X",
}
UNKNOWN_CHANNEL = "DESCONOCIDO"

_COUNTS = ("duration_min", "delay_min", "passenger_age", "bags_total", "bags_checked")
_PRICES = ("ticket_price", "ticket_price_usd_est")


def standardize_fields(records: DataFrame) -> DataFrame:
    """Return ``file_pos``, the ``CONFORMED_COLUMNS``, and every source value as ``raw_<column>``.

    Text is stripped and upper-cased. Blank or unparseable values become null; ranges are not checked.
    """
    stripped_cols, typed_cols = _build_projections()
    raw_cols = [f"raw_{name}" for name in RAW_COLUMNS]
    return records.select(*stripped_cols).select("file_pos", *typed_cols, *raw_cols)


def resolve_airline_names(conformed: DataFrame, airlines: DataFrame) -> DataFrame:
    """Replace ``airline_name`` with the canonical name from ``airlines``, or with null if they do not match."""
    airline_lookup = airlines.select(
        "airline_code", col("airline_name").alias("_registered")
    )
    resolved_name = expr("IF(airline_name = upper(_registered), _registered, NULL)")
    return (
        enrich(conformed, {"airline_code": airline_lookup})
        .withColumn("airline_name", resolved_name)
        .drop("_registered")
    )


@cache
def _build_projections() -> tuple[list[Column], list[Column]]:
    """Build separate strip and parse projections, so parsers that reference a value twice don't strip it twice."""
    raw_cols = {f"raw_{name}": name for name in RAW_COLUMNS}
    stripped_cols = {name: strip(name) for name in CONFORMED_COLUMNS}
    overrides = {
        "record_id": parse_integer("record_id", "bigint"),
        "aircraft_type": upper(null_to_empty("aircraft_type")),
        "cabin_class": upper(null_to_empty("cabin_class")),
        "passenger_id": canonical_uuid("passenger_id"),
        "passenger_gender": map_codes("passenger_gender", GENDERS),
        "sales_channel": coalesce(
            _normalize_code("sales_channel"), lit(UNKNOWN_CHANNEL)
        ),
        **{name: parse_integer(name) for name in _COUNTS},
        **{
            name: parse_decimal(f"replace({name}, ',', '.')", 12, 2, half_even=True)
            for name in _PRICES
        },
    }
    typed_cols = {
        name: overrides[name] if name in overrides else _normalize_code(name)
        for name in CONFORMED_COLUMNS
    }
    return alias_columns(
        {"file_pos": "file_pos", **stripped_cols, **raw_cols}
    ), alias_columns(typed_cols)


def _normalize_code(col_name: str) -> Column:
    return upper(empty_to_null(col_name))
