"""Small sample datasets for the domain tests. All names, IDs and amounts are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starwright.flights.conform import RAW_COLUMNS
from starwright.flights.conform import RAW_SCHEMA as FLIGHT_SCHEMA
from starwright.retail.tables import SOURCES
from starwright.trips.base import RAW_SCHEMA as TRIP_SCHEMA
from tests.helpers import create_df

CANCELLED = {
    "status": "CANCELLED",
    "arrival_datetime": "",
    "duration_min": None,
    "delay_min": " ",
    "seat": "",
}


def flight(
    record_id: int | str = 1, passenger: int = 1, **overrides: str | None
) -> dict:
    """Build a raw flight record with valid defaults and optional field overrides."""
    return {
        "record_id": str(record_id),
        "airline_code": "A1",
        "airline_name": "Ñandú Air",
        "flight_number": "A1100",
        "origin_airport": "AAA",
        "destination_airport": "BBB",
        "departure_datetime": "20/03/2024 10:00",
        "arrival_datetime": "20/03/2024 12:00",
        "duration_min": "120",
        "status": "ON_TIME",
        "delay_min": "0",
        "aircraft_type": "K100",
        "cabin_class": "ECO",
        "seat": "1A",
        "passenger_id": f"{passenger:032x}",
        "passenger_gender": "F",
        "passenger_age": "30",
        "passenger_nationality": "NA",
        "booking_datetime": "20/02/2024 10:00",
        "sales_channel": "WEB",
        "payment_method": "CARD",
        "ticket_price": "100.00",
        "currency": "USD",
        "ticket_price_usd_est": "100.00",
        "bags_total": "1",
        "bags_checked": "1",
        **overrides,
    }


def flights(spark: SparkSession, *rows: dict, first_pos: int = 1) -> DataFrame:
    return create_df(
        spark,
        FLIGHT_SCHEMA,
        [{"file_pos": pos, **row} for pos, row in enumerate(rows, start=first_pos)],
    )


def write_flights_csv(path: Path, *rows: dict) -> str:
    """Write flight rows as a CSV file with a byte-order mark."""
    lines = [RAW_COLUMNS, *([row[name] or "" for name in RAW_COLUMNS] for row in rows)]
    path.write_text(
        "".join(",".join(line) + "\n" for line in lines), encoding="utf-8-sig"
    )
    return str(path)


def airlines(spark: SparkSession) -> DataFrame:
    return create_df(
        spark,
        "airline_code string, airline_name string",
        [("A1", "Ñandú Air"), ("B2", "Other")],
    )


RETAIL_ROWS = {
    "sucursal": [(1, "Centro", "C", "D"), (2, "Norte", "C", "D")],
    "categoria": [(1, "Bebidas")],
    "marca": [(1, "Propia")],
    "producto": [
        (n, f"SKU{n}", f"Item {n}", 1, 1, "kg", Decimal(1), Decimal(2), True)
        for n in (1, 2)
    ],
    "cliente": [
        (n, "T1", f"Buyer {n}", "Hogar", None, None, date(2020, 1, 1)) for n in (1, 2)
    ],
    "venta": [
        (1, date(2020, 12, 31), 1, 1, "Web", "Cash", "CERRADA"),
        (2, date(2021, 1, 4), 1, 1, "Web", "Cash", "ANULADA"),
        (3, date(2021, 1, 5), 1, 2, "Web", "Cash", "CERRADA"),
    ],
    "venta_detalle": [
        (line_id, sale_id, product_id, 2, Decimal(5), Decimal(0), Decimal("10.01"))
        for line_id, sale_id, product_id in [(1, 1, 1), (2, 1, 1), (3, 2, 2)]
    ],
    "inventario_bodega": [
        ("2021-01-31", "1", "1", "5", "1", "9", "L1", "2021-01-30"),
        ("2021-01-31", "1", "1", "7", "1", "9", "L2", "2021-01-31"),
        ("2021-01-31", "1", "2", "", "1", "9", "L1", None),
    ],
    "devoluciones": [("1", "2021-01-06", "1", "1", "1", 'dented,\r\n"badly"')],
    "metas_ventas": [("2021-01", "1", "20.02", "0"), ("2021-02", "2", "5", "1")],
    "promociones": [("1", "Enero", "2021-01-01", "2021-01-31", "1", "0.15")],
    "proveedores_precios": [("1", "Mayorista", "1", "0.9", "30", "2021-01-01")],
}


def create_retail_table(
    spark: SparkSession, table_name: str, rows: list[tuple]
) -> DataFrame:
    table = SOURCES[table_name]
    if table.is_file:
        rows_with_pos = [(10 * pos, *row) for pos, row in enumerate(rows, start=1)]
        return create_df(
            spark, f"file_pos bigint, {table.delivered_schema.toDDL()}", rows_with_pos
        )
    return create_df(spark, table.delivered_schema.toDDL(), rows)


def create_retail_sources(
    spark: SparkSession, **extra_rows: list[tuple]
) -> dict[str, DataFrame]:
    """Create all twelve retail source DataFrames from valid sample rows, appending any extra rows."""
    return {
        table_name: create_retail_table(
            spark, table_name, rows + extra_rows.get(table_name, [])
        )
        for table_name, rows in RETAIL_ROWS.items()
    }


def make_trip(
    pickup_time: datetime, miles: float = 2, fare: float = 10, **overrides
) -> dict:
    """Build a raw trip record with plausible defaults and optional field overrides."""
    return {
        "vendor_id": "1",
        "pickup_datetime": pickup_time,
        "dropoff_datetime": pickup_time + timedelta(minutes=10),
        "passenger_count": 1,
        "trip_distance": Decimal(f"{miles:.2f}"),
        "fare_amount": Decimal(f"{fare:.2f}"),
        "total_amount": Decimal(f"{fare + 1:.2f}"),
        "pickup_location_id": "161",
        "dropoff_location_id": "7",
        **overrides,
    }


def trips(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return create_df(spark, TRIP_SCHEMA, rows)


def make_linear_fare_trips() -> list[dict]:
    """Generate trips with fare = 4 + 3 * miles on selected days of the training, validation and test months."""
    rng = random.Random(7)
    days = [datetime(2022, month, 15) for month in range(1, 11)] + [
        datetime(2022, 11, day) for day in range(1, 10)
    ]
    pickups_with_miles = [
        (day + timedelta(minutes=20 * n), rng.randrange(10, 1200) / 100)
        for day in days
        for n in range(60)
    ]
    return [
        make_trip(
            pickup_time, miles, 4 + 3 * miles, pickup_location_id=rng.choice("123")
        )
        for pickup_time, miles in pickups_with_miles
    ]
