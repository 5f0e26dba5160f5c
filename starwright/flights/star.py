"""Flight star schema: one fact row per passenger-flight record, with thirteen foreign keys to ten dimensions.

The eight code dimensions are small and share a schema, so they are stored in ``dim_codes`` and updated in one pass.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, to_date
from pyspark.sql.types import StructType

from starwright.flights.conform import UNKNOWN_CHANNEL
from starwright.flights.times import EVENTS, TIME_COLUMNS
from starwright.functions.columns import alias_columns
from starwright.functions.dates import date_key
from starwright.operators.dedup import keep_first
from starwright.operators.dimensions import (
    missing_rows,
    build_new_members,
    get_distinct_dates,
)
from starwright.operators.joins import enrich
from starwright.plans.concurrency import map_concurrently
from starwright.sources.literals import literal_table
from starwright.sources.store import Draft, Version

# Spanish month and weekday names used in the date dimension.
MONTH_NAMES = (
    "ENERO",
    "FEBRERO",
    "MARZO",
    "ABRIL",
    "MAYO",
    "JUNIO",
    "JULIO",
    "AGOSTO",
    "SEPTIEMBRE",
    "OCTUBRE",
    "NOVIEMBRE",
    "DICIEMBRE",
)
DAY_NAMES = ("LUNES", "MARTES", "MIERCOLES", "JUEVES", "VIERNES", "SABADO", "DOMINGO")

# Maps each coded fact column to its dimension. Airport is a role-playing dimension for origin and destination.
CODE_ROLES = {
    "airline_code": "airline_code",
    "origin_airport": "airport",
    "destination_airport": "airport",
    "aircraft_type": "aircraft_type",
    "cabin_class": "cabin_class",
    "status": "status",
    "sales_channel": "sales_channel",
    "payment_method": "payment_method",
    "currency": "currency",
}
PASSENGER_COLUMNS = (
    "passenger_id",
    "passenger_gender",
    "passenger_age",
    "passenger_nationality",
)
DATE_KEYS = tuple(f"{event}_date_key" for event in EVENTS)
CODE_KEYS = tuple(f"{role}_key" for role in CODE_ROLES)

# Partition column of the fact table: the departure month as YYYYMM.
MONTH_PARTITION_COLUMN = "departure_month"

DIMENSION_TABLES = ("dim_date", "dim_codes", "dim_passenger")
SCHEMAS = {
    "dim_date": """id_fecha int, fecha date, anio int, semestre int, trimestre int, mes int, nombre_mes string, dia int,
        dia_semana int, nombre_dia string, numero_semana int, es_fin_semana boolean""",
    "dim_codes": "dimension string, member string, surrogate_key bigint, label string, first_run int",
    "dim_passenger": """passenger_id string, passenger_key bigint, passenger_gender string, passenger_age int,
        passenger_nationality string, first_run int""",
    "fact_flight": f"""record_id bigint, run_id int, file_pos bigint,
        {", ".join(f"{key} int" for key in DATE_KEYS)}, {", ".join(f"{key} bigint" for key in CODE_KEYS)},
        passenger_key bigint, flight_number string, seat string,
        departure_ts timestamp_ntz, arrival_ts timestamp_ntz, booking_ts timestamp_ntz,
        duration_min int, delay_min int, ticket_price decimal(12,2), ticket_price_usd_est decimal(12,2),
        bags_total int, bags_checked int, record_count int, {MONTH_PARTITION_COLUMN} int""",
}

# Columns of the denormalized fact view, with surrogate keys resolved to dimension attributes.
DENORMALIZED_COLUMNS = (
    "record_id",
    *DATE_KEYS,
    "airline_code",
    "airline_name",
    "flight_number",
    "origin_airport",
    "destination_airport",
    *TIME_COLUMNS,
    "duration_min",
    "delay_min",
    "status",
    "aircraft_type",
    "cabin_class",
    "seat",
    *PASSENGER_COLUMNS,
    "sales_channel",
    "payment_method",
    "currency",
    "ticket_price",
    "ticket_price_usd_est",
    "bags_total",
    "bags_checked",
)


def date_dimension(facts: DataFrame) -> DataFrame:
    """Build the date dimension, with one row per distinct departure, arrival or booking date."""
    attributes = {
        "id_fecha": date_key("fecha"),
        "fecha": "fecha",
        "anio": "year(fecha)",
        "semestre": "IF(month(fecha) <= 6, 1, 2)",
        "trimestre": "quarter(fecha)",
        "mes": "month(fecha)",
        "nombre_mes": f"element_at(array{MONTH_NAMES}, month(fecha))",
        "dia": "day(fecha)",
        "dia_semana": "weekday(fecha) + 1",
        "nombre_dia": f"element_at(array{DAY_NAMES}, weekday(fecha) + 1)",
        "numero_semana": "weekofyear(fecha)",
        "es_fin_semana": "weekday(fecha) >= 5",
    }
    return get_distinct_dates(facts, TIME_COLUMNS, "fecha").select(
        *alias_columns(attributes)
    )


class Star:
    """One version of the star schema, with table access and lookups between natural and surrogate keys."""

    def __init__(self, version: Version, years: Collection[int] | None = None):
        self.version = version
        self.spark = version.store.spark
        self.years = years

    def of_years(self, years: Collection[int] | None) -> "Star":
        """Return a view that prunes fact partitions to the given departure years. ``None`` selects all years."""
        return Star(self.version, years)

    def table(self, name: str) -> DataFrame:
        """Read a table declared in ``SCHEMAS``. The result is empty before the first load."""
        df = (
            self.version[name]
            if name in self.version
            else literal_table(self.spark, [], SCHEMAS[name])
        )
        if name == "fact_flight" and self.years is not None:
            return df.filter(
                expr(f"{MONTH_PARTITION_COLUMN} DIV 100").isin(list(self.years))
            )
        return df

    def codes(self, dimension: str) -> DataFrame:
        """Return the ``dim_codes`` rows for one of the eight code dimensions."""
        return self.table("dim_codes").filter(col("dimension") == dimension)

    def facts(self, *columns: str) -> DataFrame:
        """Select the given fact columns (default: ``DENORMALIZED_COLUMNS``), joining only the required dimensions."""
        columns = columns or DENORMALIZED_COLUMNS
        dimensions = {
            f"{role}_key": self._role(role) for role in CODE_ROLES if role in columns
        }
        if "airline_name" in columns:
            dimensions["airline_code_key"] = self._role(
                "airline_code", "label AS airline_name"
            )
        if set(PASSENGER_COLUMNS) & set(columns):
            dimensions["passenger_key"] = self.table("dim_passenger").drop("first_run")
        return enrich(self.table("fact_flight"), dimensions, ["record_id"]).selectExpr(
            *columns
        )

    def keyed_facts(self, facts: DataFrame, run_id: int) -> DataFrame:
        """Look up the thirteen foreign keys of each fact. A non-null value missing from its dimension fails the task."""
        event_dates = {f"{event}_day": to_date(f"{event}_ts") for event in EVENTS}
        dimensions = {role: self._role(role) for role in CODE_ROLES}
        for date_column, key in zip(event_dates, DATE_KEYS, strict=True):
            dimensions[date_column] = self.table("dim_date").selectExpr(
                f"fecha AS {date_column}", f"id_fecha AS {key}"
            )
        dimensions["passenger_id"] = self.table("dim_passenger").select(
            "passenger_id", "passenger_key"
        )
        validated_keys = {
            key: expr(
                f"IF({key} IS NULL AND {value} IS NOT NULL, raise_error('no {key} for ' || {value}), {key})"
            )
            for value, key in (dimension.columns for dimension in dimensions.values())
        }
        derived_columns = {
            "run_id": lit(run_id),
            "record_count": lit(1),
            MONTH_PARTITION_COLUMN: expr("int(departure_date_key DIV 100)"),
        }
        keyed_df = enrich(facts.withColumns(event_dates), dimensions, ["record_id"])
        return _cast_to_schema(
            keyed_df.withColumns(validated_keys | derived_columns), "fact_flight"
        )

    def _role(self, role: str, *attributes: str) -> DataFrame:
        return self.codes(CODE_ROLES[role]).selectExpr(
            f"member AS {role}", f"surrogate_key AS {role}_key", *attributes
        )


def seed_dimensions(draft: Draft) -> None:
    """Seed ``dim_codes`` with the unknown sales channel member if the table does not exist yet."""
    if "dim_codes" not in draft:
        unknown_channel = ("sales_channel", UNKNOWN_CHANNEL, 1, None, 0)
        draft.append(
            "dim_codes",
            literal_table(draft.store.spark, [unknown_channel], SCHEMAS["dim_codes"]),
        )


def extend_dimensions(
    draft: Draft,
    facts: DataFrame,
    run_id: int,
    tables: Sequence[str] = DIMENSION_TABLES,
) -> None:
    """Append the new dimension members referenced by ``facts``. Existing members are never updated."""
    finders = {
        "dim_date": _find_new_dates,
        "dim_codes": _find_new_codes,
        "dim_passenger": _find_new_passengers,
    }

    def append_new_members(table: str) -> None:
        new_members_df = finders[table](facts, Star(draft).table(table))
        draft.append(
            table,
            _cast_to_schema(new_members_df.withColumn("first_run", lit(run_id)), table),
        )

    map_concurrently(draft.store.spark, tables, append_new_members)


def _find_new_dates(facts: DataFrame, stored: DataFrame) -> DataFrame:
    return missing_rows(date_dimension(facts), stored, ["id_fecha"])


def _find_new_codes(facts: DataFrame, stored: DataFrame) -> DataFrame:
    label_columns = {"airline_code": "airline_name"}
    stack_rows = [
        f"'{dimension}', {role}, {label_columns.get(role, 'NULL')}"
        for role, dimension in CODE_ROLES.items()
    ]
    codes_df = facts.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (dimension, member, label)"
    ).distinct()
    return build_new_members(
        codes_df, stored, "member", "surrogate_key", by=["dimension"]
    )


def _find_new_passengers(facts: DataFrame, stored: DataFrame) -> DataFrame:
    first_seen_df = keep_first(
        facts.select("file_pos", *PASSENGER_COLUMNS), ["passenger_id"], "file_pos"
    )
    return build_new_members(
        first_seen_df.drop("file_pos"), stored, "passenger_id", "passenger_key"
    )


def _cast_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select, reorder and cast columns to match the table's declared schema."""
    return df.to(StructType.fromDDL(SCHEMAS[table]))
