"""Build the analytics report: 24 result tables from a loaded warehouse.

Related tables are derived from a shared analysis, so the fact table is scanned twelve times. Each scan reads only the
columns and dimensions that its analysis needs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from starwright.flights import analytics
from starwright.flights.analytics import FLIGHT_NATURAL_KEY, USD
from starwright.flights.star import Star
from starwright.flights.times import TIME_COLUMNS
from starwright.operators.joins import union_by_name
from starwright.operators.ordering import number_rows
from starwright.plans.concurrency import map_concurrently
from starwright.sources.csv_files import write_csv
from starwright.sources.files import Folder
from starwright.sources.scratch import checkpoint

_AIRPORTS = ("origin_airport", "destination_airport")
_BAGS = ("bags_total", "bags_checked")


def _summary(star: Star) -> DataFrame:
    facts = star.facts(
        "record_id",
        "passenger_key",
        *FLIGHT_NATURAL_KEY,
        USD,
        "duration_min",
        "delay_min",
    )
    return analytics.summary(facts, passenger="passenger_key")


def _shares(star: Star) -> DataFrame:
    facts = star.facts("status", "airline_code", "sales_channel", "payment_method", USD)
    return _with_labels(analytics.shares(facts), star)


def _revenue(star: Star) -> DataFrame:
    facts = star.facts(
        "airline_code", "cabin_class", "currency", "status", "ticket_price", USD
    )
    return _with_labels(analytics.revenue(facts), star)


def _passenger_mix(star: Star) -> DataFrame:
    passenger_totals = (
        star.facts("passenger_key")
        .groupBy("passenger_key")
        .agg(count("*").alias("records"))
    )
    return analytics.passenger_mix(
        passenger_totals.join(star.table("dim_passenger"), "passenger_key")
    )


def _quality(star: Star) -> DataFrame:
    return analytics.quality_control(
        star.facts("record_id", *TIME_COLUMNS, *_AIRPORTS, *_BAGS, "ticket_price", USD)
    )


def _with_labels(df: DataFrame, star: Star) -> DataFrame:
    return df.join(
        star.table("dim_codes").select("dimension", "member", "label"),
        ["dimension", "member"],
        "left",
    )


_ANALYSES: dict[str, Callable[[Star], DataFrame]] = {
    "summary": _summary,
    "shares": _shares,
    "revenue": _revenue,
    "passengers": _passenger_mix,
    "quality": _quality,
    "airports": lambda star: analytics.top_airports(star.facts(*_AIRPORTS, USD)),
    "routes": lambda star: analytics.top_routes(
        star.facts(*_AIRPORTS, USD, "duration_min")
    ),
    "punctuality": lambda star: analytics.airline_punctuality(
        star.facts("airline_code", "airline_name", "status", "delay_min")
    ),
    "months": lambda star: analytics.monthly_trend(
        star.facts("departure_ts", "status", USD)
    ),
    "lead": lambda star: analytics.booking_lead(
        star.facts("departure_ts", "booking_ts")
    ),
    "baggage": lambda star: analytics.baggage(star.facts(*_BAGS)),
    "aircraft": lambda star: analytics.aircraft_usage(
        star.facts("aircraft_type", "duration_min", USD)
    ),
}

# Section queries in report order. Each selects from a single analysis.
SECTIONS = {
    "overview": """
        SELECT records, record_ids, passengers, total_usd, avg_usd, avg_duration_min, avg_delay_min FROM {summary}""",
    "distinct_flights": "SELECT flights FROM {summary}",
    "status_shares": """
        SELECT member AS status, records, pct
        FROM {shares} WHERE dimension = 'status' ORDER BY records DESC, member""",
    "top_destinations": """
        SELECT place, airport, records, pct, total_usd
        FROM {airports} WHERE ranking = 'destination_by_records' ORDER BY place""",
    "top_origins": """
        SELECT place, airport, records, total_usd
        FROM {airports} WHERE ranking = 'origin_by_records' ORDER BY place""",
    "top_routes": "SELECT * FROM {routes} ORDER BY place",
    "airline_volume": """
        SELECT member AS airline_code, label AS airline_name, records, pct
        FROM {shares} WHERE dimension = 'airline_code' ORDER BY records DESC, member""",
    "airline_punctuality": """
        SELECT airline_code, airline_name, records, on_time, delayed, cancelled, diverted, punctuality_pct
        FROM {punctuality} ORDER BY punctuality_pct DESC, records DESC, airline_code""",
    "airline_delays": """
        SELECT airline_code, airline_name, delayed, avg_delay_min, min_delay_min, max_delay_min
        FROM {punctuality} WHERE delayed > 0 ORDER BY avg_delay_min DESC, delayed DESC, airline_code""",
    "airline_cancellations": """
        SELECT airline_code, airline_name, records, cancelled, cancellation_pct
        FROM {punctuality} ORDER BY cancellation_pct DESC, cancelled DESC, airline_code""",
    "airline_revenue": """
        SELECT member AS airline_code, label AS airline_name, records, total_usd, avg_usd
        FROM {revenue} WHERE dimension = 'airline_code' ORDER BY total_usd DESC, member""",
    "currency_revenue": """
        SELECT member AS currency, records, total_original, avg_original, total_usd
        FROM {revenue} WHERE dimension = 'currency' ORDER BY total_usd DESC, member""",
    "cabin_classes": """
        SELECT member AS cabin_class, records, avg_usd, total_usd, cancelled
        FROM {revenue} WHERE dimension = 'cabin_class' ORDER BY records DESC, member""",
    "sales_channels": """
        SELECT member AS sales_channel, records, pct, total_usd
        FROM {shares} WHERE dimension = 'sales_channel' ORDER BY records DESC, member""",
    "payment_methods": """
        SELECT member AS payment_method, records, pct, total_usd
        FROM {shares} WHERE dimension = 'payment_method' ORDER BY records DESC, member""",
    "monthly_trend": "SELECT * FROM {months} ORDER BY anio, mes",
    "booking_lead": "SELECT * FROM {lead} ORDER BY bucket",
    "baggage": "SELECT * FROM {baggage} ORDER BY bags_total",
    "genders": """
        SELECT member AS gender, records, pct
        FROM {passengers} WHERE dimension = 'gender' ORDER BY records DESC, member""",
    "nationalities": """
        SELECT member AS nationality, records, pct
        FROM {passengers} WHERE dimension = 'nationality' ORDER BY records DESC, member""",
    "age_bands": "SELECT member AS age, records, pct FROM {passengers} WHERE dimension = 'age' ORDER BY member",
    "aircraft_types": "SELECT * FROM {aircraft} ORDER BY records DESC, aircraft_type",
    "top_destinations_by_revenue": """
        SELECT place, airport, records, total_usd, avg_usd
        FROM {airports} WHERE ranking = 'destination_by_usd' ORDER BY place""",
    "quality_control": "SELECT * FROM {quality}",
}


def write_report(star: Star, output: str) -> dict[str, DataFrame]:
    """Write each section as a numbered CSV folder under ``output`` and return the tables keyed by folder name."""
    spark = star.spark
    folder = Folder(star.spark, output)
    sections = {
        f"{number:02d}_{name}": sql
        for number, (name, sql) in enumerate(SECTIONS.items(), start=1)
    }
    folder.refuse_existing(sections)
    analyses = map_concurrently(
        spark, _ANALYSES, lambda name: checkpoint(_ANALYSES[name](star))
    )
    tables = {name: spark.sql(sql, **analyses) for name, sql in sections.items()}
    map_concurrently(
        spark, tables, lambda name: write_csv(tables[name], folder.child(name))
    )
    return tables


def union_sections(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the report tables into rows of ``section``, ``line`` and ``result`` (the row's values as JSON)."""
    order_expr = "monotonically_increasing_id() AS place"
    json_expr = "to_json(struct(*)) AS result"
    combined_df = checkpoint(
        union_by_name(
            table.selectExpr(f"'{name}' AS section", order_expr, json_expr)
            for name, table in tables.items()
        )
    )
    return number_rows(combined_df, ["place"], "line", by=["section"]).selectExpr(
        "section", "int(line) AS line", "result"
    )
