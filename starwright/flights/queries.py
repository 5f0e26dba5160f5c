"""Entry points for the flight jobs and analyses, each taking a Spark session and a directory of Parquet tables.

The directory contains ``flight_records`` and ``airlines``. Analyses run directly on the fact rows that a load would
insert, so they need no warehouse. Job output goes to a scratch directory; call the underlying job to set the path.
"""

from pyspark.sql import DataFrame, SparkSession

from starwright.flights import (
    analytics,
    constraints,
    executive,
    kpis,
    profile,
    report,
    star,
    times,
    transform,
)
from starwright.flights.acceptance import validate_batch
from starwright.flights.conform import (
    CONFORMED_COLUMNS,
    RAW_COLUMNS,
    standardize_fields,
    resolve_airline_names,
)
from starwright.flights.reconciliation import reconcile
from starwright.flights.warehouse import FlightWarehouse
from starwright.operators.profile import estimate_cardinalities
from starwright.operators.rules import filter_without_pushdown
from starwright.operators.sizing import repartition_small_scan
from starwright.sources.scratch import create_scratch_dir
from starwright.sources.tables import read_table


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_records")


def _read_repartitioned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(_read_records(spark, data_dir))


def _read_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airlines")


def _build_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return transform.facts(
        _read_repartitioned_records(spark, data_dir), _read_airlines(spark, data_dir)
    )


def build_temp_warehouse(spark: SparkSession, data_dir: str) -> FlightWarehouse:
    """Create a warehouse in a scratch directory and load all records into it."""
    warehouse = FlightWarehouse(spark, create_scratch_dir(spark, "flights"))
    warehouse.load(_read_records(spark, data_dir), _read_airlines(spark, data_dir))
    return warehouse


def profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all profiling reports for the raw records and return the column profile."""
    return profile.run_profile(
        spark, _read_records(spark, data_dir), create_scratch_dir(spark, "profile")
    )["column_profile"]


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each raw gender value and each normalized status."""
    return profile.value_counts(_read_records(spark, data_dir))


def airline_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the name variants per airline code."""
    return profile.airline_variants(_read_records(spark, data_dir))


def date_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values with zero, one or two timestamp candidates in each date column."""
    return profile.date_ambiguity(_read_repartitioned_records(spark, data_dir))


def timing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-order timestamps under naive parsing and compute the timing bounds of unambiguous rows."""
    return profile.timing_profile(_read_repartitioned_records(spark, data_dir))


def cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of each raw column."""
    return estimate_cardinalities(
        _read_repartitioned_records(spark, data_dir), RAW_COLUMNS
    )


def conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records with typed, standardized values."""
    conformed_df = resolve_airline_names(
        standardize_fields(_read_repartitioned_records(spark, data_dir)),
        _read_airlines(spark, data_dir),
    )
    return conformed_df.selectExpr("file_pos", *CONFORMED_COLUMNS)


def date_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid parse candidate for each timestamp."""
    return times.explode_timestamp_candidates(
        _read_repartitioned_records(spark, data_dir)
    )


def resolved_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jointly resolved timestamps of each row that has a plausible combination of candidates."""
    resolved_df = times.resolve_timestamps(
        standardize_fields(_read_repartitioned_records(spark, data_dir))
    )
    return filter_without_pushdown(
        resolved_df.select("file_pos", *times.TIME_COLUMNS, *times.RESOLUTION_COLUMNS),
        "candidates > 0",
    )


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records and return one row per record and violated rule."""
    transformed = transform.transform(
        _read_repartitioned_records(spark, data_dir), _read_airlines(spark, data_dir)
    )
    return transform.list_violations(
        transform.quarantine(
            transformed, f"{create_scratch_dir(spark, 'flights')}/rejects"
        )
    )


def constraint_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the unvalidated records against the warehouse constraints."""
    path = f"{create_scratch_dir(spark, 'flights')}/violations"
    return constraints.check_raw_records(
        _read_repartitioned_records(spark, data_dir), path
    )


def transform_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics that determine whether the batch is accepted."""
    return validate_batch(
        spark, _read_records(spark, data_dir), _read_airlines(spark, data_dir)
    ).figures


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a temporary warehouse and return its facts joined to their dimensions."""
    return build_temp_warehouse(spark, data_dir).star().facts()


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a temporary warehouse and reconcile it against its staging data."""
    return reconcile(build_temp_warehouse(spark, data_dir))


def star_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a temporary warehouse and validate every primary key, foreign key and check constraint."""
    return constraints.check_star(
        build_temp_warehouse(spark, data_dir), create_scratch_dir(spark, "checks")
    ).results


def analytics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 24 report tables from a temporary warehouse and return the union of their rows."""
    tables = report.write_report(
        build_temp_warehouse(spark, data_dir).star(),
        create_scratch_dir(spark, "report"),
    )
    return report.union_sections(tables)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the dates that the facts reference in any role."""
    return star.date_dimension(_build_facts(spark, data_dir))


def summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with record, passenger and flight counts, revenue and averages."""
    return analytics.summary(_build_facts(spark, data_dir))


def shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts and revenue by status, airline, channel and payment method."""
    return analytics.shares(_build_facts(spark, data_dir))


def top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five destinations and origins."""
    return analytics.top_airports(_build_facts(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest routes."""
    return analytics.top_routes(_build_facts(spark, data_dir))


def airline_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return punctuality, cancellation and delay metrics per airline."""
    return analytics.airline_punctuality(_build_facts(spark, data_dir))


def revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by airline, cabin class and currency."""
    return analytics.revenue(_build_facts(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts, status counts and revenue per month."""
    return analytics.monthly_trend(_build_facts(spark, data_dir))


def booking_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by booking lead time."""
    return analytics.booking_lead(_build_facts(spark, data_dir))


def baggage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize total and checked bags."""
    return analytics.baggage(_build_facts(spark, data_dir))


def passenger_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by passenger gender, nationality and age band."""
    return analytics.passenger_mix(
        analytics.passenger_totals(_build_facts(spark, data_dir))
    )


def aircraft_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, duration and price metrics per aircraft type."""
    return analytics.aircraft_usage(_build_facts(spark, data_dir))


def quality_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations in the facts. None are expected."""
    return analytics.quality_control(_build_facts(spark, data_dir))


def kpi_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard measures by year and airline."""
    return kpis.dashboard(_build_facts(spark, data_dir))


def kpi_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main measures by year, quarter, month and day."""
    return kpis.drilldown(_build_facts(spark, data_dir))


def kpi_irregular_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delayed and diverted flights in 2024 by airline and cabin, with punctuality across all statuses."""
    slicers = {"anio": [2024], "status": ["DELAYED", "DIVERTED"]}
    return kpis.aggregate_measures(
        _build_facts(spark, data_dir),
        ["airline_code", "cabin_class", "status"],
        slicers,
    )


def executive_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the executive page's KPI cards and charts for 2024 from a temporary warehouse."""
    return executive.write_page(
        build_temp_warehouse(spark, data_dir), 2024, create_scratch_dir(spark, "page")
    )
