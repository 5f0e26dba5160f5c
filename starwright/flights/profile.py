"""Profile a raw flight file before loading it. All rows are included, even invalid and duplicate ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, inline, upper, when

from starwright.flights.conform import RAW_COLUMNS, standardize_fields
from starwright.flights.times import (
    EVENTS,
    lead_days,
    residual_minutes,
    with_timestamp_candidates,
)
from starwright.functions.columns import alias_columns
from starwright.functions.readings import (
    get_preferred_timestamp,
    get_unambiguous_timestamp,
)
from starwright.functions.text import null_to_empty, strip
from starwright.operators.breakdowns import aggregate_by_dimensions
from starwright.operators.profile import profile_columns
from starwright.operators.sizing import repartition_small_scan
from starwright.plans.concurrency import map_concurrently
from starwright.sources.csv_files import write_csv
from starwright.sources.files import Folder
from starwright.sources.scratch import checkpoint
from starwright.sources.tables import Source, read_delivery


def _normalize_text(column_name: str) -> Column:
    return upper(strip(null_to_empty(column_name)))


def column_profile(records: DataFrame) -> DataFrame:
    """Profile blanks, cardinality and normalization needs per column, counting blanks on cancelled rows separately."""
    profile = profile_columns(
        records, RAW_COLUMNS, blanks_expected=_normalize_text("status") == "CANCELLED"
    )
    return profile.withColumnsRenamed(
        {"expected_blanks": "blanks_cancelled", "other_blanks": "blanks_other"}
    )


def value_counts(records: DataFrame) -> DataFrame:
    """Count the occurrences of each raw gender value and each normalized status."""
    columns = {
        "passenger_gender": null_to_empty("passenger_gender"),
        "status": _normalize_text("status"),
    }
    return aggregate_by_dimensions(records, columns, {"records": "count(*)"}).toDF(
        "column_name", "text_value", "records"
    )


def airline_variants(records: DataFrame) -> DataFrame:
    """List the name variants per airline code. Rows are pre-aggregated so that only distinct names are collected."""
    group_columns = alias_columns(
        {
            "airline_code": _normalize_text("airline_code"),
            "name": strip(null_to_empty("airline_name")),
        }
    )
    aggregations = {
        "names": "array_join(sort_array(collect_list(name)), ' | ')",
        "variants": "count(*)",
        "records": "sum(count)",
    }
    return (
        records.groupBy(*group_columns)
        .count()
        .groupBy("airline_code")
        .agg(*alias_columns(aggregations))
    )


def date_ambiguity(records: DataFrame) -> DataFrame:
    """Count the values with zero, one or two timestamp candidates in each date column."""
    struct_exprs = [
        f"""struct('{event}_datetime' AS column_name, count_if(size({event}s) = 0) AS no_reading,
                   count_if(size({event}s) = 1) AS one_reading, count_if(size({event}s) = 2) AS ambiguous)"""
        for event in EVENTS
    ]
    counts = with_timestamp_candidates(standardize_fields(records)).selectExpr(
        f"array({', '.join(struct_exprs)}) AS columns"
    )
    return counts.select(inline("columns"))


def timing_profile(records: DataFrame) -> DataFrame:
    """Count out-of-order timestamps under naive parsing and compute the timing bounds of unambiguous rows.

    Naive parsing always uses the preferred candidate. The observed bounds are the basis for ``LEAD_DAYS_RANGE`` and
    ``RESIDUAL_MINUTES_RANGE``.
    """
    timestamp_columns = {
        **{event: get_unambiguous_timestamp(f"{event}s") for event in EVENTS},
        **{f"naive_{event}": get_preferred_timestamp(f"{event}s") for event in EVENTS},
    }
    timing_columns = {
        "residual": when(
            expr("status IS DISTINCT FROM 'CANCELLED'"),
            residual_minutes("departure", "arrival"),
        ),
        "lead": when(expr("booking <= departure"), lead_days("booking", "departure")),
    }
    metrics = {
        "naive_arrival_before_departure": "count_if(naive_arrival < naive_departure)",
        "naive_booking_after_departure": "count_if(naive_booking > naive_departure)",
        "residual_rows": "count(residual)",
        "min_residual": "min(residual)",
        "max_residual": "max(residual)",
        "lead_rows": "count(lead)",
        "min_lead_days": "min(lead)",
        "max_lead_days": "max(lead)",
    }
    return (
        with_timestamp_candidates(standardize_fields(records))
        .withColumns(timestamp_columns)
        .withColumns(timing_columns)
        .agg(*alias_columns(metrics))
    )


REPORTS = {
    "column_profile": column_profile,
    "value_counts": value_counts,
    "airline_variants": airline_variants,
    "date_ambiguity": date_ambiguity,
    "timing_profile": timing_profile,
}


def run_profile(
    spark: SparkSession, source: Source, output: str
) -> dict[str, DataFrame]:
    """Write each report in ``REPORTS`` as a CSV folder under ``output`` and return the reports keyed by name."""
    folder = Folder(spark, output)
    folder.refuse_existing(REPORTS)
    records = repartition_small_scan(read_delivery(spark, source, RAW_COLUMNS))

    def write_report(name: str) -> DataFrame:
        report = checkpoint(REPORTS[name](records))
        write_csv(report, folder.child(name))
        return report

    return map_concurrently(spark, REPORTS, write_report)
