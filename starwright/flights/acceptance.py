"""Acceptance checks that dry-run the transform on a batch without accessing a warehouse."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starwright.errors import UsageError
from starwright.flights.analytics import FAULT_COUNTS
from starwright.flights.conform import GENDERS, RAW_COLUMNS, UNKNOWN_CHANNEL
from starwright.flights.times import LEAD_DAYS_RANGE, RESIDUAL_MINUTES_RANGE
from starwright.flights.transform import IS_VALID, STATUSES, transform
from starwright.functions.columns import alias_columns
from starwright.operators.compare import combine_summaries
from starwright.operators.rules import filter_without_pushdown
from starwright.operators.sizing import repartition_small_scan
from starwright.sources.digests import compute_file_digests
from starwright.sources.literals import literal_table
from starwright.sources.scratch import checkpoint, materialize
from starwright.sources.tables import Source, read_delivery

_CONTENT_METRICS = {
    "unknown_channel": f"count_if(sales_channel = '{UNKNOWN_CHANNEL}')",
    "cancelled": "count_if(status = 'CANCELLED')",
    "null_ages": "count_if(passenger_age IS NULL)",
    "null_nationalities": "count_if(passenger_nationality IS NULL)",
    "unique_times": "count_if(candidates = 1)",
    "tie_broken_times": "count_if(candidates > 1)",
    "max_candidates": "max(candidates)",
    "min_lead_days": "min(lead_days)",
    "max_lead_days": "max(lead_days)",
    "min_residual": "min(residual_min)",
    "max_residual": "max(residual_min)",
}
_UNIQUENESS_METRICS = {
    "transformed": "count(*)",
    "repeated_record_ids": "count(*) - count(DISTINCT record_id)",
    "repeated_passenger_ids": "count(*) - count(DISTINCT passenger_id)",
    "airline_count": "count(DISTINCT airline_code)",
}
_DISTRIBUTIONS = {
    **{
        f"gender_{code}": f"count_if(passenger_gender = '{code}')"
        for code in GENDERS.values()
    },
    **{f"status_{status}": f"count_if(status = '{status}')" for status in STATUSES},
    "null_seats": "count_if(seat IS NULL)",
}
# Counts that the transform itself guarantees to be 0.
_INVARIANTS = {
    **FAULT_COUNTS,
    "implausible_leads": f"count_if(lead_days NOT BETWEEN {LEAD_DAYS_RANGE[0]} AND {LEAD_DAYS_RANGE[1]})",
    "implausible_residuals": f"count_if(residual_min NOT BETWEEN {RESIDUAL_MINUTES_RANGE[0]} AND {RESIDUAL_MINUTES_RANGE[1]})",
    **{
        f"misplaced_null_{name}": f"count_if(isnull({name}) <> (status = 'CANCELLED'))"
        for name in ("arrival_ts", "duration_min", "delay_min")
    },
}

ACCEPTANCE_METRICS = (
    "received",
    *_UNIQUENESS_METRICS,
    "airport_count",
    *_CONTENT_METRICS,
    "accepted",
)


@dataclass(frozen=True)
class AcceptanceResult:
    """``figures`` is one row of ``ACCEPTANCE_METRICS``. ``checks`` has a row per check: expected, actual and passed."""

    figures: DataFrame
    checks: DataFrame


def validate_batch(
    spark: SparkSession,
    source: Source,
    airlines: DataFrame,
    expected: Mapping[str, Any] | None = None,
    expected_sha256: str | None = None,
) -> AcceptanceResult:
    """Transform a batch and compute its acceptance metrics. Failed checks are reported rather than raised.

    A batch is ``accepted`` if every row is valid and record ids are unique. ``expected`` may give values for any
    metric and for counts such as ``gender_F`` or ``status_DELAYED``. ``expected_sha256`` is the source file's checksum.
    """
    metrics = checkpoint(
        _compute_metrics(read_delivery(spark, source, RAW_COLUMNS), airlines)
    )
    actual = metrics.first().asDict()
    expectations = {
        "accepted": True,
        **dict.fromkeys(_INVARIANTS, 0),
        **(expected or {}),
    }
    if expected_sha256 is not None:
        expectations["source_sha256"], actual["source_sha256"] = (
            expected_sha256.lower(),
            _get_single_file_digest(spark, source),
        )
    if unknown := expectations.keys() - actual.keys():
        raise UsageError(f"no such figures: {', '.join(sorted(unknown))}")
    checks = [
        (name, str(value), str(actual[name]), value == actual[name])
        for name, value in expectations.items()
    ]
    schema = "check_name string, expected string, actual string, passed boolean"
    return AcceptanceResult(
        metrics.select(*ACCEPTANCE_METRICS), literal_table(spark, checks, schema)
    )


def _compute_metrics(records: DataFrame, airlines: DataFrame) -> DataFrame:
    transformed = transform(repartition_small_scan(records), airlines)
    valid = materialize(
        filter_without_pushdown(transformed, IS_VALID).drop("raw", "broken_rules")
    )
    airports = valid.selectExpr(
        "explode(array(origin_airport, destination_airport)) AS airport"
    )
    return combine_summaries(
        records.selectExpr("count(*) AS received"),
        valid.agg(*alias_columns(_UNIQUENESS_METRICS)),
        valid.agg(*alias_columns(_CONTENT_METRICS | _DISTRIBUTIONS | _INVARIANTS)),
        airports.selectExpr("count(DISTINCT airport) AS airport_count"),
    ).selectExpr("*", "transformed = received AND repeated_record_ids = 0 AS accepted")


def _get_single_file_digest(spark: SparkSession, source: Source) -> str:
    digests = (
        compute_file_digests(spark, source).take(2) if isinstance(source, str) else []
    )
    if len(digests) != 1:
        raise UsageError(
            "an expected SHA-256 needs a source that is the path of exactly one file"
        )
    return digests[0].source_sha256
