"""Flight transform: standardize fields, resolve timestamps, validate rows and select the facts to load."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from starwright.errors import DataQualityError
from starwright.flights.conform import (
    CONFORMED_COLUMNS,
    RAW_COLUMNS,
    standardize_fields,
    resolve_airline_names,
)
from starwright.flights.times import (
    RESOLUTION_COLUMNS,
    TIME_COLUMNS,
    resolve_timestamps,
)
from starwright.operators.dedup import keep_first
from starwright.operators.rules import broken_rules, filter_without_pushdown

STATUSES = ("ON_TIME", "DELAYED", "CANCELLED", "DIVERTED")

# Validation rules a conformed row must pass to be loaded. A predicate that evaluates to null counts as a violation.
RECORD_RULES = {
    "record_id": "record_id > 0",
    "airline": "airline_name IS NOT NULL",
    "flight_number": "startswith(flight_number, airline_code)",
    "airports": "len(origin_airport) = 3 AND len(destination_airport) = 3 AND origin_airport <> destination_airport",
    "status": f"status IN {STATUSES}",
    "times": "departure_ts IS NOT NULL",
    "duration": "status = 'CANCELLED' OR duration_min > 0",
    "delay": """CASE WHEN status = 'DELAYED' THEN delay_min > 0
                     WHEN status IN ('ON_TIME', 'DIVERTED') THEN delay_min = 0 ELSE true END""",
    "passenger_id": "passenger_id IS NOT NULL",
    "gender": "passenger_gender IS NOT NULL",
    "age": r"passenger_age BETWEEN 0 AND 120 OR nvl(raw_passenger_age, '') NOT RLIKE r'\P{IsWhite_Space}'",
    "nationality": "passenger_nationality IS NULL OR len(passenger_nationality) = 2",
    "payment": "payment_method IS NOT NULL",
    "prices": "ticket_price >= 0 AND ticket_price_usd_est >= 0",
    "currency": "len(currency) = 3",
    "bags": "bags_checked BETWEEN 0 AND bags_total",
}

FACT_COLUMNS = ("file_pos", *CONFORMED_COLUMNS, *TIME_COLUMNS)

IS_VALID = "size(broken_rules) = 0"


def transform(raw_df: DataFrame, airlines_df: DataFrame) -> DataFrame:
    """Standardize fields, resolve timestamps and validate every row in a single pass without a shuffle.

    ``broken_rules`` lists all rules that a row violates. The ``raw`` struct holds the source values of invalid rows
    and is null for valid rows.
    """
    resolved_df = resolve_timestamps(
        resolve_airline_names(standardize_fields(raw_df), airlines_df)
    )
    raw_fields = ", ".join(f"raw_{name} AS {name}" for name in RAW_COLUMNS)
    return resolved_df.withColumn(
        "broken_rules", broken_rules(RECORD_RULES)
    ).selectExpr(
        *FACT_COLUMNS,
        *RESOLUTION_COLUMNS,
        "broken_rules",
        f"IF({IS_VALID}, NULL, struct({raw_fields})) AS raw",
    )


def get_valid_rows(transformed_df: DataFrame) -> DataFrame:
    """Return the rows that pass all validation rules, including duplicates."""
    return filter_without_pushdown(transformed_df, IS_VALID).selectExpr(*FACT_COLUMNS)


def get_rejected_rows(transformed_df: DataFrame) -> DataFrame:
    """Return the invalid rows with their raw source values and ``broken_rules``."""
    return filter_without_pushdown(transformed_df, f"NOT {IS_VALID}").select(
        "file_pos", "raw.*", "broken_rules"
    )


def facts(raw_df: DataFrame, airlines_df: DataFrame) -> DataFrame:
    """Return the first valid row per record ID, which is what a load into an empty warehouse would insert.

    Each row retains its own passenger attributes, whereas the warehouse keeps the first ones seen per passenger.
    """
    return keep_first(
        get_valid_rows(transform(raw_df, airlines_df)), ["record_id"], "file_pos"
    )


def quarantine(
    transformed_df: DataFrame, path: str, *, strict: bool = False
) -> DataFrame:
    """Write rejected rows to a new directory and return them. If ``strict``, raise after writing if there are any."""
    rejected_df = get_rejected_rows(transformed_df)
    rejected_df.write.parquet(path)
    quarantined_df = rejected_df.sparkSession.read.schema(rejected_df.schema).parquet(
        path
    )
    if strict:
        require_no_rejects(quarantined_df)
    return quarantined_df


def require_no_rejects(rejected_df: DataFrame) -> None:
    """Raise ``DataQualityError`` with the violation count per rule if any row was rejected."""
    if (
        rule_counts := list_violations(rejected_df)
        .groupBy("rule_name")
        .count()
        .collect()
    ):
        summary = ", ".join(f"{name} ({count})" for name, count in sorted(rule_counts))
        raise DataQualityError(f"rows break the rules {summary}")


def list_violations(rejected_df: DataFrame) -> DataFrame:
    """Return one row per rejected row and violated rule."""
    return rejected_df.select("file_pos", explode("broken_rules").alias("rule_name"))
