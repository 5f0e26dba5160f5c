"""Key and check constraints for the flight star schema. Parquet does not enforce them, so they run as data tests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starwright.errors import DataQualityError
from starwright.flights.conform import CONFORMED_COLUMNS, standardize_fields
from starwright.flights.star import CODE_KEYS, CODE_ROLES, DATE_KEYS, SCHEMAS
from starwright.flights.times import EVENTS, with_timestamp_candidates
from starwright.flights.warehouse import FlightWarehouse
from starwright.functions.readings import get_preferred_timestamp
from starwright.operators.checks import Check, Tables, not_null, relationship, unique
from starwright.operators.compare import multiset_diff, row_counts
from starwright.operators.rules import Rules, violations
from starwright.plans.audit import RunState
from starwright.plans.data_tests import SuiteResult, run_suite
from starwright.sources.files import Folder
from starwright.sources.literals import literal_table
from starwright.sources.store import Store

# Named check constraints. As in SQL, a constraint fails only when it evaluates to false; NULL passes.
FLIGHT_CONSTRAINTS = {
    "RecordId": "record_id > 0",
    "Aeropuertos": "origin_airport <> destination_airport",
    "Duracion": "duration_min > 0",
    "Retraso": "delay_min >= 0",
    "Precios": "ticket_price >= 0 AND ticket_price_usd_est >= 0",
    "Equipaje": "bags_checked <= bags_total",
    "OrdenVuelo": "arrival_ts >= departure_ts",
    "OrdenReserva": "booking_ts <= departure_ts",
}
AGE_CONSTRAINT = {"Edad": "passenger_age BETWEEN 0 AND 120"}
TABLE_CONSTRAINTS: dict[str, Rules] = {
    "fact_flight": {
        **FLIGHT_CONSTRAINTS,
        "Aeropuertos": "origin_airport_key <> destination_airport_key",
        "Cantidad": "record_count = 1",
        "ConsistenciaLlegada": "isnull(arrival_date_key) = isnull(arrival_ts)",
    },
    "dim_passenger": {
        "Genero": "passenger_gender IN ('M', 'F', 'X')",
        **AGE_CONSTRAINT,
    },
    "dim_date": {
        "Anio": "anio BETWEEN 1900 AND 2200",
        "Semestre": "semestre BETWEEN 1 AND 2",
        "Trimestre": "trimestre BETWEEN 1 AND 4",
        "Mes": "mes BETWEEN 1 AND 12",
        "Dia": "dia BETWEEN 1 AND 31",
        "DiaSemana": "dia_semana BETWEEN 1 AND 7",
        "NumeroSemana": "numero_semana BETWEEN 1 AND 53",
    },
    "audit": {
        "Estado": f"state IN {tuple(state.value for state in RunState)}",
        "Fechas": "finished_at >= started_at",
        "Contadores": "least(extracted, transformed, loaded, rejected) >= 0",
    },
}

# The two explicitly named key constraints: the airline foreign key and the unique record ID.
_KEY_CONSTRAINT_NAMES = {"airline_code": "Aerolinea", "record_id": "RecordIdFuente"}
NAMED_CONSTRAINTS = (
    *TABLE_CONSTRAINTS["fact_flight"],
    *TABLE_CONSTRAINTS["dim_passenger"],
    *_KEY_CONSTRAINT_NAMES.values(),
)

_REQUIRED_FACT_KEYS = (
    "record_id",
    "run_id",
    "departure_date_key",
    "booking_date_key",
    "passenger_key",
    *CODE_KEYS,
)

STAR_CHECKS = [
    *(
        Check(table, "check", name, rule)
        for table, rules in TABLE_CONSTRAINTS.items()
        for name, rule in rules.items()
    ),
    *(not_null("fact_flight", key) for key in _REQUIRED_FACT_KEYS),
    *(relationship("fact_flight", key, "dim_date", "id_fecha") for key in DATE_KEYS),
    *(
        relationship(
            "fact_flight",
            f"{role}_key",
            name,
            "surrogate_key",
            subject=_KEY_CONSTRAINT_NAMES.get(role),
        )
        for role, name in CODE_ROLES.items()
    ),
    relationship("fact_flight", "passenger_key", "dim_passenger"),
    relationship("fact_flight", "run_id", "audit"),
    unique(
        "fact_flight",
        "record_id",
        subject=_KEY_CONSTRAINT_NAMES["record_id"],
        every_row=True,
    ),
    unique("dim_date", "id_fecha"),
    unique("dim_passenger", "passenger_id"),
    unique("dim_passenger", "passenger_key"),
    unique("dim_codes", "dimension", "member"),
    unique("dim_codes", "dimension", "surrogate_key"),
]


def get_star_tables(warehouse: FlightWarehouse) -> dict[str, DataFrame]:
    """Return the tables that ``STAR_CHECKS`` reads, keyed by name."""
    star = warehouse.star()
    code_dimensions = {name: star.codes(name) for name in CODE_ROLES.values()}
    return {
        **{name: star.table(name) for name in SCHEMAS},
        **code_dimensions,
        "audit": warehouse.audit.runs(),
    }


def check_star(warehouse: FlightWarehouse, output: str) -> SuiteResult:
    """Validate all constraints of a loaded warehouse and publish the results and violating rows to ``output``."""
    return run_suite(
        Store(warehouse.spark, output), get_star_tables(warehouse), STAR_CHECKS
    )


def run_fault_injection(
    warehouse: FlightWarehouse, corrupted_tables: Tables, output: str
) -> DataFrame:
    """Run all checks with ``corrupted_tables`` in place of the stored tables to show that faults are detected.

    Return one row per entry in ``NAMED_CONSTRAINTS``, with the ``checked`` and ``violations`` row counts after
    injection and the baseline ``control_violations``. Violating rows are written under ``output``. The stored star
    schema is checked again at the end, and ``DataQualityError`` is raised if the results differ from the baseline.
    """
    spark = warehouse.spark
    folder = Folder(warehouse.spark, output)
    tables = {**get_star_tables(warehouse), **corrupted_tables}
    control_results = check_star(warehouse, folder.child("before")).results
    fault_results = run_suite(
        Store(spark, folder.child("damaged")), tables, STAR_CHECKS
    ).results
    if not multiset_diff(
        control_results, check_star(warehouse, folder.child("after")).results
    ).isEmpty():
        raise DataQualityError(
            "the stored star no longer gives the results that it gave before the damage"
        )
    table_counts = row_counts(
        {name: tables[name] for name in ("fact_flight", "dim_passenger")},
        "source",
        "checked",
    )
    control_counts = control_results.selectExpr(
        "source", "test_name", "subject", "failures AS control_violations"
    )
    comparison = fault_results.filter(col("subject").isin(*NAMED_CONSTRAINTS)).join(
        control_counts, ["source", "test_name", "subject"]
    )
    return comparison.join(table_counts, "source").selectExpr(
        "subject AS constraint_name",
        "checked",
        "failures AS violations",
        "control_violations",
    )


def check_raw_records(records: DataFrame, path: str) -> DataFrame:
    """Count violations per constraint in unvalidated records, using each timestamp's preferred candidate.

    Violating rows are written to ``path``, partitioned by constraint name. The path must not already exist.
    """
    spark = records.sparkSession
    constraints = FLIGHT_CONSTRAINTS | AGE_CONSTRAINT
    timestamp_columns = [
        get_preferred_timestamp(f"{event}s").alias(f"{event}_ts") for event in EVENTS
    ]
    conformed_df = with_timestamp_candidates(standardize_fields(records)).select(
        "file_pos", *CONFORMED_COLUMNS, *timestamp_columns
    )
    violations_df = violations(
        conformed_df, constraints, unknown_passes=True
    ).withColumnRenamed("rule_name", "constraint_name")
    violations_df.write.parquet(path, partitionBy="constraint_name")
    stored_violations = spark.read.schema(violations_df.schema).parquet(path)
    violation_counts = stored_violations.groupBy("constraint_name").agg(
        count("*").alias("found"), F.min("file_pos").alias("first_pos")
    )
    record_count = records.count()
    constraints_df = literal_table(
        spark,
        [(name, record_count) for name in constraints],
        "constraint_name string, checked bigint",
    )
    return constraints_df.join(violation_counts, "constraint_name", "left").selectExpr(
        "constraint_name", "checked", "nvl(found, 0) AS violations", "first_pos"
    )
