"""Run a warehouse job: ``starwright <domain> <job> ...``. The exit status is 1 if the job or a test fails."""

import argparse
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starwright.customers.job import run_cleaning
from starwright.errors import StarwrightError
from starwright.flights import kpis
from starwright.flights.acceptance import validate_batch
from starwright.flights.constraints import check_star
from starwright.flights.executive import write_page
from starwright.flights.profile import run_profile
from starwright.flights.reconciliation import reconcile
from starwright.flights.report import write_report
from starwright.flights.warehouse import FlightWarehouse
from starwright.operators.checks import require_passed
from starwright.retail.raw import detect_source_drift
from starwright.retail.warehouse import RetailWarehouse, find_sources
from starwright.session import build_session
from starwright.sources.files import Folder
from starwright.sources.store import Store
from starwright.sources.tables import read_parquet
from starwright.streaming.flights import stream_flights
from starwright.streaming.trips import stream_trips
from starwright.trips import dashboard, modelling, prediction_views
from starwright.trips.features import write_sample
from starwright.trips.tables import PARTITION_COLUMN, build_tables

MAX_DISPLAY_ROWS = 50

_ARGUMENTS = {
    "source": {"help": "a Parquet table, or CSV files where the job takes them"},
    "sources": {"help": "a folder with <table>.parquet or <table>.csv for each source"},
    "arrivals": {"help": "the folder that files arrive in"},
    "airlines": {"help": "the Parquet table of known carriers"},
    "warehouse": {"help": "the warehouse folder"},
    "output": {"help": "the folder to write to"},
    "year": {"type": int, "help": "the year of departure"},
    "sql": {"help": "a Spark SQL query over the models"},
    "--strict": {
        "action": "store_true",
        "help": "fail on any rejected row or failed test",
    },
    "--gated": {
        "action": "store_true",
        "help": "publish no model unless all model tests pass",
    },
    "--output": {
        "help": "also write the whole result as the Parquet table <output>/result"
    },
    "--force": {"action": "store_true", "help": "replace outputs that exist"},
    "--stage": {
        "help": "run only this stage: features, linear, logistic, predictions or metrics"
    },
    "--csv": {
        "action": "store_true",
        "help": "the arriving files are CSV, not Parquet",
    },
    "--every": {
        "help": "keep running and look for files at this interval, such as '5 minutes'"
    },
    "--expect": {
        "type": json.loads,
        "help": 'expected figures as JSON, such as {"received": 10000}',
    },
    "--sha256": {"help": "the expected SHA-256 of the source file"},
    "--by": {"nargs": "*", "default": [], "help": "grouping columns"},
    "--slicers": {
        "type": json.loads,
        "default": {},
        "help": 'allowed values as JSON, such as {"anio": [2024]}',
    },
}

Job = Callable[[SparkSession, Namespace], None]
_JOBS: dict[tuple[str, str], tuple[Job, Sequence[str]]] = {}


def _register_job(domain: str, name: str, *arguments: str) -> Callable[[Job], Job]:
    def register(job_fn: Job) -> Job:
        _JOBS[domain, name] = job_fn, arguments
        return job_fn

    return register


def _save_and_show(df: DataFrame, output_dir: str | None = None) -> None:
    """Print the first rows, after writing the full result if ``output_dir`` is given."""
    if output_dir:
        Folder(df.sparkSession, output_dir).refuse_existing(["result"])
        df.write.parquet(f"{output_dir}/result")
        df = df.sparkSession.read.schema(df.schema).parquet(f"{output_dir}/result")
    df.show(MAX_DISPLAY_ROWS, truncate=False)


@_register_job("customers", "clean", "source", "output")
def _clean_customers(spark: SparkSession, args: Namespace) -> None:
    """Clean the customer file and write it with its reports."""
    run_cleaning(spark, args.source, args.output)


@_register_job("flights", "profile", "source", "output")
def _profile_flights(spark: SparkSession, args: Namespace) -> None:
    """Profile a raw flight file."""
    _save_and_show(run_profile(spark, args.source, args.output)["column_profile"])


@_register_job("flights", "accept", "source", "airlines", "--expect", "--sha256")
def _dry_run_flights(spark: SparkSession, args: Namespace) -> None:
    """Dry-run the transform on a batch."""
    acceptance = validate_batch(
        spark, args.source, read_parquet(spark, args.airlines), args.expect, args.sha256
    )
    acceptance.figures.show(vertical=True)
    require_passed(acceptance.checks, "acceptance")


@_register_job("flights", "load", "source", "airlines", "warehouse", "--strict")
def _load_flights(spark: SparkSession, args: Namespace) -> None:
    """Load a batch into the star schema."""
    warehouse = FlightWarehouse(spark, args.warehouse)
    print(
        warehouse.load(
            args.source, read_parquet(spark, args.airlines), strict=args.strict
        )
    )


@_register_job(
    "flights", "stream", "arrivals", "airlines", "warehouse", "--csv", "--every"
)
def _stream_flights(spark: SparkSession, args: Namespace) -> None:
    """Load the files that have arrived since the last run."""
    warehouse = FlightWarehouse(spark, args.warehouse)
    airlines = read_parquet(spark, args.airlines)
    stream_flights(
        warehouse, args.arrivals, airlines, csv=args.csv, every=args.every
    ).awaitTermination()


@_register_job("flights", "check", "warehouse", "output")
def _check_flights(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the last load, and test every key and constraint."""
    warehouse = FlightWarehouse(spark, args.warehouse)
    reconcile(warehouse).show(vertical=True)
    require_passed(check_star(warehouse, args.output).results, "star constraints")


@_register_job("flights", "report", "warehouse", "output")
def _report_flights(spark: SparkSession, args: Namespace) -> None:
    """Write the 24 tables of the analytics report."""
    write_report(FlightWarehouse(spark, args.warehouse).loaded_star(), args.output)


@_register_job("flights", "kpis", "warehouse", "--by", "--slicers", "--output")
def _show_flight_kpis(spark: SparkSession, args: Namespace) -> None:
    """Show the dashboard measures."""
    facts = kpis.read_facts(
        FlightWarehouse(spark, args.warehouse).loaded_star(), args.slicers, args.by
    )
    _save_and_show(
        kpis.aggregate_measures(facts, args.by, args.slicers, kpis.DASHBOARD_MEASURES),
        args.output,
    )


@_register_job("flights", "page", "warehouse", "year", "output", "--slicers")
def _write_executive_page(spark: SparkSession, args: Namespace) -> None:
    """Write the cards and charts of the executive page for one year."""
    _save_and_show(
        write_page(
            FlightWarehouse(spark, args.warehouse), args.year, args.output, args.slicers
        )
    )


@_register_job(
    "retail", "run", "sources", "warehouse", "--gated", "--strict", "--expect"
)
def _run_retail(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the warehouse from its sources; --expect gives row counts by source."""
    warehouse = RetailWarehouse(spark, args.warehouse)
    sources = find_sources(spark, args.sources)
    _save_and_show(
        warehouse.run(
            sources, expected_rows=args.expect, gated=args.gated, strict=args.strict
        )
    )


@_register_job("retail", "drift", "sources", "warehouse")
def _check_retail_drift(spark: SparkSession, args: Namespace) -> None:
    """Count the source rows that have changed since the last load."""
    _save_and_show(
        detect_source_drift(
            RetailWarehouse(spark, args.warehouse).raw.tables(),
            find_sources(spark, args.sources),
        )
    )


@_register_job("retail", "test", "warehouse", "--expect")
def _test_retail(spark: SparkSession, args: Namespace) -> None:
    """Run the whole test suite on the published models; --expect gives row counts by source."""
    require_passed(
        RetailWarehouse(spark, args.warehouse).check_models(args.expect).results,
        "model tests",
    )


@_register_job("retail", "query", "warehouse", "sql", "--output")
def _query_retail(spark: SparkSession, args: Namespace) -> None:
    """Query the published models by name."""
    RetailWarehouse(spark, args.warehouse).tables().register_views()
    _save_and_show(spark.sql(args.sql), args.output)


@_register_job("trips", "tables", "source", "output", "--force")
def _write_trip_tables(spark: SparkSession, args: Namespace) -> None:
    """Write the unpartitioned and partitioned trip tables."""
    _save_and_show(build_tables(spark, args.source, args.output, force=args.force))


@_register_job("trips", "stream", "arrivals", "output", "--every")
def _stream_trips(spark: SparkSession, args: Namespace) -> None:
    """Append the trips that have arrived since the last run."""
    stream_trips(
        Store(spark, args.output), args.arrivals, every=args.every
    ).awaitTermination()


@_register_job("trips", "dashboard", "source", "output", "--force")
def _write_trip_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write the summary by month, zone and hour."""
    _save_and_show(
        dashboard.build_dashboard(spark, args.source, args.output, force=args.force)[
            "trips_by_month"
        ]
    )


@_register_job("trips", "sample", "source", "output", "--force")
def _write_trip_sample(spark: SparkSession, args: Namespace) -> None:
    """Write the reproducible feature sample."""
    write_sample(spark, args.source, args.output, force=args.force)


@_register_job("trips", "models", "source", "output", "--stage", "--force")
def _train_trip_models(spark: SparkSession, args: Namespace) -> None:
    """Train, apply and compare the linear and the logistic model."""
    outputs = modelling.run_modelling(
        spark, args.source, args.output, stage=args.stage, force=args.force
    )
    if modelling.METRICS in outputs:
        outputs[modelling.METRICS].show(vertical=True)


@_register_job("trips", "trees", "source", "output", "--force")
def _train_trip_boosted_trees(spark: SparkSession, args: Namespace) -> None:
    """Train and apply the boosted trees."""
    modelling.run_model(
        spark, args.source, args.output, modelling.BOOSTED_TREES, force=args.force
    )


@_register_job("trips", "experiments", "source", "output", "--force")
def _run_trip_experiments(spark: SparkSession, args: Namespace) -> None:
    """Compare the linear variants."""
    _save_and_show(
        modelling.run_experiments(spark, args.source, args.output, force=args.force)
    )


@_register_job("trips", "forecast", "source", "output")
def _backtest_trip_forecast(spark: SparkSession, args: Namespace) -> None:
    """Backtest the one-day forecasts."""
    _save_and_show(
        modelling.run_forecast(spark, args.source, args.output)[
            modelling.FORECAST_ERRORS
        ]
    )


@_register_job("trips", "views", "output")
def _publish_trip_views(spark: SparkSession, args: Namespace) -> None:
    """Publish the daily and seven-day views of the predictions in a modelling job's folder."""
    prediction_views.publish_views(spark, args.output)
    _save_and_show(
        prediction_views.build_daily_overview(
            prediction_views.open_views(spark, args.output)
        ).orderBy(PARTITION_COLUMN)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starwright", description=__doc__)
    domain_subparsers = parser.add_subparsers(dest="domain", required=True)
    job_subparsers = {}
    for (domain, name), (job_fn, arguments) in _JOBS.items():
        if domain not in job_subparsers:
            job_subparsers[domain] = domain_subparsers.add_parser(
                domain
            ).add_subparsers(dest="job", required=True)
        job_parser = job_subparsers[domain].add_parser(
            name, help=job_fn.__doc__, description=job_fn.__doc__
        )
        job_parser.set_defaults(run=job_fn)
        for argument in arguments:
            job_parser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job selected by the arguments and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("starwright").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"starwright {args.domain} {args.job}"
    )
    try:
        args.run(spark, args)
    except StarwrightError as error:
        print(f"starwright: {error}", file=sys.stderr)
        return 1
    return 0
