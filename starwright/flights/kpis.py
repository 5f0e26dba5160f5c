"""Measure definitions and standard views for the executive dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.flights.star import MONTH_PARTITION_COLUMN, Star
from starwright.operators.measures import (
    Aggregate,
    CountAcross,
    Formula,
    MeasureSet,
    Slicers,
)

# Punctuality thresholds for the red/yellow/green KPI status.
PUNCTUALITY_TARGET = 0.8
PUNCTUALITY_WARNING_THRESHOLD = 0.7

# The rates ignore any status filter. Slicing by DELAYED would otherwise always show a punctuality of zero.
MEASURES = MeasureSet(
    {
        "records": Aggregate("count(*)"),
        "revenue": Aggregate("sum(ticket_price_usd_est)"),
        "revenue_usd": Formula("CAST(revenue AS decimal(28,2))", ("revenue",)),
        "avg_ticket_usd": Formula(
            "nvl(try_divide(double(revenue), records), 0)", ("revenue", "records")
        ),
        "avg_delay_min": Aggregate("avg(delay_min)"),
        "passengers": Aggregate("count(DISTINCT passenger_id)"),
        "avg_bags": Aggregate("avg(bags_total)"),
        "avg_checked_bags": Aggregate("avg(bags_checked)"),
        "records_any_status": CountAcross("status"),
        "on_time": CountAcross("status", "ON_TIME"),
        "cancelled": CountAcross("status", "CANCELLED"),
        "punctuality": Formula(
            "nvl(try_divide(on_time, records_any_status), 0)",
            ("on_time", "records_any_status"),
        ),
        "cancellation": Formula(
            "nvl(try_divide(cancelled, records_any_status), 0)",
            ("cancelled", "records_any_status"),
        ),
        "punctuality_pct": Formula(
            "CAST((on_time * 100000 DIV greatest(records_any_status, 1)) * 0.001 AS decimal(5,2))",
            ("on_time", "records_any_status"),
        ),
        "target": Formula(f"double({PUNCTUALITY_TARGET})"),
        "deviation": Formula("punctuality - target", ("punctuality", "target")),
        "light": Formula(
            f"IF(punctuality >= {PUNCTUALITY_TARGET}, 'VERDE', IF(punctuality >= {PUNCTUALITY_WARNING_THRESHOLD}, 'AMARILLO', 'ROJO'))",
            ("punctuality",),
        ),
        "colour": Formula(
            "map('VERDE', '#2E7D32', 'AMARILLO', '#F9A825', 'ROJO', '#C62828')[light]",
            ("light",),
        ),
        "kpi_label": Formula(
            "concat(punctuality_pct, ' % - ', light)", ("punctuality_pct", "light")
        ),
    }
)

DASHBOARD_MEASURES = (
    "records",
    "revenue_usd",
    "avg_ticket_usd",
    "avg_delay_min",
    "passengers",
    "on_time",
    "cancelled",
    "punctuality",
    "cancellation",
    "target",
    "deviation",
    "light",
    "colour",
    "kpi_label",
    "avg_bags",
    "avg_checked_bags",
)
SLICED_MEASURES = (
    "records",
    "revenue_usd",
    "records_any_status",
    "on_time",
    "cancelled",
    "punctuality",
    "cancellation",
    "light",
)
PERIOD_MEASURES = (
    "records",
    "revenue_usd",
    "passengers",
    "avg_delay_min",
    "punctuality",
    "cancellation",
)

_MEASURE_INPUT_COLUMNS = (
    MONTH_PARTITION_COLUMN,
    "departure_ts",
    "status",
    "ticket_price_usd_est",
    "delay_min",
    "bags_total",
    "bags_checked",
)
_DATE_HIERARCHY = {"anio": "year", "trimestre": "quarter", "mes": "month", "dia": "day"}


def with_date_hierarchy(facts: DataFrame) -> DataFrame:
    """Add the departure date hierarchy columns: ``anio``, ``trimestre``, ``mes`` and ``dia``.

    For stored facts, the first three are derived from the partition column to enable partition pruning.
    """
    period_exprs = {
        name: f"{date_part}(departure_ts)"
        for name, date_part in _DATE_HIERARCHY.items()
    }
    if MONTH_PARTITION_COLUMN in facts.columns:
        period_exprs |= {
            "anio": f"{MONTH_PARTITION_COLUMN} DIV 100",
            "trimestre": f"({MONTH_PARTITION_COLUMN} % 100 + 2) DIV 3",
            "mes": f"{MONTH_PARTITION_COLUMN} % 100",
        }
    return facts.withColumns(
        {name: F.expr(f"int({expr})") for name, expr in period_exprs.items()}
    )


def read_facts(star: Star, slicers: Slicers, by: Sequence[str] = ()) -> DataFrame:
    """Read the fact columns that the measures need, joining only the dimensions used to filter or group."""
    requested_columns = [
        name for name in (*by, *slicers) if name not in _DATE_HIERARCHY
    ]
    # The surrogate key gives the same distinct passenger count without joining the dimension.
    passenger_columns = (
        [] if "passenger_id" in requested_columns else ["passenger_key AS passenger_id"]
    )
    return star.of_years(slicers.get("anio")).facts(
        *dict.fromkeys(
            [*_MEASURE_INPUT_COLUMNS, *requested_columns, *passenger_columns]
        )
    )


def aggregate_measures(
    facts: DataFrame,
    by: Sequence[str],
    slicers: Slicers,
    measures: Sequence[str] = SLICED_MEASURES,
) -> DataFrame:
    """Compute measures grouped and filtered by any fact or date hierarchy columns."""
    return MEASURES.evaluate(with_date_hierarchy(facts), measures, by, slicers)


def dashboard(facts: DataFrame, slicers: Slicers | None = None) -> DataFrame:
    """Compute all dashboard measures by year and airline, with yearly subtotals under airline ``ALL``."""
    rollup_df = MEASURES.drill_down(
        with_date_hierarchy(facts),
        DASHBOARD_MEASURES,
        ["anio", "airline_code"],
        slicers,
        from_depth=1,
    )
    return rollup_df.selectExpr(
        "anio",
        "IF(depth = 1, 'ALL', airline_code) AS airline_code",
        *DASHBOARD_MEASURES,
    )


def drilldown(facts: DataFrame, slicers: Slicers | None = None) -> DataFrame:
    """Roll up the main measures by departure year, quarter, month and day, including a grand total."""
    rollup_df = MEASURES.drill_down(
        with_date_hierarchy(facts), PERIOD_MEASURES, list(_DATE_HIERARCHY), slicers
    )
    period_expr = """elt(depth + 1, 'ALL', printf('%04d', anio), printf('%04d-Q%d', anio, trimestre),
                    printf('%04d-%02d', anio, mes), printf('%04d-%02d-%02d', anio, mes, dia))"""
    level_expr = f"array{('total', *_DATE_HIERARCHY.values())}[depth]"
    return rollup_df.selectExpr(
        f"{period_expr} AS period", f"{level_expr} AS level_name", *PERIOD_MEASURES
    )
