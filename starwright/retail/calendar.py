"""The continuous calendar dimension and its data tests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from starwright.functions.columns import alias_columns
from starwright.operators.checks import (
    Check,
    Tables,
    find_violations,
    require_passed,
    summarize_checks,
    unique,
)
from starwright.operators.compare import multiset_diff
from starwright.operators.dimensions import build_date_spine
from starwright.operators.sizing import disable_broadcast
from starwright.operators.timeseries import find_date_gaps
from starwright.sources.scratch import checkpoint

ATTRIBUTES = {
    "anio": "year(fecha)",
    "anio_iso": "extract(YEAROFWEEK FROM fecha)",
    "trimestre": "quarter(fecha)",
    "mes": "month(fecha)",
    "dia_mes": "day(fecha)",
    "dia_semana": "weekday(fecha) + 1",
    "numero_semana": "weekofyear(fecha)",
    "inicio_mes": "trunc(fecha, 'month')",
    "fin_mes": "last_day(fecha)",
    "inicio_trimestre": "trunc(fecha, 'quarter')",
    "inicio_anio": "trunc(fecha, 'year')",
    "es_fin_semana": "weekday(fecha) >= 5",
}

# Cross-check each attribute with an independent formula. An ISO week belongs to the year that contains its Thursday.
_ISO_WEEK_THURSDAY = "date_add(fecha, 4 - dia_semana)"
_ATTRIBUTE_RULES = {
    "date_parts": "fecha = date_add(inicio_mes, dia_mes - 1) AND inicio_mes = add_months(inicio_anio, mes - 1)",
    "year": "year(inicio_anio) = anio AND dayofyear(inicio_anio) = 1 AND mes BETWEEN 1 AND 12",
    "quarter": "trimestre = (mes + 2) DIV 3 AND inicio_trimestre = add_months(inicio_anio, 3 * (trimestre - 1))",
    "month_end": "date_add(fin_mes, 1) = add_months(inicio_mes, 1) AND fecha BETWEEN inicio_mes AND fin_mes",
    "weekday": "dia_semana = pmod(unix_date(fecha) + 3, 7) + 1 AND es_fin_semana = (dia_semana > 5)",
    "iso_week": f"anio_iso = year({_ISO_WEEK_THURSDAY}) AND numero_semana = (dayofyear({_ISO_WEEK_THURSDAY}) + 6) DIV 7",
}


def source_days(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the dates the calendar must cover: every sale date, and the first day of every month with sale lines."""
    sale_ids_df = lines.selectExpr("id_venta", "true AS has_lines").distinct()
    dates_expr = (
        "explode(array(fecha, IF(has_lines, trunc(fecha, 'month'), fecha))) AS fecha"
    )
    return (
        headers.join(disable_broadcast(sale_ids_df), "id_venta", "left")
        .selectExpr(dates_expr)
        .dropna()
        .distinct()
    )


def calendar(days: DataFrame) -> DataFrame:
    """Return one row per date from the earliest to the latest in ``days``, including dates without sales."""
    return build_date_spine(days, "fecha").select("fecha", *alias_columns(ATTRIBUTES))


def calendar_checks(table: str, days: str) -> list[Check]:
    """Build checks that ``table`` has unique dates, no gaps, valid attributes and the same range as table ``days``."""

    def find_range_mismatch(tables: Tables) -> DataFrame:
        bounds = [F.min("fecha").alias("first_day"), F.max("fecha").alias("last_day")]
        expected_df = tables[days].agg(
            *bounds, expr("nvl(datediff(max(fecha), min(fecha)) + 1L, 0) AS days")
        )
        return multiset_diff(
            expected_df, tables[table].agg(*bounds, count("*").alias("days"))
        )

    return [
        unique(table, "fecha"),
        Check(
            table,
            "gapless",
            "fecha",
            lambda tables: find_date_gaps(tables[table], "fecha"),
        ),
        Check(table, "same_range", days, find_range_mismatch),
        Check(
            table,
            "covers",
            days,
            lambda tables: tables[days].join(tables[table], "fecha", "left_anti"),
        ),
        *(
            Check(table, "attributes", name, rule)
            for name, rule in _ATTRIBUTE_RULES.items()
        ),
    ]


def build_validated_calendar(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Build the calendar dimension for the given sales, raising if any of its data tests fail."""
    days = checkpoint(source_days(headers, lines))
    tables = {"days": days, "calendar": checkpoint(calendar(days))}
    checks = calendar_checks("calendar", "days")
    require_passed(
        summarize_checks(checks, find_violations(tables, checks)), "calendar tests"
    )
    return tables["calendar"]
