"""Standardization, deduplication and imputation of manually entered customer records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, lit, translate, when

from starwright.functions.columns import alias_columns
from starwright.functions.dates import DAY_MONTH_YEAR, YEAR_MONTH_DAY, parse_date
from starwright.functions.numbers import parse_decimal
from starwright.functions.text import is_blank, map_codes, tidy, title_case
from starwright.operators.dedup import keep_first, later_copies
from starwright.operators.impute import fill_with_median, fill_with_mode
from starwright.operators.joins import with_labels
from starwright.sources.scratch import materialize

FIELDS = (
    "id_cliente",
    "nombre",
    "genero",
    "fecha_registro",
    "gasto_q",
    "ciudad",
    "categoria",
)
TEXT_FIELDS = FIELDS[1:]

# The placeholder for missing values, the accepted gender spellings, and a city often entered without its accent.
UNSPECIFIED = "No especificado"
GENDERS = {
    "m": "Masculino",
    "masculino": "Masculino",
    "f": "Femenino",
    "femenino": "Femenino",
}
CITY_SPELLINGS = {"Amatitlan": "Amatitlán"}


def standardize(customers: DataFrame) -> DataFrame:
    """Normalize whitespace, case and gender codes, and parse dates and amounts. Unparseable values become null."""
    normalized = customers.withColumns({name: tidy(name) for name in TEXT_FIELDS})
    unspecified = lit(UNSPECIFIED)
    column_exprs = {
        "nombre": coalesce(title_case("nombre"), unspecified),
        "genero": map_codes("genero", GENDERS, unspecified),
        "fecha_registro": parse_date(
            "fecha_registro", (YEAR_MONTH_DAY, DAY_MONTH_YEAR)
        ),
        "gasto_q": _parse_amount("gasto_q"),
        "ciudad": map_codes(
            "ciudad", CITY_SPELLINGS, coalesce(title_case("ciudad"), unspecified)
        ),
        "categoria": coalesce(title_case("categoria"), unspecified),
    }
    return normalized.select("file_pos", "id_cliente", *alias_columns(column_exprs))


def _parse_amount(col_name: str) -> Column:
    """Parse an amount with a decimal comma, such as ``Q 1 412,75``, ignoring the currency symbol and spaces."""
    return parse_decimal(translate(col_name, ",Q ", "."), 18, 6, half_even=True)


def deduplicate_customers(customers: DataFrame) -> DataFrame:
    """Return the first row per customer id, standardized but not imputed. Null ids are treated as one id."""
    return standardize(keep_first(customers, ["id_cliente"], "file_pos"))


def clean(customers: DataFrame) -> DataFrame:
    """Return one standardized row per customer, with missing values imputed.

    Missing dates are filled with the mode. Missing amounts are filled with the category median, falling back to the
    overall median, which includes the amounts just imputed.
    """
    imputed = fill_with_median(
        materialize(deduplicate_customers(customers)),
        "gasto_q",
        by=["categoria"],
        then_overall=True,
    )
    imputed = fill_with_mode(imputed, "fecha_registro")
    return imputed.withColumn("gasto_q", bround("gasto_q", 2).cast("decimal(18,2)"))


def dropped_rows(customers: DataFrame) -> DataFrame:
    """Return the rows dropped by deduplication, each with the position of the retained row and a ``reason``.

    A full_duplicate matches an earlier row after whitespace normalization. A repeated_id has different values for an
    existing customer and should be reviewed.
    """
    normalized_cols = {
        name: tidy(name) for name in ("nombre", "genero", "ciudad", "categoria")
    }
    raw_cols = {
        name: when(~is_blank(name), col(name)) for name in ("fecha_registro", "gasto_q")
    }
    grouped = customers.withColumns(normalized_cols | raw_cols).groupBy(*FIELDS)
    first_occurrences = grouped.agg(F.min("file_pos").alias("file_pos")).select(
        "file_pos"
    )
    dropped = later_copies(
        customers.select("file_pos", "id_cliente"), ["id_cliente"], "file_pos"
    )
    return dropped.join(
        with_labels(first_occurrences, reason="repeated_id"), "file_pos", "left"
    ).fillna("full_duplicate")
