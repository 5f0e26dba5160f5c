"""Tests for the customer cleaning job. The names and data entry errors are synthetic."""

import csv
from decimal import Decimal

import pytest

from starwright.customers import cleaning, reports
from starwright.customers.job import run_cleaning
from starwright.errors import OutputExistsError, SourceError
from tests.helpers import create_df, collect_sorted_rows

RAW_CUSTOMER_ROWS = [
    (1, "  ANA\xa0 DÍAZ ", "f ", "2024-1-5", "373,33", "amatitlan", "RETAIL"),
    (2, "o'neil lopez-diaz", "M", "05/02/2024", "Q 10.5", " antigua", "retail "),
    (2, "o'neil  lopez-diaz", "M", "05/02/2024", "Q 10.5", "antigua", "retail"),
    (2, "someone else", "M", "05/02/2024", "Q 10.5", "antigua", "retail"),
    (3, "", " ", "31/02/2024", "q 5", None, "Retail"),
    (None, "x", "zzz", None, None, "cobán", None),
    (None, "y", None, None, "1", None, None),
]


def create_customers_df(spark, rows):
    schema = "file_pos bigint, id_cliente bigint, " + ", ".join(
        f"{name} string" for name in cleaning.TEXT_FIELDS
    )
    return create_df(
        spark, schema, [(pos, *row) for pos, row in enumerate(rows, start=1)]
    )


def write_file(path, rows):
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([cleaning.FIELDS, *rows])
    return str(path)


def read_csv_lines(directory):
    return [
        line
        for part in sorted(directory.glob("*.csv"))
        for line in part.read_text(encoding="utf-8").splitlines()
    ]


def test_job_cleans_csv_and_writes_reports(spark, tmp_path):
    source_path = write_file(tmp_path / "typed.csv", RAW_CUSTOMER_ROWS)
    output_path = tmp_path / "out"
    assert run_cleaning(spark, source_path, str(output_path)).count() == 4
    assert read_csv_lines(output_path / "clean_customers") == [
        "id_cliente,nombre,genero,fecha_registro,gasto_q,ciudad,categoria",
        "1,Ana Díaz,Femenino,2024-01-05,373.33,Amatitlán,Retail",
        "2,O'Neil Lopez-Diaz,Masculino,2024-02-05,10.50,Antigua,Retail",
        "3,No especificado,No especificado,2024-01-05,191.92,No especificado,Retail",
        ",X,No especificado,2024-01-05,191.92,Cobán,No especificado",
    ]
    report = dict(
        line.split(",") for line in read_csv_lines(output_path / "cleaning_report")[1:]
    )
    assert len(report) == 13
    assert (
        report["rows_removed"],
        report["empty_cells_before"],
        report["empty_cells_after"],
    ) == ("3", "11", "1")
    assert (
        read_csv_lines(output_path / "crosstab_before")[0]
        == "categoria,<ESPACIO EN BLANCO>,M,f [con espacios],Total"
    )
    assert read_csv_lines(output_path / "crosstab_after")[1:] == [
        "Retail,1,1,1,3",
        "Total,1,1,1,3",
    ]
    with pytest.raises(OutputExistsError):
        run_cleaning(spark, source_path, str(output_path))


def test_unparseable_id_raises_source_error(spark, tmp_path):
    source_path = write_file(
        tmp_path / "typed.csv", [("7a", *RAW_CUSTOMER_ROWS[0][1:])]
    )
    with pytest.raises(SourceError, match="'7a'"):
        run_cleaning(spark, source_path, str(tmp_path / "out"))


def test_global_median_includes_amounts_imputed_by_category(spark):
    amounts = [
        ("a", "1.005"),
        ("a", None),
        ("a", None),
        ("b", "50"),
        ("b", "60"),
        ("c", None),
    ]
    rows = [
        (customer_id, "n", "f", None, amount, "c", category)
        for customer_id, (category, amount) in enumerate(amounts)
    ]
    cleaned_df = cleaning.clean(create_customers_df(spark, rows))
    assert collect_sorted_rows(
        cleaned_df.filter("categoria = 'C'"), "gasto_q", "fecha_registro"
    ) == [(Decimal("1.00"), None)]


def test_dropped_rows_distinguish_full_duplicates_from_id_conflicts(spark):
    assert collect_sorted_rows(
        cleaning.dropped_rows(create_customers_df(spark, RAW_CUSTOMER_ROWS))
    ) == [
        (3, 2, 2, "full_duplicate"),
        (4, 2, 2, "repeated_id"),
        (7, None, 6, "repeated_id"),
    ]


def test_segments_rank_by_spend_with_ties_by_name_and_nulls_last(spark):
    rows = [
        ("b", Decimal(5)),
        ("a", Decimal(4)),
        ("a", Decimal(6)),
        ("c", None),
        ("d", Decimal(-1)),
    ]
    cleaned_df = create_df(
        spark, "ciudad string, gasto_q decimal(18,2)", rows
    ).selectExpr("*", "'x' categoria", "'x' genero")
    cities_df = reports.rank_segments(cleaned_df).filter("dimension = 'ciudad'")
    assert collect_sorted_rows(cities_df, "spend_place", "member", "avg_spend") == [
        (1, "a", 5),
        (2, "b", 5),
        (3, "d", -1),
        (4, "c", None),
    ]
