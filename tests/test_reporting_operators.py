import csv
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, desc, lit

from starwright.operators.breakdowns import (
    aggregate_by_dimensions,
    crosstab,
    top_k,
    with_percentage,
)
from starwright.operators.measures import Aggregate, CountAcross, Formula, MeasureSet
from starwright.operators.profile import estimate_cardinalities, profile_columns
from tests.helpers import create_df, get_physical_plan, collect_sorted_rows

MEASURES = MeasureSet(
    {
        "n": Aggregate("count(*)"),
        "people": Aggregate("count(DISTINCT person)"),
        "any_state": CountAcross("state"),
        "good": CountAcross("state", "good"),
        "any_year": CountAcross("year"),
        "rate": Formula("try_divide(good, any_state)", ("good", "any_state")),
    }
)


@pytest.fixture
def facts(spark):
    rows = [
        (1, "good", "a"),
        (1, "good", "a"),
        (1, "late", "b"),
        (1, None, "b"),
        (2, "good", "a"),
        (3, "late", "c"),
    ]
    return create_df(spark, "year int, state string, person string", rows)


def test_breakdowns_preserve_null_dimension_members(facts):
    breakdown_df = with_percentage(
        aggregate_by_dimensions(
            facts, {"year": "year", "state": "state"}, {"n": "count(*)"}
        ),
        "n",
    )
    assert collect_sorted_rows(breakdown_df.filter("n = 1")) == [
        ("state", None, 1, Decimal("16.67")),
        ("year", "2", 1, Decimal("16.67")),
        ("year", "3", 1, Decimal("16.67")),
    ]


def test_top_k_overall_and_per_group(facts):
    counts_df = facts.groupBy("year", "person").count()
    assert collect_sorted_rows(
        top_k(counts_df, [desc("count"), "person"], 2), "place", "person"
    ) == [(1, "a"), (2, "b")]
    assert collect_sorted_rows(
        top_k(counts_df, [desc("person")], 1, by=["year"]), "year", "person"
    ) == [
        (1, "b"),
        (2, "a"),
        (3, "c"),
    ]


def test_crosstab_fills_empty_cells_and_distinguishes_total_label_from_totals(spark):
    table = crosstab(
        create_df(
            spark, "r string, c string", [("Total", "f"), ("x", "F"), ("x", "F")]
        ),
        "r",
        "c",
    )
    assert [line for (line,) in table.sheet().collect()] == [
        "r,F,f,Total",
        "Total,0,1,1",
        "x,2,0,2",
        "Total,2,1,3",
    ]
    assert collect_sorted_rows(
        table.cells().filter("r = 'Total' AND all_columns"), "all_rows", "count"
    ) == [(False, 1), (True, 3)]


def test_crosstab_of_empty_input_returns_only_grand_total(spark):
    assert collect_sorted_rows(
        crosstab(create_df(spark, "r string, c string", []), "r", "c").cells()
    ) == [(True, True, "Total", "Total", 0)]


def test_crosstab_handles_high_cardinality_and_quotes_special_characters(spark):
    df = spark.range(10_001).selectExpr(
        r"""IF(id = 5, 'a,"b"\n', 'z') AS r""", "printf('%05d,', id) AS c"
    )
    table = crosstab(df, "r", "c")
    header, quoted_row, plain_row, totals_row = csv.reader(
        line for (line,) in table.sheet().collect()
    )
    assert header == ["r", *(f"{number:05d}," for number in range(10_001)), "Total"]
    assert quoted_row == ['a,"b"\n', *"000001", *"0" * 9_995, "1"]
    assert plain_row == ["z", *"111110", *"1" * 9_995, "10000"]
    assert totals_row == ["Total", *"1" * 10_001, "10001"]
    assert table.cells().count() == 3 * 10_002


def test_high_cardinality_percentages_avoid_window_functions(spark):
    breakdown_df = with_percentage(
        aggregate_by_dimensions(
            spark.range(20_000), {"many": "id", "two": "id % 2"}, {"n": "count(*)"}
        ),
        "n",
    )
    assert collect_sorted_rows(breakdown_df.groupBy("dimension", "pct").count()) == [
        ("many", Decimal("0.01"), 20_000),
        ("two", 50, 2),
    ]
    assert "Window" not in get_physical_plan(breakdown_df)


def test_by_each_ignores_group_filter_only_for_count_across_column(facts):
    assert collect_sorted_rows(
        MEASURES.by_each(
            facts, ["n", "good"], ["year", "state"], {"person": ["a", "c"]}
        )
    ) == [
        (None, None, 4, 3),
        ("state", "good", 3, 3),
        ("state", "late", 1, 3),
        ("year", "1", 2, 2),
        ("year", "2", 1, 1),
        ("year", "3", 1, 0),
    ]


def test_count_across_ignores_slicer_and_group_filter_on_its_column(facts):
    result_df = MEASURES.evaluate(
        facts, ["n", "any_state", "rate"], ["year", "state"], {"state": ["late"]}
    )
    assert collect_sorted_rows(result_df) == [
        (1, "late", 1, 4, 0.5),
        (3, "late", 1, 1, 0.0),
    ]


def test_count_across_preserves_filters_on_other_columns(facts):
    result_df = MEASURES.evaluate(
        facts,
        ["n", "any_state", "any_year"],
        slicers={"state": ["late", None], "year": [1]},
    )
    assert collect_sorted_rows(result_df) == [(2, 4, 3)]


def test_ungrouped_measures_return_one_row_when_nothing_matches(facts):
    assert collect_sorted_rows(
        MEASURES.evaluate(facts, ["n", "rate"], slicers={"year": [9]})
    ) == [(0, None)]


def test_drill_down_counts_distinct_values_at_each_level(facts):
    levels_df = MEASURES.drill_down(facts, ["people", "any_state"], ["year", "state"])
    assert collect_sorted_rows(levels_df.filter("year IS NULL OR year = 1")) == [
        (0, None, None, 3, 6),
        (1, 1, None, 2, 4),
        (2, 1, None, 1, 4),
        (2, 1, "good", 1, 4),
        (2, 1, "late", 1, 4),
    ]


def test_unknown_measure_error_includes_measure_name(facts):
    with pytest.raises(ValueError, match="margin"):
        MEASURES.evaluate(facts, ["margin"])


def test_profile_counts_blanks_and_spelling_variants(spark):
    df = create_df(
        spark,
        "a string, b string",
        [("x", None), ("x", " "), ("X ", "1,5"), (None, "")],
    )
    assert collect_sorted_rows(profile_columns(df, ["a", "b"], col("a") == "x")) == [
        ("a", 4, 1, 0, 1, 2, 2, 0),
        ("b", 4, 3, 2, 1, 1, 0, 1),
    ]
    assert collect_sorted_rows(profile_columns(df.limit(0), ["a"], lit(True))) == [
        ("a", 0, 0, 0, 0, 0, 0, 0)
    ]


def test_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(100_000).selectExpr(
        "string(id) AS many", "string(id % 3) AS few", "' ' AS none"
    )
    baseline = collect_sorted_rows(estimate_cardinalities(df, df.columns))
    assert baseline == [
        ("few", 100_000, 3),
        ("many", 100_000, pytest.approx(100_000, rel=0.05)),
        ("none", 0, 0),
    ]
    union_estimates_df = estimate_cardinalities(df.union(df).repartition(5), df.columns)
    assert collect_sorted_rows(union_estimates_df) == [
        (name, 2 * value_count, estimate) for name, value_count, estimate in baseline
    ]
