"""Test distributed row numbering and order statistics across range partitions against Python reference results."""

import math
import random
import statistics
from collections import defaultdict
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc, isnull

from starwright.operators.dimensions import (
    build_new_members,
    get_distinct_dates,
    build_date_spine,
)
from starwright.operators.impute import fill_with_median, fill_with_mode
from starwright.operators.intervals import with_overlap_counts
from starwright.operators.ordering import (
    exact_median,
    number_by_position,
    number_rows,
    running_total,
)
from starwright.operators.sampling import tail_fraction_predicate
from tests.helpers import create_df, get_physical_plan, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    positions = random.Random(2).sample(range(-(2**60), 2**60), 500)
    numbered_df = number_rows(
        create_df(spark, "pos bigint", zip(positions)), ["pos"], "n"
    )
    assert collect_sorted_rows(numbered_df, "n", "pos") == list(
        enumerate(sorted(positions), start=1)
    )


def test_row_numbers_restart_in_each_group(spark):
    df = create_df(
        spark,
        "g string, x int",
        [
            (group, x)
            for group, size in [("a", 200), (None, 50), ("b", 1)]
            for x in range(size)
        ],
    )
    numbered_df = number_rows(df, [desc("x")], "n", by=["g"])
    assert collect_sorted_rows(numbered_df.selectExpr("g", "n + x").distinct()) == [
        (None, 50),
        ("a", 200),
        ("b", 1),
    ]


def test_running_total(spark):
    weights = random.Random(3).choices(range(5), k=300)
    totals_df = running_total(
        create_df(spark, "x int, w int", enumerate(weights)), ["x"], "w"
    )
    assert collect_sorted_rows(totals_df, "x", "running_total", "group_total") == [
        (x, total, sum(weights)) for x, total in enumerate(accumulate(weights))
    ]


def test_medians_are_exact_beyond_double_precision(spark):
    rng, groups = random.Random(4), defaultdict(list)
    for _ in range(601):
        groups[rng.choice(["hot"] * 4 + [None, "a", "b"])].append(
            Decimal(10**11) + Decimal(rng.randrange(90)) / 10**6
        )
    df = create_df(
        spark,
        "g string, x decimal(18,6)",
        [("empty", None), *((g, x) for g, xs in groups.items() for x in xs)],
    )
    assert dict(exact_median(df, "x", ["g"]).collect()) == {
        g: statistics.median(xs) for g, xs in groups.items()
    }


def test_imputes_nulls_with_mode_and_median(spark):
    df = create_df(
        spark,
        "g string, x int",
        [
            ("a", 9),
            ("a", 9),
            ("a", 2),
            ("a", 2),
            ("a", None),
            ("b", None),
            (None, 1),
            (None, None),
        ],
    )
    flagged_df = df.withColumn("was_null", isnull("x"))
    assert (
        collect_sorted_rows(fill_with_mode(flagged_df, "x").filter("was_null"), "x")
        == [(2,)] * 3
    )
    assert (
        collect_sorted_rows(fill_with_median(flagged_df, "x").filter("was_null"), "x")
        == [(2,)] * 3
    )
    assert collect_sorted_rows(
        fill_with_median(flagged_df, "x", ["g"]).filter("was_null"), "g", "x"
    ) == [
        (None, 1),
        ("a", 5.5),
        ("b", None),
    ]


def test_imputation_leaves_all_null_column_unchanged(spark):
    df = create_df(spark, "x int", [(None,)])
    assert collect_sorted_rows(fill_with_mode(fill_with_median(df, "x"), "x")) == [
        (None,)
    ]


@pytest.mark.parametrize(
    "values", [[], [1], list(range(11)), [1, 2, 3, 3, 3], [1] * 9 + [2]]
)
def test_sequential_split_cutoff_is_exact(spark, values):
    df = create_df(spark, "x int", zip(values))
    expected = [
        (x,) for x in values if x > values[math.ceil(len(values) * Fraction(4, 5)) - 1]
    ]
    assert (
        collect_sorted_rows(df.filter(tail_fraction_predicate(df, "x", Fraction(1, 5))))
        == expected
    )


def test_new_members_get_surrogate_keys_after_existing_max(spark):
    existing_df = create_df(
        spark, "d string, code string, key bigint", [("x", "m", 1), ("x", "k", 7)]
    )
    incoming_df = create_df(
        spark,
        "d string, code string",
        [("x", "m"), ("x", "Ñ"), ("x", "a"), ("x", ""), ("y", "m")],
    )
    new_members_df = build_new_members(
        incoming_df, existing_df, "code", "key", by=["d"]
    )
    assert collect_sorted_rows(new_members_df) == [
        ("x", "", 8),
        ("x", "a", 9),
        ("x", "Ñ", 10),
        ("y", "m", 1),
    ]


def test_date_spine_fills_gaps_between_distinct_dates(spark):
    df = create_df(
        spark,
        "a date, b date",
        [(date(2024, 2, 28), None), (date(2024, 3, 1), date(2024, 2, 28))],
    )
    assert get_distinct_dates(df, ["a", "b"], "day").count() == 2
    assert collect_sorted_rows(build_date_spine(df, "a"))[1] == (date(2024, 2, 29),)
    assert build_date_spine(df.limit(0), "a").count() == 0


def test_number_by_position_handles_full_bigint_range_without_checkpoint(spark):
    rng = random.Random(9)
    positions = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (8, 22, 44, 63)
        for _ in range(200)
    }
    positions = sorted(positions | {-(2**63), 2**63 - 1})
    numbered_df = number_by_position(
        create_df(spark, "at bigint", [(pos,) for pos in reversed(positions)]),
        "at",
        "n",
    )
    assert "ExistingRDD" not in get_physical_plan(numbered_df)
    assert collect_sorted_rows(numbered_df, "n", "at") == list(
        enumerate(positions, start=1)
    )


def test_all_null_group_falls_back_to_overall_median_after_group_imputation(spark):
    rows = [
        ("a", Decimal(1)),
        ("a", None),
        ("a", None),
        ("b", Decimal(8)),
        ("b", Decimal(9)),
        ("c", None),
    ]
    imputed_df = fill_with_median(
        create_df(spark, "g string, x decimal(5,2)", rows),
        "x",
        ["g"],
        then_overall=True,
    )
    assert collect_sorted_rows(imputed_df) == [("a", 1)] * 3 + [
        ("b", 8),
        ("b", 9),
        ("c", 1),
    ]


def test_overlap_counts_match_pairwise_calculation(spark):
    rng = random.Random(10)
    days = [None, *(date(2024, 1, day) for day in range(1, 13))]
    rows = [
        (n, rng.choice([1, 1, 2, None]), rng.choice(days), rng.choice(days))
        for n in range(150)
    ]
    active_days = {
        n: {
            (group, day)
            for day in days[1:]
            if group and start and end and start <= day <= end
        }
        for n, group, start, end in rows
    }
    overlaps_df = with_overlap_counts(
        create_df(spark, "n int, g int, a date, b date", rows), "a", "b", "g", "others"
    )
    assert collect_sorted_rows(overlaps_df, "n", "others") == [
        (
            n,
            sum(
                bool(row_days & other_days)
                for m, other_days in active_days.items()
                if m != n
            ),
        )
        for n, row_days in active_days.items()
    ]
