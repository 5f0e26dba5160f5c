"""Test column functions against Python's string, decimal and datetime semantics. Malformed inputs are synthetic."""

import random
import uuid
from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from functools import partial

import pytest
from pyspark.sql.functions import expr, lit

from starwright.functions.columns import assign_band, count_distinct_keys
from starwright.functions.dates import (
    DAY_MONTH_YEAR,
    YEAR_MONTH_DAY,
    date_key,
    elapsed,
    parse_date,
    parse_month,
)
from starwright.functions.numbers import (
    parse_decimal,
    parse_integer,
    percent,
    rounded_mean,
    rounded_quotient,
)
from starwright.functions.readings import timestamp_readings
from starwright.functions.text import (
    WHITE_SPACE,
    canonical_uuid,
    is_blank,
    map_codes,
    strip,
    tidy,
    title_case,
)
from tests.helpers import (
    apply_column_function,
    create_df,
    collect_single_row,
    collect_sorted_rows,
)


@pytest.fixture(autouse=True, params=[True, False], ids=["ansi", "legacy"])
def either_ansi_mode(request, settings):
    settings({"spark.sql.ansi.enabled": request.param})


def assert_column_results(spark, function, expected: dict) -> None:
    assert apply_column_function(spark, function, expected) == expected


def test_unicode_whitespace_is_stripped_and_collapsed(spark):
    padded = [f"{space}a{space}{space}b{space}c{space}" for space in WHITE_SPACE]
    assert_column_results(spark, strip, {text: text[1:-1] for text in padded})
    assert_column_results(
        spark,
        tidy,
        {**dict.fromkeys(padded, "a b c"), WHITE_SPACE: None, "": None, None: None},
    )
    assert_column_results(
        spark,
        is_blank,
        {None: True, "": True, WHITE_SPACE: True, "NULL": False, " 0 ": False},
    )


def test_title_case_capitalizes_after_any_non_letter(spark):
    names = [
        "o'neil DÍAZ-lópez",
        "ÑANDÚ",
        "a1b2",
        '"él" (x) - y',
        "j. r. r.",
        "3m",
        "mcDONALD  two",
        "- a",
        "",
    ]
    assert_column_results(
        spark, title_case, {**{name: name.title() for name in names}, None: None}
    )


def test_code_mapping_is_case_insensitive(spark):
    assert_column_results(
        spark,
        partial(map_codes, mapping={"Sí": "Y"}),
        {"SÍ": "Y", "no": None, None: None},
    )
    assert_column_results(
        spark,
        partial(map_codes, mapping={"m": "M"}, default=lit("?")),
        {"M": "M", "x": "?", None: "?"},
    )


def test_uuid_formats_are_canonicalized(spark):
    value = uuid.UUID(int=0xABCDEF << 90)
    valid_inputs = [str(value).upper(), value.hex, f"{{{value}}}"]
    invalid_inputs = [
        value.hex[1:],
        value.hex + "0",
        "g" + value.hex[1:],
        value.hex + "\n",
        "",
        None,
    ]
    assert_column_results(
        spark,
        canonical_uuid,
        dict.fromkeys(valid_inputs, str(value)) | dict.fromkeys(invalid_inputs),
    )


def test_integer_parsing_is_strict(spark):
    invalid_inputs = [
        "1.0",
        "1e2",
        " 1",
        "1\n",
        "1_000",
        "٣",
        "-",
        "",
        None,
        "2147483648",
    ]
    assert_column_results(
        spark,
        parse_integer,
        {"007": 7, "+5": 5, "-2147483648": -(2**31), "0" * 40 + "1": 1}
        | dict.fromkeys(invalid_inputs),
    )


@pytest.mark.parametrize("scale", [0, 2])
@pytest.mark.parametrize("rounding", [ROUND_HALF_EVEN, ROUND_HALF_UP])
def test_decimals_are_rounded_once_from_full_precision(spark, scale, rounding):
    rng = random.Random(1)
    valid_inputs = [
        ".5",
        "5.",
        "-.125",
        "1.005" + "0" * 40 + "1",
        "1.005" + "0" * 40,
        "2.5",
        "3.5",
    ]
    fractions = ["".join(rng.choices("0155", k=rng.randrange(6))) for _ in range(300)]
    valid_inputs += [
        f"{rng.choice('+-')}{rng.randrange(99)}.{fraction}" for fraction in fractions
    ]
    expected = {
        text: Decimal(text).quantize(Decimal(10) ** -scale, rounding)
        for text in valid_inputs
    }
    invalid_inputs = dict.fromkeys([".", "1.2.3", "1e3", "NaN", "1,5", "9" * 50, ""])
    parse = partial(
        parse_decimal, precision=12, scale=scale, half_even=rounding == ROUND_HALF_EVEN
    )
    assert_column_results(spark, parse, expected | invalid_inputs)


def test_quotients_are_not_rounded_twice(spark):
    df = create_df(
        spark, "a bigint, b bigint", [(-1, 8), (1, 0), (1, 8), (49_999_999_999, 10**13)]
    )
    result_df = df.select("a", "b", rounded_quotient("a", "b"), percent("a", "b"))
    assert [row[2:] for row in collect_sorted_rows(result_df)] == [
        (Decimal("-0.13"), Decimal("-12.50")),
        (None, None),
        (Decimal("0.13"), Decimal("12.50")),
        (Decimal("0.00"), Decimal("0.50")),
    ]


def test_mean_ignores_nulls_and_distinct_key_count_includes_them(spark):
    df = create_df(
        spark,
        "x decimal(12,2), y int",
        [(Decimal("0.01"), None), (Decimal("0.02"), None), (None, None)],
    )
    result_df = df.select(
        rounded_mean("x"),
        rounded_mean("y"),
        *(expr(count_distinct_keys(key)) for key in (["y"], ["x", "y"])),
    )
    assert collect_sorted_rows(result_df) == [(Decimal("0.02"), None, 1, 3)]


def test_assign_band_uses_inclusive_bounds_and_falls_back_to_default(spark):
    def get_band_label(column):
        return assign_band(
            f"int({column})", {"week": (0, 7), "month": (8, 30)}, "other"
        )

    assert_column_results(
        spark,
        get_band_label,
        {
            "0": "week",
            "7": "week",
            "8": "month",
            "31": "other",
            "-1": "other",
            None: "other",
        },
    )


def test_dates_must_be_valid_and_match_a_format(spark):
    parse_lenient = partial(parse_date, layouts=(YEAR_MONTH_DAY, DAY_MONTH_YEAR))
    invalid_inputs = dict.fromkeys(
        [
            "31/02/2024",
            "2023-02-29",
            "24-01-05",
            "0000-01-01",
            "2024-01-05 10:00",
            "2024",
            "",
        ]
    )
    assert_column_results(
        spark,
        parse_lenient,
        {"2024-2-29": date(2024, 2, 29), "5/01/2024": date(2024, 1, 5)}
        | invalid_inputs,
    )
    assert_column_results(
        spark, parse_date, {"2024-02-09": date(2024, 2, 9), "2024-2-9": None}
    )
    assert_column_results(
        spark,
        parse_month,
        {"2024-02": date(2024, 2, 1), "2024-13": None, "2024-02-01": None, None: None},
    )


def test_timestamp_ntz_arithmetic_ignores_daylight_saving(spark):
    df = create_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(datetime(2024, 3, 10, 1), datetime(2024, 3, 10, 4, 0, 0, 900))],
    )
    result_df = df.select(
        elapsed("a", "b", "MINUTE").alias("minutes"), date_key("a").alias("key")
    )
    assert collect_single_row(result_df) == {"minutes": 180, "key": 20240310}


def test_ambiguous_timestamps_return_all_parse_candidates(spark):
    expected = {
        "03/04/2024 10:30": [
            (0, datetime(2024, 4, 3, 10, 30)),
            (1, datetime(2024, 3, 4, 10, 30)),
        ],
        "\t3/3/2024  2:5\xa0": [(0, datetime(2024, 3, 3, 2, 5))],
        "13/01/2024 23:59": [(0, datetime(2024, 1, 13, 23, 59))],
        "01/13/2024 0:00": [(1, datetime(2024, 1, 13))],
        "01-02-2024 12:05 am": [(0, datetime(2024, 1, 2, 0, 5))],
        "01-02-2024 12:05 PM": [(0, datetime(2024, 1, 2, 12, 5))],
        "3-10-2024 02:30 AM": [(0, datetime(2024, 3, 10, 2, 30))],
        "3-10-2024 1:12 Pm": [(0, datetime(2024, 3, 10, 13, 12))],
    }
    invalid_inputs = [
        "31/02/2024 10:30",
        "1/1/2024 24:00",
        "1-1-2024 0:10 AM",
        "1-1-2024 10:10",
        "1/1/2024 1:1:1",
        "",
        None,
    ]
    assert_column_results(
        spark,
        timestamp_readings,
        expected | {text: [] for text in [*invalid_inputs, "2024-01-01 10:00"]},
    )
