"""Edge-case tests for column expressions. All test data is synthetic."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col, lit
from pyspark.sql.types import DoubleType, LongType, StructType, TimestampNTZType

from spokeslice.functions import numeric, parsing, text, wallclock
from spokeslice.functions.columns import first_matching_label, map_code_to_label
from tests.support import parse_timestamp, make_df, collect_rows


def evaluate(spark, data_type, values, expression):
    return [
        row[0]
        for row in collect_rows(
            make_df(spark, f"x {data_type}", [(value,) for value in values]).select(
                expression
            )
        )
    ]


def test_codes_match_by_value_and_unknown_codes_map_to_null(spark):
    codes = [3.0, -0.0, 3.5, math.nan, None]
    assert evaluate(
        spark, "double", codes, map_code_to_label("x", {0: "none", 3: "three"})
    ) == ["three", "none", *[None] * 3]


def test_first_matching_condition_determines_label(spark):
    label = first_matching_label(
        {"big": col("x") > 10, "positive": col("x") > 0}, otherwise="other"
    )
    assert evaluate(spark, "int", [11, 1, 0, None], label) == [
        "big",
        "positive",
        "other",
        "other",
    ]


def test_is_finite_is_false_for_infinity_nan_and_null(spark):
    values = [0.0, -1e308, math.inf, -math.inf, math.nan, None]
    assert evaluate(spark, "double", values, numeric.is_finite("x")) == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_bin_start_rounds_down(spark):
    assert evaluate(
        spark, "double", [-2.0, -0.5, 0.0, 1.99, 2.0], numeric.bin_start("x", 2)
    ) == [-2, -2, 0, 0, 2]


def test_magnitude_block_is_monotonic(spark):
    positive = [5e-324, 1e-300, 0.5, 1.0, 1.0000001, 1.01, 1e18, 1.7e308]
    values = [*[-value for value in reversed(positive)], 0.0, *positive]
    blocks = evaluate(spark, "double", values, numeric.magnitude_block("x"))
    assert blocks == sorted(blocks) and len(set(blocks)) >= len(values) - 2


@pytest.mark.parametrize(
    "data_type, accepted, refused",
    [
        (LongType(), {"7": 7, "-07": -7}, ["7.0", " 7", "7\n", "٣", "9" * 20, ""]),
        (
            DoubleType(),
            {"3": 3.0, "3.": 3.0, "-.5": -0.5, "1e2": 100.0},
            ["1,5", "3d", "0x10", "warm"],
        ),
        (
            TimestampNTZType(),
            {"2024-03-31 01:30:00": parse_timestamp("2024-03-31 01:30")},
            [
                "2024-06-01",
                "2023-02-29 10:00:00",
                "2024-01-01 24:00:00",
                "2024-01-01T10:00:00",
                "2024-01-01 10:00:60",
            ],
        ),
    ],
)
def test_fields_are_parsed_strictly(spark, data_type, accepted, refused):
    record = parsing.parse_record(
        array(lit(None), "x"), StructType().add("missing", "long").add("x", data_type)
    )
    parsed = evaluate(spark, "string", [*accepted, *refused], record["x"])
    assert parsed == [*accepted.values(), *[None] * len(refused)]


def test_tokenize_extracts_unicode_letter_sequences(spark):
    texts = ["It's SO-so: Café 4 生地👍ok", "", None]
    assert evaluate(spark, "string", texts, text.tokenize("x")) == [
        ["it", "s", "so", "so", "café", "生地", "ok"],
        [],
        [],
    ]


def test_bigrams_do_not_cross_sentence_boundaries(spark):
    bigrams = evaluate(
        spark, "string", ["Cold, late pizza. Bad\nday!"], text.extract_bigrams("x")
    )
    assert bigrams == [["cold late", "late pizza"]]


def test_wallclock_functions_ignore_dst_gap(spark):
    dst_gap_timestamps = [parse_timestamp("2024-03-31 01:30:00.000001")]
    assert evaluate(
        spark, "timestamp_ntz", dst_gap_timestamps, wallclock.hour_start("x")
    ) == [parse_timestamp("2024-03-31 01:00")]
    since_midnight = wallclock.seconds_between(wallclock.midnight("x"), "x")
    assert evaluate(spark, "timestamp_ntz", dst_gap_timestamps, since_midnight) == [
        Decimal("5400.000001")
    ]


def test_period_includes_start_and_excludes_end(spark):
    timestamps = [
        parse_timestamp("2023-12-31 23:59:59.999999"),
        parse_timestamp("2024-01-01"),
        parse_timestamp("2024-12-31 23:59:59.999999"),
        parse_timestamp("2025-01-01"),
    ]
    year = wallclock.Period(date(2024, 1, 1))
    assert evaluate(spark, "timestamp_ntz", timestamps, year.contains("x")) == [
        False,
        True,
        True,
        False,
    ]


def test_period_clamps_to_month_end_and_rejects_zero_length():
    assert wallclock.Period(date(2023, 12, 31), 2).end == date(2024, 2, 29)
    with pytest.raises(ValueError):
        wallclock.Period(date(2024, 1, 1), 0)
