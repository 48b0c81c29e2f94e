"""Tests for column expressions, mostly using the Python standard library as the reference."""

import math
import random
from datetime import date
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kpiloom.functions.dates import parse_day_first
from kpiloom.functions.flags import any_invalid_yes_no, yes_flag
from kpiloom.functions.moments import Moments
from kpiloom.functions.numbers import display, is_close, round_to_hundredths
from kpiloom.functions.status import classify_status
from kpiloom.functions.text import is_blank
from kpiloom.model.formats import get_display_pattern
from kpiloom.operators.periods import with_change_columns
from kpiloom.operators.reports import comparison_text
from tests.support import assert_rows, create_df

REFERENCE_FORMATTERS = {
    "count": lambda x: f"{x:,.0f}",
    "percent": lambda x: f"{x:.2%}",
    "minutes": lambda x: f"{x:.2f} minutes",
    "days": lambda x: f"{x:.2f} days",
    "money": lambda x: f"₹{x:,.2f}",
    "signed_money": lambda x: f"{'-' * (x < 0)}₹{abs(x):,.2f}",
}
NEAR_ROUNDING_TIES = st.integers(-(10**9), 10**9).map(lambda n: n / 200)
NUMBERS = NEAR_ROUNDING_TIES | st.floats(-1e12, 1e12).map(lambda x: x + 0.0)
HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


@HYPOTHESIS_SETTINGS
@given(st.lists(NUMBERS, min_size=60, max_size=60))
def test_display_and_rounding_match_python(spark, numbers):
    numbers = [*numbers, 0.125, 2.675, 0.005, -0.001, 0.5, 1.5, -64083.55]
    cases = [
        (x, name, get_display_pattern(name))
        for x in numbers
        for name in REFERENCE_FORMATTERS
    ]
    df = create_df(spark, "x double, name string, pattern string", cases).repartition(1)
    assert_rows(
        df.select("name", display(df.x, df.pattern), round_to_hundredths(df.x) - df.x),
        [
            (name, REFERENCE_FORMATTERS[name](x), round(x, 2) - x)
            for x, name, _ in cases
        ],
    )


def test_display_preserves_all_digits_of_large_values(spark):
    rng = random.Random(1)
    magnitudes = [math.ldexp(rng.uniform(1, 2), power) for power in range(30, 119)]
    magnitudes += [
        math.nextafter(2.0**power, target)
        for power in (40, 53, 63)
        for target in (0, 2.0**power)
    ]
    cases = [
        (x, name, get_display_pattern(name))
        for m in magnitudes
        for x in (m, -m)
        for name in REFERENCE_FORMATTERS
    ]
    cases.append((math.nextafter(2.0**126, 0), "count", get_display_pattern("count")))
    df = create_df(spark, "x double, name string, pattern string", cases).repartition(1)
    formatted_df = df.select(display(df.x, df.pattern))
    assert_rows(
        formatted_df, [(REFERENCE_FORMATTERS[name](x),) for x, name, _ in cases]
    )


def test_display_handles_null_non_finite_and_decimal_overflow_values(spark):
    cases = [(None, None), (math.inf, "∞"), (-math.inf, "-∞"), (math.nan, "NaN")]
    cases.append((1e40, "1" + "0" * 40))
    df = create_df(spark, "x double, text string", cases).repartition(1)
    assert_rows(df.select(display("x", "0")), [case[1:] for case in cases])


@HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(NUMBERS, st.floats(-3e-6, 3e-6)), min_size=40, max_size=40))
def test_is_close_matches_math_isclose(spark, cases):
    pairs = [(x, x * (1 + delta) + delta / 1000) for x, delta in cases]
    is_close_col = is_close(F.col("a"), F.col("b"), F.lit(1e-6), F.lit(1e-9))
    for a, b, actual in (
        create_df(spark, "a double, b double", pairs)
        .select("*", is_close_col)
        .collect()
    ):
        assert actual == math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)


def test_is_close_is_false_for_null_and_non_finite_values(spark):
    special_values = [None, math.nan, math.inf, -math.inf]
    df = create_df(
        spark,
        "a double, b double",
        [(a, b) for a in special_values for b in [*special_values, 1.0]],
    )
    is_close_col = is_close(F.col("a"), F.col("b"), F.lit(9.0), F.lit(9.0))
    assert_rows(df.select(is_close_col).distinct(), [(False,)])


def test_display_supports_other_currencies_and_plain_format(spark):
    patterns = [
        get_display_pattern("money", "USD"),
        get_display_pattern("money", "CHF"),
    ]
    formatted_cols = [
        display("x", pattern) for pattern in [*patterns, get_display_pattern("plain")]
    ]
    assert_rows(
        create_df(spark, "x double", [(1234.0,), (-0.1,)]).select(*formatted_cols),
        [("$1,234.00", "CHF 1,234.00", "1234.0"), ("$-0.10", "CHF -0.10", "-0.1")],
    )


def test_classify_status_uses_inclusive_thresholds_and_propagates_null(spark):
    cases = [
        (0.06, "Good"),
        (0.0601, "Warning"),
        (0.1, "Warning"),
        (0.1001, "Critical"),
    ]
    cases.append((None, None))
    df = create_df(spark, "x double, status string", cases)
    assert_rows(df.select("x", classify_status(F.col("x"), 0.06, 0.10)), cases)


def test_change_direction_uses_unrounded_change_and_signed_denominator(spark):
    cases = [
        (101.0, 100.0, 1.0, "Increase"),
        (100.996, 100.0, 1.0, "Stable"),
        (99.0, 100.0, -1.0, "Decrease"),
        (-50.0, -100.0, -50.0, "Decrease"),
        (0.1196, 0.0936, 27.78, "Increase"),
        (1.0, 0.0, None, None),
        (None, 1.0, None, None),
    ]
    df = create_df(
        spark, "current_value double, previous_value double", [c[:2] for c in cases]
    )
    assert_rows(with_change_columns(df), cases)


def test_comparison_text_preserves_sign_when_change_rounds_to_zero(spark):
    cases = [(7, 0.499999, 0.5), (30, 0.9, 0.01), (7, 0.5, 0.0)]
    df = create_df(
        spark, "window_days int, current_value double, previous_value double", cases
    )
    df = df.withColumn("pattern", F.lit(get_display_pattern("percent")))
    template = (
        "Window: Last {} Days\nPrevious: {}\nCurrent: {}\nDirection: {}\nChange: {}"
    )
    assert_rows(
        with_change_columns(df).select(comparison_text(F.struct("*"))),
        [
            (template.format(7, "50.00%", "50.00%", "Stable", "-0.0%"),),
            (template.format(30, "1.00%", "90.00%", "Increase", "8900.0%"),),
            ("None",),
        ],
    )


def test_yes_no_flags_require_exact_match(spark):
    cases = [("Yes", 1, False), ("No", 0, False)]
    cases += [(invalid_value, 0, True) for invalid_value in ("yes", "Yes ", "", None)]
    df = create_df(spark, "answer string", [case[:1] for case in cases])
    assert_rows(
        df.select("answer", yes_flag("answer"), any_invalid_yes_no(["answer"])), cases
    )


def test_parse_day_first_is_strict_and_time_zone_independent(spark, configure):
    # This time zone skipped 30 December 2011 entirely.
    configure({"spark.sql.session.timeZone": "Pacific/Apia"})
    valid_cases = [
        ("29-02-2024", date(2024, 2, 29)),
        ("30-12-2011", date(2011, 12, 30)),
    ]
    # These malformed dates are synthetic test data.
    invalid_dates = [
        "29-02-2023",
        "01-13-2024",
        "01-01-0000",
        "1-1-2024",
        "01-01-2024\n",
        "",
        None,
    ]
    cases = [*valid_cases, *((text, None) for text in invalid_dates)]
    df = create_df(spark, "text string", [case[:1] for case in cases])
    assert_rows(df.select("text", parse_day_first(F.col("text"))), cases)


def test_is_blank_matches_unicode_whitespace_of_any_length(spark):
    blank_values = [None, "", " \t\r\n", "\u00a0\u2003\u3000\u0085", " " * 100_000]
    cases = [(text, True) for text in blank_values] + [
        (text, False) for text in ("\u200b", "\n?\n")
    ]
    df = create_df(spark, "text string", [case[:1] for case in cases])
    assert_rows(df.select("text", is_blank(F.col("text"))), cases)


def test_moments_handle_intermediates_beyond_max_decimal_precision(spark):
    count, stddev = 10**12, 10**9
    sums_df = create_df(
        spark, "n bigint, squares decimal(38,0)", [(count, count * stddev**2)]
    )
    moments = Moments(sums_df.n, F.lit(0), sums_df.squares)
    outlier_cols = [
        moments.is_outlier(F.lit(z_score * stddev), 3) for z_score in (2, 4)
    ]
    assert_rows(
        sums_df.select(moments.deviation, *outlier_cols), [(float(stddev), False, True)]
    )


@pytest.mark.parametrize("sample", [False, True])
def test_is_outlier_matches_exact_rational_arithmetic(spark, sample):
    rng, cases = random.Random(5), []
    histograms = [
        {rng.randint(-9, 9): rng.randint(2, 4) for _ in range(3)} for _ in range(200)
    ]
    # At these counts, one row shifts the outlier threshold by less than a double can resolve.
    histograms += [
        {
            center - offset: 10**17 + imbalance,
            center: center_count,
            center + offset: 10**17,
        }
        for center, offset in [(0, 10**9), (-(10**10), 7), (10**10, 1000)]
        for imbalance in (-1, 0, 1)
        for center_count in (0, 1, 2)
    ]
    for histogram in histograms:
        count, total, sum_squares = (
            sum(n * x**power for x, n in histogram.items()) for power in range(3)
        )
        mean = Fraction(total, count)
        variance = (sum_squares - mean * total) / (count - sample)
        bounds = [round(mean + z_score * math.sqrt(variance)) for z_score in (-3, 3)]
        for x in [2**62, *(bound + step for bound in bounds for step in (-1, 0, 1))]:
            is_outlier = (x - mean) ** 2 > 9 * variance
            cases.append(
                (count, total, sum_squares, x, math.sqrt(variance), is_outlier)
            )
    sums_schema = "n bigint, total decimal(38,0), squares decimal(38,0)"
    df = create_df(
        spark, f"{sums_schema}, x bigint, spread double, outlier boolean", cases
    ).repartition(1)
    moments = Moments(df.n, df.total, df.squares, sample)
    result_df = df.select(
        "spread", "outlier", moments.deviation, moments.is_outlier(df.x, 3)
    )
    for expected_stddev, expected_outlier, *actual in result_df.collect():
        assert actual == [pytest.approx(expected_stddev, rel=1e-12), expected_outlier]
