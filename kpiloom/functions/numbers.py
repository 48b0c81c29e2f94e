"""Division, rounding and comparison of numbers, with defined results for nulls and zeros."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Doubles large enough to have at most this many fractional bits are formatted as exact decimals.
FRACTION_BITS = 12
# Doubles of at least this magnitude are integers, split here into two parts that each fit a long.
LARGE_VALUE_THRESHOLD = 2**63


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is zero or either operand is null."""
    return F.try_divide(F.call_function("double", numerator), denominator)


def display(value: Column | str, pattern: Column | str) -> Column:
    """Format a double, rounding its exact value half-even. A ``str`` pattern is a literal.

    ``format_number`` zero-pads the shortest representation of a very large double, so such values
    are first rebuilt as exact decimals from two parts. This works below 2^126, roughly the maximum
    of a decimal sum; larger values are still zero-padded.
    """
    pattern = F.lit(pattern)
    number = F.when(pattern.endswith("%"), 100.0).otherwise(1.0) * _to_column(value)
    escaped_pattern = F.replace(pattern, F.lit("%"), F.lit("'%'"))
    high = (number / float(LARGE_VALUE_THRESHOLD)).try_cast("bigint")
    low = (number % float(LARGE_VALUE_THRESHOLD)).try_cast("bigint")
    fraction = (number % 1.0).cast(f"decimal({FRACTION_BITS + 1}, {FRACTION_BITS})")
    magnitude = F.abs(number)
    format_as_double = (magnitude < 2.0 ** (52 - FRACTION_BITS)) | (
        magnitude >= float(LARGE_VALUE_THRESHOLD**2)
    )
    return (
        F.when(format_as_double, _format_number(number, escaped_pattern))
        .when(
            magnitude < float(LARGE_VALUE_THRESHOLD),
            _format_number(low + fraction, escaped_pattern),
        )
        .otherwise(
            _format_number(
                high * F.expr(f"{LARGE_VALUE_THRESHOLD}BD") + low, escaped_pattern
            )
        )
    )


def round_to_hundredths(value: Column) -> Column:
    """Round a double's exact value half-even to two decimals, matching its formatted text.

    ``round`` and ``bround`` use the shortest decimal representation instead: they treat 2.675 as a
    tie, although the nearest double is slightly smaller.
    """
    return _format_number(value, F.lit("0.00")).try_cast("double")


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark sorts above them), and null for null."""
    return F.abs(value) < float("inf")


def is_close(left: Column, right: Column, rel_tol: Column, abs_tol: Column) -> Column:
    """Check whether two numbers are finite and equal within the relative or absolute tolerance."""
    tolerance = F.greatest(rel_tol * F.greatest(F.abs(left), F.abs(right)), abs_tol)
    within_tolerance = (
        is_finite(left) & is_finite(right) & (F.abs(left - right) <= tolerance)
    )
    return within_tolerance.eqNullSafe(True)


def exact_product(left: Column | str, right: Column | str) -> Column:
    """Multiply integers as ``decimal(38,0)``, returning null on overflow."""
    return F.try_multiply(_to_column(left).cast("decimal(38,0)"), right)


def _format_number(number: Column, pattern: Column) -> Column:
    return F.call_function("format_number", number, pattern)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
