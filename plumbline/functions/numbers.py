"""Format, parse and round numbers exactly as the audit rules require."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_PRINTABLE_LIMIT = 1e30
_EXACT_INTEGER_LIMIT = float(2**53)
_FIXED_POINT_SCALE = 10**7
# Below this limit, scaling a double by 10**7 has an absolute error of less than 0.01.
_SMALL_NUMBER_LIMIT = 1e6


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinities. Spark orders NaN above every other double."""
    return F.abs(number) < float("inf")


def is_printable(number: Column) -> Column:
    """Return whether `print_number` can format this double."""
    return F.abs(number) < _PRINTABLE_LIMIT


def print_number(number: Column) -> Column:
    """Format a double with 2 to 7 decimal places: 1 as ``1.00``, 0.00390625 as ``0.0039063``.

    Rounds the shortest decimal representation, with ties away from zero. Returns null for NaN and
    magnitudes of 1e30 or more.
    """
    magnitude = F.abs(number)
    scaled = magnitude * float(_FIXED_POINT_SCALE)
    can_use_fast_path = (magnitude < _SMALL_NUMBER_LIMIT) & (
        F.abs(scaled - F.rint(scaled)) < 0.49
    )
    return (
        F.when(
            can_use_fast_path, _format_fixed_point(number < 0, round_to_integer(scaled))
        )
        .when(magnitude < _EXACT_INTEGER_LIMIT, _format_decimal(number))
        .when(is_printable(number), _format_decimal(_format_shortest_decimal(number)))
    )


def _format_fixed_point(is_negative: Column, scaled: Column) -> Column:
    """Format a fixed-point integer scaled by 10**7. This fast path covers nearly all numbers."""
    digits = (scaled % _FIXED_POINT_SCALE + _FIXED_POINT_SCALE).cast("string")
    return F.concat(
        _sign_prefix(is_negative & (scaled > 0)),
        F.call_function("div", scaled, F.lit(_FIXED_POINT_SCALE)).cast("string"),
        F.lit("."),
        F.substring(digits, 2, 2),
        F.rtrim(F.substring(digits, 4, 5), F.lit("0")),
    )


def _format_decimal(number: Column) -> Column:
    return F.call_function(
        "format_number", number.try_cast("decimal(38,7)"), F.lit("0.00#####")
    )


def _format_shortest_decimal(number: Column) -> Column:
    """Compute the shortest round-trip decimal string of a large double from its exact digits.

    Java 17 formats some of these with extra digits, such as 2e23 as 1.9999999999999998E23. The
    search runs in a lambda to exclude this rare case from codegen; otherwise the generated code
    would be too large for the JVM to compile.
    """

    def find_shortest(exact_digits: Column) -> Column:
        mantissa = F.concat(F.lit("0."), exact_digits).cast("decimal(38,30)")
        candidates = (
            F.concat(
                _sign_prefix(number < 0),
                round_fn(mantissa, precision),
                F.lit("e"),
                F.length(exact_digits),
            )
            for precision in (15, 16, 17)
            for round_fn in (F.round, F.ceil)
        )
        return F.get(
            F.filter(F.array(*candidates), lambda x: x.cast("double") == number), 0
        )

    magnitude, base = F.abs(number), 2**50
    high, low = (
        part.try_cast("bigint") for part in (magnitude / base, magnitude % base)
    )
    return F.transform(
        F.array((high.cast("decimal(20,0)") * base + low).cast("string")), find_shortest
    )[0]


def _sign_prefix(is_negative: Column) -> Column:
    return F.when(is_negative, "-").otherwise("")


def parse_decimal(text: Column, below: float = float("inf")) -> Column:
    """Parse ASCII digits with an optional sign, decimal point, exponent and surrounding spaces.

    Returns null if the text is invalid or the magnitude is not less than ``below``. A plain cast
    would also accept ``3d``, ``0x1p3`` and ``NaN``.
    """
    number = F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(number) < below, number)


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse ASCII digits with an optional minus as ``data_type``; null if invalid or too large."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def round_to_integer(number: Column) -> Column:
    """Round a double to a bigint, ties to even."""
    return F.rint(number).try_cast("bigint")


def round_to_hundredths(number: Column) -> Column:
    """Round by the double's exact binary value, ties to even: 0.125 to 0.12, 0.025 to 0.03.

    ``round`` and ``bround`` use the decimal string representation, so they differ near ties.
    """
    return normalize_negative_zero(
        F.call_function("format_number", number, F.lit("0.00")).try_cast("double")
    )


def normalize_negative_zero(number: Column) -> Column:
    """Convert -0.0 to 0.0, leaving all other doubles unchanged."""
    return number + 0.0
