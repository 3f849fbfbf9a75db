"""Missing-value handling and rounding. Each function builds a SQL expression string."""

from __future__ import annotations

from riskspark.functions.sql import quote
from riskspark.layout import Measure

# IEEE binary16: stored fraction bits, minimum normal exponent and the magnitude that overflows.
HALF_FRACTION_BITS = 10
HALF_MIN_EXPONENT = -14
HALF_OVERFLOW = 65520
DOUBLE_FRACTION_BITS = 52


def nan_as_null(value: str, sql_type: str = "double") -> str:
    """Replace NaN with null. Spark would otherwise count NaN and treat it as the largest number."""
    return f"nanvl({value}, CAST(NULL AS {sql_type}))"


def normalize_measure(measure: Measure) -> str:
    """Normalize a statement column's missing values to null, preserving its type."""
    column = quote(measure.name)
    return nan_as_null(column, measure.type) if measure.is_float else column


def category_to_string(value: str, measure: Measure) -> str:
    """Cast a category of ``measure`` to a string that round-trips. -0.0 is normalized to 0.0."""
    if measure.is_float:
        value = f"{nan_as_null(value, measure.type)} + CAST(0 AS {measure.type})"
    return f"CAST({value} AS STRING)"


def round_to_two_decimals(value: str) -> str:
    """Round a float to two decimals in float arithmetic, ties to even.

    ``round`` and ``bround`` work on the decimal expansion and differ on values such as 2.675.
    """
    return f"FLOAT(rint(FLOAT(DOUBLE({value}) * 100)) / 100)"


def float_difference(left: str, right: str) -> str:
    """Compute ``left - right`` in single precision, returning null instead of NaN."""
    return nan_as_null(f"FLOAT({left}) - FLOAT({right})", "float")


def round_to_half_significand(value: str) -> str:
    """Round a finite value to binary16 precision, ties to even, without limiting the exponent.

    Uses Veltkamp splitting, which relies on the rounding of double-precision arithmetic.
    """
    scaled = f"{value} * {2 ** (DOUBLE_FRACTION_BITS - HALF_FRACTION_BITS) + 1}D"
    return f"({scaled} - ({scaled} - {value}))"


def half_precision(value: str) -> str:
    """Round to the nearest IEEE binary16 value, as a double. Out-of-range values become infinite."""
    subnormal_scale = 2 ** (HALF_FRACTION_BITS - HALF_MIN_EXPONENT)
    return f"""CASE
        WHEN abs({value}) >= {HALF_OVERFLOW} THEN {value} * DOUBLE('Infinity')
        WHEN abs({value}) < {2.0**HALF_MIN_EXPONENT}D THEN rint({value} * {subnormal_scale}D) / {subnormal_scale}
        ELSE {round_to_half_significand(value)} END"""
