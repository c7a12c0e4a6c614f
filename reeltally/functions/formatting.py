"""String formatting for report output."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    lit,
    log2,
    lpad,
    ltrim,
    reverse,
    sequence,
    substr,
    substring,
    transform,
    translate,
    when,
    zip_with,
)

TWO_DECIMALS = "0.00"

# At or above this magnitude, Spark zero-fills digits beyond those needed to round-trip a double.
_LARGE_VALUE_THRESHOLD = 1e9

# Number of nine-digit limbs needed to represent the largest double.
_NUM_LIMBS = 35


def fixed_decimals(value: Column, pattern: str = TWO_DECIMALS) -> Column:
    """Format the exact binary value rounded half-even, with a decimal point and no grouping.

    For example, 4.625 gives ``4.62`` and 4.525 gives ``4.53``. Spark's ``bround`` and
    ``format_string`` round the shortest decimal representation instead, and differ on such ties.
    """
    magnitude = F.abs(value)
    remainder = call_function("format_number", magnitude % 2, lit(pattern))
    int_part = (magnitude - magnitude % 2).cast("bigint") + substring(
        remainder, 1, 1
    ).cast("bigint")
    int_digits = when(magnitude < 2.0**62, int_part.cast("string")).otherwise(
        _format_large_double(magnitude)
    )
    exact = concat(
        when(value < 0, "-").otherwise(""), int_digits, substr(remainder, lit(2))
    )
    default = call_function("format_number", value, lit(pattern))
    return when(
        magnitude.between(_LARGE_VALUE_THRESHOLD, sys.float_info.max), exact
    ).otherwise(default)


def format_as_string(value: Column) -> Column:
    """Cast the value to a string at full precision, replacing null with an empty string."""
    return coalesce(value.cast("string"), lit(""))


def to_tsv_line(*columns: str) -> Column:
    """Build an unquoted TSV line. Nulls become empty fields to preserve column positions."""
    return concat_ws("\t", *(format_as_string(col(column)) for column in columns))


def sanitize_tsv_field(text: Column | str) -> Column:
    """Replace each tab, CR and LF with a space so the text is safe to use as a TSV field."""
    return translate(text, "\t\r\n", "   ")


def _format_large_double(magnitude: Column) -> Column:
    """Format a double too large for int64 by repeatedly doubling its mantissa in base 10^9."""
    exponent = floor(log2(magnitude)) - 60
    mantissa = array((magnitude / F.pow(2, exponent)).cast("bigint"))

    def double_and_carry(limbs: Column, step: Column) -> Column:
        scaled = transform(
            limbs, lambda limb: when(step <= exponent, 2).otherwise(1) * limb
        )
        shifted = array_prepend(F.slice(scaled, 1, _NUM_LIMBS - 1), 0)
        base = lit(10**9)
        return zip_with(
            scaled, shifted, lambda a, b: a % base + call_function("div", b, base)
        )

    initial = concat(mantissa, array_repeat(lit(0), _NUM_LIMBS - 1)).cast(
        "array<bigint>"
    )
    limbs = aggregate(
        sequence(lit(1), exponent + _NUM_LIMBS), initial, double_and_carry
    )
    digit_groups = transform(
        reverse(limbs), lambda limb: lpad(limb.cast("string"), 9, "0")
    )
    return ltrim(array_join(digit_groups, ""), lit("0"))
