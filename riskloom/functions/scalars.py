"""Row-wise lookups and arithmetic."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.sql import Scalar


def map_values(
    col: Column, mapping: Mapping[Scalar, Scalar], default: Scalar = 0
) -> Column:
    """Look up each value in ``mapping``, returning ``default`` for nulls and unmapped values."""
    lookup = F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair))
    return F.coalesce(F.try_element_at(lookup, col), F.lit(default))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the floating-point quotient, or null if the denominator is zero."""
    return F.try_divide(numerator, denominator)


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents, rounding half away from zero, so that sums are exact in any order."""
    return F.round(amount * 100).cast("bigint")
