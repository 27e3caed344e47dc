"""Exact fixed-point arithmetic on values with two decimal places: money, miles and minutes.

Spark sums high-precision decimals as heap objects. Summing hundredths as longs is just as exact,
does not depend on row order and takes about half the time.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

TOTAL_TYPE = DecimalType(20, 2)


def _scale_and_round(value: Column | str) -> Column:
    column = F.col(value) if isinstance(value, str) else value
    return F.rint(column.cast("double") * 100)


def round_to_hundredths(value: Column | str) -> Column:
    """Round a double as NumPy does: multiply by 100, round half to even, divide by 100.

    `round` and `bround` use the value's decimal string and differ on many half-cent values.
    """
    return _scale_and_round(value) / 100


def to_hundredths(value: Column | str) -> Column:
    """Convert a value to integer hundredths; exact for decimals of up to 15 digits."""
    return _scale_and_round(value).cast("long")


def from_hundredths(
    hundredths: Column, result_type: DecimalType = TOTAL_TYPE
) -> Column:
    """Convert integer hundredths back to a decimal."""
    value = hundredths.cast(f"decimal({result_type.precision},0)") * F.lit(
        Decimal("0.01")
    )
    return value.cast(result_type.simpleString())


def exact_sum(value: Column | str) -> Column:
    """Return an aggregate expression for the exact `decimal(20,2)` sum, treating nulls as zero."""
    return from_hundredths(F.coalesce(F.sum(to_hundredths(value)), F.lit(0)))
