"""Strict integer parsing and fixed-width value ranges."""

import string
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from linemill.functions.columns import as_column


def parse_long(text: Column | str) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer; return null for anything else.

    Spark's cast alone would also accept padded values.
    """
    prefix = F.rtrim(text, F.lit(string.digits))
    return F.when(prefix.isin("", "+", "-"), as_column(text).try_cast("bigint"))


def is_digits(text: Column | str) -> Column:
    """Check whether text consists of one or more ASCII digits."""
    return (as_column(text) != "") & (F.ltrim(text, F.lit(string.digits)) == "")


def integer_divide(dividend: Column | str, divisor: int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function(
        "div", as_column(dividend).cast("bigint"), F.lit(divisor).cast("bigint")
    )


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


@dataclass(frozen=True)
class ValueRanges:
    """`count` equal-width buckets covering 0 to `maximum`; the last has no upper bound."""

    count: int = 3
    maximum: int = 100

    def __post_init__(self) -> None:
        if self.count < 1 or self.maximum < 0:
            raise ValueError(
                "there must be at least one range, and the maximum cannot be negative"
            )

    @property
    def width(self) -> int:
        return self.maximum // self.count + 1

    def bucket_of(self, value: Column | str) -> Column:
        """Return the zero-based bucket index of a value, or null if it is `-width` or less.

        Negative values greater than `-width` fall in bucket 0. If there is only one bucket,
        it receives every value.
        """
        if self.count == 1:
            return F.lit(0)
        value = as_column(value)
        return (
            F.when(value >= self.maximum, self.count - 1)
            .when(value > -self.width, integer_divide(value, self.width))
            .cast("int")
        )
