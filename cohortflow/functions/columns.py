"""Column helpers: NaN handling, order-independent sums and means, rounding.

Sums of doubles depend on the order of addition, so a plain ``avg`` can change
in its last bits with the partitioning. ``exact_sum`` adds values as scaled whole
numbers (``long``) instead: their first six decimals, and what is left beyond
them, each exactly. Only values of a billion or more, and infinite ones, are
added as doubles.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Values are added as whole multiples of 10**-SUM_DECIMALS.
SUM_DECIMALS = 6


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value is kept."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def nans_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.withColumns({c: nan_to_null(c) for c in columns})


def is_true(predicate: Column) -> Column:
    """A predicate where NULL counts as false, for filters and flags."""
    return F.coalesce(predicate, F.lit(False))


# The rest of a value beyond SUM_DECIMALS is added in multiples of 10**-REST_DECIMALS.
REST_DECIMALS = 15
# Values from here on are added as doubles.
LARGE = 1e9


def exact_sum(c: str | Column) -> Column:
    """Sum of non-NULL values, the same whatever their order, NULL if none."""
    x, scale = _col(c), float(10 ** SUM_DECIMALS)
    small = F.when(F.abs(x) < LARGE, x)
    whole = F.rint(small * scale)
    rest = F.rint((small - whole / scale) * float(10 ** REST_DECIMALS))
    total = F.coalesce(F.try_sum(whole.cast("long")).cast("double") / scale, F.sum(small), F.lit(0.0))
    total += F.coalesce(F.try_sum(rest.cast("long")).cast("double") / float(10 ** REST_DECIMALS), F.lit(0.0))
    total += F.coalesce(F.sum(F.when(~(F.abs(x) < LARGE), x)), F.lit(0.0))
    return F.when(F.count(x) > 0, total)


def exact_mean(c: str | Column) -> Column:
    """Mean of non-NULL values from the exact sum, NULL if none."""
    return exact_sum(c) / F.nullif(F.count(_col(c)), F.lit(0))


def mean_half_even(c: str | Column) -> Column:
    """Mean of non-NULL values to two decimals, ties to the even digit, NULL if none.

    The mean is scaled and rounded as a double, so 7.125 gives 7.12, and 8.345 (whose hundredfold
    lies just above 834.5) gives 8.35. A mean with infinite values is infinite or NaN.
    """
    return F.rint(exact_mean(c) * 100) / 100


def shortest_decimal(c: str | Column) -> Column:
    """The shortest decimal text that reads back as the same double (7.48, 10.0)."""
    return _col(c).cast("string")


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Renames every column to lower case; two names that collide are an error."""
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"lower-casing makes duplicate column names: {df.columns}")
    return df.toDF(*lowered)
