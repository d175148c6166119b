"""Column expressions shared by the jobs; all run inside the JVM."""

from cohortflow.functions.columns import (
    exact_mean,
    exact_sum,
    is_true,
    lower_case_columns,
    nan_to_null,
    nans_to_null,
    mean_half_even,
    shortest_decimal,
)

__all__ = [
    "exact_mean",
    "exact_sum",
    "is_true",
    "lower_case_columns",
    "nan_to_null",
    "nans_to_null",
    "mean_half_even",
    "shortest_decimal",
]
