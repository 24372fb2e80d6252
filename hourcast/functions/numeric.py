"""Shared numeric helpers for statistics: rounding, binning, polynomials and error metrics."""

from collections.abc import Sequence

# Differences below this are floating-point noise.
EPSILON = 1e-9

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96

# The 97.5th percentile of Student's t for 1 to 10 degrees of freedom, and beyond that the coefficients
# of its series expansion in 1 / dof (Fisher 1925), which is accurate to five digits in that range.
_T_95 = (
    12.706205,
    4.302653,
    3.182446,
    2.776445,
    2.570582,
    2.446912,
    2.364624,
    2.306004,
    2.262157,
    2.228139,
)
_T_95_EXPANSION = (1.959964, 2.372271, 2.822499, 2.555850, 1.589534)


def round_half_even(value: str, decimals: int) -> str:
    """Round half to even in double precision. Spark's ``bround`` works on decimal digits and can differ."""
    return f"(rint(({value}) * {10**decimals}D) / {10**decimals}D)"


def bin_index(value: str, low: str, high: str, num_bins: str | int) -> str:
    """Return the index of the value's equal-width bin between two bounds. The last bin includes ``high``."""
    position = f"floor({num_bins} * ({value} - {low}) / ({high} - {low}))"
    return f"CAST(IF({high} = {low}, 0, least({position}, {num_bins} - 1)) AS INT)"


def polynomial(x: str, coefficients: Sequence[float]) -> str:
    """Build a polynomial in ``x`` from its coefficients, constant term first."""
    return f"({' + '.join(f'{c}D * pow({x}, {power})' for power, c in enumerate(coefficients))})"


def student_t_95(dof: str) -> str:
    """Return the two-sided 95% critical value of Student's t, or null below one degree of freedom."""
    lookup = f"get(array({', '.join(f'{value}D' for value in _T_95)}), int({dof}) - 1)"
    return f"IF({dof} > {len(_T_95)}, {polynomial(f'1 / ({dof})', _T_95_EXPANSION)}, {lookup})"


def has_multiple_values(value: str) -> str:
    """Aggregate: check whether a group has at least two distinct values. A variance check would be inexact."""
    return f"(min({value}) < max({value}))"


def mean_square(error: str) -> str:
    """Aggregate: compute the mean squared error, ignoring nulls."""
    return f"avg(double({error}) * double({error}))"


def root_mean_square(error: str) -> str:
    """Aggregate: compute the square root of :func:`mean_square` (RMSE)."""
    return f"sqrt({mean_square(error)})"


def correlation(x: str, y: str) -> str:
    """Aggregate: compute Pearson's r of two non-null columns. Return null instead of failing if one is constant."""
    return f"""IF({has_multiple_values(x)} AND {has_multiple_values(y)},
        try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)"""
