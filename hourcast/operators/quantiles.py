"""Exact quantiles and summary statistics for groups of any size.

Values are first reduced to value counts (``value`` and ``weight``), which allows partial aggregation before
the shuffle. Quartiles are then computed from cumulative weights, so no task has to hold a group's
values in memory, as it would with Spark's ``percentile``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hourcast.frames import aggregate, derive, explode_cases, select_columns, text
from hourcast.functions.numeric import EPSILON
from hourcast.operators.layout import Groups, Layout
from hourcast.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
QUARTILE_LEVELS = f"array({', '.join(f'{p}D' for p in QUARTILES.values())})"

# Values more than this many interquartile ranges below Q1 or above Q3 are outliers.
IQR_MULTIPLIER = 1.5

_BUILT_IN_AGGREGATES = {
    "mean": "avg({})",
    "std": "stddev_samp({})",
    "min_value": "double(min({}))",
    "max_value": "double(max({}))",
}


def count_values(values: DataFrame, keys: Sequence[str]) -> Groups:
    """Count occurrences of each ``value`` per group. Nulls get zero weight, but their group is retained."""
    return Groups.of(
        materialize(aggregate(values, [*keys, "value"], weight="count(value)")), keys
    )


def _quantile_position(p: float) -> str:
    return f"{p}D * (total_weight - 1)"


def _quantile_neighbours(p: float) -> list[str]:
    """Return aggregate expressions for the values on either side of sorted position p * (n - 1)."""
    return [
        f"max(IF(rank <= {round_fn}({_quantile_position(p)}), double(value), NULL))"
        for round_fn in ("floor", "ceil")
    ]


def quantile(p: float) -> str:
    """Return an aggregate expression for :func:`summarize` that interpolates the value at sorted position p * (n - 1)."""
    lower_value, upper_value = _quantile_neighbours(p)
    return f"{lower_value} + ({upper_value} - {lower_value}) * max({_quantile_position(p)} % 1)"


def _rank_value_counts(tallies: DataFrame, layout: Layout) -> DataFrame:
    totals = {"total_weight": "weight", "total": "weight * double(value)"}
    return layout.look_back(tallies, ["value"], sums={"rank": "weight"}, totals=totals)


def summarize(tallies: DataFrame, layout: Layout, **more: str) -> DataFrame:
    """Compute each group's count, mean, sample standard deviation, min, max, quartiles and any aggregates in ``more``."""
    rows = derive(
        _rank_value_counts(tallies, layout),
        deviation="value - try_divide(total, total_weight)",
    )
    return aggregate(
        rows,
        layout.keys,
        n="sum(weight)",
        mean="try_divide(max(total), sum(weight))",
        std="IF(sum(weight) > 1, sqrt(sum(weight * deviation * deviation) / (sum(weight) - 1)), NULL)",
        min_value="double(min(value))",
        **{name: quantile(p) for name, p in QUARTILES.items()},
        max_value="double(max(value))",
        **more,
    )


def _sorted_array_quantile(array_expr: str, p: float) -> str:
    """Return a quantile expression for a sorted array, interpolated like Spark's ``percentile``. Empty arrays give null."""
    position = f"({p}D * (size({array_expr}) - 1))"
    lower_index = f"floor({position})"
    upper_index = f"ceil({position})"
    lower_value, upper_value = (
        f"double(get({array_expr}, int({index})))"
        for index in (lower_index, upper_index)
    )
    return f"IF({lower_value} = {upper_value}, {lower_value}, ({upper_index} - {position}) * {lower_value} + ({position} - {lower_index}) * {upper_value})"


def _summarize_small_groups(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Summarize columns using sorted arrays for quartiles, since ``percentile`` has a high fixed cost per group."""
    agg_exprs = {
        f"{column}_{name}": template.format(column)
        for column in columns
        for name, template in _BUILT_IN_AGGREGATES.items()
    }
    sorted_arrays = {
        f"{column}_sorted": f"sort_array(collect_list({column}))" for column in columns
    }
    quartiles = {
        f"{column}_{name}": _sorted_array_quantile(f"{column}_sorted", p)
        for column in columns
        for name, p in QUARTILES.items()
    }
    return select_columns(
        aggregate(rows, keys, n_rows="count(*)", **agg_exprs, **sorted_arrays),
        *keys,
        "n_rows",
        *agg_exprs,
        **quartiles,
    )


def summarize_columns(
    rows: DataFrame, layout: Layout, columns: Sequence[str]
) -> DataFrame:
    """Return one row per group, with ``n_rows`` and each column's statistics as ``<column>_<statistic>``.

    Groups that fit in one task use Spark's built-in aggregates; larger groups are reduced to value counts first.
    """
    if layout.max_blocks == 1:
        return _summarize_small_groups(rows, layout.keys, columns)
    unpivoted_df = explode_cases(
        rows,
        layout.keys,
        ({"column_name": text(name), "value": name} for name in columns),
    )
    column_layout = layout.by("column_name")
    value_counts = aggregate(
        unpivoted_df,
        [*column_layout.keys, "value"],
        n_rows="count(*)",
        weight="count(value)",
    )
    pivot_exprs = {
        f"{column}_{name}": f"max(IF(column_name = {text(column)}, {name}, NULL))"
        for column in columns
        for name in (*_BUILT_IN_AGGREGATES, *QUARTILES)
    }
    return aggregate(
        summarize(value_counts, column_layout, n_rows="sum(n_rows)"),
        layout.keys,
        n_rows="max(n_rows)",
        **pivot_exprs,
    )


def _with_iqr_fences(quartiles: DataFrame) -> DataFrame:
    iqr_margin = f"{IQR_MULTIPLIER}D * (q3 - q1)"
    return derive(
        quartiles, fence_low=f"q1 - {iqr_margin}", fence_high=f"q3 + {iqr_margin}"
    )


def fences(tallies: DataFrame, layout: Layout) -> DataFrame:
    """Return the :func:`summarize` statistics with the lower and upper IQR outlier fences."""
    return _with_iqr_fences(summarize(tallies, layout))


def box_statistics(tallies: DataFrame, layout: Layout) -> DataFrame:
    """Compute box plot statistics per group. Whiskers extend to the most extreme values within the fences."""
    neighbour_exprs = {
        f"{name}_{index}": expr
        for name, p in QUARTILES.items()
        for index, expr in enumerate(_quantile_neighbours(p))
    }
    rows = derive(
        layout.attach(_rank_value_counts(tallies, layout), **neighbour_exprs),
        n="total_weight",
        mean="try_divide(total, total_weight)",
        **{
            name: f"{name}_0 + ({name}_1 - {name}_0) * ({_quantile_position(p)} % 1)"
            for name, p in QUARTILES.items()
        },
    )
    rows = _with_iqr_fences(rows)
    rows = derive(
        rows,
        inside=f"value >= fence_low - {EPSILON}D AND value <= fence_high + {EPSILON}D",
    )
    return aggregate(
        rows,
        layout.keys,
        **{name: f"max({name})" for name in ("n", "mean", *QUARTILES)},
        whisker_low="least(min(IF(inside, value, NULL)), max(q1))",
        whisker_high="greatest(max(IF(inside, value, NULL)), max(q3))",
        n_outliers="sum(IF(inside, 0, weight))",
    )
