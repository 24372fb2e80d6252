"""Relationships between demand, calendar and weather: correlations, group means and linear trends."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from hourcast.frames import aggregate, derive, explode_cases, select_columns, text
from hourcast.functions.calendar import daypart
from hourcast.functions.numeric import EPSILON, Z_95, correlation, student_t_95
from hourcast.functions.values import finite_or_null, log_users, wind_flag
from hourcast.operators.layout import Layout, window
from hourcast.operators.targets import SLOT_KEYS, with_calendar
from hourcast.schema import COUNT_COLUMNS, MEASURE_COLUMNS, USER_TYPES

# Predictors for the demand regressions: each weather measure, plus wind speed excluding zero-wind hours.
TREND_MEASURES = {
    **{name: name for name in MEASURE_COLUMNS},
    "windspeed_windy": "IF(windspeed > 0, windspeed, NULL)",
}

BAND_POINTS = 21

_LOG_STATISTICS = {
    "lg_mean": "avg",
    "lg_std": "stddev_samp",
    "lg_min": "min",
    "lg_max": "max",
}


def correlate_columns(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute Pearson's r for each pair of columns, using the rows where both are finite."""
    pairs = list(combinations(columns, 2))
    df = select_columns(
        df, *by, **{name: finite_or_null(f"double({name})") for name in columns}
    )
    cases = (
        {
            "pair": str(index),
            "x": f"IF({b} IS NULL, NULL, {a})",
            "y": f"IF({a} IS NULL, NULL, {b})",
        }
        for index, (b, a) in enumerate(pairs)
    )
    correlations = aggregate(
        explode_cases(df, by, cases),
        [*by, "pair"],
        n="count(x)",
        r=correlation("x", "y"),
    )
    column_b_expr, column_a_expr = (
        f"array({', '.join(map(text, names))})[pair]" for names in zip(*pairs)
    )
    return select_columns(
        correlations, *by, column_a=column_a_expr, column_b=column_b_expr, n="n", r="r"
    )


def compute_mean_demand(
    cleaned: DataFrame, by: Sequence[str], factors: Sequence[str]
) -> DataFrame:
    """Compute mean demand with a normal 95% confidence interval, per user type and factor combination.

    A factor can be any calendar column, ``weather``, or ``wind`` (a flag for hours with wind).
    """
    moments = aggregate(
        derive(with_calendar(cleaned), wind=wind_flag("windspeed")),
        [*by, *factors],
        n="count(*)",
        **{f"mean_{name}": f"avg({name})" for name in COUNT_COLUMNS},
        **{
            f"margin_{name}": f"{Z_95}D * stddev_samp({name}) / sqrt(count(*))"
            for name in COUNT_COLUMNS
        },
    )
    cases = (
        {"user_type": text(name), "mean": f"mean_{name}", "margin": f"margin_{name}"}
        for name in COUNT_COLUMNS
    )
    return select_columns(
        explode_cases(moments, [*by, *factors, "n"], cases),
        *by,
        "user_type",
        *factors,
        "n",
        "mean",
        ci_low="mean - margin",
        ci_high="mean + margin",
    )


def _compute_trend_moments(cleaned: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute central moments of measure x and demand y per daypart, and pool them into an 'all' daypart."""
    measures = (
        {"measure": text(name), "x": expr} for name, expr in TREND_MEASURES.items()
    )
    points = explode_cases(
        with_calendar(cleaned), [*by, "daypart", *COUNT_COLUMNS], measures
    ).filter("x IS NOT NULL")
    x_aggs = {
        "n": "count(*)",
        "mean_x": "avg(x)",
        "var_x": "var_pop(x)",
        "min_x": "min(x)",
        "max_x": "max(x)",
    }
    y_aggs = {
        "mean_y": "avg({})",
        "var_y": "var_pop({})",
        "cov": "covar_pop(x, {})",
        "min_y": "min({})",
        "max_y": "max({})",
    }
    daypart_moments = aggregate(
        points,
        [*by, "measure", "daypart"],
        **x_aggs,
        **{
            f"{moment}_{name}": template.format(name)
            for name in COUNT_COLUMNS
            for moment, template in y_aggs.items()
        },
    )
    cases = (
        {
            "user_type": text(name),
            "daypart": daypart_expr,
            **{moment: f"{moment}_{name}" for moment in y_aggs},
        }
        for name in COUNT_COLUMNS
        for daypart_expr in ("daypart", "'all'")
    )
    group_keys = [*by, "user_type", "measure", "daypart"]
    over = f"OVER ({window(group_keys)})"
    daypart_moments = derive(
        explode_cases(daypart_moments, [*by, "measure", *x_aggs], cases),
        **{
            f"shift_{axis}": f"mean_{axis} - sum(n * mean_{axis}) {over} / sum(n) {over}"
            for axis in "xy"
        },
    )
    return aggregate(
        daypart_moments,
        group_keys,
        n="sum(n)",
        mean_x="sum(n * mean_x) / sum(n)",
        mean_y="sum(n * mean_y) / sum(n)",
        sxx="sum(n * (var_x + shift_x * shift_x))",
        syy="sum(n * (var_y + shift_y * shift_y))",
        sxy="sum(n * (cov + shift_x * shift_y))",
        min_x="min(min_x)",
        max_x="max(max_x)",
        y_varies="min(min_y) < max(max_y)",
    )


def _fit_trend_lines(cleaned: DataFrame, by: Sequence[str]) -> DataFrame:
    trends = derive(
        _compute_trend_moments(cleaned, by),
        slope="IF(min_x < max_x, IF(y_varies, try_divide(sxy, sxx), 0D), NULL)",
    )
    return derive(
        trends,
        intercept="mean_y - slope * mean_x",
        residual_variance="IF(slope IS NULL OR n <= 2, NULL, greatest(syy - slope * sxy, 0D) / (n - 2))",
    )


def fit_weather_trends(cleaned: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit a least-squares regression of demand on each weather measure, per daypart and overall ('all')."""
    return select_columns(
        _fit_trend_lines(cleaned, by),
        *by,
        "user_type",
        "measure",
        "daypart",
        "n",
        "slope",
        "intercept",
        r2="IF(y_varies, try_divide(slope * sxy, syy), NULL)",
        slope_se="sqrt(try_divide(residual_variance, sxx))",
    )


def compute_trend_bands(
    cleaned: DataFrame, by: Sequence[str], n_points: int = BAND_POINTS
) -> DataFrame:
    """Evaluate each :func:`fit_weather_trends` line at evenly spaced points over its measure's range.

    Includes a 95% confidence band based on Student's t. The band is null for a line fitted to only two rows,
    which has no residual degrees of freedom.
    """
    trends = derive(
        _fit_trend_lines(cleaned, by).filter("slope IS NOT NULL"),
        errors=student_t_95("n - 2"),
    )
    grid = select_columns(trends, "*", point=f"explode(sequence(0, {n_points - 1}))")
    grid = derive(grid, x=f"min_x + (max_x - min_x) * point / {n_points - 1}")
    grid = derive(
        grid,
        fitted="intercept + slope * x",
        margin="errors * sqrt(residual_variance * (1 / n + try_divide(pow(x - mean_x, 2), sxx)))",
    )
    group_keys = [*by, "user_type", "measure", "daypart"]
    return select_columns(
        grid,
        *group_keys,
        "point",
        "x",
        "fitted",
        ci_low="fitted - margin",
        ci_high="fitted + margin",
    )


def _with_log_demand(cleaned: DataFrame) -> DataFrame:
    return derive(
        with_calendar(cleaned),
        **{user.log: log_users(user.name) for user in USER_TYPES},
    )


def _slot_aggregates() -> dict[str, str]:
    return {
        f"{name}_{user.short}": f"{func}({user.log})"
        for user in USER_TYPES
        for name, func in _LOG_STATISTICS.items()
    }


def slot_log_demand(cleaned: DataFrame, layout: Layout) -> DataFrame:
    """Compute summary statistics of log demand per series, user type, weekday and hour."""
    slots = aggregate(
        _with_log_demand(cleaned),
        [*layout.keys, *SLOT_KEYS],
        n="count(*)",
        **_slot_aggregates(),
    )
    cases = (
        {
            "user_type": text(user.name),
            **{name: name for name in (*SLOT_KEYS, "n")},
            **{name: f"{name}_{user.short}" for name in _LOG_STATISTICS},
        }
        for user in USER_TYPES
    )
    return explode_cases(slots, layout.keys, cases)


def beside_slot_log_demand(cleaned: DataFrame, layout: Layout) -> DataFrame:
    """Return hourly log demand with the summary statistics for each row's series, weekday and hour."""
    log_demand = select_columns(
        _with_log_demand(cleaned),
        *layout.keys,
        "pos",
        "ts",
        *SLOT_KEYS,
        *(user.log for user in USER_TYPES),
    )
    cases = (
        {
            "user_type": text(user.name),
            "ts": "ts",
            "lg_users": user.log,
            **{name: f"{name}_{user.short}" for name in _LOG_STATISTICS},
        }
        for user in USER_TYPES
    )
    return explode_cases(
        layout.by(*SLOT_KEYS).attach(log_demand, **_slot_aggregates()),
        [*layout.keys, "pos"],
        cases,
    )


def volatility_trends(slots: DataFrame, layout: Layout) -> DataFrame:
    """Regress the slots' mean log demand on their standard deviation per daypart, weighted by row count."""
    group_keys = [*layout.keys, "user_type", "daypart"]
    over = f"OVER ({window(group_keys)})"
    slots = derive(slots.filter("lg_std IS NOT NULL"), daypart=daypart("hr"))
    slots = derive(
        slots,
        x=f"sum(n * lg_std) {over} / sum(n) {over}",
        y=f"sum(n * lg_mean) {over} / sum(n) {over}",
    )
    slope = f"""IF(max(lg_std) - min(lg_std) >= {EPSILON}D,
        sum(n * (lg_std - x) * (lg_mean - y)) / sum(n * (lg_std - x) * (lg_std - x)), NULL)"""
    intercept = f"max(y) - {slope} * max(x)"
    return aggregate(
        slots,
        group_keys,
        n_rows="sum(n)",
        n_slots="count(*)",
        slope=slope,
        intercept=intercept,
    )
