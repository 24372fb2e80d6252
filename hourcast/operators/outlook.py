"""Build model inputs for hours that have only forecast weather."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hourcast.frames import aggregate, derive, select_columns
from hourcast.functions.calendar import add_hours
from hourcast.functions.values import finite_or_null
from hourcast.operators.cleaning import normalize_weather_labels
from hourcast.operators.joins import lookup
from hourcast.operators.layout import Layout, window
from hourcast.schema import (
    MEASURE_COLUMNS,
    SEASONAL_PERIOD,
    SERIES_KEYS,
    USER_TYPES,
    WEATHER_SCHEMA,
)

LAG_COLUMNS = tuple(user_type.lag for user_type in USER_TYPES)


def next_hours(cleaned: DataFrame, layout: Layout) -> DataFrame:
    """Generate one seasonal period of forecast steps after each series' ``origin``, its last cleaned hour.

    Each step has its ``ts``, the counts lagged by one period of rows, and the last observed weather as
    ``last_<column>``. Series shorter than one period produce no steps.
    """
    last_period = layout.attach(cleaned, n="count(*)").filter(
        f"n >= {SEASONAL_PERIOD} AND pos > n - {SEASONAL_PERIOD}"
    )
    over_latest_first = f"OVER ({window(layout.keys, ['pos DESC'])})"
    steps = select_columns(
        last_period,
        *layout.keys,
        step=f"int(pos - n + {SEASONAL_PERIOD})",
        origin=f"first(ts) {over_latest_first}",
        **{user_type.lag: user_type.name for user_type in USER_TYPES},
        **{
            f"last_{name}": f"first({name}) {over_latest_first}"
            for name in WEATHER_SCHEMA
        },
    )
    return derive(steps, ts=add_hours("origin", "step"))


def get_latest_forecasts(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently issued forecast per group, breaking ties between amendments by highest ID."""
    latest_forecasts = aggregate(
        forecasts,
        keys,
        newest=f"max(struct(issued_at, forecast_id, {', '.join(WEATHER_SCHEMA)}))",
    )
    return select_columns(latest_forecasts, *keys, "newest.*")


def _clean_forecasts(forecasts: DataFrame) -> DataFrame:
    return normalize_weather_labels(
        derive(forecasts, **{name: finite_or_null(name) for name in MEASURE_COLUMNS})
    )


def get_forecasts_as_of(
    hourly_df: DataFrame, forecasts: DataFrame, position_col: str, cutoff_expr: str
) -> DataFrame:
    """Return the latest forecast as of ``cutoff_expr`` for each series and ``position_col`` in ``hourly_df``.

    Weather labels are normalized, and non-finite measures are replaced with null.
    """
    target_hours = select_columns(
        hourly_df, *SERIES_KEYS, position_col, target_ts="ts", deadline=cutoff_expr
    )
    available_forecasts = forecasts.join(
        target_hours, [*SERIES_KEYS, "target_ts"]
    ).filter("issued_at <= deadline")
    return _clean_forecasts(
        get_latest_forecasts(available_forecasts, [*SERIES_KEYS, position_col])
    )


def with_forecast_weather(steps: DataFrame, step_forecasts: DataFrame) -> DataFrame:
    """Join forecast weather to each step, forward-filling missing values from earlier steps or the origin."""
    over_steps = f"OVER ({window(SERIES_KEYS, ['step'])})"
    return select_columns(
        steps.join(step_forecasts, [*SERIES_KEYS, "step"], "left"),
        *SERIES_KEYS,
        "step",
        "ts",
        "forecast_id",
        **{
            name: f"coalesce(last({name}, true) {over_steps}, last_{name})"
            for name in WEATHER_SCHEMA
        },
        **{name: name for name in LAG_COLUMNS},
    )


def build_forecast_inputs(steps: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Add to each step the weather forecast that was available as of its origin."""
    return with_forecast_weather(
        steps, get_forecasts_as_of(steps, forecasts, "step", "origin")
    )


def with_day_ahead_weather(hourly_df: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Inner-join each hour to its latest weather forecast issued at least a day ahead.

    Later forecasts, and hours outside their series' forecast range, are filtered out before the single timestamp join.
    """
    day_ahead_forecasts = forecasts.withColumnRenamed("target_ts", "ts").filter(
        f"issued_at <= {add_hours('ts', f'-{SEASONAL_PERIOD}')}"
    )
    forecast_ranges = aggregate(
        day_ahead_forecasts, SERIES_KEYS, first_target="min(ts)", last_target="max(ts)"
    )
    hours_in_range = select_columns(
        lookup(hourly_df, forecast_ranges, SERIES_KEYS).filter(
            "ts BETWEEN first_target AND last_target"
        ),
        *hourly_df.columns,
    )
    return hours_in_range.join(
        _clean_forecasts(
            get_latest_forecasts(day_ahead_forecasts, [*SERIES_KEYS, "ts"])
        ),
        [*SERIES_KEYS, "ts"],
    )
