"""Training labels and calendar features."""

from pyspark.sql import DataFrame

from hourcast.frames import derive
from hourcast.functions.calendar import date_of, daypart, weekend_flag
from hourcast.functions.values import log_change, log_users
from hourcast.operators.cleaning import clean_hours
from hourcast.operators.layout import Layout
from hourcast.schema import COUNT_COLUMNS, SEASONAL_PERIOD, USER_TYPES

SLOT_KEYS = ("weekday", "hr")

LABEL_COLUMNS = (
    *COUNT_COLUMNS,
    "target",
    "lg_reg_user",
    "lg_gs_user",
    "diff_lg_reg_user",
    "diff_lg_gs_user",
)


def with_calendar(rows: DataFrame) -> DataFrame:
    """Add the date, hour, weekday (Monday = 0), month, daypart and weekend flag derived from ``ts``."""
    rows = derive(
        rows,
        rental_date=date_of("ts"),
        hr="hour(ts)",
        weekday="weekday(ts)",
        month="month(ts)",
    )
    return derive(rows, daypart=daypart("hr"), weekend=weekend_flag("weekday"))


def with_labels(lagged: DataFrame) -> DataFrame:
    """Add the label columns derived from each row's counts and lags."""
    return derive(
        lagged,
        target=" + ".join(COUNT_COLUMNS),
        **{user.log: log_users(user.name) for user in USER_TYPES},
        **{user.label: log_change(user.name, user.lag) for user in USER_TYPES},
    )


def with_targets(cleaned: DataFrame, layout: Layout) -> DataFrame:
    """Add total demand, log demand, seasonal lags of the counts and the seasonal difference of log demand.

    Demand trends upwards over the years but its day-over-day change does not, so the models are
    trained on that change. Lag offsets are measured in rows, not clock hours.
    """
    lagged = layout.lag(
        cleaned,
        SEASONAL_PERIOD,
        **{user.lag: user.name for user in USER_TYPES},
        lag_ts="ts",
    )
    return derive(with_labels(lagged), is_warmup=f"pos <= {SEASONAL_PERIOD}")


def clean_splits(split: DataFrame, layout: Layout) -> DataFrame:
    """Clean each series' training and test splits separately to prevent data leakage."""
    return clean_hours(split, layout.by("split"))


def label_sides(split: DataFrame, layout: Layout) -> DataFrame:
    """Clean and label each series' training and test splits separately."""
    return with_targets(clean_splits(split, layout), layout.by("split"))
