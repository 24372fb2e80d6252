"""Detect dates with anomalous demand for their weekday."""

from pyspark.sql import DataFrame

from hourcast.frames import aggregate, derive, select_columns
from hourcast.functions.calendar import date_of
from hourcast.functions.numeric import EPSILON
from hourcast.functions.values import LOG_OFFSET
from hourcast.operators.distributions import unpivot_user_types
from hourcast.operators.layout import Layout, window
from hourcast.operators.quantiles import IQR_MULTIPLIER
from hourcast.schema import COUNT_COLUMNS, SEASONAL_PERIOD

# Number of weeks to compare on either side of a date, and the minimum number of complete same-weekday dates in them.
NEIGHBOUR_WEEKS = 4
MIN_NEIGHBOURS = 2


def usual_totals(station_hours: DataFrame, layout: Layout) -> DataFrame:
    """Return daily totals per series and user type, with the median total for that weekday in nearby weeks.

    Only complete dates are used: all hours must be present, and at least one must be reported rather than filled.
    """
    days = aggregate(
        derive(station_hours, rental_date=date_of("ts")),
        [*layout.keys, "rental_date"],
        is_full=f"count(*) = {SEASONAL_PERIOD} AND NOT every(is_filled)",
        **{name: f"sum({name})" for name in COUNT_COLUMNS},
    )
    totals = unpivot_user_types(days.filter("is_full"), [*layout.keys, "rental_date"])
    # With one row per date, window size is bounded by the date range rather than the number of reports.
    weekday_window = window(
        [*layout.keys, "user_type", "weekday(rental_date)"], ["unix_date(rental_date)"]
    )
    radius_days = 7 * NEIGHBOUR_WEEKS
    earlier, later = (
        f"collect_list(double(value)) OVER ({weekday_window} RANGE BETWEEN {frame})"
        for frame in (
            f"{radius_days} PRECEDING AND 1 PRECEDING",
            f"1 FOLLOWING AND {radius_days} FOLLOWING",
        )
    )
    with_neighbours = derive(totals, near=f"sort_array({earlier} || {later})").filter(
        f"size(near) >= {MIN_NEIGHBOURS}"
    )
    median = "(near[(size(near) - 1) div 2] + near[size(near) div 2]) / 2"
    return select_columns(
        with_neighbours,
        *layout.keys,
        "rental_date",
        "user_type",
        total="value",
        usual_total=median,
    )


def flag_anomalous_city_days(station_days: DataFrame) -> DataFrame:
    """Aggregate :func:`usual_totals` by city and flag dates whose log ``lift`` is outside the IQR fences."""
    days = aggregate(
        station_days,
        ["city_id", "rental_date", "user_type"],
        n_stations="count(*)",
        users="sum(total)",
        usual_users="sum(usual_total)",
    )
    days = derive(
        days, lift=f"ln((users + {LOG_OFFSET}D) / (usual_users + {LOG_OFFSET}D))"
    )
    with_quartiles = derive(
        days,
        box=f"percentile(lift, array(0.25D, 0.75D)) OVER ({window(['city_id', 'user_type'])})",
    )
    margin = f"{IQR_MULTIPLIER}D * (box[1] - box[0]) + {EPSILON}D"
    return select_columns(
        with_quartiles,
        *days.columns,
        is_unusual=f"greatest(box[0] - lift, lift - box[1]) > {margin}",
    )
