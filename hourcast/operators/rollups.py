"""Demand rollups: daily totals, city totals and hourly active users from a raw event log."""

from pyspark.sql import DataFrame

from hourcast.frames import aggregate, derive, select_columns
from hourcast.functions.calendar import date_of, hour_number, hour_start
from hourcast.functions.values import log_change
from hourcast.operators.cleaning import densify
from hourcast.operators.layout import Layout, repartition_by_group, window
from hourcast.operators.validation import group_hourly_series
from hourcast.schema import COUNT_COLUMNS, SEASONAL_PERIOD, USER_TYPES
from hourcast.sources.scratch import materialize


def daily_totals(cleaned: DataFrame, layout: Layout) -> DataFrame:
    """Compute daily totals per series, their logs (null for 0) and the log change from the previous available date."""
    daily = aggregate(
        derive(cleaned, rental_date=date_of("ts")),
        [*layout.keys, "rental_date"],
        n_rows="count(*)",
        **{name: f"sum({name})" for name in COUNT_COLUMNS},
        **{user.log: f"ln(sum({user.name}))" for user in USER_TYPES},
    )
    # With one row per date, the window partition size is bounded by the date range, regardless of report volume.
    window_spec = window(layout.keys, ["rental_date"])
    return derive(
        daily,
        **{
            user.label: f"{user.log} - lag({user.log}) OVER ({window_spec})"
            for user in USER_TYPES
        },
    )


def last_per_hour(cleaned: DataFrame, layout: Layout) -> DataFrame:
    """Deduplicate by series and hour, keeping the counts from the last report."""
    return aggregate(
        cleaned,
        [*layout.keys, "ts"],
        **{name: f"max_by({name}, pos)" for name in (*COUNT_COLUMNS, "is_filled")},
    )


def aggregate_city_hours(
    station_hours: DataFrame, cities: DataFrame, n_rows: int = 0
) -> DataFrame:
    """Sum station counts per city and hour, and join the city's name and market.

    The output can be as large as the input, so the shuffle is sized by ``n_rows``, the estimated input row count.
    """
    aggs = {
        "n_stations": "count(*)",
        "n_filled": "count_if(is_filled)",
        **{name: f"sum({name})" for name in COUNT_COLUMNS},
        "target": f"sum({' + '.join(COUNT_COLUMNS)})",
    }
    group_keys = ["city_id", "ts"]
    city_hours = aggregate(
        repartition_by_group(station_hours, group_keys, n_rows), group_keys, **aggs
    )
    return select_columns(
        city_hours.join(cities, "city_id", "left"),
        *group_keys,
        "city_name",
        "market",
        *aggs,
    )


def count_hourly_active_users(events: DataFrame) -> DataFrame:
    """Count distinct users per event type and hour, fill gaps with 0, and add the seasonal lag and log change."""
    events = derive(
        events.filter("ts IS NOT NULL AND event_type IS NOT NULL"),
        hour=hour_number("ts"),
    )
    hourly = aggregate(
        events, ["event_type", "hour"], active_users="count(DISTINCT user_id)"
    )
    hourly = materialize(
        select_columns(hourly, "event_type", "active_users", ts=hour_start("hour"))
    )

    def fill_gaps_and_add_lag(df: DataFrame, layout: Layout) -> DataFrame:
        df = layout.attach(densify(df, layout, ["active_users"]), first_ts="min(ts)")
        df = derive(
            df,
            pos=f"{hour_number('ts')} - {hour_number('first_ts')} + 1",
            active_users="coalesce(active_users, 0)",
        )
        return layout.lag(df, SEASONAL_PERIOD, users_lag="active_users")

    return select_columns(
        group_hourly_series(hourly, ["event_type"]).apply(fill_gaps_and_add_lag),
        "event_type",
        "ts AS hour_ts",
        "active_users",
        "is_gap",
        "users_lag",
        diff_lg_users=log_change("active_users", "users_lag"),
    )
