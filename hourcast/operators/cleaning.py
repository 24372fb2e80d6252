"""Clean hourly reports: clip negative counts, deduplicate, fill gaps and nulls, and normalize weather labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from hourcast.frames import aggregate, derive, select_columns
from hourcast.functions.calendar import hour_start
from hourcast.functions.values import (
    WEATHER_CLASSES,
    clip_negative,
    upper_case,
    weather_class,
)
from hourcast.operators.layout import Layout
from hourcast.schema import (
    COUNT_COLUMNS,
    DAY_REPORT_ORDER,
    REPORT_ORDER,
    SERIES_KEYS,
    VALUE_COLUMNS,
)

# Dates with fewer distinct reports than this are too sparse to fill and are dropped.
MIN_DAILY_REPORTS = 22

_HOUR = "day * 24L + hour(ts)"


def clip_counts(rows: DataFrame) -> DataFrame:
    """Clip negative user counts to 0."""
    return derive(rows, **{name: clip_negative(name) for name in COUNT_COLUMNS})


def normalize_weather_labels(
    rows: DataFrame, classes: Mapping[str, str] = WEATHER_CLASSES
) -> DataFrame:
    """Map mixed-case and truncated weather labels to their class. Unknown labels are only upper-cased."""
    return derive(
        derive(rows, weather=upper_case("weather")),
        weather=weather_class("weather", classes),
    )


def deduplicate_reports(
    reports: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return one row per distinct report, with its occurrence count in ``copies``."""
    copies = "sum(copies)" if "copies" in reports.columns else "count(*)"
    return aggregate(reports, [*keys, *REPORT_ORDER], copies=copies)


def distinct_reports(
    reports: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Clip counts, then deduplicate, so reports that differ only in a negative count are treated as duplicates."""
    return deduplicate_reports(clip_counts(reports), keys)


def densify(
    rows: DataFrame, layout: Layout, values: Sequence[str] = VALUE_COLUMNS
) -> DataFrame:
    """Insert a row of nulls, flagged ``is_gap``, for each missing hour within a deduplicated series."""
    rows = derive(rows, hour=_HOUR)
    rows = layout.look_back(
        rows, ["day", "ts", *values], latest={"previous_hour": "hour"}
    )
    rows = layout.repeat(rows, "slot", "least(previous_hour + 1, hour)", "hour")
    return select_columns(
        rows,
        *layout.keys,
        ts=f"IF(slot = hour, ts, {hour_start('slot')})",
        **{name: f"IF(slot = hour, {name}, NULL)" for name in values},
        is_gap="slot < hour",
    )


def plan_repairs(
    reports: DataFrame, layout: Layout, min_daily_reports: int = MIN_DAILY_REPORTS
) -> DataFrame:
    """Build the cleaning plan for each distinct report and the missing hours immediately before it.

    Missing hours can only be forward-filled, so gaps are counted here and expanded into rows later.
    This avoids a join with a time grid and lets all steps share one sort. The added columns are:

    * ``day``, ``hour``, ``previous_hour``: numeric time indices of the report and the previous one;
    * ``is_sparse``: whether the report's date is dropped for having too few reports;
    * ``last_<value>``, ``last_<value>_hour``: the value to forward-fill and the hour it was reported;
    * ``gap_from``, ``n_absent``: the start and length of the preceding gap, excluding dropped dates;
    * ``n_filled``: ``n_absent`` if all value columns can be forward-filled, otherwise 0;
    * ``is_kept``: whether the report itself is retained.
    """
    daily_layout = layout.by("day")
    rows = derive(distinct_reports(reports, daily_layout.keys), hour=_HOUR)
    rows = daily_layout.attach(
        rows.sortWithinPartitions(*layout.keys, *DAY_REPORT_ORDER), day_rows="count(*)"
    )
    rows = derive(rows, is_sparse=f"day_rows < {min_daily_reports}")
    rows = layout.look_back(
        rows,
        DAY_REPORT_ORDER,
        latest={
            "previous_hour": "hour",
            "gap_from": "IF(is_sparse, (day + 1) * 24L, hour + 1)",
            **{
                f"last_{name}": f"IF(is_sparse, NULL, {name})" for name in VALUE_COLUMNS
            },
            **{
                f"last_{name}_hour": f"IF(is_sparse OR {name} IS NULL, NULL, hour)"
                for name in VALUE_COLUMNS
            },
        },
    )
    n_absent = "greatest(IF(is_sparse, day * 24L, hour) - gap_from, 0)"
    can_forward_fill = " AND ".join(
        f"last_{name} IS NOT NULL" for name in VALUE_COLUMNS
    )
    is_complete = " AND ".join(
        f"coalesce({name}, last_{name}) IS NOT NULL" for name in VALUE_COLUMNS
    )
    return derive(
        rows,
        n_absent=n_absent,
        n_filled=f"IF({can_forward_fill}, {n_absent}, 0)",
        is_kept=f"NOT is_sparse AND {is_complete}",
    )


def apply_repairs(plan: DataFrame, layout: Layout) -> DataFrame:
    """Expand the output of :func:`plan_repairs` into cleaned rows with a 1-based row number, ``pos``.

    ``is_filled`` flags inserted hours, and ``is_intact`` flags reports with no forward-filled values.
    """
    rows = derive(plan, n_rows="n_filled + int(is_kept)").filter("n_rows > 0")
    rows = layout.look_back(rows, DAY_REPORT_ORDER, sums={"n_earlier": "n_rows"})
    rows = derive(
        layout.repeat(rows, "offset", "0L", "n_rows - 1"), is_filled="offset < n_filled"
    )
    cleaned = select_columns(
        rows,
        *layout.keys,
        pos="n_earlier + offset + 1",
        ts=f"IF(is_filled, {hour_start('gap_from + offset')}, ts)",
        **{
            name: f"IF(is_filled OR {name} IS NULL, last_{name}, {name})"
            for name in VALUE_COLUMNS
        },
        is_filled="is_filled",
        is_intact=" AND ".join(
            ["NOT is_filled", *(f"{name} IS NOT NULL" for name in VALUE_COLUMNS)]
        ),
    )
    return normalize_weather_labels(cleaned)


def clean_hours(
    reports: DataFrame, layout: Layout, min_daily_reports: int = MIN_DAILY_REPORTS
) -> DataFrame:
    """Clean each series: clip counts, deduplicate, drop sparse dates, forward-fill and normalize labels.

    Conflicting reports for the same hour are all kept. Dates with no reports are filled, not dropped, and
    values are forward-filled across dropped dates. Leading rows with unfillable nulls are dropped.
    """
    return apply_repairs(plan_repairs(reports, layout, min_daily_reports), layout).drop(
        "is_intact"
    )
