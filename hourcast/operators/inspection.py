"""Pull out raw reports for a person to look at."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hourcast.frames import aggregate, derive, explode_cases, select_columns, text
from hourcast.functions.calendar import add_hours, date_of
from hourcast.operators.audits import count_daily_reports
from hourcast.operators.cleaning import deduplicate_reports
from hourcast.operators.layout import Groups, Layout, window
from hourcast.schema import (
    COUNT_COLUMNS,
    DAY_REPORT_ORDER,
    REPORT_ORDER,
    SERIES_KEYS,
    VALUE_COLUMNS,
)
from hourcast.sources.scratch import materialize


def paginate_reports(reports: DataFrame, offset: int, size: int) -> DataFrame:
    """Positions ``offset + 1`` to ``offset + size`` of each city's reports in time order.

    Counts per date show which dates the page lies on, and only those are sorted, so a deep page
    costs no more than the first.
    """
    end = offset + size
    reports = derive(reports, day=date_of("ts"))
    days = aggregate(reports, ["city_id", "day"], n="count(*)")
    days = derive(days, before=f"sum(n) OVER ({window(['city_id'], ['day'])}) - n")
    days = days.filter(f"before < {end} AND before + n > {offset}")
    # Once stored, the few dates have a known size, so the reports are filtered without a shuffle.
    days = materialize(
        select_columns(
            days, "city_id", "day", skipped=f"min(before) OVER ({window(['city_id'])})"
        )
    )
    candidates = materialize(
        deduplicate_reports(
            reports.join(days, ["city_id", "day"]), [*SERIES_KEYS, "skipped"]
        )
    )

    def cut_page(rows: DataFrame, layout: Layout) -> DataFrame:
        rows = layout.look_back(
            rows, ["ts", "station_id", *VALUE_COLUMNS], sums={"before": "copies"}
        )
        rows = derive(
            rows,
            first_pos=f"greatest(skipped + before, {offset}) + 1",
            last_pos=f"least(skipped + before + copies, {end})",
        )
        rows = layout.repeat(
            rows.filter("first_pos <= last_pos"), "pos", "first_pos", "last_pos"
        )
        return select_columns(rows, "city_id", "pos", "station_id", *REPORT_ORDER)

    return Groups.of(candidates, ["city_id"]).apply(cut_page)


def extreme_days(reports: DataFrame, layout: Layout) -> DataFrame:
    """All reports of each series' 'fullest' and 'thinnest' date, numbered in time order."""
    chosen = aggregate(
        count_daily_reports(reports, layout),
        layout.keys,
        fullest="min_by(rental_date, struct(-raw_rows, rental_date))",
        thinnest="min_by(rental_date, struct(distinct_rows, rental_date))",
    )
    kinds = ({"kind": text(kind), "chosen": kind} for kind in ("fullest", "thinnest"))
    rows = explode_cases(
        layout.lookup(reports, chosen), [*layout.keys, *DAY_REPORT_ORDER], kinds
    ).filter("day = unix_date(chosen)")
    rows = deduplicate_reports(rows, [*layout.keys, "kind", "day"])
    rows = layout.by("kind").look_back(
        rows, DAY_REPORT_ORDER, sums={"before": "copies"}
    )
    return select_columns(
        layout.repeat(rows, "pos", "before + 1", "before + copies"),
        *layout.keys,
        "kind",
        "pos",
        *REPORT_ORDER,
    )


def find_negative_counts_with_context(
    reports: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Hours whose least count is negative, beside the least counts of the hours before and after."""
    suspects = select_columns(
        reports.filter(" OR ".join(f"{name} < 0" for name in COUNT_COLUMNS)),
        *keys,
        centre="ts",
    ).distinct()
    wanted = derive(
        select_columns(suspects, "*", shift="explode(array(-1, 0, 1))"),
        ts=add_hours("centre", "shift"),
    )
    counts = ({"user_type": text(name), "count": name} for name in COUNT_COLUMNS)
    hours = aggregate(
        reports, [*keys, "ts"], **{name: f"min({name})" for name in COUNT_COLUMNS}
    )
    nearby = explode_cases(
        hours.join(wanted, [*keys, "ts"]), [*keys, "centre AS ts", "shift"], counts
    )
    shifts = {"users": 0, "users_before": -1, "users_after": 1}
    context = {
        name: f"min(IF(shift = {shift}, count, NULL))" for name, shift in shifts.items()
    }
    return aggregate(nearby, [*keys, "user_type", "ts"], **context).filter("users < 0")
