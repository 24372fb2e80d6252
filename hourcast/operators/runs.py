"""Pack runs of consecutive hourly rows into one row each, with the statistics needed to compute their features.

Raw readings have low cardinality across all series, so Parquet stores each in about a byte. Scaled readings and
profile statistics vary by series, and take several times as much space when stored for every hour.
"""

from pyspark.sql import DataFrame

from hourcast.frames import aggregate, break_codegen_stage, derive, select_columns
from hourcast.operators.encoding import SeriesStatistics
from hourcast.operators.layout import Layout
from hourcast.operators.scaling import (
    apply_profile,
    apply_scales,
    pack_profile,
    pack_scales,
)
from hourcast.operators.targets import with_calendar
from hourcast.schema import SEASONAL_PERIOD, REPORT_ORDER, USER_TYPES

_RUN_HOURS = 20_000


def pack_runs(
    labelled: DataFrame, layout: Layout, statistics: SeriesStatistics
) -> DataFrame:
    """Collect each split's hourly timestamps and values into arrays, with one row per run.

    ``first_pos`` is the run's start position and ``n_rows`` is the split's total row count. Lags are stored
    only for a run's first seasonal period, since the rest can be derived from the run's own counts.
    """
    lag_columns = [user.lag for user in USER_TYPES]
    collected = aggregate(
        derive(labelled, run=f"(pos - 1) div {_RUN_HOURS}"),
        [*layout.keys, "split", "run"],
        first_pos="min(pos)",
        n_hours="int(count(*))",
        hours=f"sort_array(collect_list(struct(pos, {', '.join([*REPORT_ORDER, *lag_columns])})))",
    )
    runs = select_columns(
        collected,
        "* EXCEPT (run, hours)",
        **{name: f"hours.{name}" for name in REPORT_ORDER},
        **{name: f"slice(hours.{name}, 1, {SEASONAL_PERIOD})" for name in lag_columns},
    )
    runs = layout.by("split").attach(runs, n_rows="sum(n_hours)")
    runs = layout.lookup(runs, pack_scales(statistics.scales, layout.keys))
    return layout.lookup(runs, pack_profile(statistics.profile, layout.keys))


def unpack_runs(runs: DataFrame) -> DataFrame:
    """Explode runs into hourly rows with calendar, scaled and profile features, without a join or shuffle."""
    hourly = derive(
        select_columns(runs, "*", place="explode(sequence(0, n_hours - 1))"),
        pos="first_pos + place",
        **{name: f"{name}[place]" for name in REPORT_ORDER},
        **{
            user.lag: f"IF(place < {SEASONAL_PERIOD}, {user.lag}[place], {user.name}[place - {SEASONAL_PERIOD}])"
            for user in USER_TYPES
        },
    )
    hourly = with_calendar(hourly)
    scaled = apply_scales(hourly, hourly.columns)
    return break_codegen_stage(apply_profile(scaled, scaled.drop("week").columns))
