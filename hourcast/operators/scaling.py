"""Statistics fitted on each series' training rows: the scaler and the weekly demand profile."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hourcast.frames import aggregate, derive, explode_cases, select_columns, text
from hourcast.functions.numeric import EPSILON
from hourcast.operators.cleaning import clip_counts
from hourcast.operators.layout import Layout, window
from hourcast.operators.quantiles import summarize_columns
from hourcast.operators.splits import IS_TRAIN
from hourcast.operators.targets import SLOT_KEYS, with_calendar
from hourcast.schema import COUNT_COLUMNS, MEASURE_COLUMNS, SERIES_KEYS, USER_TYPES

FITTED_COLUMNS = (*MEASURE_COLUMNS, *COUNT_COLUMNS)

# Maps each standardised input to the column whose statistics are used to scale it.
SCALE_SOURCE_COLUMNS = {
    **{name: name for name in MEASURE_COLUMNS},
    **{user.lag: user.name for user in USER_TYPES},
}

# Maps each profile column suffix to the statistic's name in a distribution summary.
_STATISTICS = {
    "mean": "mean",
    "median": "median",
    "std": "std",
    "min": "min_value",
    "max": "max_value",
    "25th": "q1",
    "75th": "q3",
}
PROFILE_COLUMNS = tuple(
    f"{user.profile_prefix}_{suffix}" for user in USER_TYPES for suffix in _STATISTICS
)

_SLOT_INDEX = "weekday * 24 + hr"


def fit_scales(split: DataFrame, layout: Layout) -> DataFrame:
    """Compute the mean and population standard deviation per series and column, over distinct training readings."""
    readings = select_columns(
        split.filter(IS_TRAIN), *layout.keys, *FITTED_COLUMNS
    ).distinct()
    fitted = aggregate(
        readings,
        layout.keys,
        **{f"n_{name}": f"count({name})" for name in FITTED_COLUMNS},
        **{f"mean_{name}": f"avg({name})" for name in FITTED_COLUMNS},
        **{
            f"scale_{name}": f"IF(min({name}) = max({name}), 1D, stddev_pop({name}))"
            for name in FITTED_COLUMNS
        },
    )
    cases = (
        {
            "column_name": text(name),
            "n": f"n_{name}",
            "mean": f"mean_{name}",
            "scale": f"scale_{name}",
        }
        for name in FITTED_COLUMNS
    )
    return explode_cases(fitted, layout.keys, cases)


def pack_scales(scales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot to one row per series, with the mean and scale of every fitted column."""
    return aggregate(
        scales,
        keys,
        **{
            f"{statistic}_{name}": f"max(IF(column_name = {text(name)}, {statistic}, NULL))"
            for name in FITTED_COLUMNS
            for statistic in ("mean", "scale")
        },
    )


def apply_scales(rows: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Select ``keep_columns`` and the scaled inputs. ``rows`` must include the columns from :func:`pack_scales`."""
    scaled_exprs = {
        f"scaled_{name}": f"IF({name} IS NULL, NULL, coalesce(try_divide({name} - mean_{source}, scale_{source}), 0D))"
        for name, source in SCALE_SOURCE_COLUMNS.items()
    }
    return select_columns(rows, *keep_columns, **scaled_exprs)


def with_scaled_inputs(rows: DataFrame, layout: Layout, scales: DataFrame) -> DataFrame:
    """Add ``scaled_<input>`` for the measures and lags. An input with no training values scales to 0."""
    return apply_scales(
        layout.lookup(rows, pack_scales(scales, layout.keys)), rows.columns
    )


def fit_profile(split: DataFrame, layout: Layout) -> DataFrame:
    """Compute seven summary statistics of each user type's training demand, per series, weekday and hour."""
    train = with_calendar(clip_counts(split.filter(IS_TRAIN)))
    # ``first_pos`` keeps the rows distinct, so that a blocked layout can partition them evenly.
    reports = layout.repeat(
        select_columns(
            train, *layout.keys, *SLOT_KEYS, *COUNT_COLUMNS, "first_pos", "copies"
        ),
        "copy",
        "1L",
        "copies",
    )
    statistics = {
        f"{user.profile_prefix}_{suffix}": f"{user.name}_{statistic}"
        for user in USER_TYPES
        for suffix, statistic in _STATISTICS.items()
    }
    return select_columns(
        summarize_columns(reports, layout.by(*SLOT_KEYS), COUNT_COLUMNS),
        *layout.keys,
        *SLOT_KEYS,
        "n_rows",
        **statistics,
    )


def scale_profile(profile: DataFrame) -> DataFrame:
    """Standardise each statistic across its series' weekday-hour slots (at most 168). Nulls become 0."""
    over = f"OVER ({window(SERIES_KEYS)})"
    with_moments = derive(
        profile,
        **{f"centre_{name}": f"avg({name}) {over}" for name in PROFILE_COLUMNS},
        **{f"spread_{name}": f"stddev_pop({name}) {over}" for name in PROFILE_COLUMNS},
    )
    scaled_exprs = {
        name: f"IF({name} IS NULL OR spread_{name} < {EPSILON}D, 0D, ({name} - centre_{name}) / spread_{name})"
        for name in PROFILE_COLUMNS
    }
    return select_columns(with_moments, *SERIES_KEYS, *SLOT_KEYS, **scaled_exprs)


def pack_profile(profile: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack the profile into one row per series, with a ``week`` array of per-slot statistics."""
    packed = aggregate(
        profile,
        keys,
        slots=f"map_from_entries(collect_list(struct({_SLOT_INDEX}, array({', '.join(PROFILE_COLUMNS)}))))",
    )
    # Bind the map to a lambda argument so it is built once. Otherwise Catalyst would rebuild it for every slot.
    week_expr = "transform(array(slots), built -> transform(sequence(0, 167), slot -> try_element_at(built, slot)))[0]"
    return select_columns(packed, *keys, week=week_expr)


def apply_profile(rows: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Select ``keep_columns`` and the slot statistics. ``rows`` must include ``week`` from :func:`pack_profile`."""
    with_statistics = select_columns(
        rows, *keep_columns, statistics=f"week[{_SLOT_INDEX}]"
    )
    statistics = {
        name: f"coalesce(statistics[{index}], 0D)"
        for index, name in enumerate(PROFILE_COLUMNS)
    }
    return select_columns(with_statistics, *keep_columns, **statistics)


def with_profile(rows: DataFrame, layout: Layout, profile: DataFrame) -> DataFrame:
    """Add the profile statistics for each row's weekday and hour, defaulting to 0 for unseen slots.

    A series' profile is packed into one row, so the join reuses the existing partitioning by series.
    """
    return apply_profile(
        layout.lookup(rows, pack_profile(profile, layout.keys)), rows.columns
    )
