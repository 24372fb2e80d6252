"""Single-pass summary statistics using fixed-size, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hourcast.frames import aggregate, explode_cases, select_columns, text
from hourcast.functions.values import finite_or_null
from hourcast.operators.cleaning import clip_counts
from hourcast.operators.distributions import unpivot_user_types
from hourcast.operators.quantiles import QUARTILE_LEVELS, QUARTILES
from hourcast.operators.targets import SLOT_KEYS, with_calendar

# HyperLogLog with 2 ** 16 registers estimates distinct counts with a standard error of 0.4%.
_REGISTER_BITS = 16

_QUARTILE_COLUMNS = {
    name: f"quartiles[{index}]" for index, name in enumerate(QUARTILES)
}


def _approx_quartiles(value: str, rank_error: float) -> str:
    """Build the SQL for approximate quartiles, using half of ``rank_error`` to allow for error from sketch merges."""
    return f"percentile_approx({value}, {QUARTILE_LEVELS}, {round(2 / rank_error)})"


def sketch_profile(
    reports: DataFrame, by: Sequence[str], rank_error: float = 0.01
) -> DataFrame:
    """Compute the exact count and mean and approximate quartiles of demand per user type, weekday and hour."""
    values = unpivot_user_types(
        with_calendar(clip_counts(reports)), [*by, *SLOT_KEYS]
    ).filter("value IS NOT NULL")
    keys = [*by, "user_type", *SLOT_KEYS]
    stats = aggregate(
        values,
        keys,
        n="count(*)",
        mean="avg(value)",
        quartiles=_approx_quartiles("value", rank_error),
    )
    return select_columns(stats, *keys, "n", "mean", **_QUARTILE_COLUMNS)


def sketch_columns(
    rows: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute each column's exact count, min and max, and its approximate quartiles and distinct count."""
    agg_templates = {
        "n": "count({0})",
        "n_distinct": f"hll_sketch_estimate(hll_sketch_agg(nvl2({{0}}, xxhash64({{0}}), NULL), {_REGISTER_BITS}))",
        "min_value": "min({0})",
        "max_value": "max({0})",
        "quartiles": _approx_quartiles("{0}", rank_error),
    }
    stats = aggregate(
        select_columns(
            rows, **{name: finite_or_null(f"double({name})") for name in columns}
        ),
        [],
        **{
            f"{stat}_{name}": template.format(name)
            for name in columns
            for stat, template in agg_templates.items()
        },
    )
    cases = (
        {
            "column_name": text(name),
            **{stat: f"{stat}_{name}" for stat in agg_templates},
        }
        for name in columns
    )
    unpivoted = explode_cases(stats, [], cases)
    return select_columns(
        unpivoted,
        "column_name",
        "n",
        "n_distinct",
        "min_value",
        **_QUARTILE_COLUMNS,
        max_value="max_value",
    )
