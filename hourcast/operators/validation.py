"""Parse timestamps from raw rows, and separate out the rows with a missing or invalid date or hour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hourcast.frames import aggregate, derive, select_columns
from hourcast.functions.calendar import day_number, hour_start, parse_date
from hourcast.functions.values import finite_or_null
from hourcast.operators.layout import BlockedLayout, Groups
from hourcast.schema import (
    MEASURE_COLUMNS,
    RAW_SCHEMA,
    SERIES_KEYS,
    SOURCE_SCHEMA,
    VALUE_COLUMNS,
    enforce_schema,
)
from hourcast.settings import max_group_rows

FINITE_VALUES = {
    name: finite_or_null(name) if name in MEASURE_COLUMNS else name
    for name in VALUE_COLUMNS
}

_SPAN_DAYS = "(max(day) - min(day) + 1)"


def validate_rows(raw: DataFrame) -> DataFrame:
    """Add each raw row's validation status (``verdict``) and, for valid rows, its timestamp (``ts``)."""
    enforce_schema(raw, RAW_SCHEMA, "The raw table")
    # Parse the date inside a generator so it is evaluated once. Otherwise Catalyst would inline it in every filter.
    return select_columns(
        select_columns(
            raw, "*", day=f"explode(array({day_number(parse_date('rental_date'))}))"
        ),
        "* EXCEPT (day)",
        ts=hour_start("day * 24L + IF(hr >= 0 AND hr <= 23, hr, NULL)"),
        verdict="""CASE WHEN rental_date IS NULL THEN 'missing_date' WHEN day IS NULL THEN 'bad_date'
            WHEN hr IS NULL THEN 'missing_hr' WHEN hr < 0 OR hr > 23 THEN 'bad_hr' ELSE 'valid' END""",
    )


def valid_reports(raw: DataFrame) -> DataFrame:
    """Return the valid rows, replacing date and hour with ``ts`` and non-finite measures with null."""
    key_columns = (name for name in raw.columns if name not in SOURCE_SCHEMA)
    return select_columns(
        validate_rows(raw).filter("verdict = 'valid'"),
        *key_columns,
        "ts",
        **FINITE_VALUES,
    )


def get_invalid_rows(raw: DataFrame) -> DataFrame:
    """Return the rows that fail date or hour validation, unchanged, with their ``verdict``."""
    return validate_rows(raw).filter("verdict != 'valid'").drop("ts")


def count_verdicts(raw: DataFrame) -> DataFrame:
    """Count rows per series and ``verdict``, with the time range of the valid rows."""
    return aggregate(
        validate_rows(raw),
        [*SERIES_KEYS, "verdict"],
        n_rows="count(*)",
        first_ts="min(ts)",
        last_ts="max(ts)",
    )


def _dates_fit_single_task(report_days: DataFrame, keys: Sequence[str]) -> bool:
    """Check that each date's reports fit in one task, even after filling the longest possible preceding gap."""
    daily_counts = aggregate(
        report_days.filter("day IS NOT NULL"), [*keys, "day"], n="count(*)"
    )
    sizes = aggregate(
        daily_counts, keys, slice_rows=f"max(n) + 24L * ({_SPAN_DAYS} - count(*) + 2)"
    )
    return sizes.filter(
        f"slice_rows > {max_group_rows(report_days.sparkSession)}"
    ).isEmpty()


def _choose_series_layout(
    reports: DataFrame,
    keys: Sequence[str],
    report_days: DataFrame,
    shuffle_by: Sequence[str] = (),
) -> Groups:
    """Choose each series' layout from its estimated size.

    Sizes come from ``report_days``, which must hold the keys and ``day`` of at least the rows in ``reports``.
    """
    series = Groups.of(
        reports,
        keys,
        aggregate(report_days, keys, group_rows=f"count(day) + 24L * {_SPAN_DAYS}"),
        shuffle_by,
    )
    *regular_parts, (df, layout) = series.map(derive, day=day_number("ts")).parts
    if isinstance(layout, BlockedLayout) and _dates_fit_single_task(
        layout.own(report_days), keys
    ):
        df, layout = layout.slice(df, "day")
    unshuffled = (
        None
        if series.unshuffled is None
        else derive(series.unshuffled, day=day_number("ts"))
    )
    return Groups((*regular_parts, (df, layout)), series.n_rows, unshuffled)


def group_hourly_series(
    reports: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> Groups:
    """Partition reports by series, accounting for the rows that gap filling can add.

    Adds a ``day`` column with each row's day number. Oversized series are split by day where possible.
    If a ``series_shard`` column assigns the series to small shards, each shard stays in one task.
    """
    shard_keys = ["series_shard"] if "series_shard" in reports.columns else []
    return _choose_series_layout(
        reports,
        [*shard_keys, *keys],
        select_columns(reports, *shard_keys, *keys, day=day_number("ts")),
        shard_keys,
    )


def group_valid_series(raw: DataFrame) -> Groups:
    """Partition a raw table's valid rows by series, as in :func:`group_hourly_series`.

    A cheaper, lenient date parse is sufficient for estimating series sizes.
    """
    looks_like_iso_date = "octet_length(rental_date) = 10 AND rental_date >= '0001'"
    date_expr = f"IF({looks_like_iso_date}, try_cast(rental_date AS DATE), {parse_date('rental_date')})"
    return _choose_series_layout(
        valid_reports(raw),
        SERIES_KEYS,
        select_columns(raw, *SERIES_KEYS, day=day_number(date_expr)),
    )
