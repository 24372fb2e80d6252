"""Compute summary statistics, histograms, density estimates and box plot statistics."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from hourcast.frames import (
    aggregate,
    repartition_for_compute,
    derive,
    explode_cases,
    select_columns,
    text,
)
from hourcast.functions.numeric import EPSILON, bin_index
from hourcast.functions.values import (
    clip_negative,
    finite_or_null,
    gap_class,
    log_users,
)
from hourcast.operators.joins import lookup
from hourcast.operators.layout import Groups, Layout
from hourcast.operators.quantiles import box_statistics, fences, summarize, count_values
from hourcast.operators.targets import with_calendar
from hourcast.schema import COUNT_COLUMNS, SERIES_KEYS
from hourcast.sources.scratch import materialize

MAX_DEMAND_BINS = 50
WEATHER_BINS = 10
DENSITY_POINTS = 100

# How far a density curve extends beyond the data range, in bandwidths.
_DENSITY_MARGIN = 3

PAIRED_MEASURES = (
    "temperature",
    "feels_like_temperature",
    "relative_humidity",
    "windspeed",
    "gap",
)


def unpivot_user_types(rows: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot the count columns into ``user_type`` and ``value``."""
    return explode_cases(
        rows,
        id_columns,
        ({"user_type": text(name), "value": name} for name in COUNT_COLUMNS),
    )


def unpivot_columns(
    rows: DataFrame, id_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value``, replacing non-finite values with null."""
    return explode_cases(
        rows,
        id_columns,
        (
            {"column_name": text(name), "value": finite_or_null(f"double({name})")}
            for name in columns
        ),
    )


def describe(rows: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles per group and column."""
    return count_values(unpivot_columns(rows, by, columns), [*by, "column_name"]).apply(
        summarize
    )


def count_demand_values(raw: DataFrame, by: Sequence[str]) -> Groups:
    """Count clipped demand values per user type in two forms: 'count' (nulls dropped) and 'log' (nulls as 0)."""
    counts = derive(unpivot_user_types(raw, by), value=clip_negative("value"))
    counts = aggregate(counts, [*by, "user_type", "value"], weight="count(*)")
    forms = [
        {"form": "'count'", "value": "double(value)"},
        {"form": "'log'", "value": f"coalesce({log_users('value')}, 0D)"},
    ]
    value_counts = explode_cases(counts, [*by, "user_type", "weight"], forms).filter(
        "value IS NOT NULL"
    )
    return Groups.of(materialize(value_counts), [*by, "user_type", "form"])


def _histogram(tallies: DataFrame, layout: Layout, ranges: DataFrame) -> DataFrame:
    """Count each group's values in ``bins`` equal-width bins from ``low`` to ``high``, including empty bins."""
    rows = derive(
        layout.lookup(tallies, ranges), bin=bin_index("value", "low", "high", "bins")
    )
    keys = [*layout.keys, "low", "high", "bins"]
    bin_counts = aggregate(rows, [*keys, "bin"], n="sum(weight)")
    count_maps = aggregate(
        bin_counts, keys, counts="map_from_entries(collect_list(struct(bin, n)))"
    )
    return select_columns(
        select_columns(count_maps, "*", bin="explode(sequence(0, bins - 1))"),
        *layout.keys,
        "bin",
        bin_low="low + bin * (high - low) / bins",
        bin_high="low + (bin + 1) * (high - low) / bins",
        n_rows="coalesce(try_element_at(counts, bin), 0)",
    )


def fixed_histogram(
    tallies: DataFrame, layout: Layout, bins: int = WEATHER_BINS
) -> DataFrame:
    """Compute a histogram with a fixed number of bins. Groups with a constant value get a single bin."""
    ranges = aggregate(
        tallies,
        layout.keys,
        low="min(value)",
        high="max(value)",
        bins=f"IF(min(value) = max(value), 1, {bins})",
    )
    return _histogram(tallies, layout, ranges)


def adaptive_histogram(
    tallies: DataFrame, layout: Layout, max_bins: int = MAX_DEMAND_BINS
) -> DataFrame:
    """Compute a histogram using the Freedman-Diaconis rule for bin width."""
    bins = """CASE WHEN min_value = max_value THEN 1 WHEN q1 = q3 THEN floor(sqrt(n))
        ELSE ceil((max_value - min_value) / (2 * (q3 - q1) / pow(n, 1D / 3))) END"""
    ranges = derive(summarize(tallies, layout), bins=f"int(least({bins}, {max_bins}))")
    return _histogram(
        tallies,
        layout,
        select_columns(ranges, *layout.keys, "bins", low="min_value", high="max_value"),
    )


def kernel_density(
    tallies: DataFrame, layout: Layout, points: int = DENSITY_POINTS
) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth, evaluating the kernel once per distinct value and grid point."""
    kde_params = summarize(tallies, layout).filter(
        f"max_value - min_value > {EPSILON}D"
    )
    kde_params = select_columns(
        derive(kde_params, bandwidth="std * pow(n, -0.2D)"),
        *layout.keys,
        "n",
        "bandwidth",
        start=f"min_value - {_DENSITY_MARGIN} * bandwidth",
        width=f"max_value - min_value + {2 * _DENSITY_MARGIN} * bandwidth",
    )
    rows = layout.lookup(tallies, kde_params).filter("bandwidth > 0")
    rows = repartition_for_compute(
        derive(rows, shard=f"pmod(xxhash64(value), {layout.max_blocks})"),
        [*layout.keys, "shard"],
    )
    rows = select_columns(rows, "*", point=f"explode(sequence(0, {points - 1}))")
    rows = derive(rows, x=f"start + width * point / {points - 1}")
    return aggregate(
        derive(rows, z="(x - value) / bandwidth"),
        [*layout.keys, "point"],
        x="max(x)",
        density="sum(weight * exp(-0.5D * z * z)) / (max(n) * max(bandwidth) * sqrt(2 * pi()))",
        bandwidth="max(bandwidth)",
    )


def demand_boxes(cleaned: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute box plot statistics of each user type's demand by month, weekday and hour."""
    dimensions = (
        {"dimension": text(name), "level": name} for name in ("month", "weekday", "hr")
    )
    rows = explode_cases(with_calendar(cleaned), [*by, *COUNT_COLUMNS], dimensions)
    values = unpivot_user_types(rows, [*by, "dimension", "level"])
    return count_values(values, [*by, "user_type", "dimension", "level"]).apply(
        box_statistics
    )


def temperature_boxes(cleaned: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute box plot statistics of temperature by weather and by month."""
    dimensions = (
        {"dimension": text(name), "level": f"string({name})"}
        for name in ("weather", "month")
    )
    values = explode_cases(
        with_calendar(cleaned), [*by, "temperature AS value"], dimensions
    )
    return count_values(values, [*by, "dimension", "level"]).apply(box_statistics)


def temperature_bins(cleaned: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute a ten-bin temperature histogram."""
    return count_values(select_columns(cleaned, *by, value="temperature"), by).apply(
        fixed_histogram
    )


def find_outlier_hours(cleaned: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return cleaned hours whose demand is outside the IQR fences for their group and hour of day."""
    id_columns = [*SERIES_KEYS, "pos", "ts", "is_filled"]
    values = unpivot_user_types(
        materialize(select_columns(cleaned, *id_columns, *COUNT_COLUMNS)),
        [*id_columns, "hour(ts) AS hr"],
    )
    keys = [*by, "user_type", "hr"]
    bounds = materialize(
        select_columns(
            count_values(values, keys).apply(fences), *keys, "fence_low", "fence_high"
        )
    )
    return select_columns(
        lookup(values, bounds, keys, "inner").filter(
            "value < fence_low OR value > fence_high"
        ),
        *SERIES_KEYS,
        "pos",
        "user_type",
        "ts",
        users="value",
        side="IF(value < fence_low, 'low', 'high')",
        fence="IF(value < fence_low, fence_low, fence_high)",
        is_filled="is_filled",
    )


def with_feels_like_gap(cleaned: DataFrame) -> DataFrame:
    """Add ``gap`` (feels-like minus measured temperature) and its ``gap_class``."""
    return derive(
        derive(cleaned, gap="feels_like_temperature - temperature"),
        gap_class=gap_class("gap"),
    )


def summarize_feels_like_gaps(cleaned: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summarize weather by feels-like gap class, to compare hours with extreme gaps against the rest."""
    return aggregate(
        with_feels_like_gap(cleaned),
        [*by, "gap_class"],
        n_rows="count(*)",
        min_gap="min(gap)",
        max_gap="max(gap)",
        mean_temperature="avg(temperature)",
        mean_humidity="avg(relative_humidity)",
        mean_windspeed="avg(windspeed)",
    )


def estimate_measure_densities(cleaned: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate the marginal density of each paired weather measure per feels-like gap class."""
    values = unpivot_columns(
        with_feels_like_gap(cleaned), [*by, "gap_class"], PAIRED_MEASURES
    )
    densities = count_values(values, [*by, "gap_class", "column_name"]).apply(
        kernel_density
    )
    return densities.withColumnRenamed("column_name", "measure")


def compute_pairwise_histograms(
    cleaned: DataFrame, by: Sequence[str], bins: int = WEATHER_BINS
) -> DataFrame:
    """Compute a 2D histogram for each pair of weather measures, per feels-like gap class."""
    weather = materialize(
        select_columns(with_feels_like_gap(cleaned), *by, "gap_class", *PAIRED_MEASURES)
    )
    ranges = aggregate(
        weather,
        by,
        **{f"low_{name}": f"min({name})" for name in PAIRED_MEASURES},
        **{f"high_{name}": f"max({name})" for name in PAIRED_MEASURES},
    )
    binned = derive(
        lookup(weather, materialize(ranges), by, "inner"),
        **{
            name: bin_index(name, f"low_{name}", f"high_{name}", bins)
            for name in PAIRED_MEASURES
        },
    )
    # Pre-aggregate by joint bin to avoid exploding every hourly row into ten pairs.
    joint_counts = aggregate(binned, [*by, "gap_class", *PAIRED_MEASURES], n="count(*)")
    pairs = (
        {"measure_x": text(x), "measure_y": text(y), "bin_x": x, "bin_y": y}
        for x, y in combinations(PAIRED_MEASURES, 2)
    )
    return aggregate(
        explode_cases(joint_counts, [*by, "gap_class", "n"], pairs),
        [*by, "gap_class", "measure_x", "measure_y", "bin_x", "bin_y"],
        n_rows="sum(n)",
    )
