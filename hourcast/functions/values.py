"""Functions for cleaning and transforming report values."""

from collections.abc import Mapping

from hourcast.frames import text

# Added to a count before taking its log, so that the result is finite for hours with zero users.
LOG_OFFSET = 0.1

# Maps full weather labels to their classes, in match order.
WEATHER_CLASSES = {
    "CLOUDY": "CLOUDY",
    "CLEAR": "CLEAR",
    "LIGHT SNOW/RAIN": "RAIN",
    "HEAVY SNOW/RAIN": "RAIN",
}

# Normal range of feels-like minus measured temperature, in degrees Fahrenheit.
NORMAL_GAP_RANGE = (-20, 40)

# Two forecasts of this size can be summed without overflowing a bigint.
_MAX_FORECAST = 2**61


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def clip_negative(count: str) -> str:
    """Clip negative counts to 0, preserving nulls."""
    return f"IF({count} < 0, 0, {count})"


def upper_case(label: str) -> str:
    """Uppercase a label using Unicode rules. Plain ``upper`` depends on the JVM locale for non-ASCII text."""
    unicode_upper = f"collate(upper(collate({label}, 'UNICODE')), 'UTF8_BINARY')"
    return f"IF(octet_length({label}) = length({label}), upper({label}), CAST(binary({unicode_upper}) AS STRING))"


def weather_class(label: str, classes: Mapping[str, str] = WEATHER_CLASSES) -> str:
    """Map an uppercase label to the class of the first full label containing it. Unmatched labels are unchanged."""
    cases = (
        f"WHEN contains({text(full_label)}, {label}) THEN {text(name)}"
        for full_label, name in classes.items()
    )
    return f"CASE {' '.join(cases)} ELSE {label} END"


def gap_class(gap: str) -> str:
    """Classify the gap between feels-like and measured temperature against ``NORMAL_GAP_RANGE``."""
    low, high = NORMAL_GAP_RANGE
    return f"IF({gap} < {low} OR {gap} > {high}, 'high_diff', 'low_diff')"


def wind_flag(speed: str, threshold: float = 0.0) -> str:
    """Return 1 if the wind speed exceeds ``threshold``, otherwise 0."""
    return f"IF({speed} > {threshold}D, 1, 0)"


def log_users(count: str) -> str:
    """Return log demand: the natural log of the user count plus ``LOG_OFFSET``."""
    return f"ln({count} + {LOG_OFFSET}D)"


def log_change(count: str, lagged_count: str) -> str:
    """Return the change in log demand since ``lagged_count``. This is the models' training label."""
    return f"({log_users(count)} - {log_users(lagged_count)})"


def apply_log_change(lagged_count: str, change: str) -> str:
    """Convert a log change back to a non-negative integer count; the inverse of :func:`log_change`.

    The expression raises an error if the change is not finite or the count would exceed ``_MAX_FORECAST``.
    """
    users = f"rint(({lagged_count} + {LOG_OFFSET}D) * exp({change}) - {LOG_OFFSET}D)"
    return f"""CASE WHEN {lagged_count} IS NULL OR {change} IS NULL THEN NULL
        WHEN {change} > double('-inf') AND {users} <= {_MAX_FORECAST}D THEN CAST(greatest({users}, 0D) AS BIGINT)
        ELSE raise_error('A predicted log change of ' || string({change}) || ' leads to no user count') END"""
