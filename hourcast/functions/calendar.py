"""Date and time functions. Timestamps are local and timezone-naive, so the session time zone has no effect."""

from hourcast.frames import text

# Inclusive hour range of each daypart. The remaining hours are night.
DAYPART_HOURS = {
    "postmid": (1, 5),
    "morn": (6, 10),
    "aftern": (11, 15),
    "eve": (16, 20),
}


def parse_date(date_str: str) -> str:
    """Strictly parse a yyyy-MM-dd or yyyyMMdd date. Return null for other formats and invalid dates."""
    iso_date = f"concat_ws('-', substr({date_str}, 1, 4), substr({date_str}, 5, 2), substr({date_str}, 7, 2))"
    return rf"""try_cast(CASE
        WHEN {date_str} RLIKE r'\A(?!0000)\d\d\d\d-\d\d-\d\d\z' THEN {date_str}
        WHEN {date_str} RLIKE r'\A(?!0000)\d{{8}}\z' THEN {iso_date}
    END AS DATE)"""


def date_of(ts: str) -> str:
    """Return the calendar date of a timestamp."""
    return f"CAST({ts} AS DATE)"


def day_number(ts: str) -> str:
    """Convert a date or timestamp to days since the Unix epoch."""
    return f"unix_date({date_of(ts)})"


def hour_number(ts: str) -> str:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return f"({day_number(ts)} * 24L + hour({ts}))"


def hour_start(epoch_hour: str) -> str:
    """Return the start timestamp of an epoch hour; the inverse of :func:`hour_number`."""
    return add_hours("TIMESTAMP_NTZ '1970-01-01 00:00:00'", epoch_hour)


def add_hours(ts: str, hours: str) -> str:
    """Add a whole number of hours to a timestamp."""
    return f"({ts} + ({hours}) * INTERVAL '1' HOUR)"


def daypart(hour: str) -> str:
    """Map an hour from 0 to 23 to its daypart."""
    cases = (
        f"WHEN {hour} BETWEEN {first} AND {last} THEN {text(name)}"
        for name, (first, last) in DAYPART_HOURS.items()
    )
    return f"CASE {' '.join(cases)} ELSE 'night' END"


def weekend_flag(weekday: str) -> str:
    """Return 1 for Saturday and Sunday, otherwise 0. Monday is weekday 0."""
    return f"CAST({weekday} >= 5 AS INT)"
