"""A small edge-case dataset. All rows are synthetic, including the corrupt ones."""

import math
import random
from pathlib import Path

from hourcast.schema import (
    COUNT_COLUMNS,
    MEASURE_COLUMNS,
    VALUE_COLUMNS,
    WEATHER_SCHEMA,
)
from tests.support import at_hour, make_message, report, write_tables

WEATHER_LABELS = [
    "clear",
    "Clear",
    "lear",
    "cloudy",
    "CL",
    "",
    "snow",
    "Heavy Snow/Rain",
]
WEATHER_LABELS += ["fog", " fog", "小雨", "a|'b'\\", "9", "10"]
BAD_DATES = [
    None,
    "",
    "2023-02-29",
    "20240431",
    "2024-1-05",
    "2024-01-05\n",
    " 2024-01-05",
    "0000-01-01",
    "２０２４０１０５",
]

# Hours from the start of the data to the night daylight saving time begins in New York.
DST_CHANGE_HOUR = 69 * 24


def _make_noisy_report(rng: random.Random, hour: int, **overrides) -> dict:
    row = report(
        hour,
        weather=rng.choice(WEATHER_LABELS),
        temperature=round(rng.uniform(20, 100), 1),
        feels_like_temperature=round(rng.uniform(0, 130), 1),
        relative_humidity=float(rng.randrange(100)),
        windspeed=rng.choice([0.0, 3.5, 12.25]),
        psi=float(rng.randrange(50)),
        guest_users=rng.randrange(-3, 40),
        registered_users=rng.choice([rng.randrange(-2, 300)] * 30 + [5000]),
    )
    if rng.random() < 0.15:
        row[rng.choice(VALUE_COLUMNS)] = None
    if rng.random() < 0.05:
        row[rng.choice(MEASURE_COLUMNS)] = rng.choice([math.nan, math.inf, -math.inf])
    if rng.random() < 0.2:
        row["rental_date"] = row["rental_date"].replace("-", "")
    return row | overrides


def _make_history(rng: random.Random) -> list[dict]:
    rows = []
    for station, (city, start) in enumerate(
        [(1, 0), (1, DST_CHANGE_HOUR - 96), (2, 7), (2, -54 * 8766 - 48)], start=1
    ):
        for day, n_hours in enumerate(
            [23, 24, 22, 21, 0, 0, 24, 3, 5, 24, 0, 10, *[24] * 9, 23, 24, 22]
        ):
            for hour in rng.sample(range(24), n_hours):
                n_versions = 1 + (rng.random() < 0.04)
                for _ in range(n_versions):
                    rows.append(
                        _make_noisy_report(
                            rng,
                            start + 24 * day + hour,
                            city_id=city,
                            station_id=station,
                        )
                    )
    rows += [dict(row) for row in rng.sample(rows, 80)]
    # One station has a single report, one has only null psi values, and one starts reporting psi late.
    rows += [report(5, city_id=3, station_id=1)]
    rows += [
        _make_noisy_report(rng, hour, city_id=4, station_id=5, psi=None)
        for hour in range(60)
    ]
    rows += [
        _make_noisy_report(
            rng, hour, city_id=2, station_id=6, psi=None if hour < 330 else 7.0
        )
        for hour in range(408)
    ]
    # One has constant values and no guests, and one has many duplicates spanning the train/test split.
    constant_values = {"temperature": 0.1, "guest_users": 0, "registered_users": 7}
    rows += [
        report(hour, city_id=5, station_id=7, **constant_values) for hour in range(264)
    ]
    rows += [
        report(hour, city_id=6, station_id=8) for hour in [*range(72), *[60] * 400]
    ]
    # Skewed key: one station has hundreds of distinct reports for the same hour.
    rows += [
        _make_noisy_report(rng, hour, city_id=6, station_id=9)
        for hour in [*range(48), *[30] * 300]
    ]
    rows += [
        report(1, city_id=city, rental_date=bad_date)
        for bad_date in BAD_DATES
        for city in (1, 7)
    ]
    rows += [report(1, hr=hr) for hr in (None, -1, 24, 2**31 - 1)]
    rng.shuffle(rows)
    return rows


def _make_feed(rng: random.Random) -> list[dict]:
    station_hours = [
        (1, 1, hour)
        for hour in [*range(72, 100), *range(576, 700), *range(760, 830)]
        if rng.random() < 0.95
    ]
    station_hours += [(8, 10, hour) for hour in range(600, 720)] + [
        (6, 8, 60),
        (6, 9, 30),
    ]
    station_hours += rng.choices(station_hours, k=60)
    rows = [
        make_message(
            message_id,
            900 + rng.randrange(3),
            hour,
            **_make_noisy_report(rng, hour, city_id=city, station_id=station)
        )
        for message_id, (city, station, hour) in enumerate(station_hours)
    ]
    rows += [
        make_message(-1, 900, 1, hr=24),
        make_message(-2, 901, 1, rental_date=None),
    ] * 2
    rows += rng.choices(rows, k=40)
    rng.shuffle(rows)
    return rows


def _make_forecasts(rng: random.Random) -> list[dict]:
    forecast_hours = [
        (issue_hour, hour)
        for issue_hour in (480, 500, 563, 563, 575, 587)
        for hour in range(issue_hour + 1, issue_hour + 37)
    ]
    rows = [
        {
            "forecast_id": forecast_id,
            "city_id": 1,
            "station_id": rng.choice([1, 1, 99]),
            "issued_at": at_hour(issue_hour),
            "target_ts": at_hour(hour),
            **{
                name: value
                for name, value in _make_noisy_report(rng, hour).items()
                if name in WEATHER_SCHEMA
            },
        }
        for forecast_id, (issue_hour, hour) in enumerate(forecast_hours)
    ]
    rows += rng.choices(rows, k=20)
    rng.shuffle(rows)
    return rows


def _make_events(rng: random.Random) -> list[dict]:
    return [
        {
            "ts": rng.choice(
                [at_hour(DST_CHANGE_HOUR + rng.uniform(-150, 150))] * 9 + [None]
            ),
            "user_id": rng.choice([1, 2, 3, None]),
            "event_type": rng.choice(["view", "View", "", None]),
        }
        for _ in range(600)
    ]


def make_fast_grids(alphas: tuple[float, ...] = (0.001, 0.1)) -> list[dict]:
    """Build hyperparameter grid rows for models that train quickly."""
    search_space = {
        "lassor": {"alpha": alphas},
        "rfr": {"n_estimators": [3], "max_depth": [2, 3]},
        "xgbr": {"n_estimators": [2], "max_depth": [2], "learning_rate": [0.5, 0.1]},
    }
    return [
        {
            "user_type": user_type,
            "model_name": model_name,
            "param_name": param_name,
            "candidates": values,
        }
        for user_type in COUNT_COLUMNS
        for model_name, grid in search_space.items()
        for param_name, values in grid.items()
    ]


def write_edge_case_tables(data_dir: Path) -> str:
    rng = random.Random(7)
    cities = [
        {"city_id": city, "city_name": "Twin", "market": market}
        for city, market in [(1, None), (2, "east")]
    ]
    return write_tables(
        data_dir,
        rental_hours=_make_history(rng),
        rental_feed=_make_feed(rng),
        weather_forecasts=_make_forecasts(rng),
        events=_make_events(rng),
        cities=cities,
        search_grids=make_fast_grids(),
    )
