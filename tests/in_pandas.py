"""Reference pandas implementation of cleaning, splitting and scaling, applied to one series at a time.

It shares no code with the Spark operators or their SQL equivalents.
"""

import re
from datetime import date, datetime, time
from functools import cache

import numpy as np
import pandas as pd

SERIES_KEYS = ["city_id", "station_id"]
MEASURE_COLUMNS = [
    "temperature",
    "feels_like_temperature",
    "relative_humidity",
    "windspeed",
    "psi",
]
COUNT_COLUMNS = ["guest_users", "registered_users"]
REPORT_COLUMNS = ["ts", "weather", *MEASURE_COLUMNS, *COUNT_COLUMNS]
SHORT_NAMES = {"guest_users": "gs", "registered_users": "reg"}

DAYPARTS = [
    "night",
    *["postmid"] * 5,
    *["morn"] * 5,
    *["aftern"] * 5,
    *["eve"] * 5,
    *["night"] * 3,
]


def _parse_timestamp(spelling: str | None, hr: float) -> datetime | None:
    if not isinstance(spelling, str) or not re.fullmatch(
        "[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8}", spelling
    ):
        return None
    try:
        return datetime.combine(date.fromisoformat(spelling), time(int(hr)))
    except ValueError:
        return None


def _repair_weather_label(label: str) -> str:
    canonical_labels = {
        "CLOUDY": "CLOUDY",
        "CLEAR": "CLEAR",
        "LIGHT SNOW/RAIN": "RAIN",
        "HEAVY SNOW/RAIN": "RAIN",
    }
    return next(
        (
            canonical
            for full_label, canonical in canonical_labels.items()
            if label.upper() in full_label
        ),
        label.upper(),
    )


def _sort_reports(reports: pd.DataFrame) -> pd.DataFrame:
    return reports.sort_values(REPORT_COLUMNS, na_position="first", ignore_index=True)


def _clip_counts(df: pd.DataFrame) -> pd.DataFrame:
    return df.assign(**df[COUNT_COLUMNS].clip(lower=0))


def _with_calendar(df: pd.DataFrame) -> pd.DataFrame:
    ts = df["ts"].dt
    return df.assign(
        hr=ts.hour,
        weekday=ts.weekday,
        month=ts.month,
        daypart=np.array(DAYPARTS)[ts.hour],
    )


def _clean(reports: pd.DataFrame) -> pd.DataFrame:
    df = _clip_counts(reports[REPORT_COLUMNS]).drop_duplicates()
    daily_counts = df["ts"].dt.date.value_counts()
    df = pd.DataFrame(
        {"ts": pd.date_range(df["ts"].min(), df["ts"].max(), freq="h")}
    ).merge(df, how="left")
    df["is_filled"] = ~df["ts"].isin(reports["ts"])
    df = (
        _sort_reports(df[~df["ts"].dt.date.isin(daily_counts[daily_counts < 22].index)])
        .ffill()
        .dropna()
    )
    return _with_calendar(
        df.assign(
            weather=df["weather"].map(_repair_weather_label), pos=np.arange(len(df)) + 1
        )
    )


def _fit_scaler(train_df: pd.DataFrame) -> pd.DataFrame:
    readings = train_df[[*MEASURE_COLUMNS, *COUNT_COLUMNS]].drop_duplicates()
    scale = readings.std(ddof=0).mask(readings.nunique() == 1, 1)
    return pd.DataFrame(
        {"n": readings.count(), "mean": readings.mean(), "scale": scale}
    )


def _scaled_profile(train_df: pd.DataFrame) -> pd.DataFrame:
    grouped = _with_calendar(_clip_counts(train_df)).groupby(["weekday", "hr"])
    statistics = {}
    for name, prefix in zip(COUNT_COLUMNS, ("guest", "register")):
        statistics |= {
            f"{prefix}_{func}": grouped[name].agg(func)
            for func in ("mean", "median", "std", "min", "max")
        }
        statistics |= {
            f"{prefix}_{percentile}th": grouped[name].quantile(percentile / 100)
            for percentile in (25, 75)
        }
    profile = pd.DataFrame(statistics)
    return (profile - profile.mean()) / profile.std(ddof=0).where(
        lambda std: std >= 1e-9
    )


def _features(split_df: pd.DataFrame, train_df: pd.DataFrame) -> pd.DataFrame:
    df, scaler, profile = (
        _clean(split_df),
        _fit_scaler(train_df),
        _scaled_profile(train_df),
    )
    df = df.join(profile, on=["weekday", "hr"]).fillna(dict.fromkeys(profile, 0))

    def standardize(name: str) -> pd.Series:
        return ((df[name] - scaler["mean"][name]) / scaler["scale"][name]).fillna(0)

    features = {name: standardize(name) for name in MEASURE_COLUMNS}
    features |= {
        "wind": (features["windspeed"] > 1e-9).astype(int),
        "target": df[COUNT_COLUMNS].sum(axis=1),
        "n": len(df),
    }
    for name, short_name in SHORT_NAMES.items():
        log_counts = np.log(df[name] + 0.1)
        features |= {
            f"lg_{short_name}_user": log_counts,
            f"diff_lg_{short_name}_user": log_counts.diff(24),
        }
        features |= {f"{short_name}_user_lag": standardize(name).shift(24)}
    factors = {
        "humd": features["relative_humidity"],
        "temp": features["temperature"],
        "weekend": 1 * (df["weekday"] >= 5),
    }
    for daypart in ("eve", "morn", "night", "postmid"):
        features |= {
            f"daypart_{daypart}_{name}": factor * (df["daypart"] == daypart)
            for name, factor in factors.items()
        }
    return df.assign(**features)


@cache
def raw_rows(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/rental_hours.parquet")


def _apply_per_series(data_dir: str, func) -> pd.DataFrame:
    """Call ``func`` with each series' sorted valid reports and train/test split index, and concatenate the results."""
    raw_df = raw_rows(data_dir)
    timestamps = pd.to_datetime(
        list(map(_parse_timestamp, raw_df["rental_date"], raw_df["hr"]))
    )
    valid_df = raw_df.assign(
        ts=timestamps, **raw_df[MEASURE_COLUMNS].where(np.isfinite)
    ).dropna(subset="ts")
    results = {
        key: func(_sort_reports(group), round(0.8 * len(group)))
        for key, group in valid_df.groupby(SERIES_KEYS)
    }
    return pd.concat(
        {key: df for key, df in results.items() if len(df)}, names=SERIES_KEYS
    ).reset_index(SERIES_KEYS)


@cache
def cleaned(data_dir: str) -> pd.DataFrame:
    return _apply_per_series(
        data_dir, lambda reports, split_index: _clean(reports)
    ).reset_index(drop=True)


def fit_scalers(data_dir: str) -> pd.DataFrame:
    return _apply_per_series(
        data_dir, lambda reports, split_index: _fit_scaler(reports[:split_index])
    ).reset_index(names="column_name")


@cache
def feature_table(data_dir: str) -> pd.DataFrame:
    """Return the train and test features and labels, with one-hot columns and each split's row count ``n``."""

    def featurize_splits(reports: pd.DataFrame, split_index: int) -> pd.DataFrame:
        splits = {
            "test": reports[max(split_index - 24, 0) :],
            "train": reports[:split_index],
        }
        parts = [
            _features(split_df, reports[:split_index]).assign(split=name)
            for name, split_df in splits.items()
        ]
        return pd.concat([part for part in parts if len(part)] or parts[:1])

    df = _apply_per_series(data_dir, featurize_splits).reset_index(drop=True)
    categorical_columns = {
        "hr": "hr",
        "weather": "weather",
        "day": "weekday",
        "month": "month",
        "daypart": "daypart",
    }
    one_hot = pd.DataFrame(
        {
            f"{prefix}_{level}": df[column] == level
            for prefix, column in categorical_columns.items()
            for level in sorted(df[column][df["split"] == "train"].unique())[1:]
        }
    )
    active_indicators = ["|".join(one_hot.columns[mask]) for mask in one_hot.to_numpy()]
    return pd.concat(
        [df.assign(indicators=active_indicators), one_hot.astype(float)], axis=1
    )
