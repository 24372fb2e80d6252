"""Tests comparing statistics with hand-computed values and NumPy reference implementations."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from hourcast.frames import create_local_df
from hourcast.operators.bootstrap import bootstrap_means
from hourcast.operators.layout import SingleTaskLayout
from hourcast.operators.quantiles import (
    QUARTILES,
    box_statistics,
    summarize,
    count_values,
)
from hourcast.operators.relationships import compute_trend_bands
from hourcast.operators.scoring import METRICS, rank_models
from hourcast.queries import exploration
from hourcast.schema import COUNT_COLUMNS, NUMERIC_COLUMNS, REPORT_SCHEMA, SERIES_KEYS
from hourcast.settings import MAX_GROUP_ROWS
from tests.support import (
    START,
    assert_same_rows,
    column,
    read_rows,
    to_records,
    report,
    run_sql,
    setting,
)

SINGLE_TASK_LAYOUT = SingleTaskLayout(("key",))
SEQUENCE_KEYS = (*SERIES_KEYS, "user_type", "form")


def make_sequences_df(spark, **values):
    rows = (
        {"key": key, "pos": pos, "value": x}
        for key, xs in values.items()
        for pos, x in enumerate(xs, start=1)
    )
    return create_local_df(
        spark, rows, {"key": "string", "pos": "bigint", "value": "double"}
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quartiles_are_interpolated(spark):
    (row,) = to_records(
        count_values(make_sequences_df(spark, a=[10, 2, None, 4, 1]), ["key"]).apply(
            summarize
        )
    )
    assert [row[name] for name in ("n", "mean", "std", *QUARTILES)] == pytest.approx(
        [4, 4.25, 4.031129, 1.75, 3, 5.5]
    )


def test_box_plot_whiskers_exclude_outliers(spark):
    (row,) = to_records(
        count_values(make_sequences_df(spark, a=[1, 2, 3, 4, 100]), ["key"]).apply(
            box_statistics
        )
    )
    assert [
        row[name] for name in ("whisker_low", *QUARTILES, "whisker_high", "n_outliers")
    ] == [1, 2, 3, 4, 4, 1]


def test_rank_models_breaks_near_ties_by_name(spark):
    r2_by_model = {"a": None, "b": 0.7, "c": 0.7 + 1e-12, "d": 0.9}
    schema = {
        "user_type": "string",
        "model": "string",
        **dict.fromkeys(METRICS, "double"),
    }
    scores_df = create_local_df(
        spark,
        (
            {"user_type": "all", "model": model, "r2": r2}
            for model, r2 in r2_by_model.items()
        ),
        schema,
    )
    assert column(rank_models(scores_df, ["user_type"]), "model", "model_rank") == [
        "d",
        "b",
        "c",
        "a",
    ]


def unit_root_by_least_squares(values: list[float]) -> dict:
    """Run a naive augmented Dickey-Fuller test, fitting one regression per lag order."""
    x, n = np.array(values, float), len(values)
    diffs = np.diff(x)
    max_lag = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)

    def fit_ols(lags: int, start: int):
        lagged = [diffs[start - k : len(diffs) - k] for k in range(1, lags + 1)]
        design = np.column_stack([np.ones(n - 1 - start), x[start:-1], *lagged])
        coefs, _, rank, _ = np.linalg.lstsq(design, diffs[start:], rcond=1e-10)
        return design, coefs, rank, np.sum((diffs[start:] - design @ coefs) ** 2)

    if (
        n < 4
        or fit_ols(max_lag, max_lag)[2] < max_lag + 2
        or fit_ols(max_lag, max_lag)[3] < 1e-20
    ):
        return {"n": n, "lags": None, "n_obs": None, "statistic": None}
    n_common_obs = n - 1 - max_lag
    lags = min(
        range(max_lag + 1),
        key=lambda p: n_common_obs * math.log(fit_ols(p, max_lag)[3] / n_common_obs)
        + 2 * p,
    )
    design, coefs, _, sse = fit_ols(lags, lags)
    std_error = math.sqrt(sse / (len(design) - lags - 2)) * np.linalg.norm(
        np.linalg.pinv(design)[1]
    )
    return {
        "n": n,
        "lags": lags,
        "n_obs": len(design),
        "statistic": coefs[1] / std_error,
    }


def assert_quartiles_within(row: dict, values: list, rank_error: float) -> None:
    sorted_values, n = np.sort(values), len(values)
    for name, p in QUARTILES.items():
        min_rank = np.searchsorted(sorted_values, row[name]) + 1
        max_rank = np.searchsorted(sorted_values, row[name], "right")
        assert (
            min_rank <= max_rank
            and min_rank - rank_error * n - 1 <= p * n <= max_rank + rank_error * n + 1
        )


def test_approx_describe_columns_is_within_error_bounds(spark, data_dir):
    raw_rows = read_rows(data_dir, "rental_hours")
    rows = to_records(exploration.approx_describe_columns(spark, data_dir))
    assert {row["column_name"] for row in rows} == set(NUMERIC_COLUMNS)
    for row in rows:
        values = [
            x
            for raw_row in raw_rows
            if (x := raw_row[row["column_name"]]) is not None and math.isfinite(x)
        ]
        assert (row["n"], row["min_value"], row["max_value"]) == (
            len(values),
            min(values),
            max(values),
        )
        assert row["n_distinct"] == pytest.approx(len(set(values)), rel=0.05)
        assert_quartiles_within(row, values, 0.001)


def test_approx_city_profile_is_within_error_bound(spark, data_dir):
    groups = defaultdict(list)
    for row in run_sql(data_dir, "valid_reports").to_pylist():
        for name in COUNT_COLUMNS:
            if row[name] is not None:
                groups[
                    row["city_id"], name, row["ts"].weekday(), row["ts"].hour
                ].append(max(row[name], 0))
    for row in to_records(exploration.approx_city_profile(spark, data_dir)):
        values = groups.pop(
            (row["city_id"], row["user_type"], row["weekday"], row["hr"])
        )
        assert (row["n"], row["mean"]) == (len(values), pytest.approx(np.mean(values)))
        assert_quartiles_within(row, values, 0.01)
    assert not groups


def student_t_by_integration(degrees_of_freedom: int) -> float:
    angles = np.linspace(0, np.pi / 2, 2_000_001)
    cumulative_mass = np.cumsum(
        np.cos((angles[1:] + angles[:-1]) / 2) ** (degrees_of_freedom - 1)
    )
    return math.sqrt(degrees_of_freedom) * math.tan(
        np.interp(0.95, cumulative_mass / cumulative_mass[-1], angles[1:])
    )


def test_trend_bands_match_ols_fit_and_student_t_intervals(spark):
    rng = np.random.default_rng(3)
    sizes = [1, 2, 3, 7, 12, 13, 400]
    points = {n: (rng.uniform(30, 90, n), rng.integers(0, 500, n)) for n in sizes}
    rows = [
        report(0, ts=START, city_id=n, temperature=x, guest_users=y)
        for n in sizes
        for x, y in zip(*points[n])
    ]
    bands = compute_trend_bands(
        create_local_df(spark, rows, REPORT_SCHEMA), ["city_id"]
    ).toPandas()
    bands = bands.query(
        "user_type == 'guest_users' and measure == 'temperature' and daypart == 'all'"
    )
    assert bands.groupby("city_id").size().to_dict() == dict.fromkeys(sizes[1:], 21)
    for n, line in bands.sort_values("point").groupby("city_id"):
        x, y = points[n]
        design = np.vander(x, 2)
        grid_design = np.vander(np.linspace(x.min(), x.max(), 21), 2)
        coefs = np.linalg.lstsq(design, y)[0]
        leverage = np.einsum(
            "ij,jk,ik->i", grid_design, np.linalg.inv(design.T @ design), grid_design
        )
        t_factor = (
            student_t_by_integration(n - 2) / math.sqrt(n - 2) if n > 2 else math.nan
        )
        np.testing.assert_allclose(line["fitted"], grid_design @ coefs)
        for margin in (
            line["ci_high"] - line["fitted"],
            line["fitted"] - line["ci_low"],
        ):
            np.testing.assert_allclose(
                margin,
                t_factor * np.linalg.norm(y - design @ coefs) * leverage**0.5,
                rtol=1e-5,
            )


@pytest.mark.parametrize("shard_values", [1000, 10], ids=["whole", "sharded"])
def test_bootstrap_intervals_approximate_reference_and_are_independent_of_order_and_layout(
    spark, shard_values
):
    rng = np.random.default_rng(2)
    cases = {
        "skewed": rng.lognormal(3, 1.2, 600).round().tolist(),
        "rare event": [0.0] * 59 + [50.0],
        "two values": [0.0, 1.0] * 40,
        "constant": [7.0] * 30,
        "single": [3.0],
    }
    shuffled = {
        key: random.Random(1).sample(values, len(values))
        for key, values in reversed(cases.items())
    }
    rows = to_records(
        count_values(make_sequences_df(spark, **cases), ["key"]).apply(
            bootstrap_means, shard_values=shard_values
        )
    )
    with setting(spark, MAX_GROUP_ROWS, 40):
        rerun_rows = to_records(
            count_values(make_sequences_df(spark, **shuffled), ["key"]).apply(
                bootstrap_means, shard_values=shard_values
            )
        )
    assert_same_rows(rows, rerun_rows, tolerance=0)
    assert len(rows) == len(cases)
    for row in rows:
        values = cases[row["key"]]
        reference = np.percentile(
            rng.choice(values, (20_000, len(values))).mean(axis=1), [0.5, 6, 94, 99.5]
        )
        assert (row["n"], row["mean"]) == (len(values), pytest.approx(np.mean(values)))
        assert (
            reference[0] <= row["ci_low"] <= reference[1]
            and reference[2] <= row["ci_high"] <= reference[3]
        )
