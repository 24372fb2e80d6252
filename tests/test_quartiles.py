"""Tests that quartiles of many small groups match Spark's ``percentile`` without its per-group overhead."""

import numpy as np

from hourcast.frames import aggregate, create_local_df, select_columns
from hourcast.operators.layout import SingleTaskLayout
from hourcast.operators.quantiles import QUARTILES, summarize_columns


def test_single_task_quartiles_match_percentile_without_calling_it(spark, capsys):
    rng = np.random.default_rng(5)
    records = [
        {"key": size, "x": x}
        for size in range(14)
        for x in [None, *rng.integers(-3, 9, size).tolist()]
    ]
    df = create_local_df(spark, records, {"key": "int", "x": "bigint"})
    actual = select_columns(
        summarize_columns(df, SingleTaskLayout(("key",)), ["x"]),
        "key",
        **{name: f"x_{name}" for name in QUARTILES},
    )
    expected = aggregate(
        df, ["key"], **{name: f"percentile(x, {p}D)" for name, p in QUARTILES.items()}
    )
    assert sorted(actual.collect()) == sorted(expected.collect())
    actual.explain("formatted")
    assert "percentile" not in capsys.readouterr().out
