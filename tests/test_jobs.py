"""End-to-end job and CLI tests: resuming, rerunning and empty inputs."""

import math

import pytest

from hourcast import cli
from hourcast.concurrency import map_concurrently
from hourcast.models.grids import LASSO
from hourcast.plans.explore import explore
from hourcast.queries import catalogue
from hourcast.queries.learning import forecast_end_to_end, retrain_and_promote
from hourcast.queries.plain_sql import has_statement
from hourcast.schema import SOURCE_HEADERS
from hourcast.sources.tables import read_table
from hourcast.sources.versions import CommitLog
from tests.awkward import make_fast_grids
from tests.by_hand import rmse
from tests.support import (
    assert_same_rows,
    to_records,
    report,
    run_sql,
    write_rows,
    write_tables,
)

STAGES = ("uploads", "features", "tuned", "evaluation")


def csv_text(rows: list[dict]) -> str:
    lines = [
        SOURCE_HEADERS.values(),
        *([str(row[name]) for name in SOURCE_HEADERS] for row in rows),
    ]
    return "\n".join(map(",".join, lines))


def make_rainy_history(days: int) -> list[dict]:
    """Build hourly reports with a daily demand cycle, halved by rain on every third day."""
    rows = []
    for hour in range(24 * days):
        is_rainy = hour // 24 % 3 == 0
        users = round(
            (60 + 40 * math.sin(hour * math.pi / 12) + hour % 5) / (1 + is_rainy)
        )
        rows.append(
            report(
                hour,
                weather="rain" if is_rainy else "clear",
                guest_users=users,
                registered_users=4 * users,
            )
        )
    return rows


def test_cli_runs_from_csv_import_to_forecast(spark, tmp_path, capsys):
    (tmp_path / "usage.csv").write_text(csv_text(make_rainy_history(15)))
    write_rows(tmp_path / "data/weather_forecasts.parquet", "weather_forecasts", [])
    lasso_only = [row for row in make_fast_grids() if row["model_name"] == LASSO]
    write_rows(tmp_path / "data/search_grids.parquet", "search_grids", lasso_only)
    data_args = ["--data", f"{tmp_path}/data"]
    project_args = ["--project", f"{tmp_path}/project"]

    cli.main(["import-csv", f"{tmp_path}/usage.csv", *data_args])
    with pytest.raises(FileNotFoundError, match="No finished output"):
        cli.main(["tune", *data_args, *project_args])
    cli.main(["preprocess-history", *data_args, *project_args])
    cli.main(["tune", *data_args, *project_args, "--narrow", "--folds", "1"])
    cli.main(["evaluate", *project_args, "--families", LASSO])
    cli.main(["forecast", *data_args, *project_args, "--out", f"{tmp_path}/forecasts"])
    assert "2024-01-16 00:00:00" in capsys.readouterr().out

    cli.main(["query", "series_extent", *data_args, "--save", f"{tmp_path}/extent"])
    assert to_records(spark.read.parquet(f"{tmp_path}/extent"))[0]["n_dates"] == 15


def test_cli_lists_every_query_with_description(capsys):
    cli.main(["list"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(catalogue())


def test_explore_tables_match_query_results(spark, awkward_dir, tmp_path):
    tables = explore(read_table(spark, awkward_dir, "rental_hours"), str(tmp_path))
    assert CommitLog(spark, str(tmp_path)).current().names() == sorted(tables)
    assert set(tables) - set(catalogue()) == {"cleaning_account"}
    for name in set(tables) & set(catalogue()):
        expected = (
            run_sql(awkward_dir, name)
            if has_statement(name)
            else catalogue()[name](spark, awkward_dir)
        )
        assert_same_rows(tables[name], expected)


@pytest.mark.slow
def test_every_query_runs_on_empty_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path, search_grids=make_fast_grids())
    queries = catalogue()
    row_counts = map_concurrently(
        spark, lambda query: len(query(spark, data_dir).collect()), queries.values()
    )
    assert {
        name: count
        for name, count in zip(queries, row_counts)
        if count and name != "narrow_search_grids"
    } == {
        "approx_describe_columns": 8,
        "lasso_penalty_path": 42,
        "backtest_models": 18,
        "tune_models": 24,
        "evaluate_models": 7,
        "reload_models_predict": 4,
        "forecast_weather_impact": 2,
        "forecast_end_to_end": 1,
        "retrain_and_promote": 4,
    }
