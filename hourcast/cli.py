"""Command-line interface: ``python -m hourcast <command>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hourcast.models.features import FeatureStore
from hourcast.models.grids import (
    FAMILIES,
    QUICK_GRIDS,
    THOROUGH_GRIDS,
    Grid,
    read_grids,
)
from hourcast.models.search import SEARCH_DRAWS, SEARCH_FOLDS
from hourcast.operators.cleaning import clean_hours
from hourcast.operators.validation import group_hourly_series
from hourcast.plans.day_ahead import Scorer, publish_day_ahead
from hourcast.plans.end_to_end import ForecastProject
from hourcast.plans.history import History
from hourcast.plans.promotion import LiveModels
from hourcast.queries import catalogue, exploration, learning
from hourcast.session import session_builder
from hourcast.sources.files import Location
from hourcast.sources.snapshot import read_series_csv
from hourcast.sources.tables import only_series, read_table, stream_table
from hourcast.sources.uploads import read_upload_folder
from hourcast.streaming import feed
from hourcast.streaming.scoring import LiveForecasts

BUILT_IN_GRIDS = {"quick": QUICK_GRIDS, "thorough": THOROUGH_GRIDS}

FEED_JOBS = {
    "messages": feed.FeedIngest,
    "latest-hours": feed.LatestHours,
    "daily-demand": feed.DailyDemand,
    "seasonal-profile": feed.SeasonalProfile,
    "clean-series": feed.CleanSeries,
    "forecast-errors": feed.ForecastErrors,
}

_OPTIONS = {
    "name": {
        "choices": catalogue(),
        "metavar": "name",
        "help": "a query, as shown by the list command",
    },
    "table": {"choices": FEED_JOBS, "help": "the table to keep current"},
    "csv": {"help": "a CSV file with the stations' header"},
    "--data": {
        "default": "data",
        "help": "folder with the input tables (default: %(default)s)",
    },
    "--project": {
        "required": True,
        "help": "folder for the uploads, features, models and scores",
    },
    "--models": {
        "required": True,
        "help": "folder for the merged history and the releases of the models",
    },
    "--out": {"required": True, "help": "folder for the output"},
    "--series": {
        "help": "read only the series that meet a condition, such as 'city_id = 7'"
    },
    "--keep": {"help": "folder for what the query's job stores, if it stores anything"},
    "--save": {"help": "new folder for the result as Parquet"},
    "--uploads": {
        "help": "folder of CSV files under city_id=N/station_id=N, instead of the uploads table"
    },
    "--families": {
        "nargs": "+",
        "default": FAMILIES,
        "help": "the tuned families to compare (default: %(default)s)",
    },
    "--family": {"help": "use this family's tuned models instead of the winners"},
    "--grids": {
        "choices": BUILT_IN_GRIDS,
        "help": "search built-in grids instead of the grids table",
    },
    "--folds": {
        "type": int,
        "default": SEARCH_FOLDS,
        "help": "folds of the search (default: %(default)s)",
    },
    "--draws": {
        "type": int,
        "default": SEARCH_DRAWS,
        "help": "settings to try per grid (default: %(default)s)",
    },
    "--narrow": {
        "action": "store_true",
        "help": "widen the grids, then narrow them until the settings settle",
    },
    "--every": {
        "help": "keep running at this interval, such as '5 minutes', instead of stopping when drained"
    },
}


def _read_uploads(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        read_upload_folder(spark, args.uploads)
        if args.uploads
        else read_table(spark, args.data, "rental_files")
    )


def _grids(spark: SparkSession, args: argparse.Namespace) -> list[Grid]:
    return (
        BUILT_IN_GRIDS[args.grids]
        if args.grids
        else read_grids(read_table(spark, args.data, "search_grids"))
    )


def _resolve_model_source(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[FeatureStore, Location, str | None]:
    project = ForecastProject(spark, args.project)
    return (
        project.features(),
        project.tuned_models() if args.family else project.evaluation().folder,
        args.family,
    )


def run(spark, args):
    """Ingest, preprocess, tune and evaluate, skipping the stages that are up to date."""
    project = ForecastProject(spark, args.project)
    search_options = {"folds": args.folds, "draws": args.draws}
    return project.run(
        _read_uploads(spark, args), _grids(spark, args), args.families, **search_options
    )


def ingest(spark, args):
    """Incrementally load new uploads into the project."""
    ForecastProject(spark, args.project).ingest(_read_uploads(spark, args))


def import_csv(spark, args):
    """Initialize a data directory from a single-series CSV file."""
    read_series_csv(spark, args.csv).write.parquet(f"{args.data}/rental_hours.parquet")


def preprocess(spark, args):
    """Build the project's features from its ingested uploads."""
    ForecastProject(spark, args.project).preprocess()


def preprocess_history(spark, args):
    """Build the project's features from the history table instead of uploads."""
    ForecastProject(spark, args.project).preprocess_history(
        read_table(spark, args.data, "rental_hours")
    )


def tune(spark, args):
    """Run a hyperparameter search on the project's features and save the best model of each family."""
    ForecastProject(spark, args.project).tune(
        _grids(spark, args), args.narrow, args.folds, args.draws
    )


def evaluate(spark, args):
    """Backtest the project's tuned hyperparameters, then score and save the best models."""
    project = ForecastProject(spark, args.project)
    project.evaluate(args.families)
    return project.evaluation().summary()


def forecast(spark, args):
    """Publish a 24-hour forecast for each station, using the project's saved models."""
    cleaned = History.load(spark, args.data).cleaned
    weather = read_table(spark, args.data, "weather_forecasts")
    return publish_day_ahead(
        cleaned, weather, Scorer.load(*_resolve_model_source(spark, args)), args.out
    ).read()


def retrain(spark, args):
    """Merge the feed, retrain, and promote each new model that outperforms the live one."""
    return learning.retrain_and_promote(spark, args.data, args.models)


def forecast_live(spark, args):
    """Publish forecasts for the 24 hours after each station's merged history, using the models promoted by retrain."""
    live = LiveModels(spark, args.models)
    weather = read_table(spark, args.data, "weather_forecasts")
    return publish_day_ahead(
        group_hourly_series(live.history().read()).pipe(clean_hours),
        weather,
        live,
        args.out,
    ).read()


def explore(spark, args):
    """Write the exploratory analysis and show the data cleaning summary."""
    return exploration.explore_demand(spark, args.data, args.out)


def follow_feed(spark, args):
    """Incrementally update a table from the stream of hourly reports."""
    job = FEED_JOBS[args.table](spark, args.out)
    job.start(
        stream_table(spark, args.data, "rental_feed"), args.every
    ).awaitTermination()
    return job.read()


def follow_weather(spark, args):
    """Update day-ahead forecasts as weather forecasts arrive, using the project's saved models."""
    if not LiveForecasts.is_set_up(spark, args.out):
        LiveForecasts.set_up(
            args.out,
            History.load(spark, args.data).cleaned,
            *_resolve_model_source(spark, args),
        )
    job = LiveForecasts(spark, args.out)
    job.start(
        stream_table(spark, args.data, "weather_forecasts"), args.every
    ).awaitTermination()
    return job.read()


def query(spark, args):
    """Run one query, and show or save its result."""
    query_fn = catalogue()[args.name]
    if args.keep and "out" not in inspect.signature(query_fn).parameters:
        raise SystemExit(
            f"{args.name} stores nothing of its own; use --save to keep its result"
        )
    with only_series(args.series):
        result = query_fn(spark, args.data, **({"out": args.keep} if args.keep else {}))
    return result.write.parquet(args.save) if args.save else result


_COMMANDS: dict[
    Callable[[SparkSession, argparse.Namespace], DataFrame | None], list[str]
] = {
    run: [
        "--data",
        "--project",
        "--uploads",
        "--grids",
        "--folds",
        "--draws",
        "--families",
    ],
    ingest: ["--data", "--project", "--uploads"],
    import_csv: ["csv", "--data"],
    preprocess: ["--project"],
    preprocess_history: ["--data", "--project"],
    tune: ["--data", "--project", "--grids", "--folds", "--draws", "--narrow"],
    evaluate: ["--project", "--families"],
    forecast: ["--data", "--project", "--out", "--family"],
    retrain: ["--data", "--models"],
    forecast_live: ["--data", "--models", "--out"],
    explore: ["--data", "--out"],
    follow_feed: ["table", "--data", "--out", "--every"],
    follow_weather: ["--data", "--project", "--out", "--family", "--every"],
    query: ["name", "--data", "--series", "--keep", "--save"],
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "hourcast", description="Repair, explore and forecast hourly rental demand."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the queries.").set_defaults(command=None)
    for command, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    if args.command is None:
        for name, query_fn in catalogue().items():
            print(f"{name}: {query_fn.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("hourcast").setLevel(logging.INFO)
    result = args.command(session_builder().getOrCreate(), args)
    if result is not None:
        result.show(truncate=False)
