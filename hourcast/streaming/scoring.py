"""Day-ahead demand forecasts updated from a stream of weather forecasts."""

from pyspark.sql import SparkSession

from hourcast.concurrency import run_concurrently
from hourcast.frames import select_columns
from hourcast.models.features import FeatureStore
from hourcast.operators.layout import Groups
from hourcast.operators.outlook import (
    get_forecasts_as_of,
    get_latest_forecasts,
    next_hours,
    with_forecast_weather,
)
from hourcast.plans.day_ahead import PREDICTION_SCHEMA, STEP_SCHEMA, Scorer
from hourcast.schema import SERIES_KEYS, SERIES_SCHEMA, WEATHER_SCHEMA
from hourcast.sources.files import Location
from hourcast.sources.scratch import materialize
from hourcast.sources.versions import PartitionedTable, CommitLog, partition_by_series
from hourcast.streaming.job import StreamingJob

_WEATHER_STATE_SCHEMA = {
    **SERIES_SCHEMA,
    "step": "int",
    "issued_at": "timestamp_ntz",
    "forecast_id": "bigint",
    **WEATHER_SCHEMA,
}


class LiveForecasts(StreamingJob):
    """Maintain the latest weather forecast and predicted demand for each series and forecast step.

    :meth:`set_up` pins the history and the models so that scoring is consistent across restarts.
    """

    @staticmethod
    def is_set_up(spark: SparkSession, root: str) -> bool:
        return bool(CommitLog(spark, f"{root}/setup").record)

    @classmethod
    def set_up(
        cls,
        root: str,
        cleaned_groups: Groups,
        store: FeatureStore,
        models_dir: Location,
        model_family: str | None = None,
    ) -> None:
        """Initialize the job to forecast the day after each cleaned series ends."""
        if cls.is_set_up(store.spark, root):
            raise FileExistsError(
                f"{root} holds a live forecast already; use a new folder for new models"
            )
        metadata = {
            "features": store.folder.path,
            "models": models_dir.path,
            "family": model_family,
        }
        with CommitLog(store.spark, f"{root}/setup").publish(**metadata) as folder:
            cleaned_groups.apply(next_hours).write.parquet(folder.path)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        setup_log = CommitLog(spark, f"{root}/setup")
        self.steps = spark.read.parquet(setup_log.current().path)
        store = FeatureStore(Location(spark, setup_log.record["features"]))
        self.scorer = Scorer.load(
            store,
            Location(spark, setup_log.record["models"]),
            setup_log.record["family"],
        )
        self.weather = PartitionedTable(
            spark, f"{root}/weather", _WEATHER_STATE_SCHEMA, partition_by_series(spark)
        )
        schema = {**STEP_SCHEMA, "forecast_id": "bigint", **PREDICTION_SCHEMA}
        self.table = PartitionedTable(
            spark, f"{root}/table", schema, partition_by_series(spark)
        )

    def absorb(self, batch_df):
        incoming_df = materialize(
            get_forecasts_as_of(self.steps, batch_df, "step", "origin")
        )
        # Missing values are forward-filled from earlier steps, so always rescore the entire series.
        series_df = select_columns(incoming_df, *SERIES_KEYS).distinct()
        existing_df = self.weather.read_near(series_df).join(
            series_df, list(SERIES_KEYS), "left_semi"
        )
        latest_df = get_latest_forecasts(
            incoming_df.unionByName(existing_df), [*SERIES_KEYS, "step"]
        )
        inputs_df = with_forecast_weather(
            self.steps.join(series_df, list(SERIES_KEYS), "left_semi"), latest_df
        )
        run_concurrently(
            self.spark,
            lambda: self.weather.replace(series_df, latest_df),
            lambda: self.table.replace(
                series_df,
                self.scorer.score(inputs_df.filter("forecast_id IS NOT NULL")),
            ),
        )

    def read(self):
        return self.table.read()
