"""Forecast each station's next 24 hours with saved models, and publish the forecasts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hourcast.frames import select_columns
from hourcast.models.features import FeatureStore
from hourcast.models.forecasters import Forecaster, forecast, load_forecasters
from hourcast.operators.layout import Groups
from hourcast.operators.outlook import LAG_COLUMNS, next_hours, build_forecast_inputs
from hourcast.plans.promotion import LiveModels
from hourcast.schema import SERIES_KEYS, SERIES_SCHEMA, USER_TYPES
from hourcast.sources.files import Location
from hourcast.sources.scratch import materialize, scratch_scope
from hourcast.sources.versions import PartitionedTable, partition_by_days

STEP_SCHEMA = {**SERIES_SCHEMA, "step": "int", "ts": "timestamp_ntz"}
PREDICTION_SCHEMA = {
    **dict.fromkeys(LAG_COLUMNS, "bigint"),
    **{user.predicted_change: "double" for user in USER_TYPES},
    **{user.predicted: "bigint" for user in USER_TYPES},
    "pred_target": "bigint",
}


@dataclass(frozen=True)
class Scorer:
    """One saved model per user type, with the fitted statistics needed to compute their features."""

    store: FeatureStore
    forecasters: Sequence[Forecaster]

    @classmethod
    def load(
        cls, store: FeatureStore, model_dir: Location, family: str | None = None
    ) -> "Scorer":
        """Load a model family from ``model_dir``. If ``family`` is omitted, it must contain exactly two models."""
        return cls(store, load_forecasters(model_dir, [family] if family else None))

    def score(self, inputs: DataFrame) -> DataFrame:
        """Add predictions to forecast steps that have weather and lag columns, without refitting."""
        features = self.store.statistics.encode(Groups.bounded(inputs, SERIES_KEYS))
        return forecast(features, self.store.feature_names, self.forecasters)


def forecast_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the table of published forecasts, with one row per series and hour."""
    return PartitionedTable(
        spark,
        root,
        {**STEP_SCHEMA, **PREDICTION_SCHEMA},
        partition_by_days(spark, "ts"),
    )


def publish_day_ahead(
    cleaned: Groups,
    weather_forecasts: DataFrame,
    scorer: Scorer | LiveModels,
    root: str,
) -> PartitionedTable:
    """Upsert forecasts for the 24 hours after each cleaned series ends. Forecasts for other hours are unchanged."""
    table = forecast_table(weather_forecasts.sparkSession, root)
    with scratch_scope():
        steps = materialize(cleaned.apply(next_hours))
        table.replace(
            select_columns(steps, *SERIES_KEYS, "ts"),
            scorer.score(build_forecast_inputs(steps, weather_forecasts)),
        )
    return table
