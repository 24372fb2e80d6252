"""Diagnostics for fitted models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hourcast.frames import aggregate, explode_cases, select_columns, text
from hourcast.functions.numeric import EPSILON, mean_square
from hourcast.models.features import FeatureStore, with_feature_vector
from hourcast.models.forecasters import Forecaster, forecast
from hourcast.operators.encoding import with_interactions
from hourcast.operators.layout import Groups
from hourcast.operators.outlook import LAG_COLUMNS, with_day_ahead_weather
from hourcast.schema import MEASURE_COLUMNS, SERIES_KEYS, USER_TYPES
from hourcast.sources.scratch import materialize


def compare_reloaded(
    store: FeatureStore, originals: Sequence[Forecaster], reloaded: Sequence[Forecaster]
) -> DataFrame:
    """Compute each reloaded model's test MSE and count the predictions that differ from the original model's."""
    originals_by_candidate = {
        forecaster.candidate: forecaster for forecaster in originals
    }
    df = with_feature_vector(store.scored_rows, store.feature_names)
    agg_exprs, cases = {"n_scored": "count(*)"}, []
    for i, forecaster in enumerate(reloaded):
        forecaster.check_features(store.feature_names)
        candidate = forecaster.candidate
        df = originals_by_candidate[candidate].predict(
            forecaster.predict(df, f"loaded_{i}"), f"original_{i}"
        )
        metrics = {
            "mse": mean_square(f"loaded_{i} - {candidate.user.label}"),
            "zero_mse": mean_square(candidate.user.label),
            "n_changed": f"count_if(abs(loaded_{i} - original_{i}) > {EPSILON}D)",
        }
        agg_exprs |= {f"{name}_{i}": expr for name, expr in metrics.items()}
        base_cols = {
            "user_type": text(candidate.user.name),
            "model": text(candidate.family),
            "n_scored": "n_scored",
        }
        cases.append(base_cols | {name: f"{name}_{i}" for name in metrics})
    return explode_cases(aggregate(df, [], **agg_exprs), [], cases)


def _observed_and_forecast_features(
    store: FeatureStore, weather_forecasts_df: DataFrame
) -> DataFrame:
    """Build test features once per weather ``source``. Missing forecast values fall back to the observed ones."""
    labels = [user.label for user in USER_TYPES]
    observed_cols = {
        name: f"observed_{name}"
        for name in ("weather", *(f"scaled_{measure}" for measure in MEASURE_COLUMNS))
    }
    hourly_df = select_columns(
        store.scored_rows,
        *SERIES_KEYS,
        "pos",
        "ts",
        *LAG_COLUMNS,
        *labels,
        *observed_cols,
    ).withColumnsRenamed(observed_cols)
    scaled_df = store.statistics.scale(
        Groups.of(
            materialize(with_day_ahead_weather(hourly_df, weather_forecasts_df)),
            SERIES_KEYS,
        )
    )
    sources = [
        {"source": "'observed'", **observed_cols},
        {
            "source": "'forecast'",
            **{
                name: f"coalesce({name}, {fallback})"
                for name, fallback in observed_cols.items()
            },
        },
    ]
    return with_interactions(
        explode_cases(
            scaled_df,
            [name for name in scaled_df.columns if name not in observed_cols],
            sources,
        )
    )


def weather_impact(
    store: FeatureStore,
    forecasters: Sequence[Forecaster],
    weather_forecasts_df: DataFrame,
) -> DataFrame:
    """Compare each user type's MSE using observed weather versus the day-ahead weather forecast."""
    predictions_df = forecast(
        _observed_and_forecast_features(store, weather_forecasts_df),
        store.feature_names,
        forecasters,
    )
    agg_exprs = {"n_scored": "count_if(source = 'observed')"}
    cases = []
    for user in USER_TYPES:
        metrics = {
            f"{source}_mse": mean_square(
                f"IF(source = '{source}', {user.predicted_change} - {user.label}, NULL)"
            )
            for source in ("observed", "forecast")
        } | {"zero_mse": mean_square(user.label)}
        agg_exprs |= {f"{name}_{user.short}": expr for name, expr in metrics.items()}
        base_cols = {"user_type": text(user.name), "n_scored": "n_scored"}
        cases.append(base_cols | {name: f"{name}_{user.short}" for name in metrics})
    return explode_cases(aggregate(predictions_df, [], **agg_exprs), [], cases)
