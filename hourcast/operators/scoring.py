"""Convert predicted log changes to user counts, compute evaluation metrics and rank models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hourcast.frames import aggregate, derive, explode_cases, select_columns, text
from hourcast.functions.numeric import (
    EPSILON,
    correlation,
    mean_square,
    root_mean_square,
    round_half_even,
    has_multiple_values,
)
from hourcast.functions.values import apply_log_change
from hourcast.operators.layout import window
from hourcast.schema import GUEST, REGISTERED, USER_TYPES

METRICS = ("r2", "rmse", "y_mean", "rmse_to_y_mean")

PREDICTIONS = (
    *(user.predicted_change for user in USER_TYPES),
    *(user.predicted for user in USER_TYPES),
    "pred_target",
)

# Maps each actual count column to its forecast column.
FORECAST_COLUMN_BY_ACTUAL = {
    **{user.name: user.predicted for user in USER_TYPES},
    "target": "pred_target",
}


def with_predicted_counts(df: DataFrame) -> DataFrame:
    """Add each user type's predicted count, derived from its lag and predicted log change, and their total."""
    df = derive(
        df,
        **{
            user.predicted: apply_log_change(user.lag, user.predicted_change)
            for user in USER_TYPES
        },
    )
    return derive(df, pred_target=" + ".join(user.predicted for user in USER_TYPES))


def rounded_rmse(actual: str, forecast: str) -> str:
    """Return an aggregate expression for the root mean squared error, rounded to two decimals."""
    return round_half_even(root_mean_square(f"{forecast} - {actual}"), 2)


def metric_aggregates(actual: str, forecast: str) -> dict[str, str]:
    """Return the aggregate expression for each metric. Warm-up rows have no forecast and count only in ``y_mean``."""
    scored_actual = f"IF({forecast} IS NULL, NULL, {actual})"
    mse = mean_square(f"{forecast} - {actual}")
    return {
        "n_scored": f"count({forecast})",
        "r2": round_half_even(
            f"IF({has_multiple_values(scored_actual)}, 1 - try_divide({mse}, var_pop({scored_actual})), NULL)",
            3,
        ),
        "rmse": rounded_rmse(actual, forecast),
        "y_mean": round_half_even(f"avg({actual})", 2),
        "rmse_to_y_mean": round_half_even(f"try_divide(sqrt({mse}), avg({actual}))", 2),
    }


def score_forecasts(
    forecasts: DataFrame,
    by: Sequence[str],
    columns: Sequence[str] = tuple(FORECAST_COLUMN_BY_ACTUAL),
) -> DataFrame:
    """Compute forecast metrics for the given count columns, per group and ``user_type``."""
    metrics = {
        name: metric_aggregates(name, FORECAST_COLUMN_BY_ACTUAL[name])
        for name in columns
    }
    aggs = {
        f"{metric}_{name}": expr
        for name in columns
        for metric, expr in metrics[name].items()
    }
    cases = (
        {
            "user_type": text(name),
            **{metric: f"{metric}_{name}" for metric in metrics[name]},
        }
        for name in columns
    )
    return explode_cases(aggregate(forecasts, by, **aggs), by, cases)


def rank_models(fold_scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Average each model's fold scores and rank the few models in each group by mean R-squared.

    Means that differ only by floating-point error are treated as tied. Ties are broken by model name, ascending.
    """
    means = aggregate(
        fold_scores, [*by, "model"], **{name: f"avg({name})" for name in METRICS}
    )
    over = f"OVER ({window(by, ['r2 DESC NULLS LAST', 'model'])})"
    means = derive(means, is_tied=f"coalesce(lag(r2) {over} - r2 <= {EPSILON}D, false)")
    means = derive(means, tier=f"count_if(NOT is_tied) {over}")
    ranked = select_columns(
        means,
        *by,
        "model",
        *METRICS,
        model_rank=f"row_number() OVER ({window(by, ['tier', 'model'])})",
    )
    return derive(ranked, is_best="model_rank = 1")


def measure_error_cancellation(forecasts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Measure how much the forecast errors of the two user types offset each other in the total."""
    errors = select_columns(
        forecasts.filter("pred_target IS NOT NULL"),
        *by,
        guest=f"{GUEST.predicted} - {GUEST.name}",
        registered=f"{REGISTERED.predicted} - {REGISTERED.name}",
    )
    return aggregate(
        errors,
        by,
        n_scored="count(*)",
        rmse_guest=root_mean_square("guest"),
        rmse_registered=root_mean_square("registered"),
        rmse_target=root_mean_square("guest + registered"),
        error_corr=correlation("guest", "registered"),
        opposite_share="avg(int(sign(guest) * sign(registered) < 0))",
    )


def summarize_total_errors(forecasts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the bias and RMSE of the total demand forecast, per group."""
    return aggregate(
        forecasts.filter("pred_target IS NOT NULL AND target IS NOT NULL"),
        by,
        n_scored="count(*)",
        mean_actual="avg(target)",
        bias="avg(pred_target - target)",
        rmse=root_mean_square("pred_target - target"),
    )
