"""Two baseline forecasts used to benchmark trained models.

'naive' predicts the count from one seasonal period earlier. 'slot_mean' applies the series' mean
change for that weekday and hour.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from hourcast.frames import aggregate, derive, explode_cases, select_columns, text
from hourcast.operators.layout import Groups, Layout
from hourcast.operators.scoring import (
    METRICS,
    rank_models,
    score_forecasts,
    with_predicted_counts,
)
from hourcast.operators.splits import (
    BACKTEST_FOLDS,
    IS_TEST,
    IS_TRAIN,
    assign_folds,
    build_training_folds,
)
from hourcast.operators.targets import SLOT_KEYS, with_calendar
from hourcast.schema import (
    COUNT_COLUMNS,
    GUEST,
    SEASONAL_PERIOD,
    REGISTERED,
    USER_TYPES,
    UserType,
)
from hourcast.sources.scratch import materialize

BASELINES = ("naive", "slot_mean")

_FOLDS = range(1, BACKTEST_FOLDS + 1)

# The test split is treated as an extra fold that follows all training rows.
_HOLDOUT = BACKTEST_FOLDS + 1


def _with_slot_mean_changes(
    with_folds: DataFrame, layout: Layout, folds: Sequence[int]
) -> DataFrame:
    """Return the rows of the given folds, each with the mean change for its weekday and hour in earlier folds."""
    rows = layout.by(*SLOT_KEYS).attach(
        with_calendar(with_folds),
        **{
            f"{user.short}_{k}": f"avg(IF(fold < {k}, {user.label}, NULL))"
            for user in USER_TYPES
            for k in folds
        },
    )
    mean_changes = {
        f"usual_{user.short}": f"CASE fold {' '.join(f'WHEN {k} THEN {user.short}_{k}' for k in folds)} END"
        for user in USER_TYPES
    }
    return derive(rows.filter(f"fold >= {min(folds)}"), **mean_changes)


def _predicted_changes(guest_model: str, registered_model: str) -> dict[str, str]:
    def build_change_expr(model: str, user: UserType) -> str:
        change = f"coalesce(usual_{user.short}, 0D)" if model == "slot_mean" else "0D"
        return f"IF(fold_pos > {SEASONAL_PERIOD}, {change}, NULL)"

    models = {GUEST: guest_model, REGISTERED: registered_model}
    return {
        user.predicted_change: build_change_expr(model, user)
        for user, model in models.items()
    }


def _forecast_baselines(rows: DataFrame) -> DataFrame:
    return with_predicted_counts(
        explode_cases(
            rows,
            ["*"],
            (
                {"model": text(model), **_predicted_changes(model, model)}
                for model in BASELINES
            ),
        )
    )


def forecast_holdout(labelled: DataFrame, layout: Layout) -> DataFrame:
    """Forecast every test row with both baselines. Forecasts are null during the warm-up period."""
    with_folds = derive(labelled, fold=f"IF({IS_TEST}, {_HOLDOUT}, 0)", fold_pos="pos")
    return _forecast_baselines(_with_slot_mean_changes(with_folds, layout, [_HOLDOUT]))


def forecast_folds(labelled: DataFrame, layout: Layout) -> DataFrame:
    """Forecast every validation row with both baselines, fitted on the rows before its fold."""
    return _forecast_baselines(
        _with_slot_mean_changes(build_training_folds(labelled, layout), layout, _FOLDS)
    )


def backtest_baselines(labelled: Groups, by: Sequence[str]) -> DataFrame:
    """Score both baselines per group, fold and user type."""
    return score_forecasts(
        labelled.apply(forecast_folds), [*by, "fold", "model"], COUNT_COLUMNS
    )


def _forecast_baseline_combinations(labelled: DataFrame, layout: Layout) -> DataFrame:
    """Forecast the validation folds and holdout with every combination of guest and registered baselines."""
    with_folds = assign_folds(
        layout.by("split").attach(labelled, n_rows="count(*)"), BACKTEST_FOLDS
    )
    with_folds = derive(
        with_folds,
        fold=f"IF({IS_TRAIN}, fold, {_HOLDOUT})",
        fold_pos=f"IF({IS_TRAIN}, fold_pos, pos)",
    )
    cases = (
        {
            "guest_model": text(guest),
            "registered_model": text(registered),
            **_predicted_changes(guest, registered),
        }
        for guest, registered in product(BASELINES, repeat=2)
    )
    return with_predicted_counts(
        explode_cases(
            _with_slot_mean_changes(with_folds, layout, [*_FOLDS, _HOLDOUT]),
            ["*"],
            cases,
        )
    )


def score_best_baselines(labelled: Groups, by: Sequence[str]) -> DataFrame:
    """Score total demand on the holdout using each group's best baseline per user type.

    All combinations are scored on the validation folds and the holdout in a single pass. Model
    selection uses only the validation scores.
    """
    join_keys = [*by, "guest_model", "registered_model"]
    scores = materialize(
        score_forecasts(
            labelled.apply(_forecast_baseline_combinations), [*join_keys, "fold"]
        )
    )
    backtest = derive(
        scores.filter(f"fold < {_HOLDOUT} AND guest_model = registered_model"),
        model="guest_model",
    )
    best_models = aggregate(
        rank_models(backtest, [*by, "user_type"]).filter("is_best"),
        by,
        guest_model=f"max(IF(user_type = {text(GUEST.name)}, model, NULL))",
        registered_model=f"max(IF(user_type = {text(REGISTERED.name)}, model, NULL))",
    )
    holdout_scores = scores.filter(f"fold = {_HOLDOUT} AND user_type = 'target'")
    return select_columns(
        holdout_scores.join(best_models, join_keys), *join_keys, "n_scored", *METRICS
    )
