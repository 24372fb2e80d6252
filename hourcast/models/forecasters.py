"""MLlib estimators for each model family, and helpers to fit, save, load and apply models."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame

from hourcast.concurrency import map_concurrently, run_concurrently
from hourcast.frames import derive
from hourcast.models.binned import BinnedRows
from hourcast.models.features import with_feature_vector
from hourcast.models.grids import (
    BOOSTING,
    FAMILIES,
    FOREST,
    LASSO,
    SEED,
    Candidate,
    check_families,
)
from hourcast.models.trees import fit_trees
from hourcast.operators.scoring import with_predicted_counts
from hourcast.schema import USER_TYPES, UserType
from hourcast.sources.files import Location
from hourcast.sources.scratch import checkpoint_root

logger = logging.getLogger(__name__)


class ModelError(RuntimeError):
    """Raised when a model cannot be fitted, found or applied."""


def _build_lasso(n_rows: int, alpha=0.0005) -> Estimator:
    return LinearRegression(
        regParam=alpha,
        elasticNetParam=1.0,
        standardization=False,
        maxIter=1000,
        tol=1e-9,
    )


def _build_random_forest(
    n_rows: int,
    n_estimators=20,
    max_depth=7,
    min_samples_split=2,
    min_impurity_decrease=0.0,
    max_features="sqrt",
    bootstrap=1,
) -> Estimator:
    return RandomForestRegressor(
        numTrees=int(n_estimators),
        maxDepth=int(max_depth),
        # MLlib applies the minimum to each child of a split, not to the parent node.
        minInstancesPerNode=math.ceil(min_samples_split / 2),
        # min_impurity_decrease applies to a split's gain times its row fraction; MLlib bounds each separately.
        # The log change has a variance of about 1, so neither factor can be less than their product. The
        # minimum row fraction keeps the tree size from growing with the row count.
        minInfoGain=min_impurity_decrease,
        minWeightFractionPerNode=min(min_impurity_decrease, 0.49),
        featureSubsetStrategy=(
            max_features if isinstance(max_features, str) else f"{max_features:f}"
        ),
        bootstrap=bool(bootstrap),
        seed=SEED,
    )


def _build_gbt(
    n_rows: int,
    n_estimators=20,
    max_depth=5,
    learning_rate=0.3,
    subsample=1.0,
    min_child_weight=1,
    gamma=0.0,
) -> Estimator:
    return GBTRegressor(
        lossType="squared",
        maxIter=int(n_estimators),
        maxDepth=int(max_depth),
        # Halve the learning rate because MLlib fits each tree to twice the residual.
        # The first tree always has full weight, regardless of the learning rate.
        stepSize=learning_rate / 2,
        subsamplingRate=subsample,
        minInstancesPerNode=max(math.ceil(min_child_weight), 1),
        # gamma bounds a split's total gain, whereas MLlib bounds the gain per row; the two match at the root.
        minInfoGain=gamma / n_rows,
        seed=SEED,
    )


_ESTIMATORS = {LASSO: _build_lasso, FOREST: _build_random_forest, BOOSTING: _build_gbt}
_MODEL_CLASSES = {
    LASSO: LinearRegressionModel,
    FOREST: RandomForestRegressionModel,
    BOOSTING: GBTRegressionModel,
}


def _build_estimator(candidate: Candidate, n_rows: int) -> Estimator:
    """Build an estimator that reads ``features`` and the user type's label, and writes ``prediction``."""
    settings, custom_regressor = dict(candidate.settings), candidate.regressor
    if custom_regressor is None:
        return _ESTIMATORS[candidate.family](n_rows, **settings).setLabelCol(
            candidate.user.label
        )
    settings |= {
        "featuresCol": "features",
        "labelCol": candidate.user.label,
        "predictionCol": "prediction",
    }
    params = {
        custom_regressor.getParam(name): value for name, value in settings.items()
    }
    return custom_regressor.copy(
        {param: param.typeConverter(value) for param, value in params.items()}
    )


def _describe_candidate(candidate: Candidate) -> str:
    return f"{candidate.family} for {candidate.user.name} ({candidate.describe()})"


@dataclass(frozen=True)
class Forecaster:
    """A fitted model of one user type's log change. Predicts zero change if there were no training rows."""

    candidate: Candidate
    feature_names: tuple[str, ...]
    model: Model | None

    @classmethod
    def fit(
        cls,
        candidate: Candidate,
        train_df: DataFrame,
        n_rows: int,
        feature_names: Sequence[str],
    ) -> "Forecaster":
        """Fit the candidate on ``n_rows`` rows containing the feature vector and the user type's label."""
        description = _describe_candidate(candidate)
        if not n_rows:
            logger.warning(
                "No rows to fit %s on; it will predict no change", description
            )
            return cls(candidate, tuple(feature_names), None)
        # Long boosting runs use the shared checkpoint directory to truncate their lineage.
        checkpoint_root(train_df.sparkSession)
        try:
            return cls(
                candidate,
                tuple(feature_names),
                _build_estimator(candidate, n_rows).fit(train_df),
            )
        except Exception as error:
            raise ModelError(f"Fitting {description} failed") from error

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted log change as ``output_col``. The input must contain the feature vector."""
        if self.model is None:
            return derive(df, **{output_col: "0D"})
        return self.model.transform(df).withColumnRenamed("prediction", output_col)

    def check_features(self, feature_names: Sequence[str]) -> None:
        """Raise ``ModelError`` unless the feature names and their order match those used in training."""
        if tuple(feature_names) != self.feature_names:
            difference = (
                sorted(set(feature_names) ^ set(self.feature_names)) or "their order"
            )
            raise ModelError(
                f"The features do not match the {self.candidate.family} model for "
                f"{self.candidate.user.name}; they differ in {difference}"
            )


def fit_binned(
    candidates: Sequence[Candidate],
    binned_rows: BinnedRows,
    n_rows: int,
    feature_names: Sequence[str],
) -> list[Forecaster]:
    """Fit candidates from the built-in families on ``n_rows`` binned rows, sharing passes over the data."""
    spark = binned_rows.blocks.sparkSession
    names = tuple(feature_names)
    lassos = [candidate for candidate in candidates if candidate.family == LASSO]
    ensembles = [candidate for candidate in candidates if candidate.family != LASSO]

    def fit_lassos() -> list[Model]:
        equivalent_df = binned_rows.equivalent_rows(names) if lassos else None
        return map_concurrently(
            spark,
            lambda candidate: _build_estimator(candidate, n_rows).fit(equivalent_df),
            lassos,
        )

    def fit_ensembles() -> list[Model]:
        return fit_trees(
            [_build_estimator(candidate, n_rows) for candidate in ensembles],
            binned_rows,
            n_rows,
            names,
        )

    try:
        linear_models, tree_models = run_concurrently(spark, fit_lassos, fit_ensembles)
    except Exception as error:
        raise ModelError(
            f"Fitting {' and '.join(map(_describe_candidate, candidates))} failed"
        ) from error
    models = dict(zip([*lassos, *ensembles], [*linear_models, *tree_models]))
    return [Forecaster(candidate, names, models[candidate]) for candidate in candidates]


def save_forecasters(forecasters: Sequence[Forecaster], base_dir: Location) -> None:
    """Save each model with its hyperparameters and feature names under ``<base_dir>/<user type>/<family>``."""

    def save_forecaster(forecaster: Forecaster) -> None:
        model_dir = (
            base_dir / forecaster.candidate.user.name / forecaster.candidate.family
        )
        model = forecaster.model
        custom_regressor = forecaster.candidate.regressor
        # A pipeline records the class of each stage, so the loader does not need to know it.
        if custom_regressor is not None:
            Pipeline(stages=[custom_regressor]).save((model_dir / "regressor").path)
        if model is not None:
            (model if custom_regressor is None else PipelineModel([model])).save(
                (model_dir / "model").path
            )
        (model_dir / "about.json").create_json(
            {
                "settings": dict(forecaster.candidate.settings),
                "features": forecaster.feature_names,
                "is_fitted": forecaster.model is not None,
            }
        )

    map_concurrently(base_dir.spark, save_forecaster, forecasters)


def _read_model_metadata(base_dir: Location, user: UserType, family: str) -> dict:
    metadata_file = base_dir / user.name / family / "about.json"
    if not metadata_file.exists():
        raise ModelError(
            f"No {family} model for {user.name} is saved in {base_dir.path}"
        )
    return metadata_file.read_json()


def saved_candidates(
    base_dir: Location, families: Sequence[str] | None = None
) -> list[Candidate]:
    """Return the candidate for each saved model, optionally restricted to ``families``."""

    def load_candidate(user: UserType, family: str) -> Candidate:
        settings = tuple(
            _read_model_metadata(base_dir, user, family)["settings"].items()
        )
        if family in FAMILIES:
            return Candidate(user, family, settings)
        (regressor,) = Pipeline.load(
            (base_dir / user.name / family / "regressor").path
        ).getStages()
        return Candidate(user, family, settings, regressor)

    families_by_user = {user: (base_dir / user.name).names() for user in USER_TYPES}
    return [
        load_candidate(user, family)
        for user, saved_families in families_by_user.items()
        for family in (
            saved_families
            if families is None
            else check_families(families, saved_families)
        )
    ]


def load_forecasters(
    base_dir: Location, families: Sequence[str] | None = None
) -> list[Forecaster]:
    """Load the saved models for both user types, optionally restricted to ``families``."""

    def load_forecaster(candidate: Candidate) -> Forecaster:
        metadata = _read_model_metadata(base_dir, candidate.user, candidate.family)
        path = (base_dir / candidate.user.name / candidate.family / "model").path
        model = (
            _MODEL_CLASSES.get(candidate.family, PipelineModel).load(path)
            if metadata["is_fitted"]
            else None
        )
        return Forecaster(candidate, tuple(metadata["features"]), model)

    return map_concurrently(
        base_dir.spark, load_forecaster, saved_candidates(base_dir, families)
    )


def forecast(
    df: DataFrame, feature_names: Sequence[str], forecasters: Sequence[Forecaster]
) -> DataFrame:
    """Add each user type's predicted change and count, plus the total count. Rows without lags get nulls."""
    if sorted(f.candidate.user.name for f in forecasters) != sorted(
        user.name for user in USER_TYPES
    ):
        raise ModelError("A forecast needs exactly one model for each user type")
    df = with_feature_vector(df, feature_names)
    for forecaster in forecasters:
        forecaster.check_features(feature_names)
        df = forecaster.predict(df, forecaster.candidate.user.predicted_change)
    return finalize_forecast(df.drop("features"))


def finalize_forecast(predictions_df: DataFrame) -> DataFrame:
    """Convert both user types' predicted changes to counts and add their total. Rows without lags get nulls."""
    change_exprs = {
        user.predicted_change: f"nvl2({user.lag}, {user.predicted_change}, NULL)"
        for user in USER_TYPES
    }
    return with_predicted_counts(derive(predictions_df, **change_exprs))
