"""End-to-end pipeline from uploaded files to holdout metrics, in four stages that can be resumed or run separately."""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hourcast.concurrency import run_concurrently
from hourcast.frames import create_local_df
from hourcast.models.features import FeatureStore
from hourcast.models.forecasters import saved_candidates
from hourcast.models.grids import FAMILIES, Grid, check_families, describe_regressor
from hourcast.models.search import (
    SEARCH_DRAWS,
    SEARCH_FOLDS,
    narrowing_search,
    random_search,
)
from hourcast.operators.scoring import METRICS
from hourcast.operators.validation import group_hourly_series
from hourcast.plans.evaluate import Evaluation, evaluate
from hourcast.plans.ingest import UploadStore
from hourcast.plans.preprocess import prepare_features, preprocess
from hourcast.plans.tune import tune
from hourcast.schema import GUEST, REGISTERED
from hourcast.sources.files import Location
from hourcast.sources.versions import CommitLog

logger = logging.getLogger(__name__)

OUTCOME_SCHEMA = {
    **dict.fromkeys(["n_files", "n_accepted", "n_fit", "n_scored"], "bigint"),
    "n_features": "int",
    "guest_model": "string",
    "registered_model": "string",
    **dict.fromkeys([*METRICS, "naive_rmse"], "double"),
}


class ForecastProject:
    """A pipeline that writes to the ``uploads``, ``features``, ``tuned`` and ``evaluation`` subdirectories of ``root``.

    Each stage's commit records its lineage (input versions and settings). A stage reruns only if that has changed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def run(
        self,
        uploads: DataFrame,
        grids: Sequence[Grid],
        families: Sequence[str] = FAMILIES,
        **search: Any,
    ) -> DataFrame:
        """Run all stale stages and return the :meth:`outcome`. Extra keyword arguments are passed to :meth:`tune`."""
        check_families(families, [grid.family for grid in grids])
        self.ingest(uploads)
        self.preprocess()
        self.tune(grids, **search)
        self.evaluate(families)
        return self.outcome()

    def ingest(self, uploads: DataFrame) -> None:
        """Incrementally load new uploads."""
        self.uploads().load(uploads)

    def preprocess(self) -> None:
        """Build features from all accepted records."""
        uploads = self.uploads()
        if not uploads.loads:
            raise FileNotFoundError(f"No uploads have been loaded into {self.root}")
        self._stage(
            "features",
            uploads.loads,
            lambda **kwargs: prepare_features(
                group_hourly_series(uploads.accepted()), **kwargs
            ),
        )

    def preprocess_history(self, raw: DataFrame) -> None:
        """Build features from a raw table instead of uploads. Always runs, because the table is unversioned."""
        preprocess(raw, f"{self.root}/features")

    def tune(
        self,
        grids: Sequence[Grid],
        narrow: bool = False,
        folds: int = SEARCH_FOLDS,
        draws: int | None = SEARCH_DRAWS,
    ) -> None:
        """Tune hyperparameters on the current features.

        Uses random search with ``draws`` samples, or iteratively narrows the grids if ``narrow`` is set.
        """
        search = narrowing_search if narrow else partial(random_search, draws=draws)
        search_space = sorted(
            f"{grid.user.name}/{grid.family}: {grid.describe()}" for grid in grids
        )
        lineage = [
            self._version("features"),
            "narrowing" if narrow else draws,
            folds,
            search_space,
        ]
        self._stage(
            "tuned",
            lineage,
            lambda **kwargs: tune(
                self.features(), grids, search=search, folds=folds, **kwargs
            ),
        )

    def evaluate(self, families: Sequence[str] = FAMILIES) -> None:
        """Compare the given model families using their tuned hyperparameters."""
        candidates = saved_candidates(self.tuned_models(), families)
        settings = [
            f"{candidate.user.name}/{candidate.family}: {candidate.describe()}{describe_regressor(candidate.regressor)}"
            for candidate in candidates
        ]
        lineage = [self._version("features"), settings]
        self._stage(
            "evaluation",
            lineage,
            lambda **kwargs: evaluate(self.features(), candidates, **kwargs),
        )

    def outcome(self) -> DataFrame:
        """Return a one-row summary of per-stage counts, the best model families and their holdout metrics."""
        uploads = self.uploads()
        features = self.features()
        evaluation = self.evaluation()
        tables = {
            "n_files": uploads.ledger(),
            "n_accepted": uploads.accepted(),
            "n_fit": features.fitting_rows,
        }
        tables["n_features"] = features.features
        row = {
            **dict(
                zip(
                    tables,
                    run_concurrently(
                        self.spark, *(table.count for table in tables.values())
                    ),
                )
            ),
            "guest_model": evaluation.winners[GUEST.name],
            "registered_model": evaluation.winners[REGISTERED.name],
            **evaluation.holdout,
        }
        return create_local_df(self.spark, [row], OUTCOME_SCHEMA)

    def uploads(self) -> UploadStore:
        return UploadStore(self.spark, f"{self.root}/uploads")

    def features(self) -> FeatureStore:
        return FeatureStore.open(self.spark, f"{self.root}/features")

    def tuned_models(self) -> Location:
        return CommitLog(self.spark, f"{self.root}/tuned").current()

    def evaluation(self) -> Evaluation:
        return Evaluation.open(self.spark, f"{self.root}/evaluation")

    def _version(self, stage: str) -> list[str]:
        return CommitLog(self.spark, f"{self.root}/{stage}").record.get("folders", [])

    def _stage(self, name: str, lineage: Any, job: Callable[..., Any]) -> None:
        root = f"{self.root}/{name}"
        if CommitLog(self.spark, root).record.get("made_from") == lineage:
            logger.info("%s is up to date", root)
        else:
            logger.info("Building %s", root)
            job(root=root, made_from=lineage)
