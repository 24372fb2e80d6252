"""Training sets that are built once and reused across model fits."""

import math
import re
from collections import ChainMap
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark import StorageLevel
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame

from hourcast.concurrency import Item, Result, map_concurrently
from hourcast.frames import (
    aggregate,
    cached,
    break_codegen_stage,
    derive,
    select_columns,
    record,
)
from hourcast.models.binned import BinnedRows
from hourcast.models.features import FeatureStore, with_feature_vector
from hourcast.models.forecasters import Forecaster, fit_binned
from hourcast.models.grids import LASSO, Candidate, family_order
from hourcast.operators.layout import SingleTaskLayout
from hourcast.operators.scaling import PROFILE_COLUMNS, with_profile
from hourcast.operators.splits import IS_PAST_WARMUP
from hourcast.operators.targets import SLOT_KEYS
from hourcast.schema import SERIES_KEYS, USER_TYPES
from hourcast.settings import concurrent_jobs, fit_rows_per_core
from hourcast.sources.scratch import temporary_path

# Tree fitting runs many short stages, so each task needs enough rows to justify its scheduling overhead.
_MIN_TASK_ROWS = 25_000
_MAX_TASK_ROWS = 1_000_000

# Between those bounds, the task count and the rows per task grow at the same rate.
_ROWS_PER_TASK_SQUARED = 8_000

# Larger datasets have enough runs of consecutive hours to partition by run without skew, and runs compress far better.
_MAX_SINGLY_DEALT_ROWS = 1_000_000
_RUN_ROWS = 4096

# Above this row count, binning once is cheaper than letting every MLlib fit make its own copy of the data.
_MAX_UNBINNED_ROWS = 1_000_000


@dataclass(frozen=True)
class TrainingSet:
    """Cached rows with feature vectors, and the training row count of each fold's block."""

    rows: DataFrame
    feature_names: tuple[str, ...]
    block_sizes: Mapping[int, int]

    def with_only(self, feature_names: Sequence[str]) -> "TrainingSet":
        """Return a training set restricted to the given features, reusing the cached rows."""
        if tuple(feature_names) == self.feature_names:
            return self
        indices = {name: index for index, name in enumerate(self.feature_names)}
        slicer = VectorSlicer(
            inputCol="whole",
            outputCol="features",
            indices=[indices[name] for name in feature_names],
        )
        sliced_df = slicer.transform(
            self.rows.withColumnRenamed("features", "whole")
        ).drop("whole")
        return TrainingSet(sliced_df, tuple(feature_names), self.block_sizes)

    def n_fit(self, fold: int | None = None) -> int:
        """Return the training row count before the fold's validation block, or the total if no fold is given."""
        return sum(
            size
            for block, size in self.block_sizes.items()
            if fold is None or block < fold
        )

    def validation_rows(self, fold: int) -> DataFrame:
        return self.rows.filter(f"fold = {fold}")

    def fit(self, candidate: Candidate, fold: int | None = None) -> Forecaster:
        """Fit on the training rows before the fold's validation block, or on all of them if no fold is given."""
        train_df = self.rows.filter(
            IS_PAST_WARMUP if fold is None else f"{IS_PAST_WARMUP} AND fold < {fold}"
        )
        return Forecaster.fit(candidate, train_df, self.n_fit(fold), self.feature_names)

    def map_fits(
        self,
        func: Callable[[Item], Result],
        items: Iterable[Item],
        fold: int | None = None,
    ) -> list[Result]:
        """Apply a model-fitting function to the items concurrently.

        Each call must fit one model at a time, on at most the rows before the fold's validation block.
        MLlib's tree estimators keep their own copy of the data, so concurrency drops as the row count grows.
        """
        spark = self.rows.sparkSession
        max_fits = (
            fit_rows_per_core(spark)
            * spark.sparkContext.defaultParallelism
            // max(self.n_fit(fold), 1)
        )
        return map_concurrently(
            spark, func, items, min(max(max_fits, 1), concurrent_jobs(spark))
        )

    def fit_all(self, candidates: Sequence[Candidate]) -> list[Forecaster]:
        """Fit the candidates concurrently on all training rows."""
        return self.map_fits(self.fit, candidates)

    def cross_validate(
        self, metrics: Mapping[Candidate, Mapping[str, str]], folds: int
    ) -> dict[tuple[Candidate, int], dict]:
        """Fit each candidate on each fold and compute its aggregate metrics over the predicted ``change`` column."""

        def run_trial(trial: tuple[Candidate, int]) -> dict:
            candidate, fold = trial
            predictions_df = self.fit(candidate, fold).predict(
                self.validation_rows(fold), "change"
            )
            (row,) = aggregate(predictions_df, [], **metrics[candidate]).collect()
            return {"fold": fold, "n_fit": self.n_fit(fold), **row.asDict()}

        trials = [
            (candidate, fold) for candidate in metrics for fold in range(1, folds + 1)
        ]
        # Start the slowest fits first to avoid stragglers.
        trials.sort(
            key=lambda trial: (family_order(trial[0].family), trial[1]), reverse=True
        )
        return dict(zip(trials, self.map_fits(run_trial, trials, folds)))


@dataclass(frozen=True)
class BinnedSet(TrainingSet):
    """A large training set that fits built-in families on ``binned`` rows and scores them on ``stored`` features.

    The vectors in ``rows`` are shuffled and cached lazily, only when another estimator reads them.
    """

    stored: DataFrame
    binned: BinnedRows

    def _needs_vectors(self, candidate: Candidate) -> bool:
        return candidate.regressor is not None or (
            candidate.family == LASSO and not self.binned.binning.has_products
        )

    def with_only(self, feature_names):
        return replace(
            self,
            rows=super().with_only(feature_names).rows,
            feature_names=tuple(feature_names),
        )

    def validation_rows(self, fold):
        return break_codegen_stage(
            _vectorize(self.stored.filter(f"fold = {fold}"), self.feature_names)
        )

    def _fit_before(
        self, fold: int | None, candidates: Sequence[Candidate]
    ) -> list[Forecaster]:
        n_fit = self.n_fit(fold)
        batched = [c for c in candidates if n_fit and not self._needs_vectors(c)]
        unbatched = [c for c in candidates if c not in batched]
        forecasters = fit_binned(
            batched, self.binned.before(fold), n_fit, self.feature_names
        )
        forecasters += self.map_fits(partial(super().fit, fold=fold), unbatched, fold)
        by_candidate = dict(zip([*batched, *unbatched], forecasters))
        return [by_candidate[c] for c in candidates]

    def fit(self, candidate, fold=None):
        return self._fit_before(fold, [candidate])[0]

    def fit_all(self, candidates):
        return self._fit_before(None, candidates)

    def cross_validate(self, metrics, folds):
        """Fit each fold's models as a batch and score them in a single pass over its validation block.

        Candidates that need feature vectors are cross-validated individually.
        """
        batched = [c for c in metrics if not self._needs_vectors(c)]

        def evaluate_fold(fold: int) -> dict[tuple[Candidate, int], dict]:
            validation_df = self.validation_rows(fold)
            agg_exprs = {}
            for i, forecaster in enumerate(self._fit_before(fold, batched)):
                column, exprs = f"change_{i}", metrics[forecaster.candidate]
                validation_df = forecaster.predict(validation_df, column)
                agg_exprs[f"scores_{i}"] = record(
                    **{
                        name: re.sub(r"\bchange\b", column, exprs[name])
                        for name in exprs
                    }
                )
            (row,) = aggregate(validation_df, [], **agg_exprs).collect()
            fold_info = {"fold": fold, "n_fit": self.n_fit(fold)}
            return {
                (candidate, fold): fold_info | scores.asDict()
                for candidate, scores in zip(batched, row)
            }

        fold_results = (
            map_concurrently(self.rows.sparkSession, evaluate_fold, range(1, folds + 1))
            if batched
            else []
        )
        unbatched_results = super().cross_validate(
            {c: metrics[c] for c in metrics if c not in batched}, folds
        )
        return dict(ChainMap(unbatched_results, *fold_results))


def _vectorize(
    rows: DataFrame, feature_names: Sequence[str], sparse: bool = False
) -> DataFrame:
    user_columns = (
        column for user in USER_TYPES for column in (user.name, user.lag, user.label)
    )
    rows = with_feature_vector(rows, feature_names, sparse)
    return select_columns(
        rows, "features", "pos", "fold", "fold_pos", "daypart", *user_columns
    )


def task_count(n_rows: int) -> int:
    """Return the partition count. It depends only on the row count, because MLlib samples per partition."""
    balanced_count = math.ceil(math.sqrt(n_rows / _ROWS_PER_TASK_SQUARED))
    return max(
        min(n_rows // _MIN_TASK_ROWS, balanced_count),
        math.ceil(n_rows / _MAX_TASK_ROWS),
        1,
    )


def _repartition_and_sort(
    store: FeatureStore, rows: DataFrame, n_rows: int
) -> DataFrame:
    """Repartition the feature rows and sort within each partition.

    Large datasets are shuffled by run without the weekly profile, which is sent once per run and joined back.
    Each run is then sorted by weekday and hour, so features shared by adjacent rows compress to about one copy.
    """
    n_tasks = task_count(n_rows)
    run_keys = (*SERIES_KEYS, "run")
    if n_rows <= _MAX_SINGLY_DEALT_ROWS:
        return rows.repartition(n_tasks, *SERIES_KEYS, "pos").sortWithinPartitions(
            *SERIES_KEYS, "pos"
        )
    runs_df = derive(rows.drop(*PROFILE_COLUMNS), run=f"pos div {_RUN_ROWS}")
    profile_df = (
        select_columns(runs_df, *run_keys)
        .distinct()
        .join(store.statistics.profile, list(SERIES_KEYS))
    )
    joined_df = with_profile(
        runs_df.repartition(n_tasks, *run_keys),
        SingleTaskLayout(run_keys),
        profile_df.repartition(n_tasks, *run_keys),
    )
    return joined_df.sortWithinPartitions(*run_keys, *SLOT_KEYS, "pos")


@contextmanager
def training_set(
    store: FeatureStore,
    folded: DataFrame | None = None,
    feature_names: Sequence[str] | None = None,
) -> Iterator[TrainingSet]:
    """Yield a training set that stays cached for the duration of the ``with`` block.

    ``folded`` holds rows with fold assignments; by default, all of the store's training rows are used.

    Rows are partitioned and sorted by series and position. This avoids skew from uneven series sizes and
    makes a fit's random sampling independent of the file layout, the cluster and task retries.
    """
    df = (
        derive(store.fitting_rows, fold="0", fold_pos="pos")
        if folded is None
        else folded
    )
    names = tuple(feature_names or store.feature_names)
    fold_counts = aggregate(
        df, ["fold"], n_rows="count(*)", n_fit=f"count_if({IS_PAST_WARMUP})"
    ).collect()
    sizes = {row.fold: row.n_fit for row in fold_counts}
    n_fit = sum(row.n_fit for row in fold_counts)
    vectors_df = _vectorize(
        _repartition_and_sort(store, df, sum(row.n_rows for row in fold_counts)),
        names,
        sparse=True,
    )
    # Serialized blocks are also compressed in memory, and Spark knows their exact size.
    with cached(vectors_df, StorageLevel.MEMORY_AND_DISK):
        if n_fit <= _MAX_UNBINNED_ROWS:
            vectors_df.count()
            yield TrainingSet(vectors_df, names, sizes)
            return
        with temporary_path(store.spark) as path:
            yield BinnedSet(
                vectors_df,
                names,
                sizes,
                df,
                BinnedRows.write(df.filter(IS_PAST_WARMUP), n_fit, names, path),
            )


def fit_forecasters(
    store: FeatureStore, candidates: Sequence[Candidate]
) -> list[Forecaster]:
    """Fit each candidate on all training rows."""
    with training_set(store) as dataset:
        return dataset.fit_all(candidates)
