"""Train random forests and gradient-boosted trees on binned rows, following MLlib's parameters and semantics.

Each MLlib fit keeps its own copy of the data, at about 470 bytes per row. Here all fits share the same blocks:
one Spark job per tree level builds count and label histograms for each open node, which determine the best splits.
"""

import math
from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.regression import GBTRegressor

from hourcast.concurrency import map_concurrently
from hourcast.frames import select_columns
from hourcast.models.binned import BinnedRows, Binning, unpack_bins, write_blocks
from hourcast.models.routes import Predictor, Route, RowSets
from hourcast.models.tree_models import Node, Split, Tree, TreeEstimator, to_mllib_model
from hourcast.schema import to_ddl
from hourcast.sources.scratch import temporary_path

# Labels are rounded to multiples of this so that sums are exact and splits do not depend on row order.
_LABEL_UNIT = 2.0**-20

# Histogram bin budget per job, which bounds task memory and result size.
_MAX_JOB_BINS = 1 << 18

# Two columns are aggregated in one pass if their joint histogram has at most this many bins.
_MAX_PAIR_BINS = 1 << 10

# Tasks recompute residuals from the pending trees. After this many trees, the residuals are materialized instead.
_MAX_PENDING_TREES = 25


def _candidate_splits(binning: Binning, feature_names: Sequence[str]) -> list[Split]:
    cuts = {
        name: [
            (edge, column, low, len(edges) + 1)
            for low, edge in enumerate(edges.tolist(), start=1)
        ]
        for column, (name, edges) in enumerate(binning.edges.items())
    }
    for column, names in enumerate(binning.indicators.values(), start=len(cuts)):
        cuts |= {
            name: [(0.5, column, low, low + 1)]
            for low, name in enumerate(names, start=1)
        }
    return [
        Split(feature, *cut)
        for feature, name in enumerate(feature_names)
        for cut in cuts[name]
    ]


def _features_per_node(strategy: str, n_features: int) -> int:
    sizes = {
        "all": n_features,
        "sqrt": n_features**0.5,
        "log2": math.log2(n_features),
        "onethird": n_features / 3,
    }
    return max(
        math.ceil(
            sizes[strategy] if strategy in sizes else float(strategy) * n_features
        ),
        1,
    )


def sample_row_counts(
    keys: np.ndarray, seed: int, rate: float, with_replacement: bool
) -> np.ndarray:
    """Return how many times each row is sampled for a tree. Sampling is deterministic per row key and seed."""
    hashes = keys ^ np.random.SeedSequence(seed).generate_state(1)
    for multiplier in (0x85EBCA6B, 0xC2B2AE35):
        hashes = (hashes ^ (hashes >> 15)) * np.uint32(multiplier)
    poisson_pmf = [math.exp(-rate) * rate**k / math.factorial(k) for k in range(10)]
    thresholds = np.cumsum(poisson_pmf if with_replacement else [1 - rate]) * (
        2**32 - 1
    )
    return (hashes >= thresholds.astype(np.uint32)[:, None]).sum(axis=0, dtype=np.uint8)


@dataclass(frozen=True)
class _Residuals:
    """Residuals computed as a stored column minus the predictions of trees trained since it was written."""

    column: str
    pending: tuple[Predictor, ...] = ()

    def of(
        self, block: pa.StructScalar, row_sets: RowSets, rows: np.ndarray
    ) -> np.ndarray:
        residuals = (
            np.frombuffer(block[self.column].as_buffer(), np.float32)
            .take(rows)
            .astype(float)
        )
        for tree in self.pending:
            residuals -= tree.predict(row_sets, rows)
        return residuals


def _with_residuals(
    batches: Iterator[pa.RecordBatch],
    columns: Mapping[str, _Residuals],
    widths: Sequence[int],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, block in enumerate(batch.to_struct_array()):
            row = batch.slice(index, 1).select(["keys", "bins"])
            row_sets = RowSets(unpack_bins(block, widths))
            for name, residuals in columns.items():
                values = residuals.of(block, row_sets, np.arange(row_sets.n_rows))
                row = row.append_column(
                    name, pa.array([values.astype(np.float32).tobytes()])
                )
            yield row


@dataclass(frozen=True)
class _BinnedColumns:
    """The bin indices (``bins``) and number of bins (``widths``) for each column of a block."""

    bins: Sequence[np.ndarray]
    widths: Sequence[int]

    @cached_property
    def pairs(self) -> dict[tuple[int, int], np.ndarray]:
        """Joint bin indices for pairs of adjacent columns."""
        return {
            (first, second): self.bins[first].astype(np.uint16)
            * np.uint16(self.widths[second])
            + self.bins[second]
            for first, second in zip(
                range(0, len(self.bins), 2), range(1, len(self.bins), 2)
            )
            if self.widths[first] * self.widths[second] <= _MAX_PAIR_BINS
        }

    def sums(
        self, columns: Sequence[int], rows: np.ndarray, values: np.ndarray
    ) -> list[np.ndarray]:
        """Sum the given rows' values by bin for each column, processing columns in pairs for large inputs."""
        marginals = {}
        if len(columns) * 2 > len(self.bins) and len(rows) > _MAX_PAIR_BINS:
            for (first, second), joint_bins in self.pairs.items():
                joint_sums = _sum_by_bin(
                    joint_bins.take(rows),
                    values,
                    self.widths[first] * self.widths[second],
                )
                joint_sums = joint_sums.reshape(self.widths[first], self.widths[second])
                marginals[first], marginals[second] = joint_sums.sum(
                    axis=1
                ), joint_sums.sum(axis=0)
        return [
            (
                marginals[col]
                if col in marginals
                else _sum_by_bin(self.bins[col].take(rows), values, self.widths[col])
            )
            for col in columns
        ]


def _sum_by_bin(bins: np.ndarray, values: np.ndarray, width: int) -> np.ndarray:
    sums = np.zeros(width, values.dtype)
    np.add.at(sums, bins.astype(np.intp), values)
    return sums


@dataclass(frozen=True)
class _HistogramRequest:
    """A request for row counts and residual sums per bin. ``wanted`` lists columns by tree seed and leaf index."""

    routes: Mapping[int, Route]
    wanted: Mapping[int, Mapping[int, Sequence[int]]]
    residuals: _Residuals
    rate: float
    with_replacement: bool
    n_bins: int

    def of(
        self, block: pa.StructScalar, binned: _BinnedColumns, row_sets: RowSets
    ) -> np.ndarray:
        keys = np.frombuffer(block["keys"].as_buffer(), np.uint32)
        histograms = []
        for seed, leaves in self.wanted.items():
            sample_counts = sample_row_counts(
                keys, seed, self.rate, self.with_replacement
            )
            members = self.routes[seed].members(
                row_sets, row_sets.pack(sample_counts > 0)
            )
            rows_by_leaf = row_sets.places([members[leaf] for leaf in leaves])
            rows = np.concatenate(rows_by_leaf)
            # Pack counts into the real part and residuals into the imaginary part to sum both in one pass.
            values = np.empty(len(rows), complex)
            values.real = weights = sample_counts.take(rows).astype(float)
            values.imag = (
                np.rint(self.residuals.of(block, row_sets, rows) / _LABEL_UNIT)
                * _LABEL_UNIT
                * weights
            )
            for columns, leaf_rows in zip(leaves.values(), rows_by_leaf):
                histograms += binned.sums(columns, leaf_rows, values[: len(leaf_rows)])
                values = values[len(leaf_rows) :]
        sums = np.concatenate(histograms)
        return np.vstack([sums.real, sums.imag])


def _compute_histograms(
    block: pa.StructScalar, requests: Sequence[_HistogramRequest], widths: Sequence[int]
) -> np.ndarray:
    binned = _BinnedColumns(unpack_bins(block, widths), widths)
    row_sets = RowSets(binned.bins)
    return np.hstack([request.of(block, binned, row_sets) for request in requests])


class _Ensemble:
    """Training state for one estimator. Forest trees are grown in parallel and boosted trees sequentially.

    As in MLlib, the first boosted tree fits the label with weight 1, and each later tree fits twice the residual.
    """

    def __init__(
        self,
        estimator: TreeEstimator,
        binning: Binning,
        n_rows: int,
        feature_names: Sequence[str],
    ):
        self.estimator = estimator
        self.widths = binning.widths
        self.n_features = len(feature_names)
        self.n_tried = _features_per_node(
            estimator.getFeatureSubsetStrategy(), self.n_features
        )
        self.min_rows = max(
            estimator.getMinInstancesPerNode(),
            estimator.getMinWeightFractionPerNode() * n_rows,
        )
        self.splits = _candidate_splits(binning, feature_names)
        split_indices = np.array(
            [
                (split.feature, split.column, split.low, split.high)
                for split in self.splits
            ],
            int,
        )
        self.features, self.columns, lows, highs = split_indices.reshape(-1, 4).T
        offsets = np.cumsum([0, *self.widths])
        self.cells = [
            np.arange(start, stop) for start, stop in zip(offsets, offsets[1:])
        ]
        self.lows, self.highs = (
            offsets[self.columns] + lows,
            offsets[self.columns] + highs,
        )

        self.is_boosted = isinstance(estimator, GBTRegressor)
        self.residuals = _Residuals(estimator.getLabelCol())
        self.trees = {}
        self.weights = []
        self.waiting = deque()
        self.asked = {}
        for _ in range(1 if self.is_boosted else estimator.getNumTrees()):
            self._plant(1.0)

    def _plant(self, weight: float) -> None:
        seed = self.estimator.getSeed() + len(self.trees)
        self.trees[seed] = [Node()]
        self.weights.append(weight)
        self.waiting.append((seed, 0, None))

    @property
    def weighted(self) -> list[tuple[Tree, float]]:
        return list(zip(self.trees.values(), self.weights))

    def request(self, max_bins: int) -> _HistogramRequest:
        """Dequeue the next leaves, sample a feature subset for each, and build their histogram request."""
        leaf_columns, n_bins, self.asked = {}, 0, {}
        while self.waiting and n_bins <= max_bins:
            seed, leaf, sibling_info = self.waiting.popleft()
            feature_ranks = np.random.default_rng(
                [seed, self.trees[seed][leaf].path]
            ).permutation(self.n_features)
            candidates = np.flatnonzero(feature_ranks[self.features] < self.n_tried)
            columns = np.unique(self.columns[candidates]).tolist() or [0]
            leaf_columns.setdefault(seed, {})[leaf] = columns
            self.asked.setdefault(seed, []).append(
                (leaf, sibling_info, candidates, columns)
            )
            n_bins += sum(self.widths[column] for column in columns)
        routes = {
            seed: Route.to(self.trees[seed], leaves)
            for seed, leaves in leaf_columns.items()
        }
        sampling = (
            self.estimator.getSubsamplingRate(),
            not self.is_boosted and self.estimator.getBootstrap(),
        )
        return _HistogramRequest(
            routes, leaf_columns, self.residuals, *sampling, n_bins
        )

    def receive(self, sums: np.ndarray) -> None:
        """Split the leaves of the last request using their aggregated histograms."""
        if self.is_boosted and len(self.trees) > 1:
            sums = sums * [[1], [2]]
        for seed, leaves in self.asked.items():
            for leaf, sibling_info, candidates, columns in leaves:
                bin_indices = np.concatenate([self.cells[column] for column in columns])
                histogram = np.zeros((2, sum(self.widths)))
                histogram[:, bin_indices], sums = (
                    sums[:, : len(bin_indices)],
                    sums[:, len(bin_indices) :],
                )
                if leaf == 0:
                    self.trees[seed][0] = Node(
                        1, *histogram[:, self.cells[columns[0]]].sum(axis=1).tolist()
                    )
                self._divide(seed, leaf, histogram, candidates)
                if sibling_info:
                    sibling, parent_histogram = sibling_info
                    self._divide(
                        seed, sibling, parent_histogram - histogram, candidates
                    )
        if (
            self.is_boosted
            and not self.waiting
            and len(self.trees) < self.estimator.getMaxIter()
        ):
            predictor = Predictor.of(*self.weighted[-1])
            self.residuals = replace(
                self.residuals, pending=(*self.residuals.pending, predictor)
            )
            self._plant(self.estimator.getStepSize())

    def _divide(
        self, seed: int, leaf: int, histogram: np.ndarray, candidates: np.ndarray
    ) -> None:
        """Split a leaf on the valid candidate with the highest gain, if there is one."""
        tree = self.trees[seed]
        cumulative = np.hstack([np.zeros((2, 1)), histogram.cumsum(axis=1)])
        node = tree[leaf]
        n_right, sum_right = (
            cumulative[:, self.highs[candidates]] - cumulative[:, self.lows[candidates]]
        )
        n_left = node.n - n_right
        sum_left = node.total - sum_right
        mean_diff = sum_left / n_left.clip(1) - sum_right / n_right.clip(1)
        gains = (
            (np.minimum(n_left, n_right) >= self.min_rows)
            * n_left
            * n_right
            * (mean_diff / max(node.n, 1)) ** 2
        )
        if not gains.any() or gains.max() < self.estimator.getMinInfoGain():
            return
        best, left = gains.argmax(), len(tree)
        tree[leaf] = node._replace(
            split=self.splits[candidates[best]], left=left, gain=float(gains[best])
        )
        tree.append(Node(2 * node.path, float(n_left[best]), float(sum_left[best])))
        tree.append(
            Node(2 * node.path + 1, float(n_right[best]), float(sum_right[best]))
        )
        if tree[left].depth >= self.estimator.getMaxDepth():
            return
        smaller, larger = sorted((left, left + 1), key=lambda child: tree[child].n)
        # Without feature subsampling, the larger child's histogram is its parent's minus its sibling's.
        if self.n_tried == self.n_features:
            self.waiting.append((seed, smaller, (larger, histogram)))
        else:
            self.waiting += [(seed, smaller, None), (seed, larger, None)]


def _store_residuals(
    rows: BinnedRows, ensembles: Sequence[_Ensemble], path: str
) -> BinnedRows:
    """Rewrite the blocks with one residual column per ensemble, applying its pending trees if at the limit."""
    columns = {}
    for index, ensemble in enumerate(ensembles):
        name = f"residuals_{index}"
        pending = ensemble.residuals.pending
        to_apply = pending if len(pending) >= _MAX_PENDING_TREES else ()
        columns[name] = replace(ensemble.residuals, pending=to_apply)
        ensemble.residuals = _Residuals(name, pending[len(to_apply) :])
    schema = to_ddl(
        {"keys": "binary", "bins": "array<binary>", **dict.fromkeys(columns, "binary")}
    )
    blocks = rows.blocks.mapInArrow(
        partial(_with_residuals, columns=columns, widths=rows.binning.widths), schema
    )
    return replace(rows, blocks=write_blocks(blocks, path))


def fit_trees(
    estimators: Sequence[TreeEstimator],
    rows: BinnedRows,
    n_rows: int,
    feature_names: Sequence[str],
) -> list[Model]:
    """Fit one model per estimator on all ``n_rows`` binned rows, sharing each pass over the data."""
    spark = rows.blocks.sparkSession
    labels = sorted({estimator.getLabelCol() for estimator in estimators})
    rows = replace(rows, blocks=select_columns(rows.blocks, "keys", "bins", *labels))
    ensembles = [
        _Ensemble(estimator, rows.binning, n_rows, feature_names)
        for estimator in estimators
    ]
    with ExitStack() as stack:
        while active := [ensemble for ensemble in ensembles if ensemble.waiting]:
            if any(
                len(ensemble.residuals.pending) >= _MAX_PENDING_TREES
                for ensemble in active
            ):
                with stack.pop_all():
                    rows = _store_residuals(
                        rows, active, stack.enter_context(temporary_path(spark))
                    )
            # Ensembles with fewer queued leaves go first, so their unused bin budget is available to the others.
            active.sort(key=lambda ensemble: len(ensemble.waiting))
            requests, n_bins = [], 0
            for index, ensemble in enumerate(active):
                requests.append(
                    ensemble.request(
                        max(_MAX_JOB_BINS - n_bins, 0) // (len(active) - index)
                    )
                )
                n_bins += requests[-1].n_bins
            histogram_fn = partial(
                _compute_histograms, requests=requests, widths=rows.binning.widths
            )
            sums = rows.in_few_tasks(n_rows).total(histogram_fn, (2, n_bins))
            for ensemble, request in zip(active, requests):
                ensemble.receive(sums[:, : request.n_bins])
                sums = sums[:, request.n_bins :]
    return map_concurrently(
        spark,
        lambda ensemble: to_mllib_model(
            spark, ensemble.estimator, ensemble.weighted, len(feature_names)
        ),
        ensembles,
    )
