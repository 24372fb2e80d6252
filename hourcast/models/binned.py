"""Compact training data for the built-in model families, written in one pass without a shuffle.

Tree models need only the bin index of each numeric feature and the level of each categorical variable,
which take one byte each. Linear models need only the cross-product (Gram) matrix.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from hourcast.frames import MERGE_FAN_IN, create_local_df, merge_blocks, select_columns
from hourcast.operators.encoding import (
    NUMERIC_FEATURES,
    SEPARATOR,
    CATEGORICAL_VARIABLES,
)
from hourcast.schema import SERIES_KEYS, USER_TYPES, to_ddl

# Bins per numeric feature and approximate sample size for computing bin edges, as in MLlib. Training uses all rows.
_MAX_BINS = 32
_EDGE_SAMPLE_ROWS = 10_000

_BLOCK_ROWS = 200_000

# Training makes hundreds of short passes, so each task needs enough rows to amortize its startup overhead.
_MIN_PASS_ROWS = 400_000
_MAX_PASS_ROWS = 2_000_000

# If the partial sums of all tasks exceed this many values, merge them on the executors before collecting.
_MAX_COLLECTED_SUMS = 1 << 22

# Cross-products grow quadratically with the feature count, so they are skipped above this limit.
_MAX_CROSSED_FEATURES = 512

_LABELS = tuple(user.label for user in USER_TYPES)
_ROW_HASH = f"xxhash64({', '.join(SERIES_KEYS)}, pos)"


def bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute approximately equal-frequency bin edges from the midpoints between adjacent distinct values."""
    distinct, counts = np.unique(values[np.isfinite(values)], return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < _MAX_BINS:
        return midpoints
    edges, cum_counts = [], np.cumsum(counts).tolist()
    for edge, cum_count, next_cum_count in zip(
        midpoints.tolist(), cum_counts, cum_counts[1:]
    ):
        target_count = (len(edges) + 1) * cum_counts[-1] / _MAX_BINS
        if abs(cum_count - target_count) < abs(next_cum_count - target_count):
            edges.append(edge)
    return np.array(edges)


@dataclass(frozen=True)
class Binning:
    """Column layout of a block: numeric features with their ``edges``, then categoricals with their ``indicators``.

    A categorical's bin is the 1-based index of the row's indicator in its list. All other levels map to bin 0.
    """

    edges: Mapping[str, np.ndarray]
    indicators: Mapping[str, Sequence[str]]

    @property
    def names(self) -> list[str]:
        return [
            *self.edges,
            *(name for names in self.indicators.values() for name in names),
        ]

    @property
    def widths(self) -> list[int]:
        """The number of bins in each column."""
        return [
            len(splits) + 1
            for splits in (*self.edges.values(), *self.indicators.values())
        ]

    @property
    def has_products(self) -> bool:
        return len(self.names) <= _MAX_CROSSED_FEATURES


def _assign_bins(
    batch: pa.RecordBatch, numeric_values: np.ndarray, binning: Binning
) -> list[np.ndarray]:
    columns = [
        len(edges) - (values <= edges[:, None]).sum(axis=0, dtype=np.uint8)
        for edges, values in zip(binning.edges.values(), numeric_values)
    ]
    for variable, indicators in binning.indicators.items():
        levels = batch[CATEGORICAL_VARIABLES[variable]].dictionary_encode(
            null_encoding="encode"
        )
        names = pc.binary_join_element_wise(
            variable, levels.dictionary.cast(pa.string()), SEPARATOR
        )
        indicator_idx = pc.index_in(
            names, value_set=pa.array(indicators, pa.string())
        ).fill_null(-1)
        columns.append(
            (indicator_idx.take(levels.indices).to_numpy() + 1).astype(
                np.min_scalar_type(len(indicators))
            )
        )
    return columns


def _cross_products(
    numeric_values: np.ndarray, bins: Sequence[np.ndarray], binning: Binning
) -> np.ndarray:
    """Compute the Gram matrix of the intercept, the features (in binning order) and the labels."""
    if not binning.has_products:
        return np.zeros(0)
    n_numeric = len(binning.edges)
    one_hot = (
        levels == np.arange(1, width)[:, None]
        for levels, width in [*zip(bins, binning.widths)][n_numeric:]
    )
    design = np.vstack(
        [
            np.ones(numeric_values.shape[1]),
            numeric_values[:n_numeric],
            *one_hot,
            numeric_values[n_numeric:],
        ]
    )
    return design @ design.T


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], binning: Binning, block_rows: int
) -> Iterator[pa.RecordBatch]:
    buffers = defaultdict(list)
    products = defaultdict(int)
    codec = pa.Codec("zstd", 3)

    def flush_block(fold: int) -> pa.RecordBatch:
        keys, *columns = (b"".join(column) for column in zip(*buffers.pop(fold)))
        row = {
            "fold": fold,
            "keys": keys,
            **dict(zip(_LABELS, columns)),
            "products": products.pop(fold).tobytes(),
        }
        bins = [
            codec.compress(column, asbytes=True) for column in columns[len(_LABELS) :]
        ]
        return pa.RecordBatch.from_pylist([{**row, "bins": bins}])

    for batch in batches:
        for fold in batch["fold"].unique().to_pylist():
            fold_batch = batch.filter(pc.equal(batch["fold"], fold))
            values = (
                fold_batch["numbers"]
                .flatten()
                .to_numpy()
                .reshape(fold_batch.num_rows, -1)
                .T.copy()
            )
            if not np.isfinite(values).all():
                raise ValueError("Features and labels must be finite")
            bins, labels = _assign_bins(fold_batch, values, binning), values[
                len(binning.edges) :
            ].astype(np.float32)
            buffers[fold].append(
                [fold_batch["key"].to_numpy().astype(np.uint32), *labels, *bins]
            )
            products[fold] += _cross_products(values, bins, binning)
            if sum(len(chunk[0]) for chunk in buffers[fold]) >= block_rows:
                yield flush_block(fold)
    yield from map(flush_block, list(buffers))


def unpack_bins(block: pa.StructScalar, widths: Sequence[int]) -> list[np.ndarray]:
    """Decompress a block's bin columns. This is deferred because Spark copies each block several times per pass."""
    n_rows = len(np.frombuffer(block["keys"].as_buffer(), np.uint32))
    dtypes = (np.min_scalar_type(width - 1) for width in widths)
    return [
        np.frombuffer(
            pa.decompress(column.as_buffer(), n_rows * dtype.itemsize, "zstd"), dtype
        )
        for column, dtype in zip(block["bins"].values, dtypes)
    ]


def write_blocks(blocks_df: DataFrame, path: str) -> DataFrame:
    """Write blocks to Parquet and read them back. One block per file limits writer and reader buffering."""
    options = {
        "compression": "zstd",
        "maxRecordsPerFile": 1,
        "parquet.enable.dictionary": False,
    }
    blocks_df.write.options(**options).parquet(path)
    return blocks_df.sparkSession.read.schema(blocks_df.schema).parquet(path)


def _merge_partial_sums(parts: pa.Table) -> dict:
    return {
        "sums": sum(
            np.frombuffer(part.as_buffer()) for part in parts.sort_by("block")["sums"]
        ).tobytes()
    }


@dataclass(frozen=True)
class BinnedRows:
    """Binned training rows, packed into single-fold blocks and read by at most ``tasks`` tasks.

    Each block stores flat arrays of the per-column ``bins``, the labels, and ``keys`` that seed per-row sampling.
    """

    blocks: DataFrame
    binning: Binning
    tasks: int

    @classmethod
    def write(
        cls, df: DataFrame, n_rows: int, feature_names: Sequence[str], path: str
    ) -> "BinnedRows":
        """Bin ``n_rows`` training rows and write them to ``path``. Requires a ``fold`` column."""
        numeric_features = {
            name: NUMERIC_FEATURES[name]
            for name in feature_names
            if name in NUMERIC_FEATURES
        }
        indicators = [name for name in feature_names if name not in numeric_features]
        numeric_expr = f"array({', '.join([*numeric_features.values(), *_LABELS])})"
        projected_df = select_columns(
            df,
            "fold",
            *CATEGORICAL_VARIABLES.values(),
            key=_ROW_HASH,
            numbers=numeric_expr,
        )
        sample = select_columns(
            projected_df.filter(f"pmod(key, {n_rows}) < {_EDGE_SAMPLE_ROWS}"), "numbers"
        ).toArrow()
        columns = (
            sample["numbers"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(sample.num_rows, -1)
            .T
        )
        binning = Binning(
            {
                name: bin_edges(values)
                for name, values in zip(numeric_features, columns)
            },
            {
                variable: [
                    name for name in indicators if name.startswith(variable + SEPARATOR)
                ]
                for variable in CATEGORICAL_VARIABLES
            },
        )
        schema = {
            "fold": "bigint",
            **dict.fromkeys(["keys", *_LABELS, "products"], "binary"),
            "bins": "array<binary>",
        }
        packed_df = projected_df.mapInArrow(
            partial(_pack_blocks, binning=binning, block_rows=_BLOCK_ROWS),
            to_ddl(schema),
        )
        blocks_df = write_blocks(packed_df, path)
        return cls(blocks_df, binning, blocks_df.rdd.getNumPartitions())

    def before(self, fold: int | None) -> "BinnedRows":
        """Return the rows before the fold's validation period, or all rows if ``fold`` is None."""
        return (
            self
            if fold is None
            else replace(self, blocks=self.blocks.filter(f"fold < {fold}"))
        )

    def in_few_tasks(self, n_rows: int) -> "BinnedRows":
        """Coalesce the blocks to a partition count sized for ``n_rows`` rows."""
        n_cores = self.blocks.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(
            min(math.ceil(n_rows / _MIN_PASS_ROWS), n_cores),
            math.ceil(n_rows / _MAX_PASS_ROWS),
            1,
        )
        return replace(
            self,
            blocks=self.blocks.coalesce(n_partitions),
            tasks=min(n_partitions, self.tasks),
        )

    def total(
        self, block_fn: Callable[[pa.StructScalar], np.ndarray], shape: tuple[int, int]
    ) -> np.ndarray:
        """Apply ``block_fn`` to each block and sum the results, first within and then across partitions."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = sum(
                block_fn(block)
                for batch in batches
                for block in batch.to_struct_array()
            )
            if isinstance(sums, np.ndarray):
                yield pa.record_batch(
                    {
                        "block": [TaskContext.get().partitionId()],
                        "sums": [sums.tobytes()],
                    }
                )

        partial_sums_df = self.blocks.mapInArrow(
            sum_partition, "block bigint, sums binary"
        )
        if self.tasks * math.prod(shape) > _MAX_COLLECTED_SUMS:
            partial_sums_df = merge_blocks(
                partial_sums_df,
                [],
                self.tasks * MERGE_FAN_IN,
                _merge_partial_sums,
                {"sums": "binary"},
            )
        return sum(
            np.frombuffer(sums) for _, sums in sorted(partial_sums_df.collect())
        ).reshape(shape)

    def equivalent_rows(self, feature_names: Sequence[str]) -> DataFrame:
        """Synthesize two rows per column with the full data's means and covariances, and so its least-squares fit."""
        index_by_name = {
            name: index
            for index, name in enumerate([*self.binning.names, *_LABELS], start=1)
        }
        projected = replace(self, blocks=select_columns(self.blocks, "products"))
        width = len(index_by_name) + 1
        products = projected.total(
            lambda block: np.frombuffer(block["products"].as_buffer()), (width, width)
        )
        selected_idx = [index_by_name[name] for name in (*feature_names, *_LABELS)]
        moments = products / products[0, 0]
        means = moments[0, selected_idx]
        covariances = moments[np.ix_(selected_idx, selected_idx)] - np.outer(
            means, means
        )
        eigenvalues, eigenvectors = np.linalg.eigh(covariances)
        # Constant columns must stay exactly constant despite floating-point error.
        has_variance = covariances.diagonal() > 1e-12 * moments.diagonal()[selected_idx]
        offsets = (
            eigenvectors * np.sqrt(len(selected_idx) * eigenvalues.clip(0))
        ).T * has_variance
        records = (
            {
                "features": row[: len(feature_names)],
                **dict(zip(_LABELS, row[len(feature_names) :])),
            }
            for row in np.vstack([means + offsets, means - offsets]).tolist()
        )
        schema = {"features": "array<double>", **dict.fromkeys(_LABELS, "double")}
        synthetic_df = create_local_df(
            self.blocks.sparkSession, records, schema
        ).coalesce(1)
        return synthetic_df.withColumn("features", array_to_vector("features"))
