"""Prepare model-ready features and labels from raw reports."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame

from hourcast.concurrency import map_concurrently, run_concurrently
from hourcast.frames import select_columns
from hourcast.models.features import FeatureStore
from hourcast.operators.encoding import (
    NUMERIC_FEATURES,
    CATEGORICAL_VARIABLES,
    SeriesStatistics,
    fit_vocabulary,
    index_features,
)
from hourcast.operators.layout import Groups, Layout
from hourcast.operators.outlook import LAG_COLUMNS
from hourcast.operators.runs import pack_runs, unpack_runs
from hourcast.operators.scaling import fit_profile, fit_scales, scale_profile
from hourcast.operators.splits import split_reports
from hourcast.operators.targets import LABEL_COLUMNS, label_sides
from hourcast.operators.validation import get_invalid_rows, group_valid_series
from hourcast.schema import SERIES_KEYS, to_ddl
from hourcast.sources.files import Location
from hourcast.sources.scratch import scratch_scope
from hourcast.sources.tables import write_table
from hourcast.sources.versions import CommitLog

# Maps each table name to a function that builds it from a batch's split reports. Results are appended across batches.
SplitTableBuilders = Mapping[str, Callable[[Groups], DataFrame]]

# Besides features and labels, the table stores each split's row count (used to build folds) and the unscaled lags.
_COLUMNS = (
    *SERIES_KEYS,
    "pos",
    "ts",
    *NUMERIC_FEATURES.values(),
    *CATEGORICAL_VARIABLES.values(),
    *LABEL_COLUMNS,
    "n_rows",
    *LAG_COLUMNS,
    "split",
)

# Dictionary encoding is slow for about 50 numeric columns, and zstd compresses the repeated values just as well.
_ROW_FILE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

# Timestamps are delta-encoded. Row groups are kept small because readers buffer a whole row group of runs in memory.
_RUN_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#ts.list.element": "false",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
}


def _label_and_count(split: DataFrame, layout: Layout) -> DataFrame:
    return layout.by("split").attach(label_sides(split, layout), n_rows="count(*)")


def _write_splits(
    df: DataFrame, folder: Location, options: Mapping[str, str]
) -> DataFrame:
    """Write each split separately to avoid sorting wide rows. The split filter is pushed down below the cleaning."""
    spark = df.sparkSession

    def write_split(split_name: str) -> None:
        writer = (
            df.filter(f"split = '{split_name}'").drop("split").write.options(**options)
        )
        writer.parquet((folder / f"split={split_name}").path, mode="append")

    map_concurrently(spark, write_split, ["train", "test"])
    return spark.read.schema(df.schema).parquet(folder.path)


def _append(df: DataFrame, folder: Location) -> DataFrame:
    """Append rows to a Parquet table and return the full table."""
    df.write.parquet(folder.path, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def _write_series_batch(
    key_filter: str,
    series: Groups,
    folder: Location,
    compact: bool,
    extra_tables: SplitTableBuilders,
) -> DataFrame:
    """Write the tables for the batch of series matching ``key_filter``, and return all feature rows written so far."""
    split = series.pipe(split_reports)
    with split.cached():
        scales, profile, _ = run_concurrently(
            series.spark,
            lambda: _append(split.apply(fit_scales), folder / "scales"),
            lambda: _append(
                split.pipe(fit_profile).map(scale_profile).rows(), folder / "profile"
            ),
            lambda: [
                _append(build_table(split), folder / name)
                for name, build_table in extra_tables.items()
            ],
        )
        statistics = SeriesStatistics(
            scales.filter(key_filter), profile.filter(key_filter)
        )
        if compact:
            runs = split.pipe(label_sides).apply(pack_runs, statistics)
            return _write_splits(runs, folder / "rows", _RUN_FILE_OPTIONS)
        features_df = select_columns(
            statistics.encode(split.pipe(_label_and_count)), *_COLUMNS
        )
        return _write_splits(features_df, folder / "rows", _ROW_FILE_OPTIONS)


def _write_features(
    series: Groups, folder: Location, compact: bool, extra_tables: SplitTableBuilders
) -> DataFrame:
    for key_filter, batch in series.portions():
        features_df = _write_series_batch(
            key_filter, batch, folder, compact, extra_tables
        )
    return features_df


def prepare_features(
    series: Groups,
    root: str,
    rejected: DataFrame | None = None,
    compact: bool = False,
    extra_tables: SplitTableBuilders | None = None,
    **metadata: Any,
) -> FeatureStore:
    """Split valid reports, fit statistics on the train split, then clean and encode both splits.

    The output replaces any previous version under ``root``. The reports are shuffled once, by series;
    fitting, cleaning and joining the statistics all reuse that partitioning. A ``compact`` store holds the
    same rows in less space by packing consecutive readings into runs, which are encoded on read.
    ``extra_tables`` defines additional tables to write from the same shuffle. A large history is processed
    in batches of complete series to limit how much data is shuffled and cached at a time.
    """
    with CommitLog(series.spark, root).publish(**metadata) as folder, scratch_scope():
        features_df, _ = run_concurrently(
            series.spark,
            lambda: _write_features(series, folder, compact, extra_tables or {}),
            lambda: (
                None
                if rejected is None
                else write_table(rejected, (folder / "rejected").path)
            ),
        )
        vocabulary = write_table(
            fit_vocabulary(unpack_runs(features_df) if compact else features_df),
            (folder / "vocabulary").path,
        )
        index_features(vocabulary).write.parquet((folder / "feature_names").path)
        (folder / "names.json").create_json(
            {
                "labels": LABEL_COLUMNS,
                "columns": _COLUMNS,
                "schema": to_ddl(dict(features_df.dtypes)),
            }
        )
    return FeatureStore(folder)


def preprocess(raw: DataFrame, root: str) -> FeatureStore:
    """Run :func:`prepare_features` on a raw table, quarantining invalid rows with their validation result."""
    return prepare_features(group_valid_series(raw), root, get_invalid_rows(raw))
