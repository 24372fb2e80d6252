"""Access to the persisted feature table, its statistics and its feature names."""

from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import groupby

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from hourcast.frames import derive, select_columns, text
from hourcast.functions.calendar import weekend_flag
from hourcast.operators.encoding import (
    INTERACTIONS,
    NUMERIC_FEATURES,
    SEPARATOR,
    CATEGORICAL_VARIABLES,
    SeriesStatistics,
    indicator_names_expr,
    with_interactions,
)
from hourcast.operators.runs import unpack_runs
from hourcast.operators.splits import IS_TEST, IS_TRAIN, IS_PAST_WARMUP
from hourcast.operators.targets import LABEL_COLUMNS, with_labels
from hourcast.schema import COUNT_COLUMNS
from hourcast.sources.files import Location
from hourcast.sources.versions import CommitLog

# Derived from other columns in the same row, so compact tables recompute them on read.
IMPLIED_COLUMNS = (
    "wind",
    *INTERACTIONS,
    *(name for name in LABEL_COLUMNS if name not in COUNT_COLUMNS),
)

_MAX_DENSE_INDICATORS = 96


class FeatureStore:
    """One completed output of :func:`hourcast.plans.preprocess.prepare_features`.

    One-hot indicators are stored sparsely: each row holds only the level of each categorical variable.
    """

    def __init__(self, folder: Location):
        self.folder = folder
        self.spark = folder.spark

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "FeatureStore":
        """Open the latest committed version under ``root``."""
        return cls(CommitLog(spark, root).current())

    def table(self, name: str) -> DataFrame:
        """Read an auxiliary table stored alongside the feature rows."""
        return self.spark.read.parquet((self.folder / name).path)

    @cached_property
    def _names(self) -> dict:
        return (self.folder / "names.json").read_json()

    @cached_property
    def features(self) -> DataFrame:
        """The ``position`` and ``name`` of every model feature."""
        return self.spark.read.schema("position bigint, name string").parquet(
            (self.folder / "feature_names").path
        )

    @cached_property
    def feature_names(self) -> tuple[str, ...]:
        """Ordered feature names, collected to the driver since MLlib vectors and models hold per-feature data anyway."""
        return tuple(self.features.toArrow().sort_by("position")["name"].to_pylist())

    @property
    def label_names(self) -> tuple[str, ...]:
        return tuple(self._names["labels"])

    @cached_property
    def statistics(self) -> SeriesStatistics:
        return SeriesStatistics(self.table("scales"), self.table("profile"))

    @cached_property
    def vocabulary(self) -> DataFrame:
        return self.table("vocabulary")

    @cached_property
    def rows(self) -> DataFrame:
        """Train and test rows. The table is partitioned by ``split``, so filtering on it prunes partitions."""
        stored_df = self.spark.read.schema(self._names["schema"]).parquet(
            (self.folder / "rows").path
        )
        if set(IMPLIED_COLUMNS) <= set(stored_df.columns):
            return stored_df
        hourly_df = (
            unpack_runs(stored_df)
            if "n_hours" in stored_df.columns
            else derive(stored_df, weekend=weekend_flag("weekday"))
        )
        return select_columns(
            with_labels(with_interactions(hourly_df)), *self._names["columns"]
        )

    @property
    def fitting_rows(self) -> DataFrame:
        return self.rows.filter(f"{IS_TRAIN} AND {IS_PAST_WARMUP}")

    @property
    def scored_rows(self) -> DataFrame:
        return self.rows.filter(f"{IS_TEST} AND {IS_PAST_WARMUP}")


def _one_hot(column: str, data_type: str, levels: Sequence[str]) -> str:
    """Build a SQL expression that one-hot encodes ``column`` using a constant lookup table."""
    vectors = (
        ", ".join("1D" if level == active else "0D" for level in levels)
        for active in (None, *levels)
    )
    index_expr = f"array_position(CAST(array({', '.join(map(text, levels))}) AS array<{data_type}>), {column})"
    return f"array({', '.join(f'array({vector})' for vector in vectors)})[int(coalesce({index_expr}, 0))]"


def _dense_vector(
    dtypes: Mapping[str, str], columns: Sequence[str], indicators: Sequence[str]
) -> Column:
    numeric_exprs = ", ".join(
        f"coalesce(double({column}), double('nan'))" for column in columns
    )
    array_exprs = [f"array({numeric_exprs})"]
    for variable, pairs in groupby(
        (name.split(SEPARATOR, 1) for name in indicators), key=lambda pair: pair[0]
    ):
        array_exprs.append(
            _one_hot(
                CATEGORICAL_VARIABLES[variable],
                dtypes[CATEGORICAL_VARIABLES[variable]],
                [level for _, level in pairs],
            )
        )
    metadata = {"ml_attr": {"num_attrs": len(columns) + len(indicators)}}
    return array_to_vector(expr(f"concat({', '.join(array_exprs)})")).alias(
        "features", metadata=metadata
    )


def with_feature_vector(
    df: DataFrame, feature_names: Sequence[str], sparse: bool = False
) -> DataFrame:
    """Add the MLlib vector column ``features``. Baseline and unseen levels have no indicator and encode as all zeros.

    Dense vectors are faster to build. ``sparse`` vectors use less memory and are always used when the number
    of indicators exceeds ``_MAX_DENSE_INDICATORS``.
    """
    columns = [
        NUMERIC_FEATURES[name] for name in feature_names if name in NUMERIC_FEATURES
    ]
    indicators = [name for name in feature_names if name not in NUMERIC_FEATURES]
    if not sparse and len(indicators) <= _MAX_DENSE_INDICATORS:
        return df.select("*", _dense_vector(dict(df.dtypes), columns, indicators))
    if indicators:
        encoder = CountVectorizerModel.from_vocabulary(indicators, "levels", "one_hot")
        df = encoder.transform(derive(df, levels=indicator_names_expr()))
        columns.append("one_hot")
    assembler = VectorAssembler(
        inputCols=columns, outputCol="features", handleInvalid="keep"
    )
    return assembler.transform(df).drop("levels", "one_hot")
