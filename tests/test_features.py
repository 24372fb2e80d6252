"""Test the feature table's storage layout, feature names and absence of test set leakage."""

from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq

from hourcast.models.features import FeatureStore, with_feature_vector
from hourcast.operators import encoding
from hourcast.operators.layout import SingleTaskLayout
from hourcast.operators.scaling import with_profile
from hourcast.operators.targets import LABEL_COLUMNS
from hourcast.plans.preprocess import preprocess
from hourcast.schema import SERIES_KEYS
from hourcast.settings import MAX_GROUP_ROWS
from tests.support import (
    assert_same_rows,
    column,
    make_raw_df,
    to_records,
    report,
    setting,
)


def test_store_is_partitioned_by_split_and_quarantines_invalid_rows(
    spark, awkward_features
):
    store_dir = awkward_features.folder
    assert (store_dir / "rows").names() == ["split=test", "split=train"]
    assert awkward_features.label_names == LABEL_COLUMNS
    rejection_reasons = set(
        column(spark.read.parquet((store_dir / "rejected").path), "verdict")
    )
    assert rejection_reasons == {"missing_date", "bad_date", "missing_hr", "bad_hr"}


def test_full_year_with_three_weather_categories_yields_80_features_without_leakage(
    spark, tmp_path
):
    def make_history_df(**test_overrides):
        weather = ["clear", "cloudy", "snow", "clear", "clear"]
        rows = [
            report(hour, weather=weather[hour % 5], temperature=float(hour % 31))
            for hour in range(11_000)
        ]
        return make_raw_df(
            spark, [*rows[:8800], *({**row, **test_overrides} for row in rows[8800:])]
        )

    baseline_store = preprocess(make_history_df(), str(tmp_path))
    modified_store = preprocess(
        make_history_df(weather="fog", temperature=-40.0, guest_users=10**6),
        str(tmp_path),
    )

    assert (
        len(baseline_store.feature_names) == 80
        and modified_store.feature_names == baseline_store.feature_names
    )
    assert_same_rows(
        modified_store.rows.filter("split = 'train'"),
        baseline_store.rows.filter("split = 'train'"),
    )
    assert column(
        modified_store.vocabulary.filter("status = 'unseen'"), "indicator"
    ) == ["weather_FOG"]
    assert FeatureStore.open(spark, str(tmp_path)).folder == modified_store.folder


def test_large_vocabulary_is_indexed_in_sorted_order(spark):
    levels_df = spark.range(120_000).selectExpr(
        "'weather' AS variable", "'R' || id AS level", "'kept' AS status"
    )
    with setting(spark, MAX_GROUP_ROWS, 50_000):
        features_df = encoding.index_features(
            levels_df.selectExpr("*", "'weather_' || level AS indicator")
        )
        rows = to_records(features_df, "position")
    expected = [
        *encoding.NUMERIC_FEATURES,
        *sorted(f"weather_R{i}" for i in range(120_000)),
    ]
    assert [(row["position"], row["name"]) for row in rows] == list(enumerate(expected))


def test_dense_vectors_match_sparse_without_per_level_columns(spark, capsys):
    feature_names = [
        "wind",
        "psi",
        "hr_1",
        "hr_12",
        "weather_7",
        "weather_IT'S_${X}",
        "weather_",
        "day_6",
        "daypart_eve",
    ]
    input_df = spark.createDataFrame(
        [
            (1, 0.5, 12, "IT'S_${X}", 6, 1, "eve"),
            (0, None, 0, None, 2, 2, "morn"),
            (0, -1.0, 1, "", 0, 3, "eve"),
        ],
        "wind int, scaled_psi double, hr int, weather string, weekday int, month int, daypart string",
    )
    dense_df = with_feature_vector(input_df, feature_names)
    sparse_df = with_feature_vector(input_df, feature_names, sparse=True)
    np.testing.assert_array_equal(
        *(
            [row.features.toArray() for row in df.collect()]
            for df in (dense_df, sparse_df)
        )
    )
    dense_df.explain()
    assert (
        dense_df.columns == sparse_df.columns
        and "weather_" not in capsys.readouterr().out
    )


def test_feature_rows_are_written_without_dictionary_encoding(awkward_features):
    footers = [
        pq.read_metadata(urlparse(path).path)
        for path in awkward_features.rows.inputFiles()
    ]
    chunks = [
        footer.row_group(0).column(i)
        for footer in footers
        if footer.num_rows
        for i in range(footer.num_columns)
    ]
    assert {(chunk.compression, chunk.has_dictionary_page) for chunk in chunks} == {
        ("ZSTD", False)
    }


def test_weekly_profile_map_is_not_rebuilt_per_lookup(spark, awkward_features, capsys):
    hours_df = awkward_features.rows.select(*SERIES_KEYS, "weekday", "hr")
    with_profile(
        hours_df, SingleTaskLayout(SERIES_KEYS), awkward_features.statistics.profile
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "map_from_entries" in plan and "element_at(map_from_entries" not in plan
