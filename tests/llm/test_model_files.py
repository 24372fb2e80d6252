"""Tests that models give identical results on unseen texts after a save/load round trip."""

import pytest

from hourcast.concurrency import map_concurrently
from hourcast.llm.compression import fit_floors, judge_quality
from hourcast.llm.importance import fit_importance, weigh
from hourcast.llm.language import fit_languages, identify_language
from hourcast.llm.model_files import load_model, save_model
from hourcast.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose
from tests.support import to_records

# Model name -> (fit function, transform function, output column that reflects the fit).
MODELS = {
    "language": (
        lambda df: fit_languages(df, sample_bytes=1 << 16),
        identify_language,
        "lang_pred",
    ),
    "toxicity": (
        lambda df: fit_toxicity(df, sample_bytes=1 << 17, folds=2),
        score_toxicity,
        "predicted",
    ),
    "importance": (
        lambda df: fit_importance(df, df.filter("toxic = 0")),
        weigh,
        "log_weight",
    ),
    "quality": (fit_floors, judge_quality, "kept"),
}


def test_save_and_load_preserves_model_results(spark, tmp_path):
    languages = ["north", "south"] * 150
    texts = [
        generate_prose(i, 100 + i // 2, language)
        for i, language in enumerate(languages)
    ]
    train_df = make_documents_df(spark, texts, lang=languages).selectExpr(
        "*", "int(lang = 'south') AS toxic"
    )
    test_df = make_documents_df(
        spark,
        [
            " ||| ".join(generate_prose("menu", 130).split()),
            generate_prose("new", 150, "south"),
            *EDGE_CASE_TEXTS,
        ],
    )

    def assert_round_trip(name: str) -> None:
        fit, transform, output_col = MODELS[name]
        save_model(spark, model := fit(train_df), f"{tmp_path}/{name}")
        actual = to_records(
            transform(test_df, load_model(spark, f"{tmp_path}/{name}")), "doc_id"
        )
        assert actual == to_records(transform(test_df, model), "doc_id"), name
        assert actual[0][output_col] != actual[1][output_col], name

    map_concurrently(spark, assert_round_trip, MODELS)


def test_load_raises_when_directory_has_no_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No finished output"):
        load_model(spark, str(tmp_path))
