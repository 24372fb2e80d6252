"""Save and load fitted text models, so that later crawls are scored with the same frozen statistics.

A model's structure is stored as JSON and its arrays as Parquet, so loading never executes stored code. Model size
is bounded by the sample or histogram it was fitted on.
"""

import io
from dataclasses import fields, is_dataclass
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from hourcast.frames import create_local_df
from hourcast.llm import compression, importance, language, toxicity
from hourcast.schema import to_ddl
from hourcast.sources.versions import CommitLog

Model = (
    language.LanguageModel
    | toxicity.ToxicityModel
    | importance.ImportanceModel
    | compression.QualityRules
)

_KINDS = {
    "language_model": language.LanguageModel,
    "context_level": language.ContextLevel,
    "toxicity_model": toxicity.ToxicityModel,
    "class_models": toxicity.ClassModels,
    "gram_level": toxicity.NgramLevel,
    "calibration": toxicity.Calibration,
    "importance_model": importance.ImportanceModel,
    "hashed_grams": importance.HashedNgrams,
    "quality_rules": compression.QualityRules,
}
_KIND_NAMES = {cls: name for name, cls in _KINDS.items()}
_ARRAY_SCHEMA = {"number": "int", "content": "binary"}


def _serialize_part(part: Any, arrays: list[dict]) -> Any:
    """Convert part of a model to a JSON-compatible value. Arrays are appended to ``arrays`` and referenced by index."""
    if isinstance(part, np.ndarray):
        np.save(buffer := io.BytesIO(), part, allow_pickle=False)
        arrays.append({"number": len(arrays), "content": buffer.getvalue()})
        return {"array": len(arrays) - 1}
    if is_dataclass(part):
        return {
            _KIND_NAMES[type(part)]: {
                field.name: _serialize_part(getattr(part, field.name), arrays)
                for field in fields(part)
            }
        }
    if isinstance(part, dict):
        return {"dict": [_serialize_part(item, arrays) for item in part.items()]}
    if isinstance(part, (list, tuple)):
        return {
            "list" if isinstance(part, list) else "tuple": [
                _serialize_part(item, arrays) for item in part
            ]
        }
    return part


def _deserialize_part(serialized: Any, arrays: list[bytes]) -> Any:
    if not isinstance(serialized, dict):
        return serialized
    ((kind, content),) = serialized.items()
    if kind == "array":
        return np.load(io.BytesIO(arrays[content]), allow_pickle=False)
    if kind in _KINDS:
        return _KINDS[kind](
            **{
                name: _deserialize_part(value, arrays)
                for name, value in content.items()
            }
        )
    return {"dict": dict, "list": list, "tuple": tuple}[kind](
        _deserialize_part(item, arrays) for item in content
    )


def save_model(spark: SparkSession, model: Model, root: str) -> None:
    """Publish a model as the latest version under ``root``. An interrupted save leaves the previous version current."""
    arrays: list[dict] = []
    serialized = _serialize_part(model, arrays)
    with CommitLog(spark, root).publish() as version_dir:
        create_local_df(spark, arrays, _ARRAY_SCHEMA).write.parquet(
            (version_dir / "arrays").path
        )
        (version_dir / "outline.json").create_json(serialized)


def load_model(spark: SparkSession, root: str) -> Model:
    """Load the latest model under ``root``. It produces exactly the same scores as the model that was saved."""
    version_dir = CommitLog(spark, root).current()
    arrays = (
        spark.read.schema(to_ddl(_ARRAY_SCHEMA))
        .parquet((version_dir / "arrays").path)
        .toArrow()
        .sort_by("number")
    )
    return _deserialize_part(
        (version_dir / "outline.json").read_json(), arrays["content"].to_pylist()
    )
