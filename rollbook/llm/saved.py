"""Save and load fitted models for reuse on later corpora."""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol, TypeVar

from pyspark.sql import SparkSession

from rollbook.errors import RollbookError
from rollbook.sources.folders import Folder


class Serializable(Protocol):
    def to_bytes(self) -> bytes: ...


Model = TypeVar("Model", bound=Serializable)


def fit_or_load_model(
    spark: SparkSession,
    fit: Callable[[], Model],
    deserialize: Callable[[bytes], Model],
    *,
    name: str,
    model_path: str | None,
    retrain: bool,
    kind: str = "model",
) -> Model:
    """Fit a model and save it as a new version, or load the latest if ``retrain`` is false.

    Each ``name`` has its own subdirectory, so one ``model_path`` can hold several models. If no
    path is given, the model is not saved.
    """
    model_dir = Folder(spark, model_path) / name if model_path else None
    if not retrain:
        if not (serialized := model_dir and model_dir.latest_version()):
            raise RollbookError(f"no {kind} for {name!r} is saved at {model_path}")
        return deserialize(serialized)
    model = fit()
    if model_dir:
        model_dir.publish_version(model.to_bytes())
    return model
