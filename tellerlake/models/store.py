"""Versioned model storage in the warehouse. Each save adds a version; loading uses the latest."""

from __future__ import annotations

from pyspark.ml import PipelineModel

from tellerlake.sources.folders import Folder
from tellerlake.sources.warehouse import Warehouse


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> None:
    """Save `model` as the next version of `<name>_model`."""
    folder = Folder(warehouse.spark, warehouse.path(f"{name}_model"))
    with folder.temporary() as temp_path:
        model.save(temp_path)
        folder.publish(
            temp_path, f"version={max(folder.numbered('version'), default=0) + 1}"
        )


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest version of `<name>_model`. Its `transform` scores rows without retraining."""
    folder = Folder(warehouse.spark, warehouse.path(f"{name}_model"))
    versions = folder.numbered("version")
    if not versions:
        raise FileNotFoundError(f"no model has been saved in {folder.path}")
    return PipelineModel.load(f"{folder.path}/version={versions[-1]}")
