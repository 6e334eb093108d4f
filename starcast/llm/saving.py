"""Persist fitted models of bounded size, so they can be trained once and applied by later jobs."""

from __future__ import annotations

from dataclasses import is_dataclass
from typing import Any, Self, get_type_hints

import numpy as np
from pyspark.sql import SparkSession

from starcast.sources.tables import VersionStore
from starcast.toolkit.files import Folder

_MODEL_FILE_NAME = "model.json"


class Saveable:
    """Mixin for dataclasses of numbers, arrays and nested records. Stored as JSON, so loading never executes code."""

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as the latest version in `folder`. Readers get the previous version until the write completes."""
        with VersionStore(spark, folder).add("fitted") as version:
            version.write_json(
                _MODEL_FILE_NAME,
                {"kind": type(self).__name__, "fields": _to_json_value(self)},
            )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the latest model saved in `folder`, with no loss of precision."""
        saved = Folder(spark, VersionStore(spark, folder).newest().path).read_json(
            _MODEL_FILE_NAME
        )
        if saved["kind"] != cls.__name__:
            raise ValueError(f"{folder} holds a {saved['kind']}, not a {cls.__name__}.")
        return _from_json_value(saved["fields"], cls)


def _is_record_type(value_type: type) -> bool:
    return is_dataclass(value_type) or hasattr(value_type, "_fields")


def _to_json_value(value: Any) -> Any:
    if isinstance(value, np.ndarray):
        return {
            "type": value.dtype.name,
            "shape": value.shape,
            "entries": value.ravel().tolist(),
        }
    if _is_record_type(type(value)):
        return {
            name: _to_json_value(field)
            for name, field in (
                vars(value) if is_dataclass(value) else value._asdict()
            ).items()
        }
    return value


def _from_json_value(value: Any, target_type: type) -> Any:
    if target_type is np.ndarray:
        return np.array(value["entries"], value["type"]).reshape(value["shape"])
    if _is_record_type(target_type):
        field_types = get_type_hints(target_type)
        return target_type(
            **{
                name: _from_json_value(field, field_types[name])
                for name, field in value.items()
            }
        )
    return value
