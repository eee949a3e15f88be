"""Save and load a fitted classifier or extractor as one JSON file on any Spark file system.

Deserialization follows the model class's type annotations, so a file can supply data but not code.
"""

import base64
import json
from dataclasses import asdict, is_dataclass
from typing import Any, get_args, get_origin, get_type_hints

import numpy as np
from pyspark.sql import SparkSession

from walkmatch.runtime import files


def _to_json_value(value: bytes | np.ndarray) -> Any:
    return (
        base64.b64encode(value).decode() if isinstance(value, bytes) else value.tolist()
    )


def _from_json_value(target_type: Any, value: Any) -> Any:
    if is_dataclass(target_type):
        hints = get_type_hints(target_type)
        return target_type(
            **{
                name: _from_json_value(hint, value[name])
                for name, hint in hints.items()
            }
        )
    if container_type := get_origin(target_type):
        return container_type(
            _from_json_value(get_args(target_type)[0], item) for item in value
        )
    return {bytes: base64.b64decode, np.ndarray: np.array}.get(
        target_type, target_type
    )(value)


def save_model(spark: SparkSession, model: Any, path: str) -> None:
    """Save a ``QualityClassifier``, ``ToxicityClassifier`` or ``MainTextExtractor`` as JSON."""
    files.write_text(spark, path, json.dumps(asdict(model), default=_to_json_value))


def load_model[Model](
    spark: SparkSession, model_class: type[Model], path: str
) -> Model:
    """Load an instance of ``model_class`` from a file written by :func:`save_model`."""
    return _from_json_value(model_class, json.loads(files.read_text(spark, path)))
