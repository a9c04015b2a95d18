"""Save and load fitted corpus models on any Hadoop file system, so they can be reused across runs and corpora.

    <path>/<attempt>/<field>   a DataFrame field, such as a vocabulary
    <path>/<attempt>/parts     all arrays and plain values, keyed by name; written last

A model is a dataclass or named tuple whose field type hints drive deserialisation. Nothing is unpickled, so
loading a model cannot execute arbitrary code.
"""

import io
import json
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import is_dataclass
from types import UnionType
from typing import Any, TypeVar, get_args, get_origin, get_type_hints

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rinkline.runtime import collect_parameters, create_local_dataframe
from rinkline.sources.folders import glob_paths

MAX_PARTS = 10_000

Model = TypeVar("Model")


def load_or_fit_model(
    spark: SparkSession,
    path: str | None,
    model_cls: type[Model],
    fit: Callable[[], Model],
) -> Model:
    """Load the model at `path`, fitting and saving it first if none exists. If `path` is None, fit without saving."""
    if path is None:
        return fit()
    if not _list_completed_saves(spark, path):
        save_model(spark, fit(), path)
    return load_model(spark, model_cls, path)


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Save `model` to a new directory under `path`. Once complete, it supersedes earlier saves, which are retained."""
    model_dir = f"{path}/{time.time_ns()}-{uuid.uuid4().hex}"
    parts = []
    for name, value in _flatten_fields(type(model).__name__, model):
        if isinstance(value, DataFrame):
            value.write.parquet(f"{model_dir}/{name}")
        else:
            parts.append((name, _serialise_value(value)))
    create_local_dataframe(spark, parts, "name string, value binary").coalesce(
        1
    ).write.parquet(f"{model_dir}/parts")


def load_model(spark: SparkSession, model_cls: type[Model], path: str) -> Model:
    """Load the latest completed save at `path`. Raise LookupError if there is none or it is not a `model_cls`."""
    if not (model_dir := max(_list_completed_saves(spark, path), default=None)):
        raise LookupError(f"No model is stored at {path}.")
    parts = dict(
        collect_parameters(
            spark.read.parquet(f"{model_dir}/parts"), MAX_PARTS, "parts of a model"
        )
    )
    if not any(name.startswith(f"{model_cls.__name__}.") for name in parts):
        raise LookupError(f"The model at {path} is not a {model_cls.__name__}.")
    return _deserialise_value(
        model_cls.__name__,
        model_cls,
        parts,
        lambda name: spark.read.parquet(f"{model_dir}/{name}"),
    )


def _list_completed_saves(spark: SparkSession, path: str) -> list[str]:
    return [
        marker.removesuffix("/parts/_SUCCESS")
        for marker in glob_paths(spark, f"{path}/*/parts/_SUCCESS")
    ]


def _is_record_type(value_type: Any) -> bool:
    return is_dataclass(value_type) or hasattr(value_type, "_fields")


def _flatten_fields(name: str, value: Any) -> Iterator[tuple[str, Any]]:
    """Yield (dotted name, leaf) pairs for `value`. A dict yields its list of keys, then its values by position."""
    if _is_record_type(type(value)):
        for field in get_type_hints(type(value)):
            yield from _flatten_fields(f"{name}.{field}", getattr(value, field))
    elif isinstance(value, dict):
        yield name, list(value)
        for position, entry in enumerate(value.values()):
            yield from _flatten_fields(f"{name}.{position}", entry)
    else:
        yield name, value


def _serialise_value(value: Any) -> bytes:
    if isinstance(value, np.ndarray | pd.Index):
        np.save(buffer := io.BytesIO(), np.asarray(value), allow_pickle=False)
        return buffer.getvalue()
    return json.dumps(
        value.to_pylist() if isinstance(value, pa.Array) else value
    ).encode()


def _deserialise_value(
    name: str,
    value_type: Any,
    parts: Mapping[str, bytes],
    read_table: Callable[[str], DataFrame],
) -> Any:
    def deserialise_child(key: str | int, child_type: Any) -> Any:
        return _deserialise_value(f"{name}.{key}", child_type, parts, read_table)

    if isinstance(value_type, UnionType):
        return (
            None
            if parts.get(name) == b"null"
            else _deserialise_value(name, get_args(value_type)[0], parts, read_table)
        )
    if value_type is DataFrame:
        return read_table(name)
    if _is_record_type(value_type):
        return value_type(
            **{
                field: deserialise_child(field, hint)
                for field, hint in get_type_hints(value_type).items()
            }
        )
    if value_type in (np.ndarray, pd.Index):
        values = np.load(io.BytesIO(parts[name]), allow_pickle=False)
        return pd.Index(values) if value_type is pd.Index else values
    json_value = json.loads(parts[name])
    if get_origin(value_type) is dict:
        return {
            key: deserialise_child(position, get_args(value_type)[1])
            for position, key in enumerate(json_value)
        }
    return (
        pa.array(json_value, pa.string())
        if value_type is pa.Array
        else value_type(json_value)
    )
