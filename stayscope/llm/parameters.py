"""Serialize a trained model's settings and arrays as a small table, storable on any Spark-writable file system."""

import io
import json
from collections.abc import Mapping
from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from stayscope.sources.tables import create_small_dataframe

_PART_BYTES = 1 << 20


def build_parameter_table(
    spark: SparkSession, settings: object, arrays: Mapping[str, np.ndarray]
) -> DataFrame:
    """Serialize a settings dataclass and bounded-size arrays to an ``.npz`` archive, with one row per chunk."""
    archive = io.BytesIO()
    np.savez_compressed(archive, settings=json.dumps(asdict(settings)), **arrays)
    data = archive.getvalue()
    parts = (
        (start, data[start : start + _PART_BYTES])
        for start in range(0, len(data), _PART_BYTES)
    )
    return create_small_dataframe(spark, parts, {"start": "bigint", "part": "binary"})


def read_parameters[Settings](
    df: DataFrame, settings_cls: type[Settings]
) -> tuple[Settings, dict[str, np.ndarray]]:
    """Deserialize the settings and arrays from :func:`build_parameter_table`, without using pickle."""
    arrays = dict(
        np.load(io.BytesIO(b"".join(part for _, part in sorted(df.collect()))))
    )
    fields = json.loads(arrays.pop("settings").item())
    return (
        settings_cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in fields.items()
            }
        ),
        arrays,
    )
