"""Persist a fitted model's arrays and settings as a single JSON file on any file system that Spark supports.

A model's size is bounded by its parameters. The file is written atomically and is never overwritten.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from vialtrace.sources.storage import Storage

MODEL_FILE = "model.json"


def write_model_parts(
    spark: SparkSession, model_dir: str, kind: str, **parts: Any
) -> None:
    """Save numbers and NumPy or Arrow arrays. Raises ``FileExistsError`` if the directory already contains a model."""
    content = json.dumps(
        {"kind": kind, "parts": parts}, default=lambda array: array.tolist()
    )
    Storage(spark, model_dir).create(MODEL_FILE, content)


def read_model_parts(spark: SparkSession, model_dir: str, kind: str) -> dict[str, Any]:
    """Load the parts saved by :func:`write_model_parts`, with arrays as lists. Raises ``ValueError`` if ``kind`` differs."""
    payload = json.loads(Storage(spark, model_dir).read_text(MODEL_FILE))
    if payload["kind"] != kind:
        raise ValueError(
            f"{model_dir} holds a {payload['kind']} model, not a {kind} model"
        )
    return payload["parts"]
