"""Ground-truth labels as JSON sidecar files of ``{record id: {flag: value}}``, stored separately from the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, explode, from_json, struct, to_json

from vialtrace.sources.csv_format import GROUND_TRUTH_PREFIX

SIDECAR_SCHEMA = "map<string, map<string, boolean>>"


def sidecar_folder(root: str, feed_name: str) -> str:
    """Return the path of a feed's labels under an export directory."""
    return f"{root}/ground_truth/{feed_name}"


def extract_embedded_labels(records: DataFrame, id_column: str) -> DataFrame:
    """Select the ``_ground_truth_`` columns of annotated records as a label table, stripping the prefix."""
    label_columns = [
        name for name in records.columns if name.startswith(GROUND_TRUTH_PREFIX)
    ]
    return records.select(
        id_column,
        *[col(name).alias(name[len(GROUND_TRUTH_PREFIX) :]) for name in label_columns],
    )


def write_sidecar(labels: DataFrame, id_column: str, path: str) -> None:
    """Write labels to a new directory as JSON Lines, one object per id, so that the files are splittable."""
    flags = struct(*[name for name in labels.columns if name != id_column])
    labels.select(to_json(create_map(id_column, flags))).write.text(path)


def read_sidecar(
    spark: SparkSession, path: str, one_object_per_file: bool = False
) -> DataFrame:
    """Read labels as rows of ``record_id``, ``flag_name`` and ``flag_value``. Malformed JSON fails the read.

    With ``one_object_per_file``, each file is a single, possibly multiline, JSON object, as simple tools
    tend to write it. Such a file is not splittable and is read by one task.
    """
    parsed = from_json("value", SIDECAR_SCHEMA, {"mode": "FAILFAST"})
    text_df = spark.read.text(path, wholetext=one_object_per_file)
    records = text_df.select(explode(parsed).alias("record_id", "flags"))
    return records.select(
        "record_id", explode("flags").alias("flag_name", "flag_value")
    )
