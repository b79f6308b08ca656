"""Versioned manifest that provides atomic commits for all stored tables.

Spark writes data to a new, unreferenced directory. A numbered JSON manifest then lists the directories
that make up the table. Readers use the highest version, so they see all of a change or none of it, and
a job that fails before committing leaves only an orphaned directory.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType, TimestampType

from vialtrace.runtime import create_empty_df
from vialtrace.sources.storage import Storage


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has committed to the table since this writer opened it."""


def _timestamp_paths(data_type: DataType, path: tuple[str, ...] = ()) -> Iterator[str]:
    """Yield the Parquet column paths of the timestamp fields in ``data_type``."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _timestamp_paths(field.dataType, (*path, field.name))
    elif isinstance(data_type, ArrayType):
        yield from _timestamp_paths(data_type.elementType, (*path, "list", "element"))
    elif isinstance(data_type, TimestampType):
        yield ".".join(path)


class Manifest:
    """A single version of a table's manifest, defaulting to the latest at the time it is opened.

    Attributes:
        version: The version number, or 0 if the table doesn't exist yet.
        content: The committed table metadata. It references directories and never contains row data.
    """

    def __init__(
        self, spark: SparkSession, table_path: str, version: int | None = None
    ) -> None:
        self._spark = spark
        self._storage = Storage(spark, table_path)
        if version is None:
            version = max(
                (
                    int(name.removesuffix(".json"))
                    for name in self._storage.names("manifest")
                ),
                default=0,
            )
        self.version = version
        self.content: dict[str, Any] = (
            json.loads(self._storage.read_text(self._file(version))) if version else {}
        )

    @staticmethod
    def _file(version: int) -> str:
        return f"manifest/{version:010d}.json"

    def commit(self, **entries: Any) -> None:
        """Commit the next manifest version, with ``entries`` overwriting existing keys of the same name."""
        manifest_json = json.dumps({**self.content, **entries})
        try:
            self._storage.create(self._file(self.version + 1), manifest_json)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self._storage.root} has moved past version {self.version}"
            ) from error
        self.version, self.content = self.version + 1, json.loads(manifest_json)

    def write_folders(
        self, df: DataFrame, partition_cols: Sequence[Column]
    ) -> dict[tuple[str, ...], str]:
        """Write ``df`` without committing it and return the output directories, keyed by partition values."""
        root = f"data/{uuid.uuid4().hex}"
        partition_exprs = {
            f"split{depth}": col.cast("string")
            for depth, col in enumerate(partition_cols)
        }
        # Timestamps are high-cardinality. Attempting dictionary encoding on them takes a third of a log's write time.
        options = {
            f"parquet.enable.dictionary#{path}": "false"
            for path in _timestamp_paths(df.schema)
        }
        df.withColumns(partition_exprs).write.options(**options).partitionBy(
            *partition_exprs
        ).parquet(self._storage.url(root))

        directories: dict[tuple[str, ...], str] = {(): root}
        for _ in partition_exprs:
            directories = {
                (
                    *partition_values,
                    unquote(name.partition("=")[2]),
                ): f"{directory}/{name}"
                for partition_values, directory in directories.items()
                for name in self._storage.names(directory)
            }
        return directories

    def files_in(self, directory: str) -> list[str]:
        """List the files in a directory written by :meth:`write_folders`."""
        return [f"{directory}/{name}" for name in self._storage.names(directory)]

    @staticmethod
    def relative_path(uri: str) -> str:
        """Convert a data file URI reported by a scan to a path relative to the table root."""
        return "data/" + unquote(uri.rpartition("/data/")[2])

    def read_folders(self, paths: Iterable[str], schema: StructType) -> DataFrame:
        """Read the given directories or individual files written by :meth:`write_folders`."""
        urls = [self._storage.url(path) for path in paths]
        return (
            self._spark.read.schema(schema).parquet(*urls)
            if urls
            else create_empty_df(self._spark, schema)
        )
