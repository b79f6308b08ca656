"""A Parquet table with atomic overwrite, append, and partition-level or file-level replace operations."""

from __future__ import annotations

import copy
from collections.abc import Iterable
from posixpath import dirname
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from vialtrace.warehouse.manifest import Manifest


class Table:
    """A handle on a table snapshot. It advances with its own commits, but not with those of other writers.

    A write can include *marks*: small metadata values, such as the last micro-batch applied, that are
    committed atomically with the data. A job can be made idempotent by checking its mark before writing.

    Args:
        path: The table's root directory.
        partition_by: A non-null, low-cardinality column or SQL expression to partition writes by.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self._partition_by = partition_by
        self._manifest = Manifest(spark, path)

    @property
    def version(self) -> int:
        """The snapshot version, equal to the number of commits so far."""
        return self._manifest.version

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit, even an empty one."""
        return self.version > 0

    @property
    def marks(self) -> dict[str, Any]:
        """The latest committed value of each mark."""
        return self._manifest.content.get("marks", {})

    @property
    def partitions(self) -> dict[str, list[str]]:
        """A mapping from each partition value, as a string, to its directories or their remaining files."""
        return self._manifest.content.get("partitions", {})

    def at_version(self, version: int) -> Self:
        """Return a snapshot of the table as of ``version``."""
        snapshot = copy.copy(self)
        snapshot._manifest = Manifest(self.spark, self.path, version)
        return snapshot

    def partitions_changed_since(self, snapshot: Table) -> list[str]:
        """Return the partitions that were added, rewritten or dropped since an earlier snapshot."""
        names = {*self.partitions, *snapshot.partitions}
        return sorted(
            name
            for name in names
            if self.partitions.get(name) != snapshot.partitions.get(name)
        )

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. Later writes don't affect the returned DataFrame."""
        if not self.exists:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        names = self.partitions if partitions is None else map(str, partitions)
        return self.read_files(
            path for name in names for path in self.partitions.get(name, ())
        )

    def read_files(self, paths: Iterable[str]) -> DataFrame:
        """Read the given data files or directories using the table's schema."""
        return self._manifest.read_folders(
            paths, StructType.fromJson(self._manifest.content["schema"])
        )

    def files_holding(self, keys_df: DataFrame) -> list[str]:
        """Return the files that contain a row matching a key in ``keys_df``.

        This collects no more file paths to the driver than scan planning already lists.
        """
        if not self.partitions:
            return []
        existing_df = self.read().select(
            *keys_df.columns, col("_metadata.file_path").alias("_file")
        )
        files_df = (
            existing_df.join(keys_df.distinct(), keys_df.columns, "left_semi")
            .select("_file")
            .distinct()
        )
        return sorted(
            self._manifest.relative_path(uri) for (uri,) in files_df.collect()
        )

    def overwrite(self, rows: DataFrame, **marks: Any) -> None:
        """Overwrite the entire table with ``rows``."""
        self.replace(self.partitions, rows, **marks)

    def append(self, rows: DataFrame, **marks: Any) -> None:
        """Append ``rows`` to the table."""
        self.replace((), rows, **marks)

    def replace(self, partitions: Iterable[Any], rows: DataFrame, **marks: Any) -> None:
        """Drop ``partitions`` and append ``rows``, which may also belong to other partitions."""
        dropped = set(map(str, partitions))
        self._commit(
            {
                name: paths
                for name, paths in self.partitions.items()
                if name not in dropped
            },
            rows,
            marks,
        )

    def replace_files(
        self, files: Iterable[str], rows: DataFrame, **marks: Any
    ) -> None:
        """Drop files returned by :meth:`files_holding` and append ``rows``, retaining all other files."""
        dropped = set(files)
        files_by_dir = {
            directory: self._manifest.files_in(directory)
            for directory in set(map(dirname, dropped))
        }
        retained_partitions = {
            name: remaining
            for name, paths in self.partitions.items()
            if (
                remaining := [
                    item
                    for path in paths
                    for item in files_by_dir.get(path, [path])
                    if item not in dropped
                ]
            )
        }
        self._commit(retained_partitions, rows, marks)

    def _commit(
        self,
        partition_paths: dict[str, list[str]],
        rows: DataFrame,
        marks: dict[str, Any],
    ) -> None:
        if partition_paths and sorted(rows.dtypes) != sorted(self.read(()).dtypes):
            raise ValueError(
                f"The columns {rows.dtypes} don't match those stored at {self.path}"
            )
        partition_cols = [expr(self._partition_by)] if self._partition_by else []
        for partition_values, directory in self._manifest.write_folders(
            rows, partition_cols
        ).items():
            name = "".join(partition_values)
            partition_paths[name] = [*partition_paths.get(name, ()), directory]
        self._manifest.commit(
            schema=rows.schema.jsonValue(),
            partitions=partition_paths,
            marks={**self.marks, **marks},
        )
