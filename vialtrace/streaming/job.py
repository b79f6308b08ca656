"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vialtrace.warehouse.layout import Warehouse
from vialtrace.warehouse.table import Table


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, max_bytes: int | None = None
) -> DataFrame:
    """Read the Parquet files under ``path`` recursively as a stream.

    By default a micro-batch includes all new files, so a batch moved in as one directory is processed together.
    ``max_bytes`` limits each micro-batch to that size (but at least one file), processing a backlog oldest first.
    """
    reader = spark.readStream.schema(schema)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(path, recursiveFileLookup=True)


def is_epoch_committed(table: Table, epoch: int) -> bool:
    """Return whether ``table`` has already committed this micro-batch. The table must record ``epoch`` on each write."""
    return table.exists and table.marks["epoch"] >= epoch


class StreamJob(ABC):
    """Base class for a streaming query and the warehouse tables it maintains.

    The checkpoint and state tables are stored under ``streams/<name>`` in the warehouse, so the job
    resumes where it left off when restarted from any process.
    """

    name: str

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to :meth:`apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        """Update the tables with one micro-batch. Must be idempotent, as it may be retried after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query. It stops after the available input, unless given an interval such as ``"1 minute"``."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.source().writeStream.trigger(**trigger).foreachBatch(self.apply)
        return writer.start(checkpointLocation=self.state_path("progress"))

    def catch_up(self) -> None:
        """Process all available input and block until done."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def state_path(self, subdirectory: str) -> str:
        """Return the path of ``subdirectory`` within the job's state directory."""
        return f"{self.warehouse.root}/streams/{self.name}/{subdirectory}"
