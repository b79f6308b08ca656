"""Replay historical data through a streaming job in chunks to simulate a live run."""

from __future__ import annotations

import math
import posixpath
from collections import defaultdict

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from vialtrace.feeds import Feed
from vialtrace.runtime import create_empty_df, new_scratch_path
from vialtrace.sources.landing import LONG_NAMES, LandingZone
from vialtrace.sources.storage import Storage
from vialtrace.streaming.job import StreamJob, read_parquet_stream

DEFAULT_NUM_CHUNKS = 3
# Larger tables are split into more chunks to keep the micro-batch size proportional to the cluster.
CHUNK_ROWS_PER_CORE = 2_000_000
# Allowed error in each split point, as a fraction of one chunk.
SPLIT_QUANTILE_ERROR = 0.03


class StreamSimulator:
    """Stages rows in an outbox directory, then moves them chunk by chunk into a job's source directories.

    The job is stopped after each chunk and resumed from its persisted state for the next.
    """

    def __init__(
        self, spark: SparkSession, instalments: int = DEFAULT_NUM_CHUNKS
    ) -> None:
        self._spark = spark
        self._instalments = instalments
        self._storage = Storage(spark, new_scratch_path(spark, "playback"))
        self._folders: dict[int, list[str]] = defaultdict(list)

    def stream(self, name: str, df: DataFrame, sort_key: Column) -> DataFrame:
        """Return ``df`` as a stream, split into roughly equal chunks by the numeric ``sort_key``.

        Rows with the same key go into the same chunk, so ordering by batch date never splits a batch.
        """
        max_chunk_rows = (
            CHUNK_ROWS_PER_CORE * self._spark.sparkContext.defaultParallelism
        )
        num_chunks = max(self._instalments, math.ceil(df.count() / max_chunk_rows))
        keyed = df.withColumn("order", sort_key.cast("double"))
        quantiles = keyed.approxQuantile(
            "order",
            [i / num_chunks for i in range(num_chunks)],
            SPLIT_QUANTILE_ERROR / num_chunks,
        )
        splits = [-math.inf, *sorted(set(quantiles or [0.0])), math.inf]
        bucketed = Bucketizer(
            splits=splits, inputCol="order", outputCol="instalment"
        ).transform(keyed)
        bucketed = bucketed.drop("order").withColumn(
            "instalment", col("instalment").cast("int")
        )
        outbox = f"outbox/{name}"
        bucketed.write.partitionBy("instalment").parquet(self._storage.url(outbox))
        for partition_dir in self._storage.names(outbox):
            self._folders[int(partition_dir.partition("=")[2])].append(
                f"{name}/{partition_dir}"
            )
        self._storage.make_folder(f"inbox/{name}")
        return read_parquet_stream(
            self._spark, self._storage.url(f"inbox/{name}"), df.schema
        )

    def landing(self, feed: Feed, lines: DataFrame) -> LandingZone:
        """Stage ``lines`` as files and return the landing zone where they will arrive, batch by batch."""
        LandingZone(self._spark, self._storage.url("outbox")).lay_out(lines)
        if self._storage.exists(f"outbox/{LONG_NAMES}"):
            self._folders[0].append(LONG_NAMES)
        batch_dirs = self._storage.names(f"outbox/feed={feed.name}")
        for index, batch_dir in enumerate(batch_dirs):
            self._folders[index * self._instalments // len(batch_dirs)].append(
                f"feed={feed.name}/{batch_dir}"
            )
        return LandingZone(self._spark, self._storage.url("inbox"))

    def run(self, job: StreamJob) -> DataFrame:
        """Replay all chunks through ``job`` and return its result."""
        for _, directories in sorted(self._folders.items()):
            for directory in directories:
                self._storage.make_folder(f"inbox/{posixpath.dirname(directory)}")
                self._storage.move(f"outbox/{directory}", f"inbox/{directory}")
            job.catch_up()
        if not self._folders:
            # Spark runs no micro-batch without input, so apply an empty one to create the job's tables.
            job.apply(create_empty_df(self._spark, job.source().schema), epoch=-1)
        return job.result()
