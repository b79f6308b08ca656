"""The landing zone, where incoming CSV files are staged for ingestion.

The layout is ``feed=<name>/batch_date=<yyyy-MM-dd>/<file>``. For a large file, ``<file>`` may be a directory
of part files, which are treated as one logical file. Within a batch, a file is identified by ``landed_as``,
the ``<file>`` path segment, while ``file_name`` is the original name given by the sender.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    regexp_replace,
    replace,
    sha2,
    split_part,
    substring_index,
    translate,
    try_url_decode,
    url_encode,
    when,
)

from vialtrace.feeds import Feed
from vialtrace.operators.joins import broadcast_or_salted_join
from vialtrace.runtime import create_small_df
from vialtrace.sources.csv_format import parse_lines
from vialtrace.sources.storage import Storage

BATCH_FOLDER_PREFIX = "batch_date="
FILE_KEY = ["batch_date", "landed_as"]

# File systems limit names to 255 bytes. Long names are hashed, and the originals kept in this lookup table.
LONG_NAMES = "long_names"
MAX_ESCAPED_LENGTH = 200
LANDED_NAME_PATTERN = r"\Afile=[0-9a-f]{32}-"


def _escape_file_name(file_name: str) -> Column:
    """Percent-encode a name for use in a path, with ``~`` for ``%`` so file systems and URLs don't re-encode it."""
    return translate(replace(url_encode(file_name), lit("*"), lit("%2A")), "%", "~")


def _original_file_name(landed_as: Column) -> Column:
    encoded_name = translate(
        regexp_replace(landed_as, LANDED_NAME_PATTERN, ""), "~", "%"
    )
    plain_name = replace(landed_as, lit("+"), lit("%2B"))
    return coalesce(
        try_url_decode(
            when(landed_as.rlike(LANDED_NAME_PATTERN), encoded_name).otherwise(
                plain_name
            )
        ),
        landed_as,
    )


def _select_with_file_key(
    feed: Feed, source_df: DataFrame, *columns: Column
) -> DataFrame:
    path_suffix = substring_index(
        "_metadata.file_path", f"/feed={feed.name}/{BATCH_FOLDER_PREFIX}", -1
    )
    batch_date = (
        substring_index(path_suffix, "/", 1).try_cast("date").alias("batch_date")
    )
    landed_as = split_part(path_suffix, lit("/"), lit(2)).alias("landed_as")
    return source_df.select(batch_date, landed_as, *columns).filter(
        "batch_date IS NOT NULL"
    )


def _select_lines(feed: Feed, text_df: DataFrame) -> DataFrame:
    return _select_with_file_key(
        feed, text_df, expr(r"trim(TRAILING '\r' FROM value) AS line_text")
    )


class LandingZone:
    """A landing zone directory. Reads never modify its files."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._storage = Storage(spark, root)

    def folder(self, feed: Feed) -> str:
        """Return the directory that contains a feed's batches."""
        return self._storage.url(f"feed={feed.name}")

    def lay_out(self, lines: DataFrame) -> None:
        """Write rows of ``feed``, ``batch_date``, ``file_name``, ``line_no`` and ``line_text`` as new files.

        Each task writes its own part file, so a large file is never funneled through a single task.
        """
        partition_columns = ["feed", "batch_date", "file"]
        escaped_name = _escape_file_name("file_name")
        is_long = length(escaped_name) > MAX_ESCAPED_LENGTH
        name_key = when(is_long, sha2("file_name", 256)).otherwise(escaped_name)
        keyed_df = lines.withColumn(
            "file", concat(lit(f"{uuid.uuid4().hex}-"), name_key)
        )
        long_names = keyed_df.filter(is_long).selectExpr(
            "concat('file=', file) AS landed_as", "file_name AS long_name"
        )
        if not long_names.isEmpty():
            long_names.distinct().write.parquet(
                self._storage.url(LONG_NAMES), mode="append"
            )
        sorted_df = keyed_df.sortWithinPartitions(*partition_columns, "line_no").select(
            *partition_columns, "line_text"
        )
        sorted_df.write.mode("append").partitionBy(*partition_columns).text(
            self._storage.root
        )

    def batch_dates(self, feed: Feed) -> list[date]:
        """Return the feed's batch dates in order. The list may be empty, but the landing zone root must exist."""
        self._storage.require_root()
        names = self._storage.names(f"feed={feed.name}")
        batch_folders = (name for name in names if name.startswith(BATCH_FOLDER_PREFIX))
        return [
            date.fromisoformat(name.removeprefix(BATCH_FOLDER_PREFIX))
            for name in batch_folders
        ]

    def files(self, feed: Feed) -> DataFrame:
        """Return ``batch_date``, ``landed_as`` and ``file_name`` for each of the feed's non-empty files."""
        if not self.batch_dates(feed):
            return create_small_df(
                self.spark, [], "batch_date date, landed_as string, file_name string"
            )
        listing = self.spark.read.load(
            self.folder(feed), "binaryFile", recursiveFileLookup=True
        )
        return self._named(_select_with_file_key(feed, listing).distinct())

    def lines(self, feed: Feed, batch_dates: Iterable[date]) -> DataFrame:
        """Return ``batch_date``, ``landed_as`` and ``line_text`` for every line in the given batches."""
        paths = [
            f"{self.folder(feed)}/{BATCH_FOLDER_PREFIX}{batch_date}"
            for batch_date in batch_dates
        ]
        return _select_lines(
            feed, self.spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
        )

    def line_stream(self, feed: Feed) -> DataFrame:
        """Stream the lines of files as they arrive, with the same schema as :meth:`lines`."""
        self._storage.make_folder(f"feed={feed.name}")
        return _select_lines(
            feed,
            self.spark.readStream.text(
                self.folder(feed), lineSep="\n", recursiveFileLookup=True
            ),
        )

    def records(self, feed: Feed, lines: DataFrame) -> DataFrame:
        """Parse each line into one row with its ``file_name``: a record, a rejected line or a skipped line."""
        return parse_lines(self._named(lines), feed.record_schema, keep_skipped=True)

    def _named(self, df: DataFrame) -> DataFrame:
        decoded_name = _original_file_name(col("landed_as"))
        if not self._storage.exists(LONG_NAMES):
            return df.withColumn("file_name", decoded_name)
        df = broadcast_or_salted_join(
            df,
            self.spark.read.parquet(self._storage.url(LONG_NAMES)),
            ["landed_as"],
            "left",
        )
        return df.withColumn("file_name", coalesce("long_name", decoded_name)).drop(
            "long_name"
        )
