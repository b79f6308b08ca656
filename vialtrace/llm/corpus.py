"""Readers for the tables in a corpus directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Corpus:
    """A directory of Parquet tables on any file system that Spark supports."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """The documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._table("documents")

    @property
    def labels(self) -> DataFrame:
        """Labels for a subset of the documents: ``doc_id``, ``quality`` (0 or 1) and ``toxic`` (0 or 1)."""
        return self._table("labels")

    @property
    def embeddings(self) -> DataFrame:
        """The embeddings table: ``vec_id`` and ``embedding``."""
        return self._table("embeddings")

    @property
    def pages(self) -> DataFrame:
        """The pages table: ``page_id``, ``url`` and ``html``."""
        return self._table("pages")

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")
