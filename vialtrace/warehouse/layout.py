"""Directory layout of the warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vialtrace.feeds import Feed
from vialtrace.runtime import new_scratch_path
from vialtrace.warehouse.audited import AuditedTable
from vialtrace.warehouse.current import CurrentTable
from vialtrace.warehouse.ledger import FileLedger
from vialtrace.warehouse.table import Table


@dataclass(frozen=True)
class Warehouse:
    """A directory of bronze, silver and gold tables. Tables are opened at their latest version."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch space."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def bronze(self, feed: Feed) -> AuditedTable:
        """Open the table of all record versions delivered by a feed, creating it empty if missing."""
        table = AuditedTable(self.spark, f"{self.root}/bronze/{feed.name}", feed.suite)
        return table.create_if_missing(feed.schema)

    def ledger(self, feed: Feed) -> FileLedger:
        """Open the ledger of files loaded into a feed's bronze table."""
        return FileLedger(self.spark, f"{self.root}/bronze/{feed.name}_files")

    def silver(self, feed: Feed) -> CurrentTable:
        """Open the table holding the latest version of each of a feed's published records."""
        return CurrentTable(
            self.spark, f"{self.root}/silver/{feed.name}", feed.id_column
        )

    def gold_path(self, name: str) -> str:
        """Return the path of a gold table."""
        return f"{self.root}/gold/{name}"

    def gold(self, name: str, partition_by: str | None = None) -> Table:
        """Open a gold table of detector verdicts or a materialized report."""
        return Table(self.spark, self.gold_path(name), partition_by)

    def merged_gold(self, name: str, feed: Feed) -> CurrentTable:
        """Open a gold table of verdicts that batches are upserted into directly, bypassing the silver layer."""
        return CurrentTable(
            self.spark, self.gold_path(f"{name}_merged"), feed.id_column
        )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a gold table with ``df`` and return the rows read back from it."""
        table = self.gold(name)
        table.overwrite(df)
        return table.read()
