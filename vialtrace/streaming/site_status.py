"""Maintain each site's current enrollment status and the date it took effect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lag, max_by, when

from vialtrace.feeds import SITES
from vialtrace.operators.detectors import judge_sites
from vialtrace.streaming.job import StreamJob, is_epoch_committed
from vialtrace.warehouse.layout import Warehouse


def _to_status_rows(reports: DataFrame) -> DataFrame:
    """Evaluate each published report as of its batch date and project it to the status table's schema."""
    return (
        judge_sites(reports, col("batch_date"))
        .filter("status IS NOT NULL")
        .selectExpr(
            "site_id",
            "batch_date AS report_date",
            "status",
            "risk_score",
            "CAST(NULL AS date) AS status_since",
            "CAST(NULL AS string) AS previous_status",
            "CAST(NULL AS long) AS status_changes",
        )
    )


def _reduce_site_status(status_rows: DataFrame) -> DataFrame:
    """Merge each site's stored row, identified by a non-null ``status_since``, and its newer reports into one row."""
    site_window = Window.partitionBy("site_id")
    is_stored = isnotnull("status_since")
    return (
        status_rows.withColumn(
            "stored_date", F.max(when(is_stored, col("report_date"))).over(site_window)
        )
        .filter(is_stored | expr("stored_date IS NULL OR report_date > stored_date"))
        .withColumn("preceding", lag("status").over(site_window.orderBy("report_date")))
        .withColumn(
            "since",
            expr("coalesce(status_since, IF(status <=> preceding, NULL, report_date))"),
        )
        .groupBy("site_id")
        .agg(
            F.max("report_date").alias("report_date"),
            max_by("status", "report_date").alias("status"),
            max_by("risk_score", "report_date").alias("risk_score"),
            F.max("since").alias("status_since"),
            max_by(coalesce("previous_status", "preceding"), "since").alias(
                "previous_status"
            ),
            expr(
                "coalesce(max(status_changes), 0) + count_if(status != preceding) AS status_changes"
            ),
        )
    )


class SiteStatus(StreamJob):
    """Upserts one row per site from batches that arrive in date order.

    The stored row is the only state needed per site, and reports that are not newer than it are ignored.
    Nearly every site reports in every batch, so the table is fully overwritten.
    """

    name = "site_status"

    def __init__(self, warehouse: Warehouse, batches: DataFrame) -> None:
        super().__init__(warehouse)
        self._batches = batches

    def source(self) -> DataFrame:
        return self._batches

    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        table = self.warehouse.gold(self.name)
        if not is_epoch_committed(table, epoch):
            updates = _to_status_rows(SITES.audit(batch_df).valid_rows())
            table.overwrite(
                _reduce_site_status(
                    table.read().unionByName(updates) if table.exists else updates
                ),
                epoch=epoch,
            )

    def result(self) -> DataFrame:
        return self.warehouse.gold(self.name).read()
