"""Hourly temperature statistics per shipment, from messages that may be duplicated or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unix_micros, when

from vialtrace.functions.instants import MICROS_PER_HOUR, truncate_to_utc_hour
from vialtrace.functions.readings import is_plausible
from vialtrace.streaming.job import is_epoch_committed
from vialtrace.streaming.settling import (
    WatermarkedTable,
    TrackerJob,
    filter_countable_messages,
)


class TemperatureWindows(TrackerJob):
    """Maintains one row per shipment and UTC hour, including windows that are still open.

    Faulty temperatures are counted but excluded from the min, mean and max.
    """

    name = "temperature_windows"

    def advance(self, incoming: DataFrame, watermark: int | None, epoch: int) -> None:
        table = WatermarkedTable(self.warehouse, self.name)
        if is_epoch_committed(table, epoch):
            return
        valid_temp = when(is_plausible(col("temp_c")), col("temp_c"))
        message_stats = filter_countable_messages(incoming).select(
            "shipment_id",
            truncate_to_utc_hour("measured_at").alias("hour_start"),
            lit(1).alias("messages"),
            valid_temp.isNull().cast("int").alias("faulty"),
            *(
                valid_temp.alias(name)
                for name in ("min_temp_c", "mean_temp_c", "max_temp_c")
            ),
        )
        hourly_stats = (
            table.with_open_rows(message_stats)
            .groupBy("shipment_id", "hour_start")
            .agg(
                F.sum("messages").alias("messages"),
                F.sum("faulty").alias("faulty"),
                F.min("min_temp_c").alias("min_temp_c"),
                expr(
                    "try_divide(sum(mean_temp_c * (messages - faulty)), sum(messages - faulty)) AS mean_temp_c"
                ),
                F.max("max_temp_c").alias("max_temp_c"),
            )
        )
        table.advance(
            hourly_stats,
            unix_micros("hour_start") + MICROS_PER_HOUR <= lit(watermark),
            epoch=epoch,
        )

    def result(self) -> DataFrame:
        return WatermarkedTable(self.warehouse, self.name).read().drop("is_settled")
