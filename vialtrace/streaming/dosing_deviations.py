"""Monthly deviation counts per trial, updated incrementally from dosing batches and their corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc, when

from vialtrace.anomalies import DOSING_DEVIATION, SEVERITIES
from vialtrace.operators.unions import union_all
from vialtrace.plans.curation.merging import merge_verdicts
from vialtrace.settings import Settings
from vialtrace.streaming.job import StreamJob
from vialtrace.warehouse.current import CurrentTable
from vialtrace.warehouse.layout import Warehouse

COUNT_COLUMNS = ["doses", "deviations", *SEVERITIES]


def _count_deltas(doses: DataFrame, sign: int) -> DataFrame:
    """Return each dose's contribution to its monthly counts. ``sign`` is +1 to add it or -1 to retract it."""
    conditions = [
        lit(True),
        col("is_deviation"),
        *(col("severity") == severity for severity in SEVERITIES),
    ]
    return doses.select(
        "trial_id",
        trunc("actual_date", "month").alias("dose_month"),
        *[
            when(condition, sign).otherwise(0).alias(name)
            for name, condition in zip(COUNT_COLUMNS, conditions)
        ],
    )


class DosingDeviations(StreamJob):
    """Counts each dose once, using its latest published version. Batches may arrive in any order.

    Batches are upserted into a table of current doses. The counts are then updated by subtracting the
    replaced partitions and adding the newly written ones, which avoids re-aggregating the full history.
    """

    name = "monthly_deviations"

    def __init__(
        self, warehouse: Warehouse, batches: DataFrame, settings: Settings
    ) -> None:
        super().__init__(warehouse)
        self._batches = batches
        self._settings = settings

    def source(self) -> DataFrame:
        return self._batches

    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        doses = CurrentTable(self.spark, self.state_path("doses"), "event_id")
        merge_verdicts(doses, DOSING_DEVIATION, batch_df, self._settings)

        counts = self.warehouse.gold(self.name)
        previous_doses = doses.at_version(counts.marks.get("doses_version", 0))
        if previous_doses.version == doses.version:
            return
        changed_partitions = doses.partitions_changed_since(previous_doses)
        count_dfs = [_count_deltas(doses.read(changed_partitions), +1)]
        if counts.exists:
            count_dfs += [
                _count_deltas(previous_doses.read(changed_partitions), -1),
                counts.read(),
            ]
        totals = (
            union_all(count_dfs)
            .groupBy("trial_id", "dose_month")
            .agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])
        )
        counts.overwrite(totals.filter("doses > 0"), doses_version=doses.version)

    def result(self) -> DataFrame:
        return self.warehouse.gold(self.name).read()
