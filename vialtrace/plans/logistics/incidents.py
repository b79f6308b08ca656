"""Group breaches that overlap in time and share a carrier or a depot, as they likely share a cause.

To avoid a pairwise self-join, a single time-ordered pass merges overlapping breach intervals into
*chains*, per carrier and per depot. Each breach is then an edge between its carrier chain and its
depot chain, and the incidents are the connected components of that much smaller graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, unix_micros

from vialtrace.operators.components import with_component
from vialtrace.operators.joins import salted_join
from vialtrace.operators.series import Series
from vialtrace.runtime import materialize


def _with_breach_chains(breaches_df: DataFrame) -> DataFrame:
    """Add ``carrier_chain`` and ``depot_chain`` ids, built from the carrier or depot and the chain's start time."""
    interval_cols = ["shipment_id", "breach_start", "breach_end"]
    unpivoted_df = breaches_df.unpivot(
        interval_cols, ["carrier", "origin_site"], "kind", "name"
    )
    new_chain_start = expr("IF(breach_start <= covered_until, NULL, breach_start)")
    chained_series = (
        Series.of(
            unpivoted_df, keys=["kind", "name"], order=["breach_start", "shipment_id"]
        )
        .running_max("covered_until", col("breach_end"), include_current=False)
        .running_max("chain_start", new_chain_start)
    )
    return (
        chained_series.rows.withColumn(
            "chain", concat_ws("/", "kind", unix_micros("chain_start"), "name")
        )
        .groupBy(*interval_cols)
        .agg(
            expr("max(chain) FILTER (WHERE kind = 'carrier') AS carrier_chain"),
            expr("max(chain) FILTER (WHERE kind = 'origin_site') AS depot_chain"),
        )
    )


def breach_incidents(verdicts_df: DataFrame) -> DataFrame:
    """Assign each breached shipment to an incident, identified by the incident's smallest shipment id."""
    breaches_df = materialize(_with_breach_chains(verdicts_df.filter("is_breach")))
    components_df = materialize(
        with_component(breaches_df, "carrier_chain", "depot_chain", "incident")
    )
    incidents_df = components_df.groupBy("incident").agg(
        F.min("shipment_id").alias("incident_id"),
        count("*").alias("incident_size"),
        F.min("breach_start").alias("incident_start"),
        F.max("breach_end").alias("incident_end"),
    )
    return salted_join(
        components_df.select("shipment_id", "incident"), incidents_df, ["incident"]
    ).drop("incident")
