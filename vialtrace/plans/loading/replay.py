"""Apply an automated repair to quarantined rows and reprocess them."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    isnull,
    length,
    lit,
    substr,
    translate,
    trim,
    try_element_at,
)

from vialtrace.feeds import APPROVED_CARRIERS
from vialtrace.operators.joins import broadcast_or_salted_join
from vialtrace.operators.unions import union_all
from vialtrace.runtime import create_small_df
from vialtrace.warehouse.audited import QUARANTINED_FROM, AuditedTable
from vialtrace.warehouse.branches import (
    BRANCH_COLUMN,
    REPLAY_MARKER,
    BranchState,
    extract_branch_name,
)


def respell_carriers(shipments: DataFrame) -> DataFrame:
    """Normalize carriers that differ from an approved name only in leading/trailing spaces or ASCII case."""
    # lower() would also convert Unicode homoglyphs such as the Kelvin sign, which need manual review.
    normalized = translate(trim("carrier"), ascii_uppercase, ascii_lowercase)
    carrier_map = create_map(
        *[lit(text) for name in APPROVED_CARRIERS for text in (name.lower(), name)]
    )
    return shipments.withColumn(
        "carrier", coalesce(try_element_at(carrier_map, normalized), "carrier")
    )


def _next_replay_branch(branch_name: str) -> str:
    batch, _, attempt = branch_name.partition(REPLAY_MARKER)
    return f"{batch}{REPLAY_MARKER}{int(attempt or 0) + 1:04d}"


def replay_quarantine(
    table: AuditedTable, repair: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repair, deduplicate and re-audit the rows in the open quarantines of published batches.

    Each batch's rows are staged on a new branch and keep their ``batch_date``. The commit that publishes
    those branches also closes the source quarantines, so no row is released twice or lost.

    Returns:
        The retried rows, with ``source_rows``, ``released`` and the new ``failure_reason``.
    """
    origin_branches = [
        branch.name
        for branch in table.open_quarantines()
        if branch.state == BranchState.PUBLISHED
    ]
    retry_to_origin = {_next_replay_branch(name): name for name in origin_branches}
    branch_mapping = [
        {"_origin": origin, "_retry": name} for name, origin in retry_to_origin.items()
    ]
    repaired_df = repair(table.quarantine()).withColumn(
        "_origin", extract_branch_name(QUARANTINED_FROM)
    )
    branch_suffix = substr(QUARANTINED_FROM, length("_origin") + 1)
    deduplicated_df = (
        broadcast_or_salted_join(
            repaired_df,
            create_small_df(
                table.spark, branch_mapping, "_origin string, _retry string"
            ),
            ["_origin"],
        )
        .groupBy(
            concat("_retry", branch_suffix).alias(BRANCH_COLUMN), *table.schema.names
        )
        .agg(F.sum("source_rows").alias("source_rows"))
    )
    staged_branches = table.stage(deduplicated_df, retries=retry_to_origin)
    table.audit(staged_branches)
    table.publish(staged_branches)

    still_failing_df = table.quarantine().filter(
        extract_branch_name(QUARANTINED_FROM).isin(staged_branches)
    )
    return union_all(
        [table.passed(staged_branches, "source_rows long"), still_failing_df]
    ).select(
        *table.schema.names,
        "source_rows",
        isnull("failed_rules").alias("released"),
        "failure_reason",
    )
