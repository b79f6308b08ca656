"""Scheduled ingest job: stage and audit CSV files, then publish valid rows to main and quarantine invalid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, create_map, lit

from vialtrace.feeds import FEEDS, Feed
from vialtrace.operators.joins import broadcast_or_salted_join
from vialtrace.operators.unions import union_all, union_tagged
from vialtrace.runtime import checkpoint, run_concurrently, create_small_df
from vialtrace.sources.landing import FILE_KEY, LandingZone
from vialtrace.warehouse.audited import AuditedTable
from vialtrace.warehouse.branches import (
    BRANCH_COLUMN,
    LATE_MARKER,
    BranchState,
    batch_branch_name,
    collect_branch_names,
    with_batch_branch,
)
from vialtrace.warehouse.layout import Warehouse
from vialtrace.warehouse.ledger import LINE_COUNT_COLUMNS

OUTCOME_COLUMNS = """feed string, batch_date date, rejected_lines long, published_count long, quarantined_count long,
    main_rows long"""


def publish_feed(
    warehouse: Warehouse, feed: Feed, source_df: DataFrame
) -> AuditedTable:
    """Stage, audit and publish rows from any source, using one branch per ``batch_date``."""
    table = warehouse.bronze(feed)
    table.load(with_batch_branch(feed.typed(source_df)))
    return table


def ingest_feed(
    landing: LandingZone,
    warehouse: Warehouse,
    feed: Feed,
    history: DataFrame | None = None,
) -> AuditedTable:
    """Load a feed's pending batches from the landing zone. Completed batches are skipped even if they have new data.

    ``history`` holds typed rows to load along with the files. Rows with the same ``batch_date`` form one
    batch regardless of their source.
    """
    table = warehouse.bronze(feed)
    completed_branches = set(
        table.names_in(BranchState.PUBLISHED, BranchState.WITHDRAWN)
    )
    pending_dates = [
        day
        for day in landing.batch_dates(feed)
        if batch_branch_name(day) not in completed_branches
    ]
    branch_names = {batch_branch_name(day) for day in pending_dates}
    source_dfs = (
        [landing.records(feed, landing.lines(feed, pending_dates))]
        if pending_dates
        else []
    )
    if history is not None:
        branch_names.update(collect_branch_names(with_batch_branch(history)))
        source_dfs.append(history)
    if branch_names:
        table.load(with_batch_branch(union_all(source_dfs)), sorted(branch_names))
    warehouse.ledger(feed).record(table)
    return table


def list_loaded_files(warehouse: Warehouse) -> DataFrame:
    """Return every file loaded by :func:`ingest`, with its late-arrival flag and line counts by outcome."""
    files_df = union_tagged(
        "feed", {feed.name: warehouse.ledger(feed).read() for feed in FEEDS}
    )
    return files_df.select(
        "feed",
        "batch_date",
        "file_name",
        "is_late",
        "line_count",
        *LINE_COUNT_COLUMNS.values(),
    )


def unread_files(landing: LandingZone, warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return landing zone files that have not been loaded, whether or not their batch is complete."""
    files_df = landing.files(feed)
    ledger = warehouse.ledger(feed)
    return (
        files_df.join(ledger.read(), FILE_KEY, "left_anti")
        if ledger.exists
        else files_df
    )


def ingest_unread(
    landing: LandingZone, warehouse: Warehouse, feed: Feed
) -> AuditedTable:
    """Run :func:`ingest_feed`, and also load files that arrived after their batch was published.

    Late files are loaded on an additional branch of the batch. Earlier rows keep their outcome, so a late row whose
    ID already appears in the batch is quarantined. Files of a withdrawn batch are not loaded.
    """
    table = warehouse.bronze(feed)
    table.publish(
        name for name in table.names_in(BranchState.AUDITED) if LATE_MARKER in name
    )
    table = ingest_feed(landing, warehouse, feed)

    unread_df = checkpoint(unread_files(landing, warehouse, feed).select(*FILE_KEY))
    published_branches = [
        branch
        for branch in table.branches.values()
        if branch.state == BranchState.PUBLISHED
    ]
    branch_by_date = {
        day: f"{batch_branch_name(day)}{LATE_MARKER}{delivery_count:04d}"
        for (day,) in unread_df.select("batch_date").distinct().collect()
        if (
            delivery_count := sum(
                branch.is_delivery_of(batch_branch_name(day))
                for branch in published_branches
            )
        )
    }
    if branch_by_date:
        late_df = landing.records(
            feed,
            broadcast_or_salted_join(
                landing.lines(feed, branch_by_date), unread_df, FILE_KEY
            ),
        )
        branch_map = create_map(
            *(lit(value) for entry in branch_by_date.items() for value in entry)
        )
        table.load(
            late_df.withColumn(BRANCH_COLUMN, branch_map[col("batch_date")]),
            sorted(branch_by_date.values()),
        )
        warehouse.ledger(feed).record(table)
    return table


def ingest(
    spark: SparkSession, landing_dir: str, warehouse_dir: str, late_files: bool = False
) -> DataFrame:
    """Ingest all three feeds, and report on every batch in the landing zone, including previously loaded ones.

    ``files`` counts loaded files. ``unread_files`` counts files that arrived after their batch completed, which
    are loaded only when ``late_files`` is set. ``main_rows`` is the cumulative row count of the feed's main table
    up to and including that batch.
    """
    landing = LandingZone(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    ingest_fn = ingest_unread if late_files else ingest_feed

    def process_feed(feed: Feed) -> tuple[list[dict], DataFrame, DataFrame]:
        outcomes = _collect_batch_outcomes(
            landing, feed, ingest_fn(landing, warehouse, feed)
        )
        return (
            outcomes,
            warehouse.ledger(feed).read(),
            unread_files(landing, warehouse, feed),
        )

    outcomes, loaded_dfs, unread_dfs = zip(
        *run_concurrently(spark, process_feed, FEEDS)
    )
    report_df = create_small_df(
        spark,
        [row for feed_outcomes in outcomes for row in feed_outcomes],
        OUTCOME_COLUMNS,
    )
    for count_col, file_dfs in {
        "files": loaded_dfs,
        "unread_files": unread_dfs,
    }.items():
        files_df = union_tagged(
            "feed", {feed.name: df for feed, df in zip(FEEDS, file_dfs)}
        )
        counts_df = files_df.groupBy("feed", "batch_date").agg(
            count("*").alias(count_col)
        )
        report_df = report_df.join(counts_df, ["feed", "batch_date"], "left").fillna(
            {count_col: 0}
        )
    return report_df.selectExpr(
        "feed",
        "batch_date",
        "files",
        "rejected_lines",
        "published_count",
        "quarantined_count",
        "published_count > 0 AND quarantined_count = 0 AS fast_forwarded",
        "main_rows",
        "unread_files",
    )


def _collect_batch_outcomes(
    landing: LandingZone, feed: Feed, table: AuditedTable
) -> list[dict]:
    outcomes = []
    for day in landing.batch_dates(feed):
        batch_name = batch_branch_name(day)
        branches_to_date = [
            branch
            for name, branch in table.branches.items()
            if name[: len(batch_name)] <= batch_name
        ]
        delivery_branches = [
            branch for branch in branches_to_date if branch.is_delivery_of(batch_name)
        ]
        outcomes.append(
            {
                "feed": feed.name,
                "batch_date": day,
                "rejected_lines": sum(
                    branch.rejected_lines for branch in delivery_branches
                ),
                "published_count": sum(
                    branch.published_rows for branch in delivery_branches
                ),
                "quarantined_count": sum(
                    branch.invalid_rows for branch in delivery_branches
                ),
                "main_rows": sum(branch.published_rows for branch in branches_to_date),
            }
        )
    return outcomes
