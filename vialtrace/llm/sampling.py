"""Bounded-size samples for model training. Sampling is hash-based, so it is deterministic across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from vialtrace.llm.tasks import sanitize_text
from vialtrace.runtime import materialize


def bounded_sample(df: DataFrame, key_column: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows in deterministic order. A pre-filter limits the sort to about twice that many."""
    key_hash = xxhash64(key_column)
    return (
        df.filter(pmod(key_hash, lit(max(df.count(), 1))) < 2 * max_rows)
        .orderBy(key_hash)
        .limit(max_rows)
    )


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return a materialized sample of at most ``max_rows`` distinct examples with ``text`` and a 0/1 ``label``.

    Ids are sampled first and broadcast, so only the sampled texts are shuffled. Null ids, labels other than 0 and 1,
    and ids with conflicting labels are dropped. If an id has several texts, only one is kept.
    """
    label = col(label_column).cast("int").alias("label")
    labels_by_id = (
        labels.select(col(id_column).alias("id"), label)
        .filter("label IN (0, 1)")
        .groupBy("id")
    )
    consistent_df = labels_by_id.agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    ).filter("label = highest")
    texts_df = docs.select(
        col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    eligible_df = materialize(
        consistent_df.drop("highest").join(texts_df.select("id").distinct(), "id")
    )
    sampled_df = texts_df.join(
        broadcast(bounded_sample(eligible_df, "id", max_rows)), "id"
    )
    examples_df = (
        sampled_df.groupBy("id", "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label")
    )
    return materialize(examples_df.distinct())
