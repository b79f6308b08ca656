"""Tests for Karmarkar-Karp differencing against a reference implementation, and for sharding invariants."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import octet_length

from tests.llm.texts import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from vialtrace.llm import queries, sharding
from vialtrace.llm.corpus import Corpus
from vialtrace.runtime import create_small_df


def reference_shard_loads(sizes: list[int], num_shards: int) -> list[int]:
    partitions = [[0] * (num_shards - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: loads[-1] - loads[0])
        partitions.append(
            sorted(a + b for a, b in zip(partitions.pop(), reversed(partitions.pop())))
        )
    return partitions[0]


def assert_valid_sharding(pdf: pd.DataFrame, group_col: str, num_shards: int) -> None:
    assert (
        pdf.shard.between(0, num_shards - 1).all()
        and (pdf.groupby(group_col, dropna=False).shard.nunique() == 1).all()
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in pdf.groupby("shard").slot
    )


@pytest.mark.parametrize(
    "shards, items", [(1, 5), (2, 40), (3, 2), (7, 100), (40, 300)]
)
def test_differencing_matches_reference_loads(shards, items):
    sizes = random.Random(items).sample(range(10**12), items)
    loads = np.bincount(sharding.difference(sizes, [0] * shards), sizes, shards)
    assert sorted(loads) == reference_shard_loads(sizes, shards)


def test_differencing_outperforms_greedy_and_respects_existing_loads():
    sizes = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(sharding.difference(sizes, [0, 0]), sizes)) == [14, 16]
    assert sharding.difference([10, 4], [6, 100, 0]) == [2, 0]


def test_small_groups_balance_skew_from_large_groups(spark, as_if_large):
    rng = random.Random(1)
    sizes = [(f"own {i}", rng.randint(16, 2_000)) for i in range(6_000)]
    sizes += [("giant", 1_000)] * 3_000 + [("large", 500)] * 2_000 + [(None, 400_000)]
    records = [
        {"doc_id": doc_id, "group": group, "size": size}
        for doc_id, (group, size) in enumerate(sizes)
    ]
    result = sharding.assign_shards(
        create_small_df(spark, records, "doc_id long, group string, size int"), 5
    )
    result = result.toArrow().to_pandas()
    assert sorted(result.doc_id) == list(range(len(sizes)))
    assert_valid_sharding(result, "group", 5)
    *other_loads, max_load = sorted(result.groupby("shard")["size"].sum())
    assert max_load == 3_000_000 and other_loads[-1] - other_loads[0] < 200


def test_edge_case_rows_are_written_in_slot_order(spark, tmp_path):
    docs = documents(
        spark, EDGE_CASE_TEXTS * 2, [None, *range(1, len(EDGE_CASE_TEXTS))] * 2
    )
    docs = with_conflicting_columns(
        docs.withColumns(
            {"size": octet_length("text"), "group": sharding.text_group_key()}
        )
    )
    sharding.write_shards(sharding.assign_shards(docs, 3), str(tmp_path / "shards"))
    result = spark.read.parquet(str(tmp_path / "shards")).toArrow().to_pandas()
    assert (
        len(result) == 2 * len(EDGE_CASE_TEXTS)
        and set(result.columns) == set(docs.columns)
        and set(result.row) == {"mine"}
    )
    assert_valid_sharding(result, "text", 3)
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("part-*"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == sorted(slots)


def test_handles_empty_input(spark):
    assert (
        sharding.assign_shards(
            create_small_df(spark, [], "doc_id long, group long, size long"), 4
        ).count()
        == 0
    )


def test_balanced_shards_query_on_sample_corpus(spark, data_root):
    corpus_dir = str(data_root / "sf0.01")
    docs = Corpus(spark, corpus_dir).documents.toArrow().to_pandas()
    result = (
        queries.balanced_shards(spark, corpus_dir)
        .toArrow()
        .to_pandas()
        .merge(docs, validate="1:1")
    )
    encoded = result.text.str.encode("utf-8")
    assert (
        len(result) == len(docs)
        and set(result.law) == {"bytes"}
        and result.grown_shard.isna().all()
    )
    assert (result["size"] == encoded.map(len) + 16).all() and (
        result.text_crc32 == encoded.map(zlib.crc32)
    ).all()
    assert_valid_sharding(result, "text", 40)
    loads = result.groupby("shard")["size"].sum()
    assert len(loads) == 40 and loads.max() < 1.005 * loads.min()
