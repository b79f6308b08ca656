"""Tests for SimHash deduplication, using a brute-force all-pairs comparison as the reference."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.graphs import reference_component_ids
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    records,
    with_conflicting_columns,
)
from tests.records import values
from vialtrace.llm import components, queries, simhash
from vialtrace.llm.corpus import Corpus


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_simhash_groups(texts: list, ids: list[int]) -> list[tuple[int, int, int]]:
    fingerprints = np.array(list(map(plain_fingerprint, texts)), np.uint64)
    groups = reference_component_ids(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4, np.array(ids)
    )
    return sorted(zip(ids, fingerprints.tolist(), groups))


def test_fingerprint_matches_reference():
    for text in [
        *EDGE_CASE_TEXTS,
        "A b\x0bC\x1cd É\xa0é",
        "a b c d",
        "a b c d e",
        "a a a a a a b",
    ]:
        assert simhash.fingerprint(
            (text or "").encode(), 4
        ) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 4])
def test_masks_cover_every_bit_difference_within_radius(radius):
    masks = simhash.covering_masks(radius)
    refined_masks = simhash.covering_masks(radius, simhash.FINGERPRINT_MASK ^ masks[-1])
    for mask_set, free_bits in (
        (masks, simhash.FINGERPRINT_MASK),
        (refined_masks, simhash.FINGERPRINT_MASK ^ masks[-1]),
    ):
        bits = [1 << bit for bit in range(64) if free_bits >> bit & 1]
        differences = np.array(list(map(sum, combinations(bits, radius))), np.uint64)
        assert np.any([differences & mask == 0 for mask in mask_set], axis=0).all()


def test_split_bucket_has_at_most_16_unmasked_bits():
    for mask in simhash.covering_masks(4):
        assert (
            min(
                (mask | refined_mask).bit_count()
                for refined_mask in simhash.covering_masks(
                    4, simhash.FINGERPRINT_MASK ^ mask
                )
            )
            >= 48
        )


def test_groups_match_reference_with_skewed_buckets_and_edit_chains(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(simhash, "CROWDED_BUCKET", 5)
    rng = random.Random(4)
    original = make_prose(rng, 150)
    edited_words = make_prose(rng, 300).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *[original] * 100,
        *(f"{original} {make_prose(rng, rng.randint(1, 9))}" for _ in range(200)),
    ]
    for _ in range(100):
        edited_words[rng.randrange(300)] = make_prose(rng, 1)
        texts.append(" ".join(edited_words))
    ids = rng.sample(range(-500, 500), len(texts))
    actual = values(
        simhash.near_duplicates(with_conflicting_columns(documents(spark, texts, ids))),
        "*",
    )
    assert [
        (doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in actual
    ] == reference_simhash_groups(texts, ids)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = documents(spark, ["a", "a", "A", "b", "c", "c"], [7, 7, None, None, 3, 3])
    actual = values(simhash.near_duplicates(docs, radius=0), "doc_id", "component_id")
    assert actual == [(3, 3), (3, 3), (7, 7), (7, 7), (None, 7), (None, None)]
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rng = random.Random(5)
    first, second, third, fourth = (make_prose(rng, 900) for _ in range(4))
    rows = [
        (2, first),
        (1, first + " end"),
        (None, first),
        (3, second),
        (3, second),
        (None, third),
        (None, third),
    ]
    rows += [(4, None), (5, ""), (6, fourth)]
    docs = with_conflicting_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert values(deduplicated_df, "doc_id", "text") == [
        (1, first + " end"),
        (3, second),
        (4, None),
        (6, fourth),
        (None, third),
    ]


def test_simhash_groups_query_matches_reference(spark, data_root):
    corpus_dir = str(data_root / "sf0.001")
    docs = records(Corpus(spark, corpus_dir).documents)
    expected = reference_simhash_groups(
        [doc["text"] for doc in docs], [doc["doc_id"] for doc in docs]
    )
    assert values(queries.simhash_groups(spark, corpus_dir), "*") == [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in expected
    ]


def test_union_find_stars_exclude_isolated_nodes():
    union_find = components.UnionFind(np.array([5, -1, 7, 5, 9, 3]))
    union_find.link(np.array([0, 3]), np.array([1, 4]))
    nodes, roots = union_find.stars()
    assert sorted(nodes) == [-1, 5, 9] and len(set(roots)) == 1 and roots[0] in nodes


def test_star_contraction_converges_quickly_on_long_chain_across_partitions():
    source_ids = np.arange(20_000)
    stars = pa.table(
        {"node": np.append(source_ids + 1, source_ids), "root": np.tile(source_ids, 2)}
    )
    mappings = []
    while len(stars):
        by_node = stars.group_by("node").aggregate([("root", "distinct")])
        partitions = [
            by_node.filter(by_node["node"].to_numpy() % 101 == partition_id).to_reader()
            for partition_id in range(101)
        ]
        results = (
            components._contract_stars(partition, seed=len(mappings) + 1)
            for partition in partitions
        )
        contracted = pa.Table.from_batches(
            batch for batches in results for batch in batches
        )
        is_settled = contracted["settled"].to_numpy()
        mappings.append(
            dict(
                zip(
                    *contracted.filter(is_settled)
                    .select(["node", "root"])
                    .to_pydict()
                    .values()
                )
            )
        )
        stars = contracted.filter(~is_settled)
    roots = set(range(20_001))
    for mapping in mappings:
        roots = {mapping.get(node, node) for node in roots}
    assert len(roots) == 1 and len(mappings) < 30
