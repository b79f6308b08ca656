"""Near-duplicate text detection with SimHash, using covering locality-sensitive hashing (LSH) to find every close pair.

For any ``radius`` bits, a covering family of bit masks contains a mask that excludes all of them. Fingerprints within
that Hamming distance are therefore equal under some mask and share a bucket in that mask's table. See Pagh,
"Locality-sensitive Hashing without False Negatives" (2016).

Only fingerprints are shuffled, and they are deduplicated before bucketing. Buckets that are still oversized are split
by a second covering family over the bits their mask excludes. At radius 4 this leaves at most 16 free bits, so no
bucket exceeds 65,536 fingerprints regardless of data skew, and no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, islice, repeat, tee

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_digest

from vialtrace.llm.components import STAR_SCHEMA, UnionFind, with_component_id
from vialtrace.llm.passages import split_passages
from vialtrace.llm.tasks import (
    Batches,
    make_arrow_udf,
    map_batches,
    sliced,
    chunk_by_key,
    sanitize_text,
)
from vialtrace.operators.joins import broadcast_or_salted_join
from vialtrace.runtime import materialize, create_small_df

FINGERPRINT_BITS = 64
FINGERPRINT_MASK = (1 << FINGERPRINT_BITS) - 1
# The number of hash tables doubles with each radius increment: 31 at radius 4, and 255 at radius 7.
MAX_RADIUS = 7
HASH_SEED = 42
SHINGLES_AT_ONCE = 65_535
CROWDED_BUCKET = 256
CHUNK_ROWS = 50_000


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` (a signed long) and ``component_id`` of each input row.

    Two texts are linked when the Hamming distance between their fingerprints is at most ``radius``. ``component_id``
    is the smallest id in the row's connected component, including the row itself.

    Null, empty and blank texts have fingerprint zero and are linked like any other text. Long texts are not truncated.
    Duplicate rows are preserved, and ``component_id`` is null only if the component has no non-null id. Other columns
    are ignored, and empty input returns an empty result.
    """
    if shingle_words < 1 or not 0 <= radius <= MAX_RADIUS:
        raise ValueError(
            f"shingle_words must be positive, and radius between 0 and {MAX_RADIUS}"
        )
    fingerprint_udf = make_arrow_udf(
        docs.sparkSession,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "long",
    )
    hashed_df = materialize(
        docs.select(
            col(id_column).alias("id"),
            fingerprint_udf(sanitize_text(text_column)).alias("node"),
        )
    )
    nodes_df = materialize(
        hashed_df.groupBy("node").agg(
            F.min("id").alias("first_id"), count("*").alias("copies")
        )
    )

    buckets_df = (
        _explode_buckets(nodes_df, radius)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    components_df = with_component_id(
        nodes_df,
        map_batches(buckets_df, partial(_link_buckets, radius=radius), STAR_SCHEMA),
    )
    duplicates_df = components_df.filter(
        "copies > 1 OR NOT component_id <=> first_id"
    ).select("node", "component_id")
    return broadcast_or_salted_join(hashed_df, duplicates_df, ["node"], "left").select(
        col("id").alias(id_column),
        col("node").alias("fingerprint"),
        coalesce("component_id", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one row, with all its columns, per :func:`near_duplicates` component.

    The row with the smallest id is kept, with nulls ordered last. Ties on id are broken by a hash of the text; if the
    text is also identical, one of the tied rows is kept arbitrarily.
    """
    row_key = struct(
        col(id_column).isNull().alias("no_id"),
        col(id_column).alias("id"),
        xxhash64(text_column).alias("hash"),
    )
    keyed_df = docs.select(
        row_key.alias("key"), col(text_column).alias("text"), struct("*").alias("row")
    )
    components_df = near_duplicates(keyed_df, shingle_words, radius, "key", "text")
    root_counts_df = components_df.groupBy("key").agg(
        count_if(col("key") == col("component_id")).alias("first_rows")
    )
    duplicate_keys_df = materialize(root_counts_df.filter("first_rows != 1"))

    flagged_df = broadcast_or_salted_join(
        keyed_df.drop("text"), duplicate_keys_df, ["key"], "left"
    )
    deduplicated_df = flagged_df.filter("first_rows IS NULL")
    if not duplicate_keys_df.filter("first_rows > 1").isEmpty():
        deduplicated_df = deduplicated_df.union(
            flagged_df.filter("first_rows > 1").dropDuplicates(["key"])
        )
    return deduplicated_df.select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of UTF-8 text. A bit is set if it is set in the XXH64 of more than half of the shingles.

    Only A-Z are lowercased, and words are split on ASCII whitespace only. A text with fewer than ``shingle_words``
    words forms a single shingle.
    """
    words = chain.from_iterable(
        passage.lower().split() for passage in split_passages(text)
    )
    first_words = list(islice(words, shingle_words))
    word_iters = tee(chain(first_words, words), len(first_words))
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(word_iter, offset, None)
                for offset, word_iter in enumerate(word_iters)
            )
        ),
    )
    hashes = map(xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while hash_batch := b"".join(islice(hashes, SHINGLES_AT_ONCE)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def covering_masks(radius: int, free_bits: int = FINGERPRINT_MASK) -> list[int]:
    """Return masks over ``free_bits`` such that, for any ``radius`` bits, at least one mask excludes them all.

    Each bit is labelled with a binary vector of length ``radius + 1``, and mask ``v`` contains the bits whose label
    has an odd dot product with ``v``. For any ``radius`` labels, some non-zero ``v`` is orthogonal to all of them.
    """
    vectors = range(1, 2 ** (radius + 1))
    bits = [bit for bit in range(FINGERPRINT_BITS) if free_bits >> bit & 1]
    labels = {bit: vectors[index % len(vectors)] for index, bit in enumerate(bits)}
    return [
        sum(1 << bit for bit in bits if (labels[bit] & vector).bit_count() % 2)
        for vector in vectors
    ]


def _explode_buckets(nodes_df: DataFrame, radius: int) -> DataFrame:
    """Return one row per fingerprint and LSH bucket. Bucket hash collisions only cause extra comparisons."""
    tables = [
        {
            "mask": _to_signed_int64(mask),
            "finer": [
                _to_signed_int64(mask | submask)
                for submask in covering_masks(radius, FINGERPRINT_MASK ^ mask)
            ],
        }
        for mask in covering_masks(radius)
    ]
    masks = array(*(lit(table["mask"]).cast("long") for table in tables))
    bucket = xxhash64("mask", col("node").bitwiseAND(col("mask"))).alias("bucket")
    entries_df = nodes_df.select("node", explode(masks).alias("mask")).select(
        "*", bucket
    )

    oversized_df = (
        entries_df.groupBy("bucket", "mask")
        .count()
        .filter(col("count") > CROWDED_BUCKET)
    )
    is_oversized = lit(True).alias("is_crowded")
    refined_masks_df = create_small_df(
        nodes_df.sparkSession, tables, "mask long, finer array<long>"
    ).select("*", is_oversized)
    entries_df = broadcast_or_salted_join(
        entries_df,
        oversized_df.select("bucket", "mask", is_oversized),
        ["bucket", "mask"],
        "left",
    )
    entries_df = entries_df.join(
        broadcast(refined_masks_df), ["mask", "is_crowded"], "left"
    )
    return entries_df.select(
        "node", explode(coalesce("finer", array("mask"))).alias("mask")
    ).select(bucket, "node")


def _link_buckets(batches: Batches, radius: int) -> Batches:
    """Link fingerprints within ``radius`` in each bucket, comparing pairs one offset at a time across the whole chunk."""
    for chunk in chunk_by_key(batches, "bucket", CHUNK_ROWS):
        buckets = chunk["bucket"].to_numpy()
        nodes = chunk["node"].to_numpy()
        same_bucket = buckets[1:] == buckets[:-1]
        has_candidates = np.append(same_bucket, False) | np.append(False, same_bucket)
        buckets = buckets[has_candidates]
        nodes = nodes[has_candidates]
        num_following = (
            np.searchsorted(buckets, buckets, "right") - np.arange(len(nodes)) - 1
        )

        union_find = UnionFind(nodes)
        indices = np.arange(len(nodes))
        for offset in range(1, num_following.max(initial=0) + 1):
            indices = indices[num_following[indices] >= offset]
            matches = indices[
                np.bitwise_count(
                    (nodes[indices] ^ nodes[indices + offset]).view(np.uint64)
                )
                <= radius
            ]
            union_find.link(matches, matches + offset)
        yield pa.record_batch([*union_find.stars()], ["node", "root"])


def _compute_fingerprints(
    arrays: Iterator[pa.Array], shingle_words: int
) -> Iterator[pa.Array]:
    for texts in sliced(arrays):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        yield pa.array(
            [fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)
