"""Harmonic bin packing of tokenized documents into training sequences.

A chunk longer than ``capacity / (k + 1)`` and at most ``capacity / k`` is in size class ``k``, and a sequence of that
class holds exactly ``k`` chunks; chunks too small for any class are packed next-fit. See Lee and
Lee, "A Simple On-line Bin-packing Algorithm" (1985). Each task keeps one open sequence per class and is independent
of other tasks, so tokens are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    crc32,
    inline,
    monotonically_increasing_id,
    octet_length,
    substr,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vialtrace.llm.bpe import PACKED_ID_DTYPE, Encoder
from vialtrace.llm.tasks import Batches, map_batches, slice_bounds, sanitize_text
from vialtrace.llm.vocabulary import Vocabulary

SEQUENCE_SCHEMA = "ids binary, pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
TOKENS_PER_BATCH = 1 << 20


class DocumentChunk(NamedTuple):
    """A contiguous range of token ids from one document."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    separator: int,
    num_classes: int = 11,
    slack: int = 16,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize the documents and return one row per sequence: ``sequence_id``, ``length``, ``ids``, ``pieces``.

    ``ids`` are packed (see :mod:`vialtrace.llm.bpe`) and not padded. ``pieces`` records each chunk's source document,
    token range and offset in the sequence, as needed for attention masks. Every token belongs to exactly one chunk.

    A null or empty text produces only the separator, and a long text spans as many sequences as needed. Duplicate
    rows are all packed, a null id stays null, other columns are ignored, and an empty input gives no sequences.
    The assignment of chunks to sequences depends on input order, so persist the result before reading it twice.

    Args:
        capacity: Maximum number of tokens per sequence.
        separator: Token id appended to every document.
        num_classes: Number of size classes.
        slack: Maximum unused tokens in a chunk's slot. A chunk that would leave more is split to fill a slot of the
            next class exactly. With ``slack=capacity``, documents that fit in a sequence are never split, at the
            cost of more padding.
    """
    if capacity < 1 or num_classes < 1 or slack < 0:
        raise ValueError(
            "capacity and classes must be positive, and slack must not be negative"
        )
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = to_arrow_schema(StructType.fromDDL(SEQUENCE_SCHEMA))

    def pack_partition(batches: Batches) -> Batches:
        documents = _tokenize_batches(
            batches, Encoder(broadcast_vocabulary.value), separator
        )
        chunks = (
            chunk
            for doc_id, ids in documents
            for chunk in cut(doc_id, ids, capacity, slack)
        )
        sequences = map(
            _build_sequence, pack_harmonic_bins(chunks, capacity, num_classes)
        )
        while rows := list(islice(sequences, TOKENS_PER_BATCH // capacity + 1)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    sequences_df = map_batches(
        docs.select(col(id_column).cast("long"), sanitize_text(text_column)),
        pack_partition,
        SEQUENCE_SCHEMA,
    )
    length = (octet_length("ids") / PACKED_ID_DTYPE.itemsize).cast("long")
    return sequences_df.select(
        monotonically_increasing_id().alias("sequence_id"), length.alias("length"), "*"
    )


def explode_chunks(sequences_df: DataFrame) -> DataFrame:
    """Return one row per chunk, with its slice of the sequence's packed ``ids`` and their CRC-32 checksum."""
    ids = substr(
        "ids",
        col("offset") * PACKED_ID_DTYPE.itemsize + 1,
        col("length") * PACKED_ID_DTYPE.itemsize,
    )
    chunks_df = sequences_df.select("sequence_id", inline("pieces"), "ids").withColumn(
        "ids", ids
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def cut(
    doc_id: int | None, ids: np.ndarray, capacity: int, slack: int
) -> Iterator[DocumentChunk]:
    """Split a document into chunks that each leave at most ``slack`` tokens of their size class's slot unused."""
    start = 0
    while start < len(ids):
        length = min(len(ids) - start, capacity)
        size_class = capacity // length
        if capacity // size_class - length > slack:
            length = capacity // (size_class + 1)
        yield DocumentChunk(doc_id, start, len(ids), ids[start : start + length].copy())
        start += length


def pack_harmonic_bins(
    pieces: Iterable[DocumentChunk], capacity: int, num_classes: int
) -> Iterator[list[DocumentChunk]]:
    """Pack chunks into bins by size class, then repack the remaining open bins using first-fit decreasing."""
    open_bins: dict[int, list[DocumentChunk]] = defaultdict(list)
    small_class = num_classes + 1
    for chunk in pieces:
        size_class = min(capacity // len(chunk.ids), small_class)
        if size_class == small_class and not _fits_in_bin(
            chunk, open_bins[small_class], capacity
        ):
            yield open_bins.pop(small_class)
        open_bins[size_class].append(chunk)
        if size_class != small_class and len(open_bins[size_class]) == size_class:
            yield open_bins.pop(size_class)

    final_bins: list[list[DocumentChunk]] = []
    for chunk in sorted(
        (chunk for open_bin in open_bins.values() for chunk in open_bin),
        key=lambda chunk: -len(chunk.ids),
    ):
        if target_bin := next(
            (
                candidate_bin
                for candidate_bin in final_bins
                if _fits_in_bin(chunk, candidate_bin, capacity)
            ),
            None,
        ):
            target_bin.append(chunk)
        else:
            final_bins.append([chunk])
    yield from final_bins


def _fits_in_bin(
    chunk: DocumentChunk, bin_chunks: list[DocumentChunk], capacity: int
) -> bool:
    return len(chunk.ids) + sum(len(other.ids) for other in bin_chunks) <= capacity


def _tokenize_batches(
    batches: Batches, encoder: Encoder, separator: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    for doc_ids, texts in (batch.columns for batch in batches):
        for bounds in slice_bounds(texts):
            encoded = encoder.encode(texts[bounds])
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(
                encoded.values.to_numpy().astype(PACKED_ID_DTYPE),
                offsets[1:],
                separator,
            )
            spans = pairwise((offsets + np.arange(len(offsets))).tolist())
            for doc_id, (start, end) in zip(doc_ids[bounds].to_pylist(), spans):
                yield doc_id, ids[start:end]


def _build_sequence(pieces: list[DocumentChunk]) -> dict:
    chunk_metadata, offset = [], 0
    for chunk in pieces:
        chunk_metadata.append(
            (chunk.doc_id, chunk.start, len(chunk.ids), chunk.doc_tokens, offset)
        )
        offset += len(chunk.ids)
    return {"ids": b"".join(chunk.ids for chunk in pieces), "pieces": chunk_metadata}
