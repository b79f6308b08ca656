"""Byte-level BPE encoding and decoding, vectorized with NumPy. Token IDs match the ``tokenizers`` library.

Each task pre-tokenizes a batch of texts into words, concatenates the bytes of uncached words into a flat array,
and merges the lowest-ranked pair of all words simultaneously until no merges remain. No shuffle is required.

Token IDs are either ``array<int>`` or *packed*: a single binary value of little-endian unsigned 32-bit integers.

All DataFrame functions return one row per input row, including duplicates, and preserve other columns. An existing
column with the output name is overwritten. Null text is treated as empty, and long texts are never truncated.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from vialtrace.llm.passages import WORD_END_PATTERN, iter_passage_arrays
from vialtrace.llm.tasks import (
    make_arrow_udf,
    from_flat_bytes,
    to_flat_bytes,
    lengths_to_offsets,
    sliced,
    sanitize_text,
)
from vialtrace.llm.vocabulary import NO_MERGE, Vocabulary
from vialtrace.llm.word_bounds import find_word_starts

PACKED_ID_DTYPE = np.dtype("<u4")
ID_LIST_TYPE = pa.large_list(pa.int32())

# Each task caches the token IDs of its most frequent short words. The cache affects speed only, not results.
REMEMBERED_WORDS = 100_000
MAX_CACHED_WORD_BYTES = 32


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    output: str = "ids",
    packed: bool = False,
) -> DataFrame:
    """Add a column of token IDs. Special tokens are not inserted, but any in the text are mapped to their IDs."""
    if packed:
        return docs.withColumn(
            output, _encode_column(docs, vocabulary, text_column, _pack_ids, "binary")
        )
    list_type = pa.list_(pa.int32())
    return docs.withColumn(
        output,
        _encode_column(
            docs, vocabulary, text_column, lambda ids: ids.cast(list_type), "array<int>"
        ),
    )


def decode(
    rows: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "ids",
    output: str = "decoded",
) -> DataFrame:
    """Add a column of text decoded from packed or unpacked token IDs, including special tokens.

    A null list decodes to an empty string, null and unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    broadcast_tokens = rows.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in sliced(batches):
            yield _decode(
                ids if pa.types.is_list(ids.type) else _unpack_ids(ids),
                broadcast_tokens.value,
            )

    return rows.withColumn(
        output,
        make_arrow_udf(rows.sparkSession, decode_batches, "string")(col(ids_column)),
    )


def encode_and_decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    output: str = "tokens",
) -> DataFrame:
    """Add a struct column with each text's packed ``ids`` and round-trip ``decoded`` text, in a single UDF pass."""
    broadcast_tokens = docs.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def pack_and_decode(ids: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [_pack_ids(ids), _decode(ids, broadcast_tokens.value)], ["ids", "decoded"]
        )

    return docs.withColumn(
        output,
        _encode_column(
            docs, vocabulary, text_column, pack_and_decode, "ids binary, decoded string"
        ),
    )


def _encode_column(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str,
    postprocess: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(broadcast_vocabulary.value)
        return (postprocess(encoder.encode(texts)) for texts in sliced(batches))

    return make_arrow_udf(docs.sparkSession, encode_batches, return_type)(
        sanitize_text(text_column)
    )


class Encoder:
    """Per-task BPE encoder that caches word encodings across batches."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._added = re.compile(
            b"|".join(map(re.escape, sorted(vocabulary.added, key=len, reverse=True)))
        )
        self._added_span_words = any(map(WORD_END_PATTERN.search, vocabulary.added))
        # Seed the word cache with the added tokens. Their infinite use count prevents eviction.
        self._words = pa.array(vocabulary.added, pa.large_binary())
        self._ids = pa.array(
            [[token_id] for token_id in vocabulary.added.values()], ID_LIST_TYPE
        )
        self._uses = np.full(len(self._words), np.inf)

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token IDs of each text. ``texts`` must not contain nulls."""
        if len(texts) != 1 or self._added_span_words:
            return self._encode_at_once(texts)
        ids = pa.concat_arrays(
            [
                self._encode_at_once(passage).values
                for passage in iter_passage_arrays(texts)
            ]
        )
        return pa.LargeListArray.from_arrays([0, len(ids)], ids)

    def _encode_at_once(self, texts: pa.Array) -> pa.LargeListArray:
        data, text_offsets = to_flat_bytes(texts)
        word_offsets = self._word_offsets(data, text_offsets)
        word_token_ids = self._ids_of(from_flat_bytes(data, word_offsets))
        first_word_indices = np.searchsorted(word_offsets, text_offsets)
        return pa.LargeListArray.from_arrays(
            word_token_ids.offsets.take(first_word_indices), word_token_ids.values
        )

    def _word_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        search_ranges = (
            pairwise(text_offsets.tolist()) if self._vocabulary.added else ()
        )
        added_spans = [
            match.span()
            for start, end in search_ranges
            for match in self._added.finditer(data, start, end)
        ]
        is_word_start = find_word_starts(
            data,
            np.append(text_offsets, np.array(added_spans, np.int64)),
            self._vocabulary.kinds,
        )
        for start, end in added_spans:
            is_word_start[start + 1 : end] = False
        return np.flatnonzero(is_word_start)

    def _ids_of(self, words: pa.Array) -> pa.LargeListArray:
        num_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        word_indices = dict_array.indices[num_cached:]
        ids = pa.concat_arrays(
            [
                self._ids,
                merge_words(dict_array.dictionary[num_cached:], self._vocabulary),
            ]
        )

        use_counts = np.bincount(word_indices, minlength=len(ids)).astype(float)
        use_counts[
            pc.binary_length(dict_array.dictionary).to_numpy() > MAX_CACHED_WORD_BYTES
        ] = 0
        use_counts[:num_cached] += self._uses
        cache_indices = np.flatnonzero(use_counts)
        if len(cache_indices) > REMEMBERED_WORDS:
            cache_indices = np.sort(
                np.argpartition(-use_counts, REMEMBERED_WORDS)[:REMEMBERED_WORDS]
            )
        self._words, self._ids, self._uses = (
            dict_array.dictionary.take(cache_indices),
            ids.take(cache_indices),
            use_counts[cache_indices],
        )
        return ids.take(word_indices)


def merge_words(words: pa.Array, vocabulary: Vocabulary) -> pa.LargeListArray:
    """Apply BPE merges and return each word's token IDs. Each merge overwrites its left symbol in place."""
    data, offsets = to_flat_bytes(words)
    symbols = vocabulary.byte_ids[data]
    word_indices = np.repeat(np.arange(len(words)), np.diff(offsets))
    block_size = 2 * pc.max(pc.binary_length(vocabulary.tokens)).as_py()
    active = np.arange(len(data))
    block_ids = active - (active - offsets[word_indices]) % block_size
    ranks = vocabulary.ranks(symbols, np.roll(symbols, -1))
    ranks[offsets[1:] - 1] = NO_MERGE
    keep_mask = np.ones(len(data), bool)

    while len(active):
        selected, is_pending = _select_next_merges(
            ranks[active], block_ids[active], word_indices
        )
        left = active[selected]
        right = active[selected + 1]
        symbols[left] = vocabulary.merged_ids[ranks[left]]
        ranks[left] = NO_MERGE
        keep_mask[right] = is_pending[selected + 1] = False
        changed = np.zeros(len(active), bool)
        changed[selected] = True
        active = active[is_pending]
        changed = changed[is_pending]

        stale = np.flatnonzero(changed[:-1] | changed[1:])
        stale = stale[word_indices[active[stale]] == word_indices[active[stale + 1]]]
        ranks[active[stale]] = vocabulary.ranks(
            symbols[active[stale]], symbols[active[stale + 1]]
        )
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(keep_mask)[offsets], symbols[keep_mask]
    )


def _select_next_merges(
    ranks: np.ndarray, block_ids: np.ndarray, word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left indices of the pairs to merge next, and a mask of symbols whose word has pending merges.

    A typical word fits in one block and merges its lowest-ranked pair. Very long words are split into blocks of
    twice the maximum token length. More distant merges cannot consume a pair's symbols first, so a pair is merged
    as soon as it has the lowest rank in its own and the adjacent blocks. This keeps the running time linear.
    """
    block_starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
    block_sizes = np.diff(block_starts, append=len(ranks))
    block_words = word[block_ids[block_starts]]
    block_min = np.minimum.reduceat(ranks, block_starts)
    window_min = block_min.copy()
    adjacent = np.flatnonzero(block_words[:-1] == block_words[1:])
    window_min[adjacent] = np.minimum(window_min[adjacent], block_min[adjacent + 1])
    window_min[adjacent + 1] = np.minimum(window_min[adjacent + 1], block_min[adjacent])
    selected = np.flatnonzero(
        (ranks == np.repeat(window_min, block_sizes)) & (ranks != NO_MERGE)
    )

    # Pairs overlap in a run of identical symbols, so merge every other pair, counting from the start of the run.
    run_starts = np.maximum.accumulate(
        np.where(np.diff(selected, prepend=-2) > 1, selected, 0)
    )
    selected = selected[
        ((selected - run_starts) % 2 == 0)
        & (ranks[run_starts - 1] != ranks[run_starts])
    ]
    return selected, np.repeat(
        np.isin(block_words, block_words[block_min != NO_MERGE], kind="table"),
        block_sizes,
    )


def _pack_ids(ids: pa.LargeListArray) -> pa.Array:
    data = ids.values.to_numpy().astype(PACKED_ID_DTYPE).view(np.uint8)
    return from_flat_bytes(
        data, ids.offsets.to_numpy() * PACKED_ID_DTYPE.itemsize
    ).cast(pa.binary())


def _unpack_ids(packed: pa.Array) -> pa.LargeListArray:
    data, offsets = to_flat_bytes(packed.fill_null(b""))
    if (offsets % PACKED_ID_DTYPE.itemsize).any():
        raise ValueError(f"Packed ids take {PACKED_ID_DTYPE.itemsize} bytes each")
    return pa.LargeListArray.from_arrays(
        offsets // PACKED_ID_DTYPE.itemsize, data.view(PACKED_ID_DTYPE).astype(np.int64)
    )


def _decode(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    row_offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    data, offsets = to_flat_bytes(
        token_bytes.fill_null(b"") if token_bytes.null_count else token_bytes
    )
    texts = [
        str(data[start:end], "utf-8", "replace")
        for start, end in pairwise(offsets[row_offsets].tolist())
    ]
    return pa.array(texts, pa.string())
