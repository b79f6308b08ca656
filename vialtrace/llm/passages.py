"""Split very long texts into passages to limit memory use, since intermediate arrays are many times the text's size.

Passages end between a word and the whitespace after it, which is already a boundary for both whitespace splitting
and byte-level tokenization. Text without such a boundary is never split, regardless of its length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from vialtrace.llm.tasks import from_flat_bytes, to_flat_bytes

PASSAGE_BYTES = 1024 * 1024
# Matches a character followed by a space or line break. Excludes the UTF-8 lead bytes used by Unicode whitespace.
WORD_END_PATTERN = re.compile(
    rb"(?:[!-~]|[\xc3-\xe0\xe4-\xf4][\x80-\xbf]{1,3})(?=[ \r\n])"
)


def split_passages(text: bytes | np.ndarray) -> Iterator[bytes | np.ndarray]:
    """Split UTF-8 text into passages, all but the last just over ``PASSAGE_BYTES``. Empty text yields one passage."""
    start = 0
    while word_end := WORD_END_PATTERN.search(text, start + PASSAGE_BYTES):
        yield text[start : (start := word_end.end())]
    yield text[start:]


def iter_passage_arrays(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield one array per passage if ``texts`` contains a single text; otherwise yield it unchanged."""
    if len(texts) != 1:
        yield texts
        return
    for passage in split_passages(to_flat_bytes(texts)[0]):
        yield from_flat_bytes(passage, np.array([0, len(passage)])).cast(texts.type)
