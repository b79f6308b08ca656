r"""Vectorized word boundary detection (pre-tokenization) for a byte-level tokenizer.

The boundaries match those of the standard GPT-2 split pattern, which depends only on neighbouring characters::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Replace

OTHER, LETTER, NUMBER, BLANK = range(4)
CHAR_CLASS_PATTERNS = {LETTER: r"\p{L}", NUMBER: r"\p{N}", BLANK: r"\s"}
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
SURROGATES = slice(0xD800, 0xE000)
# Padding after the last byte, so that lookahead needs no bounds check.
LOOKAHEAD = 3


@cache
def character_kinds() -> np.ndarray:
    """Return a lookup table from code point to character class.

    Libraries follow different Unicode versions and disagree on recent characters, so the classes are derived
    from the regex engine of the ``tokenizers`` library, which tokenizer files are written for.
    """
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = np.delete(code_points, SURROGATES).tobytes().decode("utf-32-le")
    class_table = np.full(len(code_points), OTHER, np.uint8)
    for char_class, pattern in CHAR_CLASS_PATTERNS.items():
        matching_chars = Replace(Regex(f"[^{pattern}]+"), "").normalize_str(all_chars)
        class_table[np.frombuffer(matching_chars.encode("utf-32-le"), "<u4")] = (
            char_class
        )
    return class_table


def _classify_bytes(data: np.ndarray, class_table: np.ndarray) -> np.ndarray:
    """Label each byte of valid UTF-8 with the class of the character it belongs to."""
    byte_classes = class_table[data]
    lead_positions = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
    for width in (2, 3, 4):
        char_starts = lead_positions[widths == width]
        code_points = data[char_starts].astype(np.int32) & (0x7F >> width)
        for offset in range(1, width):
            code_points = (code_points << 6) | (data[char_starts + offset] & 0x3F)
        for offset in range(width):
            byte_classes[char_starts + offset] = class_table[code_points]
    return byte_classes


def find_word_starts(
    data: np.ndarray, boundaries: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the bytes that start a word, plus a trailing true value that marks the end.

    Args:
        data: Valid UTF-8 bytes.
        boundaries: Byte offsets that no word may cross, including 0 and ``len(data)``.
        class_table: The lookup table returned by :func:`character_kinds`.
    """
    size = len(data)
    data = np.pad(data, (0, LOOKAHEAD))
    byte_classes = _classify_bytes(data, class_table)
    is_boundary = np.zeros(len(data), bool)
    is_boundary[boundaries] = True
    is_start = is_boundary.copy()
    is_start[1:] |= byte_classes[1:] != byte_classes[:-1]

    # Split the last whitespace character before a word from its run. A space becomes the word's prefix; other whitespace stays separate.
    last_whitespace = np.flatnonzero(
        (byte_classes[:-1] == BLANK) & (byte_classes[1:] != BLANK) & ~is_boundary[1:]
    )
    is_start[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    while (is_continuation := data[last_whitespace] >> 6 == 0b10).any():
        last_whitespace -= is_continuation
    is_start[last_whitespace] = True

    apostrophes = np.flatnonzero(is_start & (data == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (data[matches + offset] == letter) & ~is_boundary[matches + offset]
            ]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start[: size + 1]
