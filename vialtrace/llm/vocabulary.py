"""Load a byte-level BPE tokenizer file into flat arrays that are cheap to broadcast."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

from vialtrace.llm.word_bounds import character_kinds

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
NO_MERGE = np.iinfo(np.int32).max

# Bytes that tokenizer files map to the same code point. All other bytes map, in order, to U+0100 and up.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens and merge rules. Size depends only on the tokenizer file: about 3 MB for 50,000 tokens.

    Attributes:
        tokens: The bytes of each token, indexed by token id.
        added: Added tokens such as ``<|endoftext|>``, which are matched before pre-tokenization.
        byte_ids: The token id of each single byte.
        pair_keys: Mergeable pairs packed as ``left << 32 | right``, sorted and terminated by a sentinel.
        pair_ranks: The merge rank of each pair. Lower ranks merge first.
        merged_ids: The token id produced by each merge, indexed by rank.
        kinds: The character class (letter, number, whitespace or other) of each code point.
    """

    tokens: pa.Array
    added: dict[bytes, int]
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    kinds: np.ndarray

    @classmethod
    def load(cls, path: str | Path | None = None) -> Vocabulary:
        """Load a ``tokenizer.json``, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``. Only the driver needs the file.

        Truncation, padding and post-processing settings are ignored. Raises ``ValueError`` if the tokenizer is not
        plain byte-level BPE.
        """
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
        spec = json.loads(path.read_text(encoding="utf-8"))
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = spec["model"]["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            np.int64,
        )
        left, right, merged = merges.reshape(-1, 3).T

        char_to_byte = _byte_alphabet()
        added = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        tokens = {token_id: text for text, token_id in added.items()}
        tokens |= {
            token_id: bytes(map(char_to_byte.get, text))
            for text, token_id in vocab.items()
            if token_id not in tokens
        }

        merge_rank_by_id = np.full(max(tokens) + 1, -1)
        merge_rank_by_id[merged] = ranks = np.arange(len(merged))
        if (np.maximum(merge_rank_by_id[left], merge_rank_by_id[right]) >= ranks).any():
            raise ValueError(f"{path} has merges that use a token before it is made")
        keys = left << 32 | right
        order = np.argsort(keys)
        return cls(
            tokens=pa.array(
                [
                    tokens.get(token_id, b"")
                    for token_id in range(len(merge_rank_by_id))
                ],
                pa.large_binary(),
            ),
            added=added,
            byte_ids=np.array(
                [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
                np.int32,
            ),
            pair_keys=np.append(keys[order], np.iinfo(np.int64).max),
            pair_ranks=np.append(order, NO_MERGE).astype(np.int32),
            merged_ids=merged.astype(np.int32),
            kinds=character_kinds(),
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each token id pair by binary search. Unmergeable pairs get ``NO_MERGE``."""
        keys = left.astype(np.int64) << 32 | right
        positions = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[positions] == keys, self.pair_ranks[positions], NO_MERGE
        )


def _byte_alphabet() -> dict[str, int]:
    non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    return {chr(byte): byte for byte in PRINTABLE_BYTES} | {
        chr(code_point): byte for code_point, byte in enumerate(non_printable, 256)
    }


def _is_plain_byte_level(spec: dict) -> bool:
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    return (
        spec["model"].get("type") == "BPE"
        and not any(spec["model"].get(option) for option in UNSUPPORTED_OPTIONS)
        and not spec.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )
