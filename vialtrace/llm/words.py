"""Vectorized tokenization. Tokens are dictionary-encoded so that each distinct token is processed only once."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„–—…"


class TokenizedTexts:
    """Whitespace-delimited tokens for a batch of texts. The texts must not be null.

    Attributes:
        spellings: The vocabulary of distinct raw tokens.
        cores: The vocabulary with leading and trailing punctuation stripped.
        codes: The index into ``spellings`` of each token, in input order.
        owners: The index of the source text of each token, in input order.
        counts: The number of tokens in each text.
    """

    def __init__(self, texts: pa.Array) -> None:
        tokens = pc.utf8_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        is_non_empty = pc.binary_length(tokens.flatten()).to_numpy() > 0
        self._texts = len(texts)
        self.spellings = encoded.dictionary.cast(pa.string())
        self.cores = pc.utf8_trim(self.spellings, PUNCTUATION)
        self.codes = encoded.indices.to_numpy()[is_non_empty].astype(np.intp)
        self.owners = pc.list_parent_indices(tokens).to_numpy()[is_non_empty]
        self.counts = self.per_text(self.owners)

    def per_text(
        self, text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count occurrences, or sum ``weights``, grouped by text index."""
        return np.bincount(text_indices, weights, self._texts)

    def total(self, vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum ``vocab_values``, which has one value per vocabulary entry, over the tokens of each text."""
        return self.per_text(self.owners, np.asarray(vocab_values, float)[self.codes])


def distinct_pairs(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, code) pairs as two parallel arrays."""
    num_codes = int(codes.max(initial=0)) + 1
    keys = np.sort(text_indices * num_codes + codes)
    return np.divmod(keys[np.diff(keys, prepend=-1) > 0], num_codes)
