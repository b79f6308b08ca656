"""A weighted lexicon of abusive words and word stems, learned from labelled examples in any language.

A term's weight is a conservative estimate of the fraction of texts containing it that are toxic. Each term has one
weight per *view*: view ``f`` holds out fold ``f``, and the last view uses all examples. Training trees on the
out-of-fold views avoids target leakage, because the lexicon then behaves as it does on unseen texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, greatest, lit, sqrt, when

from vialtrace.llm.tasks import Batches, map_batches, slice_bounds
from vialtrace.llm.vectors import to_matrix
from vialtrace.llm.words import TokenizedTexts, distinct_pairs

NUM_FOLDS = 5
FULL_VIEW = NUM_FOLDS
STEM_LENGTHS = range(3, 9)
WORD_END_MARKER = "$"
MIN_TOXIC_TEXTS = 2
WILSON_Z_SCORE = 2.0

# Characters substituted for letters to evade word filters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "!": "i",
    "$": "s",
    "@": "a",
}


@dataclass(frozen=True)
class Lexicon:
    """Terms and their weights per view. The last row of ``weights`` is all zeros, for unknown terms."""

    terms: pa.Array
    weights: np.ndarray

    @classmethod
    def learn(
        cls, examples: DataFrame, toxic_base_rate: float, max_terms: int
    ) -> Lexicon:
        """Count the terms in ``examples`` (``text``, ``label``, ``fold``) and keep the ``max_terms`` most toxic."""
        count_columns = [
            f"{label}_{fold}"
            for fold in range(NUM_FOLDS)
            for label in ("clean", "toxic")
        ]
        schema = ", ".join(
            ["term string", *(f"{column} long" for column in count_columns)]
        )

        def count_batch_terms(batches: Batches) -> Batches:
            for batch_slice in (
                batch[bounds]
                for batch in batches
                for bounds in slice_bounds(batch["text"])
            ):
                terms, counts = _count_terms(
                    batch_slice["text"],
                    batch_slice["fold"].to_numpy() * 2
                    + batch_slice["label"].to_numpy(),
                )
                yield pa.record_batch([terms, *counts], ["term", *count_columns])

        def count_texts(label: str, view: int) -> Column:
            return sum(
                col(f"{label}_{fold}") for fold in range(NUM_FOLDS) if fold != view
            )

        counts_df = (
            map_batches(examples, count_batch_terms, schema)
            .groupBy("term")
            .agg(*(F.sum(c).alias(c) for c in count_columns))
        )
        weights = array(
            *(
                _term_weight(
                    count_texts("toxic", v), count_texts("clean", v), toxic_base_rate
                )
                for v in range(NUM_FOLDS + 1)
            )
        )
        weights_df = counts_df.filter(
            count_texts("toxic", FULL_VIEW) >= MIN_TOXIC_TEXTS
        ).select("term", weights.alias("weights"))
        max_weight = array_max("weights")
        top_terms = (
            weights_df.filter(max_weight > 0)
            .orderBy(max_weight.desc(), "term")
            .limit(max_terms)
            .toArrow()
        )
        weight_matrix = np.pad(
            to_matrix(top_terms["weights"], np.float64, NUM_FOLDS + 1), ((0, 1), (0, 0))
        )
        return cls(top_terms["term"].combine_chunks(), weight_matrix)

    def rate(self, words: pa.Array) -> np.ndarray:
        """Score each normalized word in each view as the maximum weight of the word and its stems."""
        term_indices = (
            pc.index_in(_terms(words), self.terms).fill_null(len(self.terms)).to_numpy()
        )
        scores = np.zeros((len(words), NUM_FOLDS + 1))
        matched = np.flatnonzero(term_indices < len(self.terms))
        np.maximum.at(
            scores, matched % max(len(words), 1), self.weights[term_indices[matched]]
        )
        return scores


def normalize_words(raw_words: pa.Array) -> pa.Array:
    """Lowercase words and undo obfuscation by mapping leetspeak characters to letters and removing other non-letters."""
    words = pc.utf8_lower(raw_words)
    is_obfuscated = pc.invert(pc.utf8_is_alpha(words))
    decoded = words.filter(is_obfuscated)
    decoded = pc.if_else(pc.match_substring_regex(decoded, r"\pL"), decoded, "")
    for symbol, letter in LEETSPEAK_MAP.items():
        decoded = pc.replace_substring(decoded, symbol, letter)
    return pc.replace_with_mask(
        words, is_obfuscated, pc.replace_substring_regex(decoded, r"[^\pL\pM]", "")
    )


def _terms(words: pa.Array) -> pa.Array:
    """Return all whole words, followed by their stems (prefixes) grouped by length."""
    whole_words = pc.binary_join_element_wise(words, WORD_END_MARKER, "")
    return pa.concat_arrays(
        [
            whole_words,
            *(
                pc.utf8_slice_codeunits(whole_words, 0, length)
                for length in STEM_LENGTHS
            ),
        ]
    )


def _count_terms(texts: pa.Array, group_ids: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct terms and their document frequencies in each (fold, label) group."""
    words = TokenizedTexts(texts)
    terms = _terms(normalize_words(words.cores)).dictionary_encode()
    term_codes_by_word = terms.indices.to_numpy().reshape(len(STEM_LENGTHS) + 1, -1)
    text_indices, codes = distinct_pairs(words.owners, words.codes)
    text_indices, codes = distinct_pairs(
        np.tile(text_indices, len(term_codes_by_word)),
        term_codes_by_word[:, codes].ravel(),
    )
    num_terms = len(terms.dictionary)
    counts = np.bincount(
        group_ids[text_indices] * num_terms + codes, minlength=2 * NUM_FOLDS * num_terms
    )
    return terms.dictionary, counts.reshape(2 * NUM_FOLDS, num_terms)


def _term_weight(
    toxic_count: Column, clean_count: Column, toxic_base_rate: float
) -> Column:
    """Return the Wilson lower bound of the toxic rate, rescaled so that the base rate over all examples maps to 0."""
    total = toxic_count + clean_count
    z = WILSON_Z_SCORE
    lower_bound = (
        toxic_count + z**2 / 2 - z * sqrt(toxic_count * clean_count / total + z**2 / 4)
    ) / (total + z**2)
    excess_rate = when(
        toxic_count >= MIN_TOXIC_TEXTS,
        (lower_bound - toxic_base_rate) / (1 - toxic_base_rate),
    )
    return greatest(excess_rate, lit(0.0))
