"""Latent semantic analysis: embed texts as low-dimensional unit vectors using a truncated SVD of TF-IDF weights.

In addition to words, terms include style features: each word's case, length and trailing punctuation, and whether
it repeats earlier text in its passage. Out-of-vocabulary words contribute only through these features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, xxhash64

from vialtrace.llm.passages import iter_passage_arrays
from vialtrace.llm.tasks import (
    Batches,
    map_batches,
    lengths_to_offsets,
    slice_bounds,
    sliced,
)
from vialtrace.llm.vectors import normalize_rows
from vialtrace.llm.words import TokenizedTexts, distinct_pairs

# Style terms contain a space, so they cannot collide with words.
CASE_PREDICATES = {
    "lower": pc.utf8_is_lower,
    "title": pc.utf8_is_title,
    "upper": pc.utf8_is_upper,
    "digits": pc.utf8_is_digit,
}
WORD_LENGTH_BINS = (0, 1, 4, 8, 16)
WORD_SHAPE_TERMS = tuple(
    f"{case} from {length}"
    for case in (*CASE_PREDICATES, "other")
    for length in WORD_LENGTH_BINS
)
REPETITION_TERMS = ("same word", "same pair")
ENDING_TERM_PREFIX = "ends in"

POWER_ITERATIONS = 3
OVERSAMPLING_DIMENSIONS = 16
BLOCK_ROWS = 1024


@dataclass(frozen=True)
class LatentSpace:
    """A term vocabulary and its projection matrix, with each term's row scaled by its inverse document frequency."""

    terms: pa.Array
    projection: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame, max_terms: int, dimensions: int) -> LatentSpace:
        """Fit on a bounded sample with a ``text`` column. Terms are counted in Spark; only sparse counts are collected."""
        frequencies_df = map_batches(
            examples.select("text"), _document_frequencies, "term string, texts long"
        )
        top_terms = frequencies_df.groupBy("term").agg(F.sum("texts").alias("texts"))
        top_terms = top_terms.orderBy(desc("texts"), "term").limit(max_terms).toArrow()
        terms = top_terms["term"].combine_chunks()

        def count_terms(batches: Batches) -> Batches:
            for batch_slice in (
                batch[bounds]
                for batch in batches
                for bounds in slice_bounds(batch["text"])
            ):
                counts = _term_counts(batch_slice["text"], terms)
                offsets, nonzero_indices = lengths_to_offsets(
                    np.count_nonzero(counts, axis=1)
                ), np.nonzero(counts)
                list_arrays = (
                    pa.ListArray.from_arrays(offsets, values.astype(np.int32))
                    for values in (nonzero_indices[1], counts[nonzero_indices])
                )
                yield pa.record_batch(
                    [batch_slice["key"], *list_arrays], ["key", "terms", "counts"]
                )

        keyed_df = examples.select(xxhash64("text").alias("key"), "text")
        sparse_counts = (
            map_batches(
                keyed_df, count_terms, "key long, terms array<int>, counts array<int>"
            )
            .toArrow()
            .sort_by("key")
        )
        idf = 1 + np.log(len(sparse_counts) / top_terms["texts"].to_numpy())
        return cls(
            terms, idf[:, None] * _top_singular_vectors(sparse_counts, idf, dimensions)
        )

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return one unit vector per text, or a zero vector for a text with no known terms."""
        return normalize_rows(
            np.sqrt(_term_counts(texts, self.terms)) @ self.projection
        )


def _extract_term_occurrences(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms, and the text index and term code of every occurrence."""
    words = TokenizedTexts(texts)
    case_codes = np.select(
        [np.asarray(predicate(words.cores)) for predicate in CASE_PREDICATES.values()],
        range(len(CASE_PREDICATES)),
        len(CASE_PREDICATES),
    )
    shape_codes = (
        case_codes * len(WORD_LENGTH_BINS)
        + np.searchsorted(
            WORD_LENGTH_BINS, pc.utf8_length(words.cores).to_numpy(), "right"
        )
        - 1
    )
    last_chars = pc.utf8_slice_codeunits(words.spellings, -1)
    endings = pc.binary_join_element_wise(
        ENDING_TERM_PREFIX,
        pc.if_else(pc.utf8_is_alnum(last_chars), "", last_chars),
        " ",
    )
    encoded_terms = pa.concat_arrays(
        [
            pa.array(WORD_SHAPE_TERMS + REPETITION_TERMS),
            pc.utf8_lower(words.cores),
            endings,
        ]
    ).dictionary_encode()
    word_codes, ending_codes = encoded_terms.indices.to_numpy()[
        len(WORD_SHAPE_TERMS + REPETITION_TERMS) :
    ].reshape(2, -1)

    bigram_starts = np.flatnonzero(words.owners[1:] == words.owners[:-1])
    text_indices = words.owners[bigram_starts]
    first = words.codes[bigram_starts]
    second = words.codes[bigram_starts + 1]
    distinct_bigram_texts, _ = distinct_pairs(
        text_indices, first * len(words.spellings) + second
    )
    repeats = [
        text_indices[first == second],
        np.arange(len(texts)).repeat(
            words.per_text(text_indices) - words.per_text(distinct_bigram_texts)
        ),
    ]
    codes = [
        code_lookup[words.codes]
        for code_lookup in (shape_codes, word_codes, ending_codes)
    ]
    codes += [
        np.full(len(occurrences), code)
        for code, occurrences in enumerate(repeats, len(WORD_SHAPE_TERMS))
    ]
    return (
        encoded_terms.dictionary,
        np.concatenate([words.owners] * 3 + repeats),
        np.concatenate(codes),
    )


def _document_frequencies(batches: Batches) -> Batches:
    for texts in sliced(batch["text"] for batch in batches):
        if len(texts) > 1:
            yield _count_texts_per_term(texts)
        else:
            terms = pa.chunked_array(
                _count_texts_per_term(passage)["term"]
                for passage in iter_passage_arrays(texts)
            ).unique()
            yield pa.record_batch(
                {"term": terms, "texts": np.ones(len(terms), np.int64)}
            )


def _count_texts_per_term(texts: pa.Array) -> pa.RecordBatch:
    terms, text_indices, codes = _extract_term_occurrences(texts)
    counts = np.bincount(distinct_pairs(text_indices, codes)[1], minlength=len(terms))
    return pa.record_batch([terms, counts], ["term", "texts"]).filter(counts > 0)


def _term_counts(texts: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    num_columns = len(vocabulary) + 1
    counts = np.zeros(len(texts) * num_columns, np.int64)
    for terms, text_indices, codes in map(
        _extract_term_occurrences, iter_passage_arrays(texts)
    ):
        columns = pc.index_in(terms, vocabulary).fill_null(len(vocabulary)).to_numpy()
        np.add.at(counts, text_indices * num_columns + columns[codes], 1)
    return counts.reshape(-1, num_columns)[:, :-1]


def _top_singular_vectors(
    sparse_counts: pa.Table, idf: np.ndarray, dimensions: int
) -> np.ndarray:
    """Compute the top right singular vectors of the TF-IDF matrix by subspace iteration on its Gram matrix."""
    gram = np.zeros((len(idf), len(idf)), np.float32)
    for block in sparse_counts.combine_chunks().to_batches(BLOCK_ROWS):
        tfidf = np.zeros((len(block), len(idf)), np.float32)
        columns = block["terms"].flatten().to_numpy()
        text_indices = np.repeat(np.arange(len(block)), block["terms"].value_lengths())
        tfidf[text_indices, columns] = np.sqrt(block["counts"].flatten()) * idf[columns]
        tfidf = normalize_rows(tfidf)
        gram += tfidf.T @ tfidf
    basis = np.random.default_rng(0).standard_normal(
        (len(gram), dimensions + OVERSAMPLING_DIMENSIONS), np.float32
    )
    for _ in range(POWER_ITERATIONS):
        basis = np.linalg.qr(gram @ basis).Q
    return (basis @ np.linalg.eigh(basis.T @ gram @ basis).eigenvectors)[:, ::-1][
        :, :dimensions
    ].astype(float)
