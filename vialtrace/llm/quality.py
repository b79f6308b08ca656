"""Document quality scoring with a k-nearest-neighbour (k-NN) classifier in a latent semantic space.

The labelled vectors are broadcast. Each task embeds its documents, computes their similarity to all labelled
vectors block by block, and takes a weighted vote of the nearest ones. The search is exact and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from vialtrace.llm.latent_space import LatentSpace
from vialtrace.llm.model_files import read_model_parts, write_model_parts
from vialtrace.llm.sampling import labelled_sample
from vialtrace.llm.tasks import make_arrow_udf, sliced, sanitize_text
from vialtrace.llm.vectors import to_list_array, to_matrix

BLOCK_ROWS = 128
# Similarities within this tolerance count as tied, so floating-point summation order can't change the neighbours.
TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class QualityModel:
    """A fitted k-NN classifier. Stores ``(max_examples + max_terms) * dimensions`` floats, 5 MB by default."""

    space: LatentSpace
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 8_000,
        neighbours: int = 7,
        dimensions: int = 64,
        max_terms: int = 2_048,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
    ) -> QualityModel:
        """Fit the model on at most ``max_examples`` labelled documents, sampled with ``labelled_sample``."""
        examples_df = labelled_sample(
            docs, labels, label_column, max_examples, id_column, text_column
        )
        space = LatentSpace.fit(examples_df, max_terms, dimensions)

        def embed_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (to_list_array(space.embed(texts)) for texts in sliced(arrays))

        vector_col = make_arrow_udf(docs.sparkSession, embed_batches, "array<double>")(
            "text"
        ).alias("vector")
        table = (
            examples_df.select(
                xxhash64("text", "label").alias("key"), vector_col, "label"
            )
            .toArrow()
            .sort_by("key")
        )
        vectors = to_matrix(table["vector"], np.float64, space.projection.shape[1])
        return cls(space, vectors, table["label"].to_numpy(), neighbours)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so that later datasets can be scored consistently."""
        write_model_parts(
            spark,
            path,
            "quality",
            terms=self.space.terms,
            dimensions=self.space.projection.shape[1],
            projection=self.space.projection,
            vectors=self.vectors,
            labels=self.labels,
            neighbours=self.neighbours,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written by :meth:`save`. It produces the same scores as the original."""
        parts = read_model_parts(spark, path, "quality")
        projection, vectors = (
            np.reshape(parts[name], (len(parts[name]), parts["dimensions"]))
            for name in ("projection", "vectors")
        )
        space = LatentSpace(pa.array(parts["terms"], pa.string()), projection)
        return cls(space, vectors, np.array(parts["labels"]), parts["neighbours"])

    def score(
        self, docs: DataFrame, text_column: str = "text", output: str = "score"
    ) -> DataFrame:
        """Add a quality score from 0 to 1 (higher is better), computed from the text alone.

        Null, empty and blank texts have no neighbours and score 0. Long texts are not truncated. A model with no
        training examples scores every row 1. All rows, including duplicates, and all other columns are preserved;
        an existing ``output`` column is overwritten.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = broadcast_model.value
            return (
                pa.array(model.vote(model.space.embed(texts)))
                for texts in sliced(arrays)
            )

        return docs.withColumn(
            output,
            make_arrow_udf(docs.sparkSession, score_batches, "double")(
                sanitize_text(text_column)
            ),
        )

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the weighted mean label of each vector's k nearest neighbours, including all ties at rank k.

        A neighbour with cosine similarity ``c`` has weight ``c / (1.01 - c)``, so close neighbours dominate and
        unrelated ones contribute nothing.
        """
        if not len(self.labels):
            return np.ones(len(vectors))
        kth = -min(self.neighbours, len(self.labels))
        scores = []
        for block in np.split(vectors, range(BLOCK_ROWS, len(vectors), BLOCK_ROWS)):
            cosines = block @ self.vectors.T
            rows, cols = np.nonzero(
                cosines
                > np.maximum(
                    np.partition(cosines, kth)[:, [kth]] - TIE_TOLERANCE, TIE_TOLERANCE
                )
            )
            weights = cosines[rows, cols] / (1.01 - cosines[rows, cols])
            label_sum, weight_sum = (
                np.bincount(rows, votes, len(block))
                for votes in (weights * self.labels[cols], weights)
            )
            scores.append(label_sum / np.where(weight_sum > 0, weight_sum, 1))
        return np.concatenate(scores).round(9)
