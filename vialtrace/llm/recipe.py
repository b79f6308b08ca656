"""Corpus preparation settings, shared by the queries and the pipeline so that their results are consistent."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from vialtrace.llm.corpus import Corpus
from vialtrace.llm.packing import pack_documents, explode_chunks
from vialtrace.llm.quality import QualityModel
from vialtrace.llm.toxicity import ToxicityModel
from vialtrace.llm.vocabulary import Vocabulary

log = logging.getLogger(__name__)

SHINGLE_WORDS = 4
SIMHASH_RADIUS = 4
SEQUENCE_TOKENS = 1024
SEPARATOR_ID = 0

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_SECRET_CONF = "spark.vialtrace.pseudonym.secret"
DEMO_KEY = "for trials only"


@dataclass(frozen=True)
class ClassifierConfig:
    """A classifier's model class, holdout split and decision threshold for predicting label 1."""

    model: type[ToxicityModel] | type[QualityModel]
    folds: int
    held_out_fold: int
    threshold: float

    def held_out(self) -> Column:
        """Return a boolean column that is true for documents in the holdout fold."""
        return crc32(col("doc_id").cast("string")) % self.folds == self.held_out_fold

    def fit(self, corpus: Corpus) -> ToxicityModel | QualityModel:
        """Fit the model on the corpus's labels, excluding the holdout fold."""
        return self.model.fit(corpus.documents, corpus.labels.filter(~self.held_out()))

    def verdicts(self, corpus: Corpus) -> DataFrame:
        """Return ``doc_id``, ``held_out``, ``score`` and ``predicted`` for every document in the corpus."""
        predicted = (col("score") >= self.threshold).cast("int").alias("predicted")
        scored_df = self.fit(corpus).score(corpus.documents.select("doc_id", "text"))
        return scored_df.select(
            "doc_id", self.held_out().alias("held_out"), "score", predicted
        )

    def keep(self, docs: DataFrame, label: int, corpus: Corpus) -> DataFrame:
        """Filter ``docs`` to rows for which a model fitted on ``corpus`` predicts ``label``. Columns are unchanged."""
        score_column = f"score_{uuid.uuid4().hex}"
        scored_df = self.fit(corpus).score(docs, output=score_column)
        return scored_df.filter(
            (col(score_column) >= self.threshold) == bool(label)
        ).drop(score_column)


TOXICITY = ClassifierConfig(ToxicityModel, folds=3, held_out_fold=1, threshold=0.7)
QUALITY = ClassifierConfig(QualityModel, folds=5, held_out_fold=0, threshold=0.3)


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization key.

    If it is unset, log a warning and fall back to a publicly known demo key so that trial runs are reproducible.
    """
    key = spark.conf.get(PSEUDONYM_SECRET_CONF, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms.", PSEUDONYM_SECRET_CONF
        )
    return (key or DEMO_KEY).encode()


def build_training_chunks(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences and return one row per chunk."""
    return explode_chunks(
        pack_documents(docs, Vocabulary.load(), SEQUENCE_TOKENS, SEPARATOR_ID)
    )
