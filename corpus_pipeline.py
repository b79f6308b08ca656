"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory, whose labelled documents
are used to train the two classifiers. Every stage except the last preserves its input columns, regardless of their
names. All stages accept an empty DataFrame, and texts are never truncated.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from vialtrace.llm import pii, recipe, simhash
from vialtrace.llm.corpus import Corpus
from vialtrace.runtime import build_session, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Only the text is scored, so duplicate rows are kept or dropped together."""
    return recipe.TOXICITY.keep(docs, 0, Corpus(spark, sf_dir))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null and empty texts. Duplicate rows are kept or dropped together."""
    return recipe.QUALITY.keep(docs, 1, Corpus(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of exact or near duplicates. Null and empty texts form a single group."""
    return simhash.drop_near_duplicates(
        docs, recipe.SHINGLE_WORDS, recipe.SIMHASH_RADIUS
    )


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymize PII without dropping rows. Texts with no PII, including null and empty ones, are unchanged."""

    def adjust_n_chars(df: DataFrame, sign: int) -> DataFrame:
        """Add or subtract the text length from ``n_chars``, if present, since replacing a date can change it."""
        length = zeroifnull(F.length("text"))
        return (
            df.withColumn("n_chars", col("n_chars") + sign * length)
            if "n_chars" in df.columns
            else df
        )

    return adjust_n_chars(
        pii.pseudonymize(
            adjust_n_chars(docs, -1), recipe.get_pseudonym_key(spark), spans_column=None
        ),
        +1,
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row and return each chunk's token IDs and position in its sequence. Null text is treated as empty."""
    return recipe.build_training_chunks(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("pii", pseudonymize),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus, materializing each stage's output to shared storage."""
    docs = Corpus(spark, sf_dir).documents
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the packed pieces")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.corpus).write.parquet(options.output)
