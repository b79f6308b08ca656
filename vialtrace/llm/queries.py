"""Queries that run each operator over a full corpus table, returning digests in place of large outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    substring_index,
)

from vialtrace.llm import (
    bpe,
    embedding_dedup,
    pii,
    recipe,
    sharding,
    simhash,
    va_file,
    warc,
)
from vialtrace.llm.corpus import Corpus
from vialtrace.llm.vocabulary import Vocabulary
from vialtrace.runtime import materialize, new_scratch_path

MIN_COSINE = 0.95
VECTOR_SCALE = 256
QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5
NUM_SHARDS = 40
ROW_OVERHEAD_BYTES = 16


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    encoded_df = bpe.encode_and_decode(
        Corpus(spark, sf_dir).documents, Vocabulary.load()
    )
    return encoded_df.select(
        "doc_id",
        (octet_length("tokens.ids") / bpe.PACKED_ID_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        sha2("tokens.ids", 256).alias("ids_sha256"),
        sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record metadata."""
    warc_dir = new_scratch_path(spark, "warc")
    warc.write_warc(Corpus(spark, sf_dir).pages, warc_dir, min_revisit_bytes=0)
    return warc.read_warc(spark, warc_dir).select(
        "page_id",
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        col("refers_to_page").alias("refers_to"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate cluster."""
    clusters_df = simhash.near_duplicates(
        Corpus(spark, sf_dir).documents, recipe.SHINGLE_WORDS, recipe.SIMHASH_RADIUS
    )
    return clusters_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the position of each chunk."""
    return recipe.build_training_chunks(Corpus(spark, sf_dir).documents).drop("ids")


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot, balancing shards by bytes and co-locating identical texts."""
    text = coalesce("text", lit(""))
    sizes_df = Corpus(spark, sf_dir).documents.select(
        "doc_id",
        (octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        sharding.text_group_key().alias("group"),
    )
    law_col = lit("bytes").alias("law")
    grown_shard_col = lit(None).cast("int").alias("grown_shard")
    assigned_df = sharding.assign_shards(sizes_df, NUM_SHARDS)
    return assigned_df.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, the smallest id in its cluster, and whether it has that id."""
    return embedding_dedup.near_duplicates(Corpus(spark, sf_dir).embeddings, MIN_COSINE)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th vector by integer inner product, excluding the vector itself."""
    vectors_df = Corpus(spark, sf_dir).embeddings.withColumn(
        "embedding", va_file.to_integers("embedding", VECTOR_SCALE)
    )
    index_df = materialize(va_file.build_index(vectors_df))
    return va_file.search(
        index_df, vectors_df.filter(col("vec_id") % QUERY_STRIDE == 0), NUM_NEIGHBOURS
    )


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymized, along with the spans of the replacements."""
    pseudonymized_df = pii.pseudonymize(
        Corpus(spark, sf_dir).documents, recipe.get_pseudonym_key(spark)
    )
    return pseudonymized_df.select(
        "doc_id", "text", size("spans").alias("n_spans"), "spans"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    return recipe.TOXICITY.verdicts(Corpus(spark, sf_dir))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out from training."""
    return recipe.QUALITY.verdicts(Corpus(spark, sf_dir))
