"""Predefined queries over the `documents`, `labels`, `embeddings` and `benchmark` tables.

Each query applies one operator to a whole table in the data directory. Results contain counts, ids
and digests instead of full texts, which makes them easy to audit.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    crc32,
    floor,
    format_string,
    length,
    lit,
    log2,
    octet_length,
    sha2,
    size,
    to_json,
    unhex,
)

from alphaloom.errors import SettingError
from alphaloom.llm import byte_bpe
from alphaloom.llm.embedding_dedup import similar_vector_groups
from alphaloom.llm.exact_dedup import find_exact_duplicates
from alphaloom.llm.lexical_search import search
from alphaloom.llm.online_packing import pack_documents
from alphaloom.llm.packing import SEQUENCE_TOKENS, pack
from alphaloom.llm.quality import QualityClassifier
from alphaloom.llm.repeated_passages import remove_repeated_passages
from alphaloom.llm.rows import text_bytes
from alphaloom.llm.sharding import assign_shards
from alphaloom.llm.simhash import near_duplicate_groups
from alphaloom.llm.token_counts import count_tokens
from alphaloom.llm.token_pieces import tokenize_into_pieces
from alphaloom.plans.workspace import scratch_path

# Tokenizer files for token counting, byte-level encoding and sequence packing.
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"

# End-of-document token ids for best-fit packing and online packing, respectively.
EOS_TOKEN_ID = 1
ONLINE_EOS_TOKEN_ID = 2

N_SHARDS = 8


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using a unigram model over the SentencePiece vocabulary."""
    counts = count_tokens(
        read_table(spark, data_dir), tokenizer_file(SENTENCEPIECE_MODEL_FILE)
    )
    return counts.select("doc_id", _text_byte_length().alias("n_bytes"), "n_tokens")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 200 bytes or more and summarise the result per document."""
    return remove_repeated_passages(
        read_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        _text_byte_length().alias("n_bytes"),
        (_text_byte_length() - length("kept_bytes")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its group at Hamming distance <= 4."""
    groups = near_duplicate_groups(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    scored = quality_classifier(spark, data_dir).score(read_table(spark, data_dir))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, marking the largest `doc_id` in each group as kept."""
    state_dir = scratch_path(spark, "exact-dedup")
    groups = find_exact_duplicates(spark, f"{data_dir}/documents.parquet", state_dir)
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded bytes."""
    return byte_bpe.encode_and_decode(
        read_table(spark, data_dir), tokenizer_file(BYTE_BPE_RANKS_FILE)
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight size-balanced shards, keyed by digest to co-locate duplicates."""
    doc_stats = read_table(spark, data_dir).select(
        "doc_id",
        (_text_byte_length() + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("bytes").alias("law"),
        unhex(sha2(text_bytes(), 256)).alias("digest"),
    )
    shards = assign_shards(
        doc_stats, N_SHARDS, col("size"), col("digest"), col("doc_id")
    )
    return shards.drop("digest").withColumn("grown_shard", lit(None).cast("int"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group vectors at cosine similarity >= 0.9, marking each group's minimum id as kept."""
    groups = similar_vector_groups(read_table(spark, data_dir, "embeddings"))
    return groups.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in packed training sequences of 4,096 tokens."""
    return packing_plan(read_table(spark, data_dir))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    return search(read_table(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def unpadded_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in sequences built by single-pass online packing."""
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER_FILE)
    pieces = pack_documents(
        read_table(spark, data_dir), tokenizer_path, ONLINE_EOS_TOKEN_ID
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize and pack `docs`, returning each piece's position and a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        docs, tokenizer_file(PACKING_TOKENIZER_FILE), EOS_TOKEN_ID, SEQUENCE_TOKENS
    )
    return pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train a quality classifier on the labels that are not held out.

    The metadata features, a size bucket and an all-ASCII flag, are derived from the text alone, so
    a document's source does not affect its score.
    """
    size_bucket = floor(log2(_text_byte_length() + 1))
    is_ascii = _text_byte_length() == coalesce(length("text"), lit(0))
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return QualityClassifier.fit(
        read_table(spark, data_dir), train_labels, [size_bucket, is_ascii]
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise SettingError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _text_byte_length() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
