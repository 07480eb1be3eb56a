"""Predefined queries over a data directory with ``documents``, ``labels``, ``pages`` and ``conversations`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2

from stockcast.llm.bpe import encode_and_decode
from stockcast.llm.extraction import extract_main_text, fit_labeller
from stockcast.llm.host_rules import evaluate_documents
from stockcast.llm.packing import pack_batches
from stockcast.llm.resampling import fit_to_labels, resample
from stockcast.llm.simhash import near_duplicate_groups
from stockcast.llm.token_counts import count_tokens
from stockcast.llm.token_store import write_store
from stockcast.llm.tokenization import resolve_tokenizer_path
from stockcast.runtime import new_scratch_path

# Vocabulary files in TOKENIZER_DIR, and the end-of-document token id for each.
WORD_VOCABULARY = "word_bpe_49k.json"
WORD_END_ID = 1
BYTE_VOCABULARY = "byte_bpe_50k.json"
BYTE_END_ID = 50256


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, look each up in the index, and return its offset, length and checksum."""
    documents = read_table(spark, data_dir, "documents")
    store = write_store(
        documents,
        new_scratch_path(spark, "tokens"),
        resolve_tokenizer_path(WORD_VOCABULARY),
        WORD_END_ID,
    )
    records = store.lookup(store.keys(spark), col("copy"))
    return records.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    round_tripped = encode_and_decode(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(WORD_VOCABULARY),
    )
    return round_tripped.select(
        *["doc_id", "n_tokens"],
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into padded, length-bucketed batches of token ids."""
    return pack_batches(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(BYTE_VOCABULARY),
        BYTE_END_ID,
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled good, and flag whether importance resampling selects it."""
    documents = read_table(spark, data_dir, "documents")
    return resample(
        documents, *fit_to_labels(documents, read_table(spark, data_dir, "labels"))
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its host-level results, and whether it is kept."""
    return evaluate_documents(read_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_labeller(pages))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    return count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(BYTE_VOCABULARY),
        limit=512,
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal, and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
