"""Turn raw documents into training batches: quality filtering, importance resampling, fuzzy deduplication, packing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last only
filter ``docs``, preserving any extra columns regardless of name. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockcast.llm.host_rules import drop_rejected
from stockcast.llm.packing import pack_batches
from stockcast.llm.queries import BYTE_END_ID, BYTE_VOCABULARY, read_table
from stockcast.llm.resampling import drop_unsampled, fit_to_labels
from stockcast.llm.simhash import drop_near_duplicates
from stockcast.llm.tokenization import resolve_tokenizer_path
from stockcast.runtime import materialize_as_parquet


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and all rows from hosts whose documents mostly fail the rules.

    Long texts are not truncated. Duplicate rows get the same result, and rows without a source are evaluated individually.
    """
    return drop_rejected(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply importance resampling, using the documents labelled good as the target distribution.

    The sample size is the number of rows with weights comparable to those of the good documents in ``docs``.
    Null and blank texts are dropped, long texts are not truncated, and duplicate rows get the same result. If no
    row is labelled, every row with text is kept.
    """
    return drop_unsampled(
        docs, *fit_to_labels(docs, read_table(spark, sf_dir, "labels"))
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by full-text SimHash, keeping the smallest ``doc_id`` (nulls last) in each cluster.

    Exact duplicates are reduced to one row. Null and blank texts form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into padded batches. Long texts are split; a null text yields an end token."""
    return pack_batches(docs, resolve_tokenizer_path(BYTE_VOCABULARY), BYTE_END_ID)


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training batches from ``documents``, materializing each stage as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
