"""Host-level quality filtering: if most of a host's documents fail the quality rules, all of them are rejected.

Each host's failure rate is shrunk towards the mean across hosts using an empirical Bayes beta prior. This avoids
rejecting a small host over a couple of bad pages, while a large host's estimate stays close to its observed rate.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    btrim,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    var_pop,
)

from stockcast.llm.columns import map_texts, to_text
from stockcast.llm.texts import (
    TextBatch,
    is_white_space,
    offsets_to_segment_ids,
    segment_sums,
)
from stockcast.operators.skew import skew_aware_left_join
from stockcast.runtime import materialize_as_parquet

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 3
# Minimum and maximum prior strength, in documents. The cap lets data outweigh the prior even when hosts look alike.
PRIOR_STRENGTHS = (2.0, 1000.0)

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


@dataclass(frozen=True)
class QualityThresholds:
    """Quality thresholds. The first two reject a document; the next three only affect its host's failure rate."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_dup_lines: int = 10
    mean_word_length: tuple[float, float] = (3.0, 10.0)
    max_host_failure_rate: float = 0.5

    def base_failed(self, metrics: Column) -> Column:
        n_words = metrics["n_words"]
        return (n_words < self.min_words) | (
            100 * metrics["n_repeat_words"] > self.max_repeat_percent * n_words
        )

    def any_failed(self, metrics: Column) -> Column:
        n_words, (min_length, max_length) = metrics["n_words"], self.mean_word_length
        return (
            self.base_failed(metrics)
            | (metrics["n_symbols"] > self.max_symbols_per_word * n_words)
            | (metrics["n_dup_lines"] > self.max_dup_lines)
            | ~metrics["word_chars"].between(min_length * n_words, max_length * n_words)
        )


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode ``values`` as dense integer codes, one per distinct value."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _count_duplicate_lines(texts: TextBatch) -> np.ndarray:
    lines, offsets = texts.runs(texts.data != ord("\n"))
    has_word = lines.count(is_white_space(lines.data)) < lines.sizes
    keys = np.sort(
        (offsets_to_segment_ids(offsets) << 32 | _factorize(lines.binaries()))[has_word]
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: TextBatch, offsets: np.ndarray) -> np.ndarray:
    row_ids = offsets_to_segment_ids(offsets)
    word_ids = _factorize(words.binaries())
    starts = np.flatnonzero(
        np.arange(len(words)) + REPEAT_WORDS <= offsets[row_ids + 1]
    )
    ngram_ids = row_ids[starts]
    for step in range(REPEAT_WORDS):
        ngram_ids = _factorize(pa.array(ngram_ids << 32 | word_ids[starts + step]))
        # Prune early: an n-gram can only repeat if its prefix does.
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    repeated_mask = np.zeros(len(words), bool)
    repeated_mask[starts[:, None] + np.arange(REPEAT_WORDS)] = True
    return segment_sums(repeated_mask, offsets)


def _compute_batch_metrics(texts: TextBatch) -> pa.Array:
    words, offsets = texts.words()
    continuation_bytes = texts.count(texts.data >> 6 == 0b10)
    metrics = [
        np.diff(offsets),
        np.diff(words.offsets[offsets]) - continuation_bytes,
        texts.count(_IS_SYMBOL[texts.data]),
        _count_duplicate_lines(texts),
        _count_repeated_words(words, offsets),
    ]
    return pa.StructArray.from_arrays(metrics, QUALITY_METRICS)


def compute_quality_metrics(text: Column | str) -> Column:
    """Return a struct of exact counts over the full text, splitting words on ASCII whitespace.

    ``n_words`` counts words, ``word_chars`` their code points, and ``n_symbols`` the characters in ``SYMBOLS``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by repeated trigrams, including the first occurrence.
    """
    return map_texts(
        to_text(text),
        _compute_batch_metrics,
        f"struct<{', '.join(f'{name}: long' for name in QUALITY_METRICS)}>",
    )


def extract_host(source: Column | str) -> Column:
    """Extract the lowercase host from a URL or bare hostname, without userinfo, ``www.`` or port. Null if absent."""
    pattern = (
        r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?(\[[^]]*]|[^/?#:]*)"
    )
    return nullif(
        btrim(regexp_extract(lower(to_text(source)), pattern, 1), lit(" .")), lit("")
    )


def fit_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to the host failure rates and return its mean and strength (in documents).

    Uses the method of moments on the variance in excess of sampling noise. All hosts are weighted equally.
    """
    rate = col("host_failures") / col("host_documents")
    mean, variance, mean_inverse_size = hosts.agg(
        avg(rate), var_pop(rate), avg(1 / col("host_documents"))
    ).first()
    min_strength, max_strength = PRIOR_STRENGTHS
    if not variance or mean_inverse_size == 1:
        return mean or 0.0, max_strength
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    return mean, (
        min(max(1 / correlation - 1, min_strength), max_strength)
        if correlation > 0
        else max_strength
    )


def evaluate_hosts(
    document_metrics: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return ``host_documents``, ``host_failures``, smoothed ``host_failure_rate`` and ``host_rejected`` per host."""
    counts = (
        document_metrics.filter(isnotnull("host"))
        .groupBy("host")
        .agg(
            count("*").alias("host_documents"),
            count_if(thresholds.any_failed(col("measures"))).alias("host_failures"),
        )
    )
    hosts = materialize_as_parquet(counts)
    mean, strength = fit_prior(hosts)
    rate = (col("host_failures") + mean * strength) / (col("host_documents") + strength)
    # Round so that floating-point summation order in the prior cannot flip the result for a host at the threshold.
    rate = F.round(rate, 9)
    return hosts.withColumns(
        {
            "host_failure_rate": rate,
            "host_rejected": rate > thresholds.max_host_failure_rate,
        }
    )


def _compute_document_metrics(documents: DataFrame, source_col: str) -> DataFrame:
    return documents.select(
        "doc_id",
        extract_host(source_col).alias("host"),
        compute_quality_metrics("text").alias("measures"),
    )


def evaluate_documents(
    documents: DataFrame,
    source_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics, ``base_failed`` and ``kept`` flags, and host-level results.

    A row is kept unless it fails a base rule or the host extracted from ``source_col`` is rejected. Values exactly
    at a threshold pass. Texts are read once, in full, and never shuffled.

    Null or empty texts have no words and therefore fail. Rows without a host are evaluated on the base rules only.
    Duplicate rows and rows with null ids are preserved and count towards their host. Other columns are ignored,
    and empty input produces an empty result.
    """
    document_metrics = materialize_as_parquet(
        _compute_document_metrics(documents, source_col)
    )
    host_stats = evaluate_hosts(document_metrics, thresholds)
    joined = skew_aware_left_join(
        document_metrics, host_stats, "host", "host_documents", col("doc_id")
    ).fillna({"host_rejected": False})
    base_failed = thresholds.base_failed(col("measures"))
    is_accepted = ~base_failed & ~col("host_rejected")
    return joined.select(
        "doc_id",
        "measures.*",
        base_failed.alias("base_failed"),
        is_accepted.alias("kept"),
        *host_stats.columns,
    )


def drop_rejected(
    documents: DataFrame,
    source_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` keeps, preserving all input columns regardless of their names.

    Metrics are computed twice, which is cheaper than shuffling the texts to join with the results on ``doc_id``.
    """
    host_stats = evaluate_hosts(
        _compute_document_metrics(documents, source_col), thresholds
    )
    rejected_hosts = materialize_as_parquet(
        host_stats.filter("host_rejected").select("host", "host_documents")
    )
    valid_documents = documents.filter(
        ~thresholds.base_failed(compute_quality_metrics("text"))
    )
    rows = valid_documents.select(
        extract_host(source_col).alias("host"), struct("*").alias("row")
    )
    joined = skew_aware_left_join(
        rows, rejected_hosts, "host", "host_documents", col("row.doc_id")
    )
    return joined.filter(isnull("host_documents")).select("row.*")
