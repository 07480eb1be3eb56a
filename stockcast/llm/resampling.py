"""Data selection with importance resampling (DSIR, Xie et al., 2023): select text similar to a trusted target corpus.

A generative model over hashed unigrams and bigrams is fitted to each of the target and raw corpora. A document's
importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and taking the
top ``k`` samples ``k`` documents without replacement, in proportion to their weights. The caller either sets ``k`` as
a fraction of the corpus or supplies labels, in which case ``k`` is the number of documents that meet a weight
threshold estimated from those labels.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    floor,
    isnotnull,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from stockcast.llm.columns import Batches, map_batches, map_texts, to_text
from stockcast.llm.hashing import BASE, mix64, term_hashes
from stockcast.llm.texts import TextBatch, lengths_to_offsets, offsets_to_segment_ids
from stockcast.operators.ordering import add_global_row_number
from stockcast.runtime import collect_bounded, materialize_as_parquet

BUCKETS = 1 << 16
# Limits the model size, since the model is collected to the driver and then sent to every task.
MAX_BUCKETS = 1 << 22
# Average pseudocount per bucket added to the target counts, in proportion to the raw distribution. This limits the
# effect of n-grams that are missing from a small target by chance.
SMOOTHING = 10.0
# Likelihood ratios are only comparable at equal length, so log weights are normalized to this many n-grams.
EXAMPLE_NGRAMS = 512
# Log count ratios lie within [-64, 64], so floored log weights have at most this many distinct values.
MAX_WEIGHT_LEVELS = 2 * 64 * EXAMPLE_NGRAMS
# Cost of dropping a good document relative to keeping a bad one, used when estimating the threshold from labels.
FALSE_REJECT_COST = 4
# Weights are biased upward for documents in the target set, so one in this many good documents is held out.
HOLDOUT_MODULUS = 3
SEED = 42


def _hash_ngrams(texts: TextBatch, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source text index of every unigram and bigram.

    All bigrams of a repeated term share one bucket, so the model learns keyword stuffing regardless of the keyword.
    """
    unigrams, offsets = term_hashes(texts)
    row_ids = offsets_to_segment_ids(offsets)
    same_text = row_ids[1:] == row_ids[:-1]
    bigrams = (
        mix64(unigrams[:-1] * np.uint64(BASE) + unigrams[1:])
        * (unigrams[:-1] != unigrams[1:])
    )[same_text]
    return (np.concatenate([unigrams, bigrams]) % np.uint64(num_buckets)).view(
        np.int64
    ), np.append(row_ids, row_ids[1:][same_text])


def count_ngrams(documents: DataFrame, num_buckets: int = BUCKETS) -> np.ndarray:
    """Count n-grams per hash bucket across all texts. Each task pre-aggregates to one row per bucket."""

    def count_partition(batches: Batches) -> Batches:
        totals = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for texts in TextBatch.of(batch["text"]).batches():
                totals += np.bincount(
                    _hash_ngrams(texts, num_buckets)[0], minlength=num_buckets
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    partial_counts = map_batches(
        documents.select(to_text().alias("text")),
        count_partition,
        "bucket long, count long",
    )
    bucket_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(
        bucket_counts["bucket"].to_numpy(),
        bucket_counts["count"].to_numpy(),
        minlength=num_buckets,
    )


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log ratios of target probability to raw probability."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls, raw: DataFrame, target: DataFrame, num_buckets: int = BUCKETS
    ) -> ImportanceModel:
        """Fit on the ``text`` column of both DataFrames. An empty target gives all documents equal weight."""
        if not 0 < num_buckets <= MAX_BUCKETS:
            raise ValueError(f"buckets must be from 1 to {MAX_BUCKETS}")
        raw_probs = count_ngrams(raw, num_buckets) + 1.0
        raw_probs /= raw_probs.sum()
        target_counts = (
            count_ngrams(target, num_buckets) + SMOOTHING * num_buckets * raw_probs
        )
        return cls(np.log(target_counts / target_counts.sum() / raw_probs))

    def log_weight(self, text: Column | str) -> Column:
        """Return the full text's log likelihood ratio, normalized to ``EXAMPLE_NGRAMS``, or -inf if it has no terms."""

        def compute_log_weights(texts: TextBatch) -> pa.Array:
            bucket_ids, row_ids = _hash_ngrams(texts, len(self.log_ratios))
            totals = np.bincount(
                row_ids, self.log_ratios[bucket_ids], minlength=len(texts)
            )
            counts = np.bincount(row_ids, minlength=len(texts))
            return pa.array(
                np.where(
                    counts > 0, EXAMPLE_NGRAMS * totals / np.maximum(counts, 1), -np.inf
                )
            )

        return map_texts(to_text(text), compute_log_weights, "double")


def gumbel_noise(seed: int) -> Column:
    """Return standard Gumbel noise derived only from ``seed``, ``doc_id`` and ``text``, so it is stable on retry."""
    bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12)
    return -log(-log((bits + 0.5) / float(1 << 52)))


def find_weight_threshold(
    levels: np.ndarray, good_counts: np.ndarray, bad_counts: np.ndarray
) -> float:
    """Return the log weight threshold that minimizes misclassification cost, midway between the adjacent bins.

    ``good_counts`` and ``bad_counts`` are histograms over ``levels``, the floored log weights in ascending order. Ties
    go to the lowest threshold. Returns -inf if filtering does not reduce the cost or there are no good documents.
    """
    costs = FALSE_REJECT_COST * lengths_to_offsets(good_counts) - lengths_to_offsets(
        bad_counts
    )
    split_idx = costs[:-1].argmin() if good_counts.any() else 0
    return (
        (levels[split_idx - 1] + 1 + levels[split_idx]).item() / 2
        if split_idx
        else -math.inf
    )


def _estimate_keep_fraction(weights: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of all ``weights`` that meet the threshold ``find_weight_threshold`` fits to labelled rows.

    Using the fraction of good labels instead would drop good documents whenever sampling error made it too low.
    """
    levels = (
        weights.select("doc_id", floor("log_weight").alias("level"))
        .distinct()
        .join(labels, "doc_id")
    )
    counts = levels.groupBy("level").agg(
        HOLDOUT_MODULUS * count_if("good"), count_if(~col("good"))
    )
    histogram = np.array(
        sorted(collect_bounded(counts, MAX_WEIGHT_LEVELS, "levels of weight")), np.int64
    )
    meets_threshold = col("log_weight") >= find_weight_threshold(
        *histogram.reshape(-1, 3).T
    )
    return weights.agg(coalesce(avg(meets_threshold.cast("double")), lit(1.0))).first()[
        0
    ]


def _draw(
    documents: DataFrame, model: ImportanceModel, share: float | DataFrame, seed: int
) -> tuple[DataFrame, float]:
    """Return each row's ``log_weight`` and ``sample_key``, along with the exact ``k``-th largest key."""
    if not isinstance(share, DataFrame) and not 0 <= share <= 1:
        raise ValueError("share must be from 0 to 1")
    log_weight = model.log_weight("text")
    noise = gumbel_noise(seed)
    keys = documents.select(
        "doc_id",
        log_weight.alias("log_weight"),
        (log_weight + noise).alias("sample_key"),
    )
    keys = materialize_as_parquet(keys)
    eligible = keys.filter(col("sample_key") > -math.inf)
    if isinstance(share, DataFrame):
        share = _estimate_keep_fraction(eligible, share)
    with_tiebreaker = eligible.select(
        "sample_key", monotonically_increasing_id().alias("tie")
    )
    ranked, num_rows = add_global_row_number(
        with_tiebreaker, [desc("sample_key"), "tie"]
    )
    kth_key = (
        ranked.filter(col("position") == math.ceil(round(share * num_rows, 6)))
        .agg(F.min("sample_key"))
        .first()[0]
    )
    return keys, math.inf if kth_key is None else kth_key


def resample(
    documents: DataFrame,
    model: ImportanceModel,
    share: float | DataFrame,
    seed: int = SEED,
) -> DataFrame:
    """Return ``doc_id``, ``log_weight``, ``sample_key`` and a ``kept`` flag for each row.

    ``k`` is ``share`` times the number of non-blank rows, rounded up; only the keys are sorted to find the cutoff.
    ``share`` may also be the holdout labels from ``fit_to_labels``. ``k`` is then the number of rows that meet the
    threshold from ``find_weight_threshold``, which is all of them unless there are both good and bad labels.

    Null, empty and blank texts are never kept, and long texts are not truncated. Rows with the same id and text get
    the same key, so they are kept or dropped together, and all ties with the ``k``-th key are kept. Null ids are
    sampled like any other id. Other columns are ignored, and empty input returns an empty result.
    """
    keys, threshold = _draw(documents, model, share, seed)
    return keys.withColumn("kept", col("sample_key") >= threshold)


def drop_unsampled(
    documents: DataFrame,
    model: ImportanceModel,
    share: float | DataFrame,
    seed: int = SEED,
) -> DataFrame:
    """Filter to the rows that ``resample`` keeps, preserving all columns regardless of name.

    Sample keys are recomputed and compared with the ``k``-th largest key to avoid shuffling the texts.
    """
    _, threshold = _draw(documents, model, share, seed)
    return documents.filter(model.log_weight("text") + gumbel_noise(seed) >= threshold)


def fit_to_labels(
    documents: DataFrame, labels: DataFrame, max_target_documents: int = 200_000
) -> tuple[ImportanceModel, DataFrame]:
    """Fit a model targeting good, non-toxic documents and return it with holdout labels (``doc_id``, ``good``).

    The target is a deterministic sample of at most ``max_target_documents`` ids, which are broadcast; the raw model is
    fitted on all documents. The holdout labels cover all bad documents and the held-out good ones.

    If an id has several labels, the worst is used. Labels with a null ``quality`` or an id that is not in
    ``documents`` are ignored.
    """
    doc_labels = (
        labels.filter(isnotnull("quality"))
        .groupBy("doc_id")
        .agg(
            (F.min("quality") > 0).alias("good"),
            coalesce(F.max("toxic") > 0, lit(False)).alias("toxic"),
        )
    )
    matched_labels = materialize_as_parquet(
        doc_labels.join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    is_holdout = ~col("good") | (
        pmod(F.hash(col("doc_id").cast("string")), lit(HOLDOUT_MODULUS)) == 0
    )
    trusted_ids = matched_labels.filter(~is_holdout & ~col("toxic")).select("doc_id")
    sampled_ids = trusted_ids.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_target_documents
    )
    target = documents.select("doc_id", "text").join(
        broadcast(sampled_ids), "doc_id", "left_semi"
    )
    return ImportanceModel.fit(documents, target), matched_labels.filter(
        is_holdout
    ).select("doc_id", "good")
