import math

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from stockcast.llm import queries
from stockcast.llm.resampling import (
    EXAMPLE_NGRAMS,
    ImportanceModel,
    count_ngrams,
    find_weight_threshold,
    drop_unsampled,
    fit_to_labels,
    resample,
)
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, prose, table

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
UNIFORM_MODEL = ImportanceModel(np.zeros(8))


def test_counts_unigrams_and_bigrams_within_each_document(spark):
    counts = count_ngrams(
        table(
            spark,
            [(1, "A b, a", None), (2, "a B", None), (3, None, None)],
            partitions=1,
        )
    )
    # "a" occurs three times; "b" and "a b" twice; ",", "b ," and ", a" once.
    assert sorted(counts[counts > 0]) == [1, 1, 1, 2, 2, 3]


def test_repeated_term_bigrams_share_one_bucket(spark):
    counts = count_ngrams(
        table(spark, [(1, "a a", None), (2, "b b", None), (3, "c c", None)])
    )
    assert sorted(counts[counts > 0]) == [2, 2, 2, 3]


@pytest.mark.parametrize(
    ("good", "bad", "expected"),
    [
        ([0, 0, 5, 5], [3, 3, 0, 0], -9.5),
        ([0, 1, 0, 9], [9, 0, 3, 0], -24.5),
        ([0, 1, 0, 9], [9, 0, 4, 0], -24.5),
        ([0, 1, 0, 9], [9, 0, 5, 0], 5.5),
        ([1, 1, 1, 1], [0, 0, 0, 0], -math.inf),
        ([0, 0, 0, 0], [1, 1, 1, 1], -math.inf),
    ],
    ids=[
        "apart",
        "one good outweighs three bad",
        "tie",
        "five bad outweigh one good",
        "all good",
        "all bad",
    ],
)
def test_weight_threshold_minimizes_misclassification_cost(good, bad, expected):
    assert (
        find_weight_threshold(
            np.array([-30, -20, 0, 10]), np.array(good), np.array(bad)
        )
        == expected
    )


def test_keeps_clean_documents_when_labels_overrepresent_spam(spark):
    clean = [(doc_id, prose(doc_id, 600), None) for doc_id in range(60)]
    # The synthetic spam is a sixth of the corpus, but a third of the labels.
    spam = [
        (doc_id, prose(doc_id, 300).replace(" ", "$$$ "), None)
        for doc_id in range(100, 112)
    ]
    labels = [
        (doc_id, int(doc_id < 100), 0) for doc_id in [*range(20), *range(100, 110)]
    ]
    documents = table(spark, clean + spam)
    sampled_df = drop_unsampled(
        documents, *fit_to_labels(documents, table(spark, labels, LABELS_SCHEMA))
    )
    assert sorted(row.doc_id for row in sampled_df.collect()) == list(range(60))


def test_samples_rows_in_proportion_to_weight(spark):
    heavy_mask = count_ngrams(table(spark, [(0, "heavy", None)])) > 0
    model = ImportanceModel(heavy_mask * math.log(3) / EXAMPLE_NGRAMS)
    df = spark.range(100_000).select(
        col("id").alias("doc_id"), expr("if(id < 50000, 'heavy', 'light') AS text")
    )
    sampled_ids = [
        row.doc_id for row in resample(df, model, share=0.02).filter("kept").collect()
    ]
    assert len(sampled_ids) == 2000
    assert np.mean(np.array(sampled_ids) < 50_000) == pytest.approx(0.75, abs=0.03)


def test_keeps_top_sample_keys_regardless_of_partitioning(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *[(doc_id, prose(doc_id, 30), None) for doc_id in range(100, 132)],
    ]
    documents = table(spark, rows)
    model = ImportanceModel.fit(
        documents, documents.filter("doc_id BETWEEN 100 AND 110")
    )
    scored_rows = resample(documents, model, share=0.5).collect()
    keys = sorted(
        (row.sample_key for row in scored_rows if row.sample_key > -math.inf),
        reverse=True,
    )
    assert (len(scored_rows), len(keys)) == (44, 40)
    assert all(row.kept == (row.sample_key >= keys[19]) for row in scored_rows)

    sampled_df = drop_unsampled(
        table(spark, rows[::-1], partitions=2), model, share=0.5
    )
    assert sampled_df.columns == documents.columns
    assert to_multiset(sampled_df.select("doc_id")) == to_multiset(
        [row.doc_id] for row in scored_rows if row.kept
    )


def test_duplicate_rows_are_kept_or_dropped_together(spark):
    duplicates_df = table(spark, [(1, "same", None)] * 4)
    assert to_multiset(
        resample(duplicates_df, UNIFORM_MODEL, share=0.25).select("kept")
    ) == {(True,): 4}
    assert to_multiset(
        resample(duplicates_df, UNIFORM_MODEL, share=0).select("kept")
    ) == {(False,): 4}


def test_fit_to_labels_uses_lowest_label_per_input_document(spark):
    documents = table(
        spark, [(doc_id, prose(doc_id, 20), None) for doc_id in (1, 1, 2, 3, 4, 5)]
    )
    labels = [
        (1, 1, None),
        (2, 1, 0),
        (2, 0, 0),
        (3, None, 0),
        (4, 1, 1),
        (5, 1, 0),
        (9, 0, 0),
        (None, 0, 0),
    ]
    _, held_out = fit_to_labels(documents, table(spark, labels, LABELS_SCHEMA))
    assert to_multiset(held_out.filter("NOT good")) == to_multiset([(2, False)])
    assert to_multiset(held_out.filter("good")) <= to_multiset(
        [(1, True), (4, True), (5, True)]
    )
    model, held_out = fit_to_labels(documents, table(spark, [], LABELS_SCHEMA))
    assert to_multiset(resample(documents, model, held_out).select("kept")) == {
        (True,): 6
    }
    assert np.allclose(model.log_ratios, 0)


def test_splits_good_documents_into_target_and_held_out_sets(spark):
    documents = table(
        spark, [(doc_id, prose(doc_id, 20), None) for doc_id in range(90)]
    )
    model, held_out = fit_to_labels(
        documents,
        table(spark, [(doc_id, 1, None) for doc_id in range(90)], LABELS_SCHEMA),
    )
    assert 20 <= held_out.count() <= 40
    target_df = documents.join(held_out, "doc_id", "left_anti")
    assert np.array_equal(
        model.log_ratios, ImportanceModel.fit(documents, target_df).log_ratios
    )


def test_empty_input_returns_empty_sample(spark):
    assert resample(table(spark, []), UNIFORM_MODEL, share=0.5).collect() == []


def test_weights_separate_held_out_documents_by_quality(spark, medium_dir):
    documents, labels = (
        queries.read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    scored_df = resample(
        documents, *fit_to_labels(documents, labels.filter("doc_id % 2 = 0"))
    )
    held_out = scored_df.join(labels.filter("doc_id % 2 = 1"), "doc_id").collect()
    good_weights, bad_weights = (
        np.array([row.log_weight for row in held_out if row.quality == q])
        for q in (1, 0)
    )
    assert (good_weights[:, None] > bad_weights).mean() > 0.99
    assert np.mean([row.kept == row.quality for row in held_out]) > 0.97
    assert (
        np.mean([row.kept for row in held_out if row.quality and not row.toxic]) > 0.99
    )
