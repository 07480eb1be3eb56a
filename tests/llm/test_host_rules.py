from collections import Counter

import numpy as np
import pytest

from stockcast.llm import queries
from stockcast.llm.host_rules import (
    QUALITY_METRICS,
    drop_rejected,
    fit_prior,
    extract_host,
    evaluate_documents,
)
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, prose, table, split_words

COLUMNS = ["doc_id", *QUALITY_METRICS, "base_failed"]


def reference_measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def numbered_words(count):
    return " ".join(f"w{i}" for i in range(count))


def test_metrics_match_reference_for_edge_cases_and_thresholds(spark):
    texts = [
        *[
            "a b c",
            "a b c",
            "a b c a b",
            "a a a a",
            "x\n \nx\n \nx\r\nx",
            "<é>\x1c\xa0#",
        ],
        *[
            numbered_words(49),
            numbered_words(50),
            "r " * 25 + numbered_words(25),
            "r " * 26 + numbered_words(25),
        ],
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *[(doc_id, text, None) for doc_id, text in enumerate(texts, 100)],
    ]
    result_df = evaluate_documents(table(spark, rows, partitions=1))
    assert to_multiset(result_df.select(COLUMNS)) == to_multiset(
        (row[0], *reference_measures(row[1])) for row in rows
    )
    assert to_multiset(
        result_df.filter("doc_id BETWEEN 100 AND 200 AND kept").select("doc_id")
    ) == to_multiset([[107], [108]])


def test_extract_host_parses_urls_and_hostnames(spark):
    expected_hosts = {
        "HTTPS://me@WWW.Example.org:8080/a?b=c@d": "example.org",
        "news.example.org./x": "news.example.org",
        "http://[::1]:80/": "[::1]",
        "feed7": "feed7",
        " ": None,
        None: None,
    }
    df = spark.createDataFrame([[source] for source in expected_hosts], "source string")
    assert dict(df.select("source", extract_host("source")).collect()) == expected_hosts


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 80, 5000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    hosts = spark.createDataFrame(
        zip(sizes.tolist(), failures.tolist()),
        "host_documents long, host_failures long",
    )
    assert fit_prior(hosts) == pytest.approx((0.2, 10), rel=0.1)


def test_rejects_large_low_quality_host_but_not_small_sample_host(spark):
    def make_host_rows(source, good, short=0, spam=0):
        # The synthetic spam passes the base rules.
        texts = [*(prose(seed, 80) for seed in range(good)), *["too short"] * short]
        return [
            (text, source)
            for text in texts + [prose(0, 80).replace(" ", " $$$")] * spam
        ]

    rows = [
        *[
            row
            for i in range(40)
            for row in make_host_rows(f"site{i}.example", good=18, short=i % 4)
        ],
        *make_host_rows("https://www.farm.example/page", good=5, short=20),
        *make_host_rows("farm.example", good=5, spam=40),
        *make_host_rows("unlucky.example", good=1, short=2),
        *make_host_rows(None, good=2, short=30),
    ]
    documents = table(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    evaluated_df = evaluate_documents(documents)
    assert to_multiset(evaluated_df.filter("host_rejected").select("host", "kept")) == {
        ("farm.example", False): 70
    }
    assert evaluated_df.filter("NOT host_rejected AND kept = base_failed").isEmpty()

    filtered_df = drop_rejected(documents)
    assert filtered_df.columns == documents.columns
    assert to_multiset(filtered_df) == to_multiset(
        documents.join(evaluated_df.filter("kept"), "doc_id", "left_semi")
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_documents(table(spark, [])).collect() == []


def test_host_quality_query_matches_reference(spark, medium_dir):
    documents = queries.read_table(spark, medium_dir, "documents").collect()
    expected = [(row.doc_id, *reference_measures(row.text)) for row in documents]
    assert to_multiset(
        queries.host_quality(spark, medium_dir).select(COLUMNS)
    ) == to_multiset(expected)
