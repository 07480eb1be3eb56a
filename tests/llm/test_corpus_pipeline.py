import pytest

import corpus_pipeline
from stockcast.llm import queries
from stockcast.runtime import materialize_as_parquet
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, prose, table


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, small_dir, rows, name, stage
):
    documents = table(spark, rows)
    result = materialize_as_parquet(stage(spark, documents, small_dir))
    assert result.isEmpty() == (not rows)
    if name != "packing":
        assert result.columns == documents.columns
        assert to_multiset(result) <= to_multiset(documents)


def test_pipeline_removes_spam_low_quality_and_duplicate_documents(
    spark, tmp_path, byte_path, library_ids
):
    clean_docs = {doc_id: prose(doc_id, 600) for doc_id in range(40)}
    # The spam is synthetic test data.
    spam_docs = {
        doc_id: prose(doc_id, 300).replace(" ", "$$$ ") for doc_id in range(100, 110)
    }
    other_rejects = {
        200: "too short",
        201: "again and " * 100,
        202: None,
        300: clean_docs[3].title(),
        301: clean_docs[4] + " more",
    }
    documents = [
        (doc_id, text, f"site{doc_id % 5}")
        for doc_id, text in (clean_docs | spam_docs | other_rejects).items()
    ]
    labels = [
        (doc_id, int(doc_id not in spam_docs), 0)
        for doc_id in [*range(21), *range(100, 105)]
    ]
    table(spark, documents).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    batches = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {
        doc_id for batch in batches for doc_id in batch.doc_ids
    } == clean_docs.keys()
    expected_token_count = sum(
        len(library_ids(byte_path, text)) + 1 for text in clean_docs.values()
    )
    assert sum(batch.n_tokens for batch in batches) == expected_token_count


def test_pipeline_drops_labelled_low_quality_and_retains_most_documents(
    spark, medium_dir
):
    packed_ids = {
        doc_id
        for batch in corpus_pipeline.run(spark, medium_dir).collect()
        for doc_id in batch.doc_ids
    }
    low_quality_ids = {
        row.doc_id
        for row in queries.read_table(spark, medium_dir, "labels")
        .filter("quality = 0")
        .collect()
    }
    assert len(packed_ids & low_quality_ids) <= 0.05 * len(low_quality_ids)
    assert (
        len(packed_ids)
        > 0.65 * queries.read_table(spark, medium_dir, "documents").count()
    )
