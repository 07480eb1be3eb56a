import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from stockcast.llm.columns import to_text
from stockcast.llm.hashing import term_hashes
from stockcast.llm.texts import TextBatch, balanced_slices
from tests.llm.corpora import edge_case_texts, split_words


@given(st.lists(st.integers(0, 50)), st.integers(1, 60))
def test_balanced_slices_partition_input_near_target_size(sizes, target_size):
    chunks = [
        sizes[row_slice]
        for row_slice in balanced_slices(np.array(sizes, np.int64), target_size)
    ]
    assert [size for chunk in chunks for size in chunk] == sizes
    assert all(chunk and sum(chunk) - max(chunk) <= target_size for chunk in chunks)


@given(st.lists(st.none() | edge_case_texts, min_size=1))
def test_splits_words_on_whitespace_and_text_boundaries(texts):
    words, offsets = TextBatch.of(
        pa.array(["skipped", *texts], pa.string())[1:]
    ).words()
    actual = words.strings().to_pylist()
    assert [actual[start:end] for start, end in zip(offsets, offsets[1:])] == [
        split_words(text) for text in texts
    ]


def test_term_hashes_are_independent_of_position():
    hashes, offsets = term_hashes(TextBatch.of(["Ab, cd", "", "cd ab!!ab"]))
    assert offsets.tolist() == [0, 3, 3, 7]
    assert [hashes.tolist().index(value) for value in hashes] == [0, 1, 2, 2, 0, 5, 0]


def test_replaces_invalid_utf8_bytes(spark):
    # The input is deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(lit(b"a\xffb").alias("text"))
    assert invalid_df.select(to_text()).first()[0] == "a\N{REPLACEMENT CHARACTER}b"
