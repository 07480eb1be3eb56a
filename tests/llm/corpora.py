"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from stockcast.runtime import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = """
    bucket copy count draw fingerprint hash host identity key kept measures n_tokens position repeat row section
    start tie tokens _hot _route
""".split()

_EDGE_CASE_FRAGMENTS = [
    *[
        "the",
        "The",
        "n't",
        "'s",
        "'ll",
        "12",
        "...",
        ",",
        "aaaa",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|END",
        "</w>",
    ],
    *[" ", " ", "  ", "\n", "\r\n", "\t", "\x0b", "\x00", "\x1c", "\x85", "\xa0"],
    *[
        "\N{EM SPACE}",
        "\N{IDEOGRAPHIC SPACE}",
        "\N{COMBINING ACUTE ACCENT}",
        "\N{ZERO WIDTH SPACE}",
    ],
    *["é", "ΟΔΟΣ", "İ", "ß", "×", "Жук", "日本語", "\N{GRINNING FACE}"],
]
edge_case_texts = st.lists(
    st.sampled_from(_EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


def prose(seed: int, num_words: int) -> str:
    """Generate sentences from a fixed synthetic vocabulary with Zipf-like word frequencies."""
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo".split()
    vocabulary = [
        first + second + suffix
        for first in syllables
        for second in syllables
        for suffix in ("", "n", "lé")
    ]
    rng = random.Random(seed)
    sampled_words = rng.choices(
        vocabulary, [1 / (rank + 5) for rank in range(len(vocabulary))], k=num_words
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in sampled_words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (1, prose(1, 80), "a.example"),
    (1, prose(1, 80), "a.example"),
    (1, prose(2, 60), None),
    (2, None, "a.example"),
    (3, "", None),
    (4, " \t\r\n ", "b.example"),
    (None, prose(3, 70), "b.example"),
    (None, None, None),
    (
        -5,
        "One<|endoftext|>two  <|startoftext|>\n\nDon't 12 CAFÉ 日本語\xa0 \N{GRINNING FACE} ",
        "",
    ),
    (2**62, prose(4, 250_000), "c.example"),
    (6, "x" * 70_000, "c.example"),
    (7, prose(1, 80), "b.example"),
]


def table(
    spark: SparkSession,
    rows: Sequence[tuple],
    schema: str = DOCUMENTS_SCHEMA,
    partitions: int = 3,
) -> DataFrame:
    """Build a repartitioned DataFrame from ``rows``, adding a column for each of ``CONFLICTING_COLUMN_NAMES``."""
    parsed_schema = StructType.fromDDL(schema)
    df = create_local_dataframe(
        spark, parsed_schema, [dict(zip(parsed_schema.names, row)) for row in rows]
    ).repartition(partitions)
    return df.withColumns(
        {name: lit(f"extra {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
