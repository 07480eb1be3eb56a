"""Bloom filter prefiltering to exclude non-matching rows from a join's shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum number of 64-bit words to broadcast. With 30 million keys, the false positive rate is about 20%.
BITMAP_WORDS = 1 << 21


def prefilter_by_keys(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches in ``lookup`` and definite non-matches.

    Uses a bitmap of ``join_keys`` hashes. The first result has every match plus false positives, so it must still be joined.
    """
    key_hash = xxhash64(*[col(key).cast(df.schema[key].dataType) for key in join_keys])
    word_index = pmod(shiftright(key_hash, 6), BITMAP_WORDS).alias("_word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = lookup.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    probed = df.select("*", word_index).join(broadcast(bitmap), "_word", "left")
    might_match = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    return probed.filter(might_match).select(*df.columns), probed.filter(
        ~might_match
    ).select(*df.columns)
