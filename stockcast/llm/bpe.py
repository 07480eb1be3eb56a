"""Byte-pair encoding and decoding, with merges done on a contiguous array of ranks."""

from __future__ import annotations

import heapq
import json
import re
import sys
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from stockcast.llm.columns import map_texts, to_text
from stockcast.llm.texts import lengths_to_offsets
from stockcast.llm.tokenization import (
    TokenizerError,
    WordEncoder,
    pack_ids,
    broadcast_tokenizer,
)

Ranks = Mapping[tuple[str, str], int]

NO_MERGE = sys.maxsize
# Scanning is quadratic in word length. Longer words use a heap, which applies the same merges in the same order.
SHORT_WORD_LIMIT = 256

# Byte-level vocabularies map these bytes to their own code points, and the rest to code points starting at U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHER_BYTES = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
    chr(256 + n): byte for n, byte in enumerate(_OTHER_BYTES)
}


def merge_by_scanning(word: str, bounds: list[int], ranks: Ranks) -> list[str]:
    """Apply BPE merges to ``word`` split at ``bounds``, lowest rank first, breaking ties from left to right.

    ``pair_ranks[i]`` is the rank of the pair that meets at ``bounds[i + 1]``. A merge deletes that boundary,
    so only the adjacent ranks need recomputing.
    """
    bounds = list(bounds)

    def get_rank(pair_index: int) -> int:
        start, middle, end = bounds[pair_index : pair_index + 3]
        return ranks.get((word[start:middle], word[middle:end]), NO_MERGE)

    pair_ranks = [
        ranks.get(pair, NO_MERGE)
        for pair in pairwise(word[start:end] for start, end in pairwise(bounds))
    ]
    while (min_rank := min(pair_ranks, default=NO_MERGE)) != NO_MERGE:
        pair_index = pair_ranks.index(min_rank)
        del bounds[pair_index + 1], pair_ranks[pair_index]
        if pair_index > 0:
            pair_ranks[pair_index - 1] = get_rank(pair_index - 1)
        if pair_index < len(pair_ranks):
            pair_ranks[pair_index] = get_rank(pair_index)
    return [word[start:end] for start, end in pairwise(bounds)]


def merge_by_heap(word: str, bounds: list[int], ranks: Ranks) -> list[str]:
    """Compute the ``merge_by_scanning`` result in ``O(n log n)``, for long words such as a megabyte of one letter."""
    next_bound = dict(pairwise(bounds))
    prev_bound = {end: start for start, end in next_bound.items()}

    def get_rank(bound: int) -> int:
        if bound not in prev_bound or bound not in next_bound:
            return NO_MERGE
        return ranks.get(
            (word[prev_bound[bound] : bound], word[bound : next_bound[bound]]), NO_MERGE
        )

    heap = sorted((get_rank(bound), bound) for bound in bounds)
    while heap[0][0] != NO_MERGE:
        queued_rank, bound = heapq.heappop(heap)
        if queued_rank == get_rank(bound):
            start, end = prev_bound.pop(bound), next_bound.pop(bound)
            next_bound[start], prev_bound[end] = end, start
            heapq.heappush(heap, (get_rank(start), start))
            heapq.heappush(heap, (get_rank(end), end))
    return [word[start:end] for start, end in next_bound.items()]


class BytePairModel(WordEncoder):
    """A byte-level BPE model. Implements merging and decoding; ``tokenizers`` only normalises and pre-tokenizes."""

    def __init__(self, definition: bytes) -> None:
        config = json.loads(definition)
        _require_plain_bpe(config)
        model = config["model"]
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {tuple(merge): rank for rank, merge in enumerate(merges)}
        self._ids = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        self._decodes_bytes = config["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in (self._ids | self._added).items()
        }
        token_bytes = [
            self._spell(id_to_token[token_id]) if token_id in id_to_token else None
            for token_id in range(max(id_to_token) + 2)
        ]
        self._spellings = pa.array(token_bytes, pa.large_binary())
        super().__init__(definition)

    def _spell(self, token: str) -> bytes:
        if self._decodes_bytes and all(
            character in _CHAR_TO_BYTE for character in token
        ):
            return bytes(_CHAR_TO_BYTE[character] for character in token)
        return token.encode()

    def encode_piece(self, symbols: str) -> list[int]:
        word = symbols + self._word_end
        merge = merge_by_scanning if len(symbols) <= SHORT_WORD_LIMIT else merge_by_heap
        return [
            self._ids[token]
            for token in merge(word, [*range(len(symbols)), len(word)], self._ranks)
        ]

    def encode_words(self, words: list[str]) -> Iterator[list[int]]:
        for word in words:
            yield [
                token_id
                for part in self._added_pattern.split(word)
                if part
                for token_id in self._encode_part(part)
            ]

    def _encode_part(self, part: str) -> list[int]:
        if part in self._added:
            return [self._added[part]]
        return [
            token_id
            for symbols in self.pieces(part)
            for token_id in self.encode_piece(symbols)
        ]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
        """Decode each row's ids to text. With no decoder configured, join tokens with spaces like ``tokenizers``."""
        tokens = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        valid_offsets = lengths_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        separator = pa.scalar(b"" if self._decodes_bytes else b" ", pa.large_binary())
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(valid_offsets[offsets], tokens.drop_null()),
            separator,
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _require_plain_bpe(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    if (
        model.get("type") != "BPE"
        or not config["pre_tokenizer"]
        or not _CHAR_TO_BYTE.keys() <= model["vocab"].keys()
    ):
        raise TokenizerError("not a byte-level BPE vocabulary")
    options = ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges")
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = [option for option in options if model.get(option)]
    unsupported += [
        flag for flag in flags if any(token[flag] for token in config["added_tokens"])
    ]
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"the {decoder['type']} decoder")
    if unsupported:
        raise TokenizerError(f"not supported: {', '.join(unsupported)}")


class BytePairCodec:
    """Column functions that convert between text and token ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, spark: SparkSession, tokenizer_path: str) -> None:
        self._model = broadcast_tokenizer(spark, tokenizer_path, BytePairModel)

    def encode(self, text: Column | str) -> Column:
        """Encode ``text`` as token ids. Special tokens in the text map to their ids, and none are added."""
        return map_texts(
            to_text(text),
            lambda texts: pack_ids(*self._model().encode(texts)),
            "binary",
        )

    def decode(self, token_ids: Column) -> Column:
        """Decode ``token_ids``, keeping special tokens and skipping unknown ids. Null decodes to an empty string."""
        return map_texts(
            token_ids,
            lambda ids: self._model().decode(ids.data.view("<u4"), ids.offsets // 4),
            "string",
        )


def encode_and_decode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's ``doc_id``, ``token_ids``, token count ``n_tokens`` and round-tripped ``decoded`` text.

    Encoding and decoding match the tokenizers library and need no shuffle. Null or empty text has no ids and
    decodes to an empty string. Long texts and words are not truncated. Duplicate rows and rows with null ids
    are preserved, other columns are ignored, and empty input returns an empty result.
    """
    codec = BytePairCodec(documents.sparkSession, tokenizer_path)
    ids = codec.encode("text")
    return documents.select(
        "doc_id",
        ids.alias("token_ids"),
        (octet_length(ids) / 4).cast("long").alias("n_tokens"),
        codec.decode(ids).alias("decoded"),
    )
