"""Run a pretrained tokenizer inside Spark tasks.

No token spans a word and the whitespace that follows it, so text can be split at that boundary and the parts
encoded independently: long texts in bounded segments, and each distinct word only once. Most words contain only
letters, which the library would normalise individually and not split; these are passed directly to its model.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Sequence
from itertools import chain
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stockcast.errors import StockcastError
from stockcast.llm.texts import (
    SPACE,
    TextBatch,
    balanced_slices,
    is_white_space,
    lengths_to_offsets,
    segment_sums,
)

T = TypeVar("T")

# Limit the size of tokenizer files because they are broadcast.
MAX_FILE_BYTES = 64 << 20
SEGMENT_BYTES = 32 << 10
# A worker clears its word cache when the estimated size exceeds this limit.
CACHE_BYTES = 192 << 20
_CACHE_ENTRY_BYTES = 130
# Keep batches small because the library's encodings are much larger than the input words.
_LIBRARY_BATCH_BYTES = 64 << 10

# Non-ASCII Unicode whitespace.
_WIDE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_WIDE_SPACE_BYTES = [
    int.from_bytes(chr(code_point).encode()) for code_point in _WIDE_SPACES
]

# Latin, Greek and Cyrillic letters, and the trailing punctuation that is split from them.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
_ENDINGS = '.,;:!?)"#$%&*'
_IS_ENDING = np.isin(np.arange(256), list(_ENDINGS.encode()))

# A tokenizer must produce the same ids for these texts whether they are encoded whole or word by word.
_PROBES = [
    "One of the  two isn't 12 345.\n\nIn the end:\r\n\tcafé   (x) ;\n  camelCase\nΟΔΟΣ ",
    f"all {_LETTERS} "
    + " ".join(f"end{ending} end{ending * 3}s" for ending in _ENDINGS),
]


class TokenizerError(StockcastError):
    """Raised when a tokenizer file cannot be used."""


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise TokenizerError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def broadcast_tokenizer(
    spark: SparkSession, path: str, load: Callable[[bytes], T]
) -> Callable[[], T]:
    """Broadcast the file at ``path`` and return a function that loads it once per process.

    Executors do not need a local copy. The file is also loaded on the driver so that an invalid file fails
    before any task starts.
    """
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise TokenizerError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    broadcast = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})

    def get_tokenizer() -> T:
        if "loaded" not in broadcast.value:
            broadcast.value["loaded"] = load(broadcast.value["file"])
        return broadcast.value["loaded"]

    get_tokenizer()
    return get_tokenizer


def find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return the positions of ASCII whitespace that follows non-whitespace, starting at the fourth byte."""
    is_space = is_white_space(data)
    splits = np.flatnonzero(is_space[3:] & ~is_space[2:-1]) + 3
    non_ascii = np.flatnonzero(data[splits - 1] > 0x7F)
    suffixes = sum(
        data[splits[non_ascii] - 1 - i].astype(np.int64) << (8 * i) for i in range(3)
    )
    return np.delete(
        splits,
        non_ascii[
            np.isin(suffixes, _WIDE_SPACE_BYTES)
            | np.isin(suffixes & 0xFFFF, _WIDE_SPACE_BYTES)
        ],
    )


def _find_word_end_split_points(data: np.ndarray, is_letter: np.ndarray) -> np.ndarray:
    """Return the positions of ``_ENDINGS`` characters after a one- or two-byte letter, starting at the third byte."""
    positions = np.flatnonzero(_IS_ENDING.take(data[2:])) + 2
    previous = data[positions - 1].astype(np.int64)
    return positions[
        is_letter[
            np.where(
                previous < 0x80,
                previous,
                data[positions - 2].astype(np.int64) << 8 | previous,
            )
        ]
    ]


def split_long(
    texts: TextBatch, segment_bytes: int = SEGMENT_BYTES
) -> tuple[TextBatch, np.ndarray]:
    """Split long texts before a space about every ``segment_bytes``. Spans with no safe split point stay intact."""
    splits: list[int] = []
    for row in np.flatnonzero(texts.sizes > segment_bytes):
        end = texts.offsets[row + 1]
        for start in range(texts.offsets[row] + segment_bytes, end, segment_bytes):
            candidates = start + find_safe_split_points(
                texts.data[start : min(start + segment_bytes, end)]
            )
            splits.extend(candidates[texts.data[candidates] == SPACE][:1])
    return texts.cut(np.array(splits, np.int64))


def pack_ids(ids: np.ndarray, offsets: np.ndarray, id_bytes: int = 4) -> pa.BinaryArray:
    """Pack each row's token ids as little-endian unsigned integers of ``id_bytes`` bytes."""
    return (
        TextBatch(ids.astype(f"<u{id_bytes}").view(np.uint8), offsets * id_bytes)
        .binaries()
        .cast(pa.binary())
    )


def append_id(
    ids: np.ndarray, offsets: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each row's token ids."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class WordEncoder:
    """Caching word-level encoder that matches the tokenizers library's output for whole texts.

    It does not add special tokens, truncate or pad.
    """

    def __init__(self, definition: bytes) -> None:
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_buffer(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.vocabulary_size = max(self.library.get_vocab().values()) + 1
        self._model = self.library.model

        added_tokens = [
            token.content for token in self.library.get_added_tokens_decoder().values()
        ]
        probes = [*_PROBES, *[f"a word{token} {token} s" for token in added_tokens]]
        for letters in (_LETTERS, ""):
            self._known: dict[str, bytes] = {}
            self._known_bytes = 0
            self._learn_plain_words(letters)
            if self.encode(TextBatch.of(probes))[0].tolist() == [
                *chain(*WordEncoder.encode_words(self, probes))
            ]:
                return
        raise TokenizerError(
            "this tokenizer's ids change when a text is cut between words"
        )

    def _learn_plain_words(self, letters: str) -> None:
        """Set up the letters-only fast path by probing the symbols for mid-word letters and leading whitespace."""
        letter_map = {
            letter: pieces[0][1:-1]
            for letter in letters
            if len(pieces := self.pieces(f"a{letter}a")) == 1
        }
        prefix_map = {
            space: pieces[0][:-1]
            for space in " \n"
            if len(pieces := self.pieces(f"{space}a")) == 1
        }
        self._is_letter = np.isin(
            np.arange(1 << 16),
            [int.from_bytes(letter.encode()) for letter in letter_map],
        )
        self._symbols = str.maketrans(letter_map | prefix_map)
        self._plain = (
            re.compile(f"(?:{'|'.join(prefix_map)})?[{''.join(letter_map)}]+")
            if letter_map
            else None
        )

    def pieces(self, text: str) -> list[str]:
        """Normalise and pre-tokenize ``text``, returning pieces in the vocabulary's symbols."""
        normalizer = self.library.normalizer
        pre_tokenizer = self.library.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def id_bytes(self, *extra_ids: int) -> int:
        """Return the number of bytes needed to store any id in the vocabulary or in ``extra_ids``."""
        return 2 if max([self.vocabulary_size - 1, *extra_ids]) < 1 << 16 else 4

    def encode_piece(self, piece: str) -> list[int]:
        """Return the token ids for one pre-tokenized piece from ``pieces``."""
        return [token.id for token in self._model.tokenize(piece)]

    def encode_words(self, words: list[str]) -> Iterable[Sequence[int]]:
        """Return the token ids for each word. Words include their leading whitespace."""
        return (
            encoding.ids
            for encoding in self.library.encode_batch_fast(
                words, add_special_tokens=False
            )
        )

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        segments, offsets = split_long(texts)
        ids = [np.empty(0, np.uint32)]
        counts = [np.empty(0, np.int64)]
        for batch in segments.batches():
            encodings, word_indices, word_offsets = self._by_word(batch)
            encoded = TextBatch.of(encodings.take(word_indices))
            ids.append(encoded.data.view(np.uint32))
            counts.append(np.diff(encoded.offsets[word_offsets]) // 4)
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(counts))[offsets]

    def count(self, batch: TextBatch) -> np.ndarray:
        """Count the tokens in each text of a batch without materializing the full id sequence."""
        encodings, word_indices, word_offsets = self._by_word(batch)
        return (
            segment_sums(TextBatch.of(encodings).sizes[word_indices], word_offsets) // 4
        )

    def _by_word(
        self, batch: TextBatch
    ) -> tuple[pa.LargeBinaryArray, np.ndarray, np.ndarray]:
        """Return the token ids per distinct word, each word's dictionary index, and each text's word offset."""
        splits = find_safe_split_points(batch.data)
        if self._plain:
            splits = np.append(
                splits, _find_word_end_split_points(batch.data, self._is_letter)
            )
        words, offsets = batch.cut(splits)
        dict_encoded = words.strings().dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(list(map(self._known.get, distinct_words)), pa.large_binary())
        is_cache_miss = ids.is_null()
        new_ids = self._learn(
            distinct_words[is_cache_miss.to_numpy(zero_copy_only=False)].tolist()
        )
        return (
            pc.replace_with_mask(ids, is_cache_miss, new_ids),
            dict_encoded.indices.to_numpy(),
            offsets,
        )

    def _learn(self, words: list[str]) -> pa.LargeBinaryArray:
        """Encode uncached words and add them to the cache."""
        if self._known_bytes > CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        cache, fallback = self._known, []
        for word in words:
            if self._plain and self._plain.fullmatch(word):
                cache[word] = array(
                    "I", self.encode_piece(word.translate(self._symbols))
                ).tobytes()
            else:
                fallback.append(word)
        for rows in balanced_slices(
            np.array([*map(len, fallback)], np.int64), _LIBRARY_BATCH_BYTES
        ):
            cache.update(
                zip(
                    fallback[rows],
                    [
                        array("I", ids).tobytes()
                        for ids in self.encode_words(fallback[rows])
                    ],
                )
            )
        encodings = pa.array([cache[word] for word in words], pa.large_binary())
        self._known_bytes += (
            _CACHE_ENTRY_BYTES * len(words) + sum(map(len, words)) + encodings.nbytes
        )
        return encodings
