"""Extract the main text of web pages by classifying blocks with a bidirectional LSTM over the whole page."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, octet_length, xxhash64

from stockcast.llm import lstm
from stockcast.llm.columns import map_texts, to_text
from stockcast.llm.hashing import term_hashes
from stockcast.llm.html_blocks import (
    PATH_BITS,
    PATH_FEATURES,
    BOILERPLATE_MASK,
    Block,
    parse_blocks,
)
from stockcast.llm.page_layouts import generate_synthetic_pages
from stockcast.llm.texts import TextBatch, lengths_to_offsets, offsets_to_segment_ids

SEED = 42
WORD_BUCKETS = 128
# Maximum number of blocks per feature batch.
BLOCKS_PER_BATCH = 4096

# A page's blocks and their labels (True for main text).
LabelledPage = tuple[list[Block], list[bool]]

_PATH_BYTES = -(-len(PATH_FEATURES) // 8)


def _iter_structural_features(page: Sequence[Block]) -> Iterator[tuple[float, ...]]:
    """Yield per-block features: link density, DOM depth changes on either side, and its ancestors' share of prose."""
    root = page[0].element
    while root.parent:
        root = root.parent
    total_prose = max(root.prose, 1)
    article_bit = PATH_BITS["region article"]
    title_bit = PATH_BITS["is h1"]
    has_article_title = any(
        block.path & article_bit and block.path & title_bit for block in page
    )
    for block, next_shared_depth in zip(
        page, [*(block.shared_depth for block in page[1:]), 0]
    ):
        element = block.element
        region = block.element.region
        parent = element.parent or element
        tags_opened = element.depth - block.shared_depth
        tags_closed = element.depth - next_shared_depth
        yield (
            *(
                block.link_share,
                block.text[-1] in ".!?",
                parent is root,
                has_article_title and not block.path & article_bit,
            ),
            *(
                tags_opened > 1,
                tags_opened > 2,
                tags_opened > 3,
                tags_closed > 1,
                tags_closed > 2,
                tags_closed > 3,
            ),
            *(
                element.prose / total_prose,
                parent.prose / total_prose,
                (parent.parent or parent).prose / total_prose,
            ),
            # A form or sidebar that contains the title and nearly all the prose is only a wrapper.
            *(
                (region.prose / total_prose, region.has_title, not region.has_title)
                if region
                else (0, 0, 0)
            ),
        )


def _iter_feature_batches(pages: Sequence[Sequence[Block]]) -> Iterator[np.ndarray]:
    """Yield feature batches with one row per block: tag path, hashed term counts, length and structural features."""
    blocks = [block for page in pages for block in page]
    structural_features = np.array(
        [
            features
            for page in pages
            if page
            for features in _iter_structural_features(page)
        ],
        np.float32,
    )
    for start in range(0, len(blocks), BLOCKS_PER_BATCH):
        batch = blocks[start : start + BLOCKS_PER_BATCH]
        packed = b"".join(block.path.to_bytes(_PATH_BYTES) for block in batch)
        paths = np.unpackbits(np.frombuffer(packed, np.uint8)).reshape(len(batch), -1)
        hashes, offsets = term_hashes(TextBatch.of([block.text for block in batch]))
        flat_indices = offsets_to_segment_ids(offsets) * WORD_BUCKETS + (
            hashes % np.uint64(WORD_BUCKETS)
        ).view(np.int64)
        counts = np.bincount(flat_indices, minlength=len(batch) * WORD_BUCKETS).reshape(
            len(batch), -1
        )
        n_terms = np.diff(offsets)[:, None]
        # Every feature is bounded, so length saturates for blocks far longer than any seen in training.
        length_features = n_terms / (n_terms + np.array([3, 15, 60]))
        yield np.hstack(
            [
                paths,
                counts / (n_terms + 4),
                length_features,
                structural_features[start : start + len(batch)],
            ],
            dtype=np.float32,
        )


def label_blocks(
    model: lstm.BidirectionalLstm, pages: Sequence[Sequence[Block]]
) -> list[np.ndarray]:
    """Return a boolean mask for each page, marking the blocks predicted to be main text."""
    lengths = np.array([len(page) for page in pages])
    if not lengths.any():
        return [np.empty(0, bool) for _ in pages]
    embeddings = np.vstack(
        [model.embed(features) for features in _iter_feature_batches(pages)]
    )
    return np.split(
        model.scores(embeddings, lengths) > 0, lengths_to_offsets(lengths)[1:-1]
    )


def _labels_from_markup(blocks: list[Block]) -> list[bool]:
    """Derive training labels from a page's markup: main text is inside ``article`` and outside boilerplate regions."""

    def is_main(block: Block) -> bool:
        is_title = bool(block.path & PATH_BITS["is h1"])
        boilerplate_bits = (
            block.path
            & BOILERPLATE_MASK
            & ~(PATH_BITS["region header"] if is_title else 0)
        )
        return (
            bool(block.path & PATH_BITS["in article"])
            and not boilerplate_bits
            and (is_title or block.link_share < 0.8)
        )

    return [is_main(block) for block in blocks]


def _sample_pages(pages: DataFrame, max_pages: int, max_page_bytes: int) -> list[str]:
    """Sample up to ``max_pages`` pages deterministically by key hash, dropping those over ``max_page_bytes``."""
    key_hash = xxhash64("page_id", "url")
    hash_cutoff = (
        pages.select(key_hash.alias("draw"))
        .orderBy("draw")
        .limit(max_pages)
        .agg(F.max("draw"))
        .first()[0]
    )
    sampled = pages.filter(key_hash <= lit(hash_cutoff)).select(
        to_text("html").alias("html")
    )
    small_pages = sampled.filter(octet_length("html") <= max_page_bytes)
    return [row.html for row in small_pages.orderBy(xxhash64("html")).take(max_pages)]


def fit_labeller(
    pages: DataFrame,
    labelled: Sequence[LabelledPage] = (),
    sample_pages: int = 200,
    sample_page_bytes: int = 256 << 10,
    composed_pages: int = 1200,
    seed: int = SEED,
) -> lstm.BidirectionalLstm:
    """Train a block labeller on a bounded sample: ``sample_pages`` pages of up to ``sample_page_bytes``.

    Sampled pages with ``article`` markup are labelled from it. Prose from all sampled pages is also used to generate
    ``composed_pages`` synthetic pages with random layouts, most without such markup. The hand-labelled pages in
    ``labelled`` are added to the training set.
    """
    sample = [
        parse_blocks(html)
        for html in _sample_pages(pages, sample_pages, sample_page_bytes)
    ]
    weakly_labelled = [
        (blocks, labels)
        for blocks in sample
        if any(labels := _labels_from_markup(blocks))
    ]
    prose = [
        block.text
        for blocks in sample
        for block in blocks
        if not block.path & BOILERPLATE_MASK
    ]
    examples = [
        *labelled,
        *weakly_labelled,
        *generate_synthetic_pages(prose, composed_pages, seed),
    ]
    sequences = [
        (np.vstack([*_iter_feature_batches([page])]), np.array(labels, np.float32))
        for page, labels in examples
        if page
    ]
    return lstm.train(sequences, seed)


def extract_main_text(pages: DataFrame, model: lstm.BidirectionalLstm) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text`` from its ``html`` (one block per line) and ``n_chars``.

    No shuffle is needed, and long pages are not truncated. A null or empty page, or one without main text,
    yields an empty string. Duplicate rows and rows with null ids or URLs are preserved, other columns are
    ignored, and empty input returns an empty result.
    """

    def extract(batch: TextBatch) -> pa.Array:
        parsed = [parse_blocks(html) for html in batch.strings().to_pylist()]
        main_blocks = map(compress, parsed, label_blocks(model, parsed))
        return pa.array(
            ["\n".join(block.text for block in blocks) for blocks in main_blocks],
            pa.string(),
        )

    extracted = pages.select(
        "page_id", "url", map_texts(to_text("html"), extract, "string").alias("text")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))
