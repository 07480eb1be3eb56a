"""Text preprocessing for language model training: extraction, filtering, deduplication, tokenization and batching.

Nothing else in ``stockcast`` depends on this package. It requires the ``llm`` extra; ``README.md`` in this folder
describes the operators.
"""
