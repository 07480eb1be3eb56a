import pytest
from tokenizers import Tokenizer

from stockcast.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from stockcast.llm.tokenization import resolve_tokenizer_path


@pytest.fixture(scope="session")
def word_path() -> str:
    return resolve_tokenizer_path(WORD_VOCABULARY)


@pytest.fixture(scope="session")
def byte_path() -> str:
    return resolve_tokenizer_path(BYTE_VOCABULARY)


@pytest.fixture(scope="session", params=[WORD_VOCABULARY, BYTE_VOCABULARY])
def either_path(request: pytest.FixtureRequest) -> str:
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="session")
def library_ids(word_path: str, byte_path: str):
    """Return a function that encodes a full text to reference token IDs with the ``tokenizers`` library."""
    reference_tokenizers = {
        path: Tokenizer.from_file(path) for path in (word_path, byte_path)
    }
    return (
        lambda path, text: reference_tokenizers[path]
        .encode(text or "", add_special_tokens=False)
        .ids
    )
