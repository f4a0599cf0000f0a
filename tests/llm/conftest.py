"""Fixtures for the corpus operators."""

import pytest
from tokenizers import Tokenizer

from cancelmart.llm.codec import get_default_tokenizer_path


@pytest.fixture(scope="session")
def corpus(data_root):
    """Return the directory of the 1,000-document sample corpus."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(get_default_tokenizer_path())
