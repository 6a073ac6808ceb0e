from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from seatwise.llm.recipe import BYTE_VOCABULARY, WORD_VOCABULARY


@pytest.fixture(scope="session")
def libraries() -> dict[str, Tokenizer]:
    """Load a reference Hugging Face tokenizer for each vocabulary."""
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    return {
        name: Tokenizer.from_file(os.path.join(tokenizer_dir, name))
        for name in (WORD_VOCABULARY, BYTE_VOCABULARY)
    }
