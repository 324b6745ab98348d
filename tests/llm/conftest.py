import pytest
from tokenizers import Tokenizer

from nestcensus.llm.byte_bpe import read_tokenizer_definition


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that gets token IDs directly from the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
