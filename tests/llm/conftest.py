"""The rank file that tests of token ids read."""

import os

import pytest


@pytest.fixture(scope="session")
def rank_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
