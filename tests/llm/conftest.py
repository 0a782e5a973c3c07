import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from roomtide.llm.tokenizer import DEFAULT_VOCABULARY, Encoder, load_encoder


@pytest.fixture(scope="session")
def corpus(sample_data) -> Path:
    return sample_data / "sf0.01"


@pytest.fixture(scope="session")
def encoder(spark) -> Encoder:
    return load_encoder(spark)


@pytest.fixture(scope="session")
def ids_of():
    """Return a reference function that encodes text to token IDs directly with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
