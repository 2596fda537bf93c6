import os
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from payweir.llm.queries import BYTE_LEVEL_TOKENIZER, PIECE_TOKENIZER
from payweir.llm.vocabularies import load_vocabulary


@pytest.fixture(scope="session")
def byte_level(spark):
    return load_vocabulary(spark, BYTE_LEVEL_TOKENIZER)


@pytest.fixture(scope="session")
def pieces(spark):
    return load_vocabulary(spark, PIECE_TOKENIZER)


@pytest.fixture(scope="module")
def byte_level_library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], BYTE_LEVEL_TOKENIZER))
    )


@pytest.fixture(scope="module")
def piece_library():
    return SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], PIECE_TOKENIZER))
    )
