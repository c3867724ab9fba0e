"""Fixtures for the sample corpus and tokenizer."""

from pathlib import Path

import pytest

from tests.support import read_input_rows
from trunkline.llm.queries import default_tokenizer_file


@pytest.fixture(scope="session")
def sample(test_data: Path) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def sample_rows(sample: str) -> list[dict]:
    return read_input_rows(sample, "documents")


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return default_tokenizer_file()
