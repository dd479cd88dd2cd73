"""Fixtures for the vocabulary and an independent reference encoder."""

import pytest
import tiktoken

from feedgate.llm.vocabulary import SPLIT_PATTERN, read_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="session")
def encode(vocabulary):
    """Return a reference encoder that tokenises an entire text in one call."""
    return tiktoken.Encoding(
        "whole",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks(),
        special_tokens={},
    ).encode_ordinary
