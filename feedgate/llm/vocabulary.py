"""Byte-level BPE vocabularies in the tiktoken rank file format."""

import base64
import os
from pathlib import Path
from typing import NamedTuple

# Pre-tokenization regex. BPE merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
MAX_RANK_FILE_BYTES = 32_000_000


class Vocabulary(NamedTuple):
    """Rank file contents, serialized with the tasks so executors don't need a local copy."""

    rank_file: bytes

    def ranks(self) -> dict[bytes, int]:
        """Map each token to its ID, which is also its merge priority."""
        fields = self.rank_file.split()
        return dict(
            zip(
                map(base64.b64decode, fields[0::2]), map(int, fields[1::2]), strict=True
            )
        )


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a local rank file, defaulting to the 50k vocabulary in `TOKENIZER_DIR`."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    if file.stat().st_size > MAX_RANK_FILE_BYTES:
        raise ValueError(f"{file} is too large to send to every executor")
    return Vocabulary(file.read_bytes())
