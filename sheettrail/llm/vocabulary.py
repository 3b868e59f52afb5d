"""Locate and read tokenizer vocabulary files."""

from __future__ import annotations

import os
from pathlib import Path

# Vocabularies are broadcast to executors, so limit their size.
MAX_VOCABULARY_BYTES = 64 * 2**20


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Pass the folder that holds {name}, or set TOKENIZER_DIR to it."
        )
    return os.path.join(folder, name)


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file from the driver's local filesystem."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes, too large to send to every executor."
        )
    return Path(path).read_bytes()
