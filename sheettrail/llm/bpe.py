"""Byte-level BPE with tiktoken and a local rank file: encode text to token ids and decode ids to raw bytes."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sheettrail.llm.batches import share, text_bytes, with_computed_columns
from sheettrail.llm.vocabulary import read_vocabulary

# Pre-tokenization into contractions, words, numbers, symbols and whitespace. Merges never cross these pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Split points that no piece or lookahead crosses: before whitespace that follows non-whitespace, and
# before punctuation that follows a Latin letter, a digit, hiragana or a common Han character.
SAFE_BOUNDARY = re.compile(
    r"(?<=\S)(?=[ \t\r\n])|(?<=[0-9A-Za-z\u3041-\u3096\u4e00-\u9fa5])(?=[,.;:!?/、。，])"
)
TOKEN_ID = np.dtype("<u4")


class ByteBpe:
    """A byte-level BPE tokenizer loaded from a rank file. Each Python worker builds its tiktoken encoding once."""

    def __init__(self, rank_file: str, chunk_chars: int = 2**15):
        self._ranks = read_vocabulary(rank_file)
        self._chunk_chars = chunk_chars
        self._encodings: dict[str, tiktoken.Encoding] = {}

    def encode(self, text: str) -> np.ndarray:
        """Encode the full text to token ids. Special tokens are treated as ordinary text."""
        parts = [
            ids for chunk in self._chunks(text) for ids in self._encode_chunk(chunk)
        ]
        return np.concatenate(parts).astype(TOKEN_ID, copy=False)

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to raw bytes, which are not necessarily valid UTF-8."""
        encoding = self._encoding(SPLIT_PATTERN)
        step = self._chunk_chars
        return b"".join(
            encoding.decode_bytes(ids[start : start + step].tolist())
            for start in range(0, len(ids), step)
        )

    def _chunks(self, text: str) -> Iterator[str]:
        start = 0
        while boundary := SAFE_BOUNDARY.search(text, start + self._chunk_chars):
            yield text[start : boundary.start()]
            start = boundary.start()
        yield text[start:]

    def _encode_chunk(self, chunk: str) -> list[np.ndarray]:
        pattern, pieces = SPLIT_PATTERN, [chunk]
        if len(chunk) > 2 * self._chunk_chars:
            # Pre-tokenize here, as a very long piece would overflow the stack of tiktoken's regex engine.
            pattern, pieces = r"[\s\S]+", regex.findall(SPLIT_PATTERN, chunk)
        return [
            self._encoding(pattern).encode_to_numpy(piece, disallowed_special=())
            for piece in pieces
        ]

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        if pattern not in self._encodings:
            fields = self._ranks.split()
            ranks = dict(
                zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))
            )
            encoding = tiktoken.Encoding(
                "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
            self._encodings[pattern] = encoding
        return self._encodings[pattern]


def encode_texts(documents: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Tokenize the full ``text``, adding ``token_ids`` (little-endian unsigned 32-bit integers) and ``n_tokens``.

    Requires no shuffle. Every row is preserved, including duplicates, along with all other
    columns. Null text is treated as empty and has no tokens, and invalid UTF-8 is replaced with
    U+FFFD. Long texts are encoded in chunks, split only where the token ids are unaffected.
    """
    broadcast_tokenizer = share(documents, tokenizer)

    def encode(data: bytes) -> tuple[bytes, int]:
        ids = broadcast_tokenizer.value.encode(data.decode(errors="replace"))
        return ids.tobytes(), len(ids)

    return with_computed_columns(
        documents, [text_bytes()], encode, "token_ids binary, n_tokens bigint"
    )


def decode_tokens(encoded_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add ``decoded``, the raw bytes of each row's ``token_ids``; null ids decode to empty bytes."""
    broadcast_tokenizer = share(encoded_df, tokenizer)

    def decode(ids: bytes | None) -> tuple[bytes]:
        return (broadcast_tokenizer.value.decode(np.frombuffer(ids or b"", TOKEN_ID)),)

    return with_computed_columns(
        encoded_df, [col("token_ids")], decode, "decoded binary"
    )


def round_trip(documents: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_tokens`` in one UDF, so an encoding can be verified in the same pass."""
    broadcast_tokenizer = share(documents, tokenizer)

    def encode_and_decode(data: bytes) -> tuple[bytes, int, bytes]:
        ids = broadcast_tokenizer.value.encode(data.decode(errors="replace"))
        return ids.tobytes(), len(ids), broadcast_tokenizer.value.decode(ids)

    return with_computed_columns(
        documents,
        [text_bytes()],
        encode_and_decode,
        "token_ids binary, n_tokens bigint, decoded binary",
    )
