"""Content-defined chunking: split a text into phrases at cut points that depend only on the following bytes.

A position starts a phrase if the first or last of the next ``gap + 1`` overlapping byte n-grams has
the smallest hash (closed syncmers; Edgar, 2021). Identical passages are therefore split the same way
at any offset, and any ``gap`` consecutive positions contain a cut point. As in prefix-free parsing
(Boucher et al., 2019), a phrase overlaps the following ones by the bytes that determine where it ends.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

PHRASE_DTYPE = np.dtype([("key", "<i8"), ("start", "<i4"), ("length", "<i4")])
BYTE_HASHES = np.array(
    [xxh3_64_intdigest(bytes([byte])) >> 32 for byte in range(256)], np.uint32
)


@dataclass(frozen=True)
class PhraseChunker:
    """A content-defined chunker tuned for finding repeats of at least ``min_bytes``."""

    min_bytes: int

    @property
    def gap(self) -> int:
        """The maximum distance between consecutive cut points."""
        return self.min_bytes // 5

    @property
    def gram(self) -> int:
        """The n-gram size in bytes, a power of two. Long n-grams keep repetitive text from being split at every position."""
        return 1 << (self.min_bytes // 6).bit_length()

    @property
    def overlap(self) -> int:
        """The number of lookahead bytes that determine whether a position is a cut point."""
        return self.gap + self.gram

    @property
    def core_bytes(self) -> int:
        """The bytes that two copies of any ``min_bytes`` substring share from their first cut point to a later one, excluding overlap."""
        return self.min_bytes - 2 * self.gap - self.overlap

    def phrases(self, data: bytes) -> np.ndarray:
        """Return the phrases from the first cut point onward, with lengths that exclude the overlap.

        A text shorter than ``min_bytes`` cannot contain a repeat and has no phrases.
        """
        if len(data) < self.min_bytes:
            return np.empty(0, PHRASE_DTYPE)
        overlap = self.overlap
        bounds = np.append(self._cuts(data), len(data) - overlap)
        phrases = np.empty(len(bounds) - 1, PHRASE_DTYPE)
        offsets = bounds.tolist()
        hashes = [
            xxh3_64_intdigest(data[start : end + overlap])
            for start, end in zip(offsets, offsets[1:])
        ]
        phrases["key"] = np.array(hashes, np.uint64) >> 1
        phrases["start"], phrases["length"] = bounds[:-1], bounds[1:] - bounds[:-1]
        return phrases

    def _cuts(self, data: bytes) -> np.ndarray:
        hashes = BYTE_HASHES.take(np.frombuffer(data, np.uint8))
        gap = self.gap
        for level in range(self.gram.bit_length() - 1):
            hashes = (
                hashes[: -(1 << level)] * (BYTE_HASHES[level] | 1)
                + hashes[1 << level :]
            )
        window_min, width = hashes, 1
        while width <= gap:
            step = min(width, gap + 1 - width)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            width = width + step
        return np.flatnonzero(window_min == np.minimum(hashes[:-gap], hashes[gap:]))
