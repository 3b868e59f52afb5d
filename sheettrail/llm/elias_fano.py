"""Elias-Fano encoding: store ``n`` sorted integers up to ``u`` in about ``2 + log2(u / n)`` bits each.

The low bits of the values are packed contiguously. The high bits are stored in unary: value ``i``
sets bit ``high + i``. Reading value ``i`` means selecting the ``i``-th set bit. The position of
every 128th set bit is sampled as a starting point for that scan.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

# Header fields: value count, byte length of the high bits, and number of low bits per value.
HEADER = "<IIB"
SAMPLE_INTERVAL = 128
SAMPLE_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence that supports random access without full decoding."""

    count: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-empty, non-decreasing sequence of unsigned 64-bit integers."""
        values = np.asarray(values, np.uint64)
        if not len(values) or (values[1:] < values[:-1]).any():
            raise ValueError(
                "Elias-Fano coding needs one or more values in ascending order"
            )
        low_bits = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        lows = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & 1
        set_positions = (values >> low_bits).astype(np.int64) + np.arange(len(values))
        highs = np.zeros(set_positions[-1] + 1, np.uint8)
        highs[set_positions] = 1
        packed = (
            np.packbits(bits.astype(np.uint8), bitorder="little")
            for bits in (lows, highs)
        )
        return cls(
            len(values),
            low_bits,
            *packed,
            set_positions[::SAMPLE_INTERVAL].astype(SAMPLE_DTYPE),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        """Deserialize a sequence written by ``to_bytes``."""
        count, high_bytes, low_bits = struct.unpack_from(HEADER, data)
        low_bytes = (count * low_bits + 7) // 8
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(HEADER))
        lows, highs, samples = np.split(body, [low_bytes, low_bytes + high_bytes])
        return cls(count, low_bits, lows, highs, samples.view(SAMPLE_DTYPE))

    def to_bytes(self) -> bytes:
        """Serialize the header, low bits, high bits and samples, in that order."""
        header = struct.pack(HEADER, self.count, len(self.highs), self.low_bits)
        return b"".join(
            [header, self.lows.tobytes(), self.highs.tobytes(), self.samples.tobytes()]
        )

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        if not 0 <= index < self.count:
            raise IndexError(index)
        byte_offset, bit_offset = divmod(index * self.low_bits, 8)
        low = (
            int.from_bytes(self.lows[byte_offset : byte_offset + 9], "little")
            >> bit_offset
        ) % (1 << self.low_bits)
        return (self.select(index) - index) << self.low_bits | low

    def select(self, index: int) -> int:
        """Return the position of the ``index``-th set bit, scanning only between the two surrounding samples."""
        sample_index, remainder = divmod(index, SAMPLE_INTERVAL)
        start_bit = int(self.samples[sample_index])
        stop_byte = (
            int(self.samples[sample_index + 1]) // 8 + 1
            if sample_index + 1 < len(self.samples)
            else None
        )
        bits = np.unpackbits(self.highs[start_bit // 8 : stop_byte], bitorder="little")[
            start_bit % 8 :
        ]
        return start_bit + int(bits.nonzero()[0][remainder])
