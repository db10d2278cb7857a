"""Elias-Fano encoding of non-decreasing integers in about 2 + log2(max / count) bits each, with random access.

The low bits of each value are packed contiguously. The high bits are unary-coded: the value at index `i` sets bit
`high + i` of a bit vector, so finding the `i`th set bit ("select") recovers them. The position of every 256th set
bit is sampled so that a lookup scans only a short range.

Binary format (little-endian): count (32 bits), length of the bit vector in bytes (32), number of low bits (8),
sampled positions (32 each), bit vector, low bits.
"""

import struct

import numpy as np

_HEADER = struct.Struct("<IIB")
_SAMPLE_INTERVAL = 256


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty array of up to one billion non-decreasing uint64 `values`."""
    values = np.asarray(values, "<u8")
    if np.any(values[1:] < values[:-1]):
        raise ValueError("Elias-Fano coding needs values that never decrease")
    low_bits = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
    positions = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(
        len(values)
    )
    unary = np.zeros(positions[-1] + 1, bool)
    unary[positions] = True
    high = np.packbits(unary, bitorder="little")
    low = np.unpackbits(
        values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )[:, :low_bits]
    parts = (
        positions[::_SAMPLE_INTERVAL].astype("<u4"),
        high,
        np.packbits(low, bitorder="little"),
    )
    return _HEADER.pack(len(values), len(high), low_bits) + b"".join(
        part.tobytes() for part in parts
    )


class EliasFano:
    """Random-access reader for an encoded sequence that occupies the first `n_bytes` of `buffer`."""

    def __init__(self, buffer: bytes | memoryview):
        self._count, high_bytes, self._low_bits = _HEADER.unpack_from(buffer)
        section_sizes = [
            4 * -(-self._count // _SAMPLE_INTERVAL),
            high_bytes,
            -(-self._count * self._low_bits // 8),
        ]
        payload = np.frombuffer(buffer, np.uint8, sum(section_sizes), _HEADER.size)
        samples, self._high, self._low = np.split(
            payload, np.cumsum(section_sizes[:-1])
        )
        self._samples = samples.view("<u4")
        self.n_bytes = _HEADER.size + sum(section_sizes)

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, number: int) -> int:
        return int(self.between(number, number + 1)[0])

    def between(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in the index range [start, stop)."""
        if not 0 <= start < stop <= self._count:
            raise IndexError(
                f"There are no values {start} to {stop} among {self._count}"
            )
        high = (self._select(start, stop) - np.arange(start, stop)).astype(np.uint64)
        low = np.zeros((stop - start, 64), np.uint8)
        unpacked_low = _bits(self._low, start * self._low_bits, stop * self._low_bits)
        low[:, : self._low_bits] = unpacked_low.reshape(stop - start, self._low_bits)
        return high << np.uint64(self._low_bits) | np.packbits(
            low, bitorder="little"
        ).view("<u8")

    def _select(self, start: int, stop: int) -> np.ndarray:
        """Return the positions of the set bits with ranks in [start, stop)."""
        start_sample = start // _SAMPLE_INTERVAL
        end_sample = -(-stop // _SAMPLE_INTERVAL)
        start_bit = int(self._samples[start_sample])
        end_bit = (
            int(self._samples[end_sample])
            if end_sample < len(self._samples)
            else 8 * len(self._high)
        )
        base_rank = start_sample * _SAMPLE_INTERVAL
        return (
            start_bit
            + np.flatnonzero(_bits(self._high, start_bit, end_bit))[
                start - base_rank : stop - base_rank
            ]
        )


def _bits(packed: np.ndarray, start: int, end: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-end // 8)], bitorder="little")[
        start % 8 :
    ][: end - start]
