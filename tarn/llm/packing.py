"""Lossless compression for texts, counts and sorted hashes, all of which the shuffle codec compresses poorly."""

import struct

import numpy as np
import pyarrow as pa

_CODEC = "zstd"
# First value, value count, trailing zero bits common to all offsets, and low bits stored verbatim per value.
_SORTED_HEADER = "<QIBB"


def compress(data: bytes) -> bytes:
    return len(data).to_bytes(4, "little") + pa.compress(data, _CODEC, asbytes=True)


def decompress(packed: bytes) -> bytes:
    return pa.decompress(
        packed[4:], int.from_bytes(packed[:4], "little"), _CODEC, asbytes=True
    )


def pack_counts(counts: np.ndarray) -> bytes:
    """Downcast counts to the narrowest unsigned type and compress them. Counts must be non-negative."""
    width = np.min_scalar_type(counts.max(initial=0)).itemsize
    return bytes([width]) + compress(counts.astype(f"<u{width}").tobytes())


def unpack_counts(packed: bytes) -> np.ndarray:
    return np.frombuffer(decompress(packed[1:]), f"<u{packed[0]}").astype(np.int64)


def pack_sorted(values: np.ndarray) -> bytes:
    """Encode ascending uint64 values with Elias-Fano, using about 2 + log2(mean gap) bits per value."""
    if not len(values):
        return b""
    offsets = values - values[0]
    set_bits = int(np.bitwise_or.reduce(offsets)) or 1
    trailing_zeros = (set_bits & -set_bits).bit_length() - 1
    offsets = (offsets >> trailing_zeros).astype("<u8")
    width = max((int(offsets[-1]) // len(values)).bit_length() - 1, 0)
    low = np.unpackbits(
        offsets.view(np.uint8).reshape(-1, 8), axis=1, count=width, bitorder="little"
    )
    high_positions = (offsets >> width).astype(np.int64) + np.arange(len(values))
    high = np.zeros(high_positions[-1] + 1, np.uint8)
    high[high_positions] = 1
    header = struct.pack(_SORTED_HEADER, values[0], len(values), trailing_zeros, width)
    return header + np.packbits(np.append(low, high)).tobytes()


def unpack_sorted(packed: bytes) -> np.ndarray:
    if not packed:
        return np.zeros(0, np.uint64)
    first, count, trailing_zeros, width = struct.unpack_from(_SORTED_HEADER, packed)
    bits = np.unpackbits(
        np.frombuffer(packed, np.uint8, offset=struct.calcsize(_SORTED_HEADER))
    )
    low = np.zeros((count, 8), np.uint8)
    low[:, : -(-width // 8)] = np.packbits(
        bits[: count * width].reshape(count, width), axis=1, bitorder="little"
    )
    high = (np.flatnonzero(bits[count * width :]) - np.arange(count)).astype(np.uint64)
    return ((high << width | low.view("<u8").ravel()) << trailing_zeros) + np.uint64(
        first
    )
