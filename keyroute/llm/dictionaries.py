"""Zstandard dictionaries trained on a sample."""

from __future__ import annotations

from collections.abc import Sequence

import zstandard

# Bytes used of each sample: dictionaries hold short common passages, so beginnings suffice.
SAMPLE_BYTES = 1 << 14


def train(samples: Sequence[bytes], size: int = 1 << 16) -> bytes:
    """A dictionary, or nothing if the samples are too few or too short to train one."""
    parts = [s[:SAMPLE_BYTES] for s in samples if len(s) >= 8]
    try:
        return zstandard.train_dictionary(size, parts).as_bytes()
    except zstandard.ZstdError:
        return b""


def compressor(dictionary: bytes, level: int = 3) -> zstandard.ZstdCompressor:
    """Frames state their length and carry a checksum."""
    found = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=level, dict_data=found, write_checksum=True)


def decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
