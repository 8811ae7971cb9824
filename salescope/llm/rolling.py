"""Vectorised fingerprints of bytes, words and windows of them.

All functions work on whole numpy arrays, so a task fingerprints every window of a text at the cost of a few passes over
it. Fingerprints are 64-bit, depend on the content alone and are equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Base of the rolling polynomial (odd, so it has an inverse modulo 2**64) and that inverse.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\x0b\x0c\r"

_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
IS_SPACE = np.isin(np.arange(256), np.frombuffer(SPACES, np.uint8))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]), 1 << 18)
        for k, base in enumerate((BASE, BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def _sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0], out=sums[1:])
    return sums


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of ``values[i : i + length]`` for every start ``i``."""
    count = len(values) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    sums = _sums(values)
    return mix((sums[length:] - sums[:count]) * powers(count)[1])


def window_hashes_of_bytes(data: np.ndarray, length: int, size: int = 1 << 18) -> np.ndarray:
    """Fingerprint of ``length`` bytes from every place on, worked out for ``size`` places at a time to hold little besides them."""
    out = np.empty(max(len(data) - length + 1, 0), np.uint64)
    for at in range(0, len(out), size):
        out[at : at + size] = window_hashes(BYTE_VALUES[data[at : at + size + length - 1]], length)
    return out


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprint of ``values[start:end]`` for every span."""
    sums = _sums(values)
    return mix((sums[ends] - sums[starts]) * powers(len(values) + 1)[1][starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of non-space bytes."""
    inside = np.concatenate(([False], ~IS_SPACE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def sliding_minimum(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of ``keys[i : i + width]`` for every start, in a constant number of passes."""
    count = len(keys) - width + 1
    if count <= 0:
        return keys[:0]
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(keys.dtype).max, keys.dtype)
    padded[: len(keys)] = keys
    blocks = padded.reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(onward[:count], upto[width - 1 : width - 1 + count])


class TextSlice:
    """Some whole documents: their rows, and their texts joined by single spaces as one byte array."""

    def __init__(self, rows: pa.RecordBatch, texts: list[bytes]):
        self.rows = rows
        self.texts = texts
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(self.sizes + 1) - 1
        self.starts = self.ends - self.sizes
        self.data = np.frombuffer(b" ".join(texts), np.uint8)

    def column(self, name: str) -> np.ndarray:
        return self.rows.column(name).to_numpy(zero_copy_only=False)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 1 << 18) -> Iterator[TextSlice]:
    """Cut batches into slices of about ``size`` bytes of text, so memory stays bounded; a longer text is a slice alone.

    A null text counts as empty.
    """
    for batch in batches:
        texts = [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]
        first = total = 0
        for k, text in enumerate(texts):
            if total and total + len(text) > size:
                yield TextSlice(batch.slice(first, k - first), texts[first:k])
                first, total = k, 0
            total += len(text) + 1
        if texts[first:]:
            yield TextSlice(batch.slice(first), texts[first:])
