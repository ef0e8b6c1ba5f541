"""Words, word hashes and n-gram hashes of many texts at once, on NumPy arrays.

The operators hand over Arrow batches of texts. Everything here works on the
batch's UTF-8 bytes as one array, so no Python object is made per word.
A text longer than a slice is still handled whole; it takes about 40 bytes of
memory for each of its own bytes while it is being read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
# ASCII other than letters and digits; bytes of longer characters belong to words.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PowerSums:
    """Hashes of any stretch of a sequence from one running sum, by an odd base modulo 2**64."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            def row(b: int) -> np.ndarray:
                out = np.full(n, b, np.uint64)
                out[0] = 1
                return np.multiply.accumulate(out)

            self.powers, self.inverses = row(self.base), row(self.inverse)

    def sums(self, values: np.ndarray) -> np.ndarray:
        self._grow(len(values) + 1)
        out = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.powers[: len(values)], out=out[1:])
        return out

    def between(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((sums[end] - sums[start]) * self.inverses[start])


_BYTES = PowerSums(0x9E3779B97F4A7C15)
_WORDS = PowerSums(0xD1342543DE82EF95)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@dataclass
class Words:
    """The words of a slice of texts, in order; text i has words first[i] to first[i + 1]."""

    hashes: np.ndarray
    start: np.ndarray  # byte offsets into data
    end: np.ndarray
    first: np.ndarray
    text: np.ndarray  # the number of the text that each word is in
    data: np.ndarray

    def spans(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all runs of n words that lie within one text."""
        if len(self.hashes) < n:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.text[n - 1 :] == self.text[: len(self.text) - n + 1])
        return at, _WORDS.between(_WORDS.sums(self.hashes), at, at + n)

    def beginnings(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The words longer than ``size`` bytes, and a hash of the first bytes of each."""
        at = np.flatnonzero(self.end - self.start > size)
        return at, _BYTES.between(_BYTES.sums(_BYTE_VALUES[self.data]), self.start[at], self.start[at] + size) ^ np.uint64(size)

    def whole(self) -> np.ndarray:
        """One hash for the whole word sequence of each text."""
        return _WORDS.between(_WORDS.sums(self.hashes), self.first[:-1], self.first[1:])


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        _, offsets = utf8(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins; a null is an empty text."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def lowered(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def words(texts: pa.Array, lower: bool = False, between: np.ndarray = _WHITE) -> Words:
    """All words ``[^\\x20\\x09-\\x0D]+`` of each text; ``lower`` lower-cases A-Z first.

    ``between`` says for each byte whether it separates words.
    """
    data, offsets = utf8(texts)
    if lower:
        data = _LOWER[data]
    n = len(data)
    solid = np.zeros(n + 2, bool)
    solid[1:-1] = ~between[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(solid[1:-1] & (~solid[:-2] | edge[:-1]))
    end = np.flatnonzero(solid[1:-1] & (~solid[2:] | edge[1:])) + 1
    hashes = _BYTES.between(_BYTES.sums(_BYTE_VALUES[data]), start, end)
    first = np.searchsorted(start, offsets)
    return Words(hashes, start, end, first, np.repeat(np.arange(len(texts)), np.diff(first)), data)


def signed(x: np.ndarray) -> pa.Array:
    """64-bit hashes as the bigint column that Spark holds them in."""
    return pa.array(x.view(np.int64))
