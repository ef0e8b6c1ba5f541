"""Benchmark passages inside documents, verbatim or lightly edited.

By the q-gram lemma, a passage of m characters with at most k edits still has
m + 1 - q - k*q of its q-grams, and they lie on nearby diagonals (place in the document
minus place in the passage). So shared q-grams are counted in overlapping bands of
diagonals, bands below that bound are dropped, and the others are verified by an
alignment that stays within the band. Case and the kind of white space don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.arrays import PUNCTUATION, PowerSums, lowered, mix, slices, utf8
from tagloom.llm.corpus import read_corpus, read_documents

Q = 10
EDIT_SHARE = 0.06
BLOCK_BYTES = 1_000_000  # of benchmark text that is sent to the tasks at once

_SUMS = PowerSums(0xC2B2AE3D27D4EB4F)
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x165667B19E3779F9))
_FILTER_BITS = 24


def plain(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z in lower case and any white space as a space, each in its place."""
    data = lowered(data)
    return np.where(PUNCTUATION[data] & (data <= 0x20), np.uint8(0x20), data)


def _grams(data: np.ndarray) -> np.ndarray:
    at = np.arange(max(0, len(data) - Q + 1))
    return _SUMS.between(_SUMS.sums(_VALUES[data]), at, at + Q)


@dataclass
class Passages:
    """Benchmark items with an index of their q-grams, in the order of the items."""

    ids: list[int]
    texts: list[np.ndarray]
    edits: np.ndarray
    need: np.ndarray  # q-grams that an item keeps whatever the edits are
    first: np.ndarray  # where each item's q-grams begin
    distinct: np.ndarray  # all q-grams, sorted
    gram: np.ndarray  # for each place in an item, the number of its q-gram in distinct
    once: np.ndarray  # whether the item has this q-gram only there
    seen: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[int, str]]) -> Passages:
        texts = [plain(np.frombuffer(text.strip().encode(), np.uint8)) for _, text in items]
        kept = [i for i, text in enumerate(texts) if len(text) >= Q]
        ids, texts = [items[i][0] for i in kept], [texts[i] for i in kept]
        size = np.array([len(text) for text in texts], np.int64)
        grams = np.concatenate([np.zeros(0, np.uint64), *map(_grams, texts)])
        distinct, gram = np.unique(grams, return_inverse=True)
        item = np.repeat(np.arange(len(texts)), size + 1 - Q)
        _, which, times = np.unique(item * len(distinct) + gram, return_inverse=True, return_counts=True)
        seen = np.zeros(1 << _FILTER_BITS, bool)
        seen[distinct >> np.uint64(64 - _FILTER_BITS)] = True
        edits = np.minimum((size * EDIT_SHARE).astype(np.int64), (size - Q) // Q)
        first = np.append(0, np.cumsum(size + 1 - Q))
        return cls(ids, texts, edits, size + 1 - Q - edits * Q, first, distinct, gram, times[which] == 1, seen)

    def likely(self, grams: np.ndarray) -> list[int]:
        """The items of which enough q-grams are among ``grams`` (numbers in distinct), wherever these lie."""
        present = np.zeros(len(self.distinct), bool)
        present[grams] = True
        shared = np.append(0, np.cumsum(present[self.gram]))[self.first]
        return np.flatnonzero(np.diff(shared) >= self.need).tolist()


@dataclass
class Hits:
    """The q-grams of a slice of texts that occur in some benchmark item, sorted by q-gram."""

    gram: np.ndarray
    at: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray, passages: Passages) -> Hits:
        grams = _grams(data)
        at = np.flatnonzero(passages.seen[grams >> np.uint64(64 - _FILTER_BITS)])
        gram = np.searchsorted(passages.distinct, grams[at])
        real = np.flatnonzero(gram < len(passages.distinct))
        real = real[passages.distinct[gram[real]] == grams[at[real]]]
        real = real[at[real] + Q <= offsets[np.searchsorted(offsets, at[real], "right")]]
        order = real[np.argsort(gram[real], kind="stable")]
        return cls(gram[order], at[order], offsets)

    def places(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each of ``grams`` occurs, and which of them it is."""
        low, high = (np.searchsorted(self.gram, grams, side) for side in ("left", "right"))
        times = high - low
        return self.at[np.repeat(low - (np.cumsum(times) - times), times) + np.arange(times.sum())], np.repeat(np.arange(len(grams)), times)

    def bands(self, passages: Passages, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Text and number of each band of diagonals that shares enough q-grams with item ``i``.

        Q-grams that the item has more than once would meet each other everywhere in a repetitive text. They are left out
        and the bound is lowered by their number. If that leaves no bound, the item is mostly repetition itself:
        then every place in the stretch of text below the band counts once, which can't be fewer than the pairs needed.
        """
        gram, once = (x[passages.first[i] : passages.first[i + 1]] for x in (passages.gram, passages.once))
        size, step = len(passages.texts[i]), int(passages.edits[i]) + 1
        bound = passages.need[i] - np.count_nonzero(~once)
        if bound > 0:
            own = np.flatnonzero(once)
            at, which = self.places(gram[own])
            text = np.searchsorted(self.offsets, at, "right") - 1
            band = (at - self.offsets[text] - own[which] + size) // step
            # Each diagonal belongs to the band that begins at its step and to the one before.
            keys, counts = np.unique(np.concatenate([text << 32 | band, text << 32 | np.maximum(band - 1, 0)]), return_counts=True)
            keys = keys[counts >= bound]
            return keys >> 32, keys & 0xFFFFFFFF
        at = np.sort(self.places(np.unique(gram))[0])
        texts, counts = np.unique(np.searchsorted(self.offsets, at, "right") - 1, return_counts=True)
        out = [np.zeros((2, 0), np.int64)]
        for text in texts[counts >= passages.need[i]].tolist():
            begin = np.arange(self.offsets[text] - size, self.offsets[text + 1], step)
            inside = at[slice(*np.searchsorted(at, self.offsets[text : text + 2]))]
            shared = np.searchsorted(inside, begin + size + 2 * step) - np.searchsorted(inside, begin)
            band = np.flatnonzero(shared >= passages.need[i])
            out.append(np.stack([np.full(len(band), text), band]))
        text, band = np.concatenate(out, axis=1)
        return text, band


def edits_in_band(passage: np.ndarray, text: np.ndarray, band: int) -> int:
    """The fewest edits that turn ``passage`` into a part of ``text``, beginning at one of its first ``band`` places and
    staying within ``band`` diagonals."""
    far = len(passage) + band
    text = np.concatenate([text[: len(passage) + band], np.zeros(max(0, len(passage) + band - len(text)), np.uint8)])
    steps = np.arange(band)
    row = np.zeros(band, np.int64)
    for i, letter in enumerate(passage):
        other = np.minimum(row + (text[i : i + band] != letter), np.append(row[1:], far) + 1)
        row = np.minimum.accumulate(other - steps) + steps
    return int(row.min())


def find_passages(texts: pa.Array, passages: Passages) -> list[tuple[int, int, int, int]]:
    """Text number, item number, edits and place of each passage found; the best place of each item in a text."""
    data, offsets = utf8(texts)
    data = plain(data)
    hits = Hits.of(data, offsets, passages)
    sums = _SUMS.sums(_VALUES[data])
    out = []
    for i in passages.likely(hits.gram):
        size, step = len(passages.texts[i]), int(passages.edits[i]) + 1
        text, band = hits.bands(passages, i)
        begin = band * step - size
        # A passage that lost some of its first letters may begin before the text does; zeros match no letter.
        before = np.maximum(0, -begin)
        start = offsets[text] + begin + before
        end = np.minimum(offsets[text + 1], offsets[text] + begin + size + 2 * step)
        # Copies and repetitive texts show the same stretch again and again; each is aligned once.
        stretch = _SUMS.between(sums, start, end) ^ mix((before << 32 | end - start).astype(np.uint64))
        _, one, which = np.unique(stretch, return_index=True, return_inverse=True)
        padded = (np.append(np.zeros(before[j], np.uint8), data[start[j] : end[j]]) for j in one.tolist())
        edits = np.array([edits_in_band(passages.texts[i], near, 2 * step) for near in padded], np.int64)[which]
        near_enough = np.flatnonzero(edits <= passages.edits[i])
        order = near_enough[np.lexsort((begin[near_enough], edits[near_enough], text[near_enough]))]
        best = order[np.unique(text[order], return_index=True)[1]]
        out += zip(text[best].tolist(), [i] * len(best), edits[best].tolist(), np.maximum(0, begin[best]).tolist(), strict=True)
    return out


def benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, edits, near_byte`` for every item of ``benchmark (item_id, text)`` that a document contains.

    Up to 6 in 100 characters may be edited. Null texts and items shorter than ten characters match nothing; repeated
    rows are reported each. A large benchmark is sent out in blocks of bounded size, with a pass over the documents each.
    """
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1

    def search(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        sent = documents.sparkSession.sparkContext.broadcast(sorted((tuple(row) for row in rows), key=str))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = Passages.of(sent.value)
            for batch in slices(batches):
                found = find_passages(batch.column("text"), passages)
                ids = batch.column("doc_id").take(pa.array([row[0] for row in found], pa.int64()))
                columns = [[passages.ids[row[1]] for row in found], [row[2] for row in found], [row[3] for row in found]]
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", "item_id", "edits", "near_byte"])

        return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, item_id long, edits long, near_byte long")

    return reduce(DataFrame.union, map(search, range(blocks)))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items each document of the corpus leaks."""
    return benchmark_passages(read_documents(spark, data_dir), read_corpus(spark, data_dir, "benchmark"))
