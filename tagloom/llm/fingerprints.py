"""Fingerprints that stay alike when a text is edited, after context-triggered piecewise hashing.

A hash that rolls over the last seven bytes decides where a text is cut into chunks,
so an edit moves only the cuts beside it. Each chunk gives one letter of a signature of
at most 64 letters. A fingerprint names its block size (the mean chunk length, which
follows the text's length) and holds the signatures for that size and for its double.
Two fingerprints are compared by edit distance where their block sizes are compatible.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.llm.arrays import PowerSums, mix, slices, utf8
from tagloom.llm.corpus import read_documents, stored

WINDOW = 7
LETTERS = 64
LEAST_LETTERS = 32
LEAST_LEVEL = 2  # chunks of 4 bytes on average

ALPHABET = np.frombuffer((string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/").encode(), np.uint8)
_SUMS = PowerSums(0x8EBC6AF09C88C6E3)
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x589965CC75374CC3))


@dataclass
class Signatures:
    codes: np.ndarray  # a row of letters (0 to 63) for each text
    size: np.ndarray

    def take(self, rows: np.ndarray) -> Signatures:
        return Signatures(self.codes[rows], self.size[rows])

    def text(self, row: int) -> str:
        return ALPHABET[self.codes[row, : self.size[row]]].tobytes().decode()


@dataclass
class Fingerprints:
    level: np.ndarray  # block size as a power of two
    single: Signatures
    double: Signatures

    def take(self, rows: np.ndarray) -> Fingerprints:
        return Fingerprints(self.level[rows], self.single.take(rows), self.double.take(rows))

    def texts(self) -> list[str]:
        return [f"{1 << int(k)}:{self.single.text(i)}:{self.double.text(i)}" for i, k in enumerate(self.level)]


def _signatures(cut: np.ndarray, text: np.ndarray, offsets: np.ndarray, sums: np.ndarray) -> Signatures:
    """One letter per chunk, where chunks end after the bytes ``cut`` and at the end of each text."""
    n = len(offsets) - 1
    first = np.searchsorted(text, np.arange(n + 1))
    place = np.arange(len(cut)) - first[text]
    kept = place < LETTERS - 1  # what follows the last but one letter is one chunk
    end, text = cut[kept] + 1, text[kept]
    ends = np.concatenate([end, offsets[1:]])
    owner = np.concatenate([text, np.arange(n)])
    order = np.lexsort((ends, owner))
    ends, owner = ends[order], owner[order]
    start = np.concatenate([[0], ends[:-1]])
    start = np.maximum(start, offsets[owner])
    real = start < ends
    start, ends, owner = start[real], ends[real], owner[real]
    letters = (_SUMS.between(sums, start, ends) >> np.uint64(58)).astype(np.uint8)
    size = np.bincount(owner, minlength=n)
    codes = np.zeros((n, LETTERS), np.uint8)
    codes[owner, np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)] = letters
    return Signatures(codes, size)


def fingerprint(texts: pa.Array) -> Fingerprints:
    data, offsets = utf8(texts)
    n = len(texts)
    values = _VALUES[data]
    sums = _SUMS.sums(values)
    at = np.arange(WINDOW, len(data) + 1)
    rolling = _SUMS.between(sums, at - WINDOW, at)
    found = np.flatnonzero((rolling & np.uint64((1 << LEAST_LEVEL) - 1)) == 0)
    rolling, place = rolling[found], found + WINDOW - 1
    text = np.searchsorted(offsets, place, "right") - 1
    inside = place - offsets[text] >= WINDOW - 1
    rolling, place, text = rolling[inside], place[inside], text[inside]
    low = rolling & (~rolling + np.uint64(1))
    level = np.where(low == 0, 40, np.minimum(40, np.log2(np.maximum(low, np.uint64(1)).astype(np.float64)))).astype(np.int64)
    counts = np.bincount(text * 41 + level, minlength=41 * n).reshape(n, 41)
    reached = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] >= LEAST_LETTERS
    own = np.maximum(LEAST_LEVEL, reached.sum(axis=1) - 1)
    single, double = (_signatures(place[k], text[k], offsets, sums) for k in (level >= own[text], level > own[text]))
    return Fingerprints(own, single, double)


def edit_distance(a: Signatures, b: Signatures) -> np.ndarray:
    """The edit distance of each pair of signatures, by Myers' bit vectors: one bit for each letter of ``a``."""
    n, one = len(a.size), np.uint64(1)
    rows = np.arange(n)
    match = np.zeros((n, LETTERS), np.uint64)
    for i in range(int(a.size.max(initial=0))):
        here = rows[i < a.size]
        match[here, a.codes[here, i]] |= one << np.uint64(i)
    last = one << np.maximum(a.size - 1, 0).astype(np.uint64)
    more, less = np.full(n, ~np.uint64(0)), np.zeros(n, np.uint64)
    score = a.size.astype(np.int64)
    for j in range(int(b.size.max(initial=0))):
        same = match[rows, b.codes[:, j]]
        vertical = same | less
        level = (((same & more) + more) ^ more) | same
        up, down = less | ~(level | more), more & level
        score += (j < b.size) * (((up & last) != 0).astype(np.int64) - ((down & last) != 0))
        up, down = (up << one) | one, down << one
        more, less = down | ~(vertical | up), up & vertical
    return np.where(a.size == 0, b.size, score)


def _likeness(a: Signatures, b: Signatures) -> np.ndarray:
    longest = np.maximum(a.size, b.size)
    return np.where(longest == 0, 1.0, 1 - edit_distance(a, b) / np.maximum(longest, 1))


def likeness(a: Fingerprints, b: Fingerprints) -> np.ndarray:
    """0 to 1 for each pair: 1 for equal fingerprints, 0 for incompatible block sizes."""
    step = a.level - b.level

    def pick(x: Fingerprints, doubled: np.ndarray) -> Signatures:
        return Signatures(np.where(doubled[:, None], x.double.codes, x.single.codes), np.where(doubled, x.double.size, x.single.size))

    near = _likeness(pick(a, step == -1), pick(b, step == 1))
    both = np.where(step == 0, _likeness(a.double, b.double), 0)
    # Of very short texts the doubled signature has a letter or two, which says little.
    both = np.where(np.minimum(a.double.size, b.double.size) >= LEAST_LETTERS // 4, both, 0)
    return np.where(abs(step) > 1, 0.0, np.maximum(near, both))


RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)
NAMES = [part.split()[0] for part in RESULT.split(", ")]


def compare_with_next(doc_ids: list, texts: list[str], following: list[str]) -> list[pa.Array]:
    """The result columns for texts and the texts that follow them."""
    edited = []
    for text, other in zip(texts, following, strict=True):
        part = len(text) // 3
        edited.append(text[: len(text) - part] + other[:part])
    own, changed, after = (fingerprint(pa.array(x, pa.string())) for x in (texts, edited, following))
    return [
        pa.array(doc_ids, pa.int64()),
        pa.array([len(x) for x in texts], pa.int64()),
        pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited]),
        pa.array(own.texts()),
        pa.array(changed.texts()),
        pa.array(likeness(own, changed)),
        pa.array(likeness(own, after)),
    ]


def _within_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare neighbours; the partition's last text is left open, with the first one, for the partition before."""
    held, first = None, None
    for batch in slices(batches):
        ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").fill_null("").to_pylist()
        first = texts[0] if first is None else first
        if held:
            ids, texts = [held[0], *ids], [held[1], *texts]
        held = ids.pop(), texts[-1]
        if ids:
            rows = compare_with_next(ids, texts[:-1], texts[1:])
            empty = [pa.nulls(len(ids), kind) for kind in (pa.int32(), pa.string(), pa.string())]
            yield pa.RecordBatch.from_arrays(rows + empty, [*NAMES, "part", "first_text", "last_text"])
    if held:
        kinds = [pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]
        row = [pa.array([held[0]], pa.int64()), *(pa.nulls(1, kind) for kind in kinds)]
        row += [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([first]), pa.array([held[1]])]
        yield pa.RecordBatch.from_arrays(row, [*NAMES, "part", "first_text", "last_text"])


def _across_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "last_text"):
        columns = (batch.column(c).to_pylist() for c in ("doc_id", "last_text", "first_text"))
        yield pa.RecordBatch.from_arrays(compare_with_next(*columns), NAMES)


def fingerprint_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every text of ``documents (doc_id, text)`` and show how well it withstands an edit.

    In the edited text the last third is replaced by the start of the next document's text, by descending
    ``doc_id``; the first document follows the last. A null text is empty, and a row with a null id comes last.
    Rows with equal ids are ordered by a hash of the text. A single document is its own successor; no documents give no rows.

    Texts are sorted by range, and compared as a stream in each range. Only the last text of each range meets the
    first one of the next range in a second, small step.
    """
    order = [F.desc("doc_id"), F.xxhash64("text")]
    ranges = documents.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order, "text")
    rows = stored(ranges.mapInArrow(_within_partitions, f"{RESULT}, part int, first_text string, last_text string"), "fingerprints")
    open_rows = rows.where(F.col("part").isNotNull())
    ring = Window.orderBy("part")  # a row for each range
    everywhere = ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    pairs = open_rows.select("part").select("part", F.coalesce(F.lead("part").over(ring), F.min("part").over(everywhere)).alias("next"))
    joined = (
        open_rows.select("part", "doc_id", "last_text")
        .join(pairs, "part")
        .join(open_rows.select(F.col("part").alias("next"), "first_text"), "next")
        .select("doc_id", "last_text", "first_text")
    )
    return rows.where(F.col("part").isNull()).select(*NAMES).unionByName(joined.mapInArrow(_across_partitions, RESULT))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edit-resistant fingerprints of the corpus, with their likeness after an edit and to an unrelated text."""
    return fingerprint_edits(read_documents(spark, data_dir))
