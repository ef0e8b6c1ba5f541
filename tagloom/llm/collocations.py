"""Collocations: phrases of two to four words that occur together more often than their parts suggest.

Frequent phrases are found level by level: words first, then pairs of frequent words, then longer
phrases whose pairs are all frequent, since no phrase is more frequent than what it contains. Up to
there only hashes are counted. What they show to be frequent is then counted exactly, by its text.

The phrases of a corpus may take far more than a task's memory: tasks count their hashes in chunks and
send them on packed, and each range of hashes is added up by itself. What one step finds
reaches the next as a bit table of fixed size. The table never misses a frequent phrase; the
more phrases a corpus has, the more rare ones slip through, and the exact counts exclude those.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.arrays import mix, signed, slices, words
from tagloom.llm.corpus import read_documents, stored
from tagloom.operators.topn import top_n_per_group

SUPPORT = 30
LONGEST = 4
TOP = 2000
INCLUDED = 80  # a phrase is dropped if a longer one has at least this share of its occurrences, in hundredths
CHUNK_WORDS = 750_000  # words whose phrases a task counts before it sends them on
CHUNK_PHRASES = 1_000_000
BATCH_ROWS = 20_000
RANGE_PHRASES = 500_000  # the counts of about so many words' phrases are added up at once
KEY_BITS = 40  # of a phrase's hash, while candidates are sought
LARGEST_COUNT = 255  # that candidates are sought with
TABLE_BITS = 27

_PIECE_ENDS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_BETWEEN = _PIECE_ENDS | np.isin(np.arange(256), [0x20, 0x09])
COUNTS = "lang string, phrase string, size int, n long"
NAMES, KINDS = ["lang", "phrase", "size", "n"], [pa.string(), pa.string(), pa.int32(), pa.int64()]


class Phrases:
    """The phrases of a batch of texts, by the hash of their words and language."""

    def __init__(self, batch: pa.RecordBatch):
        self.words = words(batch["text"], lower=True, between=_BETWEEN)
        self.piece = np.cumsum(_PIECE_ENDS[self.words.data])[self.words.start]
        langs = batch["lang"].dictionary_encode()
        self.langs, self.lang = langs.dictionary.to_pylist(), np.asarray(langs.indices)[self.words.text]
        salts = [int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()) for lang in self.langs]
        self.salt = np.array(salts, np.uint64)[self.lang] if salts else np.zeros(0, np.uint64)

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the hash of every phrase of ``size`` words."""
        at, hashes = self.words.spans(size)
        whole = self.piece[at] == self.piece[at + size - 1]
        at = at[whole]
        return at, mix(hashes[whole] ^ self.salt[at])

    def texts(self, at: np.ndarray, size: int) -> pa.Array:
        """The phrases of ``size`` words that begin at these words, joined by single spaces."""
        word = (at[:, None] + np.arange(size)).ravel()
        length = self.words.end[word] - self.words.start[word] + 1  # with the space after it
        ends = np.cumsum(length)
        source = np.repeat(self.words.start[word] - ends + length, length) + np.arange(length.sum())
        data = np.append(self.words.data, np.uint8(0x20))[source]
        data[ends - 1] = 0x20
        last = ends[size - 1 :: size]
        offsets = np.append(0, last - np.arange(1, len(at) + 1)).astype(np.int32)
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(np.delete(data, last - 1)))


def _held(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys >> np.uint64(64 - KEY_BITS) & np.uint64((1 << TABLE_BITS) - 1)
    return (table[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def bit_table(keys: DataFrame) -> np.ndarray:
    """One bit for each possible ending of a key, set if a row of ``keys (key)`` has it: 16 MB at most."""
    at = F.col("key").bitwiseAND((1 << TABLE_BITS) - 1)
    parts = keys.select(F.shiftright(at, 6).alias("part"), F.expr("shiftleft(1L, cast(key & 63 as int))").alias("bits"))
    found = parts.groupBy("part").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    table[np.asarray(found["part"])] = np.asarray(found["bits"]).view(np.uint64)
    return table


def packed(keys: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted keys as the steps between them, lowest bytes first, so that they compress well; and their counts."""
    steps = np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8)
    return steps[:, : KEY_BITS // 8].T.tobytes(), counts.astype(np.uint8).tobytes()


def unpacked(steps: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    wide = np.zeros((len(counts), 8), np.uint8)
    wide[:, : KEY_BITS // 8] = np.frombuffer(steps, np.uint8).reshape(KEY_BITS // 8, -1).T
    return np.cumsum(wide.view(np.uint64)[:, 0]), np.frombuffer(counts, np.uint8)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the hashes of all words."""
    for keys in _chunks(batches, lambda phrases: phrases.of(1)[1]):
        keys, counts = np.unique(keys, return_counts=True)
        yield pa.RecordBatch.from_arrays([signed(keys), pa.array(counts, pa.int64())], ["key", "n"])


def mine(batches: Iterator[pa.RecordBatch], sizes: tuple[int, ...], parts: np.ndarray, ranges: int, support: int) -> Iterator[pa.RecordBatch]:
    """Packed counts of the phrases of these sizes whose words, or pairs if they have more than two, are all in ``parts``."""
    def candidates(phrases: Phrases) -> np.ndarray:
        part = 1 if sizes == (2,) else 2
        known = np.zeros(len(phrases.piece) + LONGEST, bool)
        at, keys = phrases.of(part)
        known[at] = _held(parts, keys)
        found = []
        for size in sizes:
            at, keys = phrases.of(size)
            whole = np.all([known[at + i] for i in range(size - part + 1)], axis=0)
            found.append(keys[whole] >> np.uint64(64 - KEY_BITS))
        return np.concatenate(found)

    starts = np.array([i * ((1 << KEY_BITS) // ranges) for i in range(ranges)], np.uint64)
    for keys in _chunks(batches, candidates):
        keys, counts = np.unique(keys, return_counts=True)
        counts = np.minimum(counts, support)
        cuts = [*np.searchsorted(keys, starts), len(keys)]
        rows = [(i, *packed(keys[a:b], counts[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], ["part", "steps", "counts"])


def frequent_keys(chunks: pa.Table, support: int) -> pa.Table:
    """The keys that the chunks of one range together count at least ``support`` times."""
    keys, counts = map(np.concatenate, zip(*(unpacked(s.as_py(), n.as_py()) for s, n in zip(chunks["steps"], chunks["counts"]))))
    order = np.argsort(keys)
    first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[0]]))
    totals = np.add.reduceat(counts[order], first, dtype=np.int64)
    return pa.table({"key": signed(keys[order][first[totals >= support]])})


def _chunks(batches: Iterator[pa.RecordBatch], keys_of: Callable[[Phrases], np.ndarray]) -> Iterator[np.ndarray]:
    held, n = [], 0
    for batch in slices(batches):
        phrases = Phrases(batch)
        held.append(keys_of(phrases))
        n += len(phrases.piece)
        if n >= CHUNK_WORDS:
            yield np.concatenate(held)
            held, n = [], 0
    if held:
        yield np.concatenate(held)


class Counts:
    """Counts of phrases by hash, in ascending order, and the text of each."""

    def __init__(self):
        self.keys, self.n, self.row = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.texts: list[pa.RecordBatch] = []

    def add(self, phrases: Phrases, tables: list[np.ndarray]) -> None:
        """Count the phrases that ``tables`` hold; the text of one is taken where it is first met."""
        for size in range(1, LONGEST + 1):
            at, keys = phrases.of(size)
            known = _held(tables[min(size, 3) - 1], keys)
            keys, first, n = np.unique(keys[known], return_index=True, return_counts=True)
            place = np.searchsorted(self.keys, keys)
            old = np.append(self.keys, np.uint64(0))[place] == keys
            old &= place < len(self.keys)
            self.n[place[old]] += n[old]
            new = ~old
            if new.any():
                at = at[known][first[new]]
                langs = pa.array(phrases.langs, pa.string()).take(pa.array(phrases.lang[at]))
                columns = [langs, phrases.texts(at, size), pa.array(np.full(len(at), size, np.int32))]
                rows = len(self.keys) + np.arange(len(at))
                self.keys, self.n, self.row = (np.insert(x, place[new], y) for x, y in ((self.keys, keys[new]), (self.n, n[new]), (self.row, rows)))
                self.texts.append(pa.RecordBatch.from_arrays(columns, NAMES[:3]))

    def batches(self) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(self.n), np.int64)
        n[self.row] = self.n
        start = 0
        for texts in self.texts:
            for at in range(0, texts.num_rows, BATCH_ROWS):
                some = texts.slice(at, BATCH_ROWS)
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(n[start : start + some.num_rows])], NAMES)
                start += some.num_rows


def count_exactly(batches: Iterator[pa.RecordBatch], tables: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Counts by text of the phrases in ``tables``, which hold words, pairs and longer ones, and of all words of each language under a null phrase."""
    counts, totals = Counts(), Counter()
    for batch in slices(batches):
        phrases = Phrases(batch)
        totals.update(dict(zip(phrases.langs, np.bincount(phrases.lang, minlength=len(phrases.langs)).tolist())))
        counts.add(phrases, tables)
        if len(counts.keys) >= CHUNK_PHRASES:
            yield from counts.batches()
            counts = Counts()
    yield from counts.batches()
    if totals:
        rows = [(lang, None, 0, n) for lang, n in totals.items()]
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), KINDS)], NAMES)


def frequent_phrases(docs: DataFrame, support: int = SUPPORT) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, size, n`` of all phrases of one to four words with at least ``support`` occurrences, and ``lang, n`` of all words."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")

    def share(keys: DataFrame):
        return docs.sparkSession.sparkContext.broadcast(bit_table(keys))

    words_found = stored(texts.mapInArrow(count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "words")
    ranges = 1 + (words_found.agg(F.sum("n")).first()[0] or 0) // RANGE_PHRASES
    least = min(support, LARGEST_COUNT)
    tables = [share(words_found.where(F.col("n") >= support).select(F.shiftright("key", 64 - KEY_BITS).alias("key")))]
    for sizes in ((2,), tuple(range(3, LONGEST + 1))):
        parts = tables[-1]
        mined = texts.mapInArrow(lambda batches: mine(batches, sizes, parts.value, ranges, least), "part int, steps binary, counts binary")
        tables.append(share(mined.groupBy("part").applyInArrow(lambda chunks: frequent_keys(chunks, least), "key long")))
    counted = texts.mapInArrow(lambda batches: count_exactly(batches, [t.value for t in tables]), COUNTS)
    counted = stored(counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("n") >= support) | F.col("phrase").isNull()), "phrases")
    return counted.where("phrase is not null"), counted.where("phrase is null and n > 0").select("lang", "n")


def collocations(docs: DataFrame, support: int = SUPPORT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by score: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase's score compares its count ``a`` with the counts ``l`` and ``r`` of the two parts that a cut
    leaves, at the cut where that is lowest. Phrases that mostly occur inside a longer frequent one are
    left out. Letters A-Z are lower-cased; no phrase goes beyond a punctuation mark or a line. A null
    ``lang`` is ``und``, a null text is empty, and repeated rows count each time. Only ``lang`` and ``text``
    are read. No rows, or none with a frequent phrase, give no rows.
    """
    phrases, totals = frequent_phrases(docs, support)

    def part(start: str, length: str):
        return F.expr(f"array_join(slice(split(phrase, ' '), {start}, {length}), ' ')")

    cuts = phrases.where("size > 1").select("*", F.explode(F.expr("sequence(1, size - 1)")).alias("cut"))
    cuts = cuts.select("lang", "phrase", F.col("n").alias("a"), "cut", part("1", "cut").alias("left"), part("cut + 1", "size - cut").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    cuts = cuts.withColumn("score", F.expr("cast(2000000 as decimal(20, 0)) * cast(a as decimal(18, 0)) div (cast(l as decimal(20, 0)) + r)"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    inner = F.expr("flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i -> array_join(slice(split(phrase, ' '), i, k), ' '))))")
    longer = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(F.expr(f"100 * cast(longer as decimal(20, 0)) < {INCLUDED} * cast(a as decimal(20, 0))"), F.lit(True)))
    kept = kept.select("lang", "phrase", "a", "best.l", "best.r", "best.score")
    ranked = top_n_per_group(kept, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top, salt_col="phrase")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    return collocations(read_documents(spark, data_dir))
