"""Removal of passages that repeat across documents, through prefix-partitioned suffix trees.

A window of 50 words is removed wherever the same words also start in a document with a
smaller id. Suffixes of the texts are compared in trees that hold only what can repeat:

1. Of every window, the 8 words with the smallest hash are its anchor. Equal windows have equal
   anchors, and an anchor serves about 20 windows in a row. Only anchors that two documents share go on.
2. The words around an anchor are its context. Where a context is repeated whole, the document with the
   smallest id stands for all.
3. The suffixes that begin at anchors are split by their first words into groups that fit in memory: by 8
   words, and in crowded groups by longer prefixes. A group is sorted into one tree of the words from the
   anchor on and one of the words before it, read backwards. Two suffixes share a window when they lie below
   a common node in both trees and the depths of the two nodes make 50 words.
4. Where too many suffixes share a longer prefix too, as with a passage that very many documents quote, no tree
   is built: the smallest document of each whole window is an aggregate, which no task has to hold.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.arrays import PowerSums, Words, mix, signed, slices, words
from tagloom.llm.corpus import read_documents, stored

WINDOW = 50
PREFIX = 8
BEFORE = WINDOW - PREFIX
LONG_AFTER, LONG_BEFORE = 29, 22  # a window has 29 words from its anchor on, or 22 words before it
GROUP_SUFFIXES = 20_000

_SUMS = PowerSums(0x9FB21C651E98DF25)


def anchors(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all windows."""
    at, grams = found.spans(PREFIX)
    per_window = BEFORE + 1
    if len(at) < per_window:
        return at[:0], grams[:0]
    least = np.lib.stride_tricks.sliding_window_view(grams, per_window).argmin(axis=1) + np.arange(len(grams) - per_window + 1)
    inside = found.text[at[: len(least)]] == found.text[at[per_window - 1 :]]
    chosen = np.unique(least[inside])
    return at[chosen], grams[chosen]


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = words(batch.column("text"))
        at, grams = anchors(found)
        text = found.text[at]
        columns = [signed(grams), batch.column("doc_id").take(pa.array(text)), batch.column("version").take(pa.array(text))]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(at - found.first[text])], ["prefix", "doc_id", "version", "at"])


def _context_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = words(batch.column("text"))
        places = batch.column("places")
        text = np.repeat(np.arange(batch.num_rows), places.value_lengths().to_numpy())
        at = places.flatten().to_numpy() + found.first[text]
        near = at[:, None] + np.arange(-BEFORE, WINDOW)
        inside = (near >= found.first[text][:, None]) & (near < found.first[text + 1][:, None])
        codes = np.where(inside, found.hashes[np.where(inside, near, 0)] >> np.uint64(32) | np.uint64(1), np.uint64(0)).astype(">u4")

        def key(start: int, end: int) -> np.ndarray:
            part = codes[:, BEFORE + start : BEFORE + end].astype(np.uint64)
            return (part * np.arange(1, 2 * (end - start), 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).sum(axis=1) ^ np.uint64(end)

        size = codes.shape[1] * 4
        offsets = pa.array(np.arange(len(at) + 1, dtype=np.int32) * size).buffers()[1]
        context = pa.Array.from_buffers(pa.binary(), len(at), [None, offsets, pa.py_buffer(codes.tobytes())])
        columns = [batch.column(c).take(pa.array(text)) for c in ("doc_id", "version")]
        columns += [pa.array(at - found.first[text]), signed(key(0, PREFIX)), signed(key(0, LONG_AFTER)), signed(key(-LONG_BEFORE, PREFIX)), context]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "version", "at", "short_key", "after_key", "before_key", "context"])


def _nodes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tree of all rows of words: their order, and how many words each has in common with the one before."""
    order = np.argsort(np.ascontiguousarray(codes).view(f"V{4 * codes.shape[1]}").ravel(), kind="stable")
    differ = np.ones((len(codes), codes.shape[1] + 1), bool)
    differ[1:, :-1] = codes[order[1:]] != codes[order[:-1]]
    common = differ.argmax(axis=1)
    common[:1] = -1
    return order, common


def repeated_windows(context: np.ndarray, doc_id: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor, the first and last word (relative to it) of windows that a smaller document has too.

    Only windows that begin ``least`` to ``most`` words before the anchor are looked at. 0, 0 if there are none.
    """
    n = len(doc_id)
    after, before = context[:, BEFORE:], context[:, BEFORE - 1 :: -1]
    trees = [_nodes(after), _nodes(before)]
    start, end = np.zeros(n, np.int64), np.zeros(n, np.int64)
    size = [(after != 0).sum(axis=1), (before != 0).sum(axis=1)]
    for left in range(BEFORE + 1):
        node = []
        for (order, common), depth in zip(trees, (WINDOW - left, left), strict=True):
            below = np.empty(n, np.int64)
            below[order] = np.cumsum(common < depth)
            node.append(below)
        real = np.flatnonzero((size[0] >= WINDOW - left) & (size[1] >= left) & (least <= left) & (left <= most))
        both = node[0][real] * (n + 1) + node[1][real]
        order = np.lexsort((doc_id[real], both))
        both, who = both[order], real[order]
        first = np.ones(len(both), bool)
        first[1:] = both[1:] != both[:-1]
        smallest = doc_id[who[np.flatnonzero(first)]][np.cumsum(first) - 1] if len(both) else doc_id[:0]
        hit = who[doc_id[who] > smallest]
        end[hit] = np.where(end[hit] == 0, WINDOW - left, end[hit])
        start[hit] = -left
    return start, end


def _grow_trees(rows: pd.DataFrame) -> pd.DataFrame:
    codes = np.frombuffer(b"".join(rows["context"]), ">u4").reshape(len(rows), BEFORE + WINDOW)
    start, end = repeated_windows(codes, *(rows[c].to_numpy() for c in ("doc_id", "least", "most")))
    out = rows[["doc_id", "version"]].assign(start=rows["at"] + start, end=rows["at"] + end)
    return out[end > 0]


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every whole window around each anchor, with a hash of its words."""
    for batch in batches:
        for from_row in range(0, batch.num_rows, 4096):
            rows = batch.slice(from_row, 4096)
            codes = np.frombuffer(b"".join(rows.column("context").to_pylist()), ">u4").reshape(rows.num_rows, BEFORE + WINDOW)
            least, most = (rows.column(c).to_numpy()[:, None] for c in ("least", "most"))
            left = np.arange(BEFORE + 1)
            real = (least <= left) & (left <= most) & ((codes[:, BEFORE:] != 0).sum(axis=1)[:, None] >= WINDOW - left)
            row, left = np.nonzero(real & ((codes[:, :BEFORE] != 0).sum(axis=1)[:, None] >= left))
            begin = row * codes.shape[1] + BEFORE - left
            hashes = _SUMS.between(_SUMS.sums(mix(codes.ravel().astype(np.uint64))), begin, begin + WINDOW)
            columns = [rows.column(c).take(pa.array(row)) for c in ("key", "doc_id", "version")]
            start = rows.column("at").to_numpy()[row] - left
            yield pa.RecordBatch.from_arrays([*columns, signed(hashes), pa.array(start)], ["key", "doc_id", "version", "window", "start"])


def _compare_windows(suffixes: DataFrame) -> DataFrame:
    """The windows around the anchors of ``suffixes`` that a smaller document has too, each found by its hash."""
    windows = suffixes.mapInArrow(_window_rows, "key long, doc_id long, version long, window long, start long")
    firsts = windows.groupBy("key", "window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    hits = windows.join(firsts, ["key", "window"]).where("doc_id > first")
    return hits.select("doc_id", "version", "start", (F.col("start") + WINDOW).alias("end"))


def repeated_stretches(texts: DataFrame, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """``doc_id, version, start, end``: words that lie in windows which also start in a smaller document."""
    found = stored(texts.where("doc_id is not null").mapInArrow(_anchor_rows, "prefix long, doc_id long, version long, at long"), "anchors")
    shared = found.groupBy("prefix").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("prefix")
    places = found.join(shared, "prefix").groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("at")).alias("places"))
    columns = "doc_id long, version long, at long, short_key long, after_key long, before_key long, context binary"
    contexts = stored(texts.dropDuplicates(["doc_id", "version"]).join(places, ["doc_id", "version"]).mapInArrow(_context_rows, columns), "contexts")

    contexts = contexts.withColumn("whole", F.xxhash64("context"))
    firsts = contexts.groupBy("whole").agg(F.min("doc_id").alias("first"))
    known = contexts.join(firsts, "whole")
    words_in = F.length(F.replace(F.hex("context"), F.lit("00000000"), F.lit(""))) / 8
    copies = known.where("doc_id > first").select("doc_id", "version", "at", "context", words_in.alias("n"))
    copies = copies.where(F.col("n") >= WINDOW).mapInPandas(_whole_contexts, "doc_id long, version long, start long, end long")

    suffixes = known.where("doc_id = first").drop("whole", "first")
    sizes = suffixes.groupBy("short_key").agg(F.count("*").alias("n")).where("n > 1")
    group = F.struct
    crowded = F.array(
        group(F.col("after_key").alias("key"), F.lit(0).alias("least"), F.lit(WINDOW - LONG_AFTER).alias("most")),
        group(F.col("before_key").alias("key"), F.lit(LONG_BEFORE).alias("least"), F.lit(BEFORE).alias("most")),
    )
    usual = F.array(group(F.col("short_key").alias("key"), F.lit(0).alias("least"), F.lit(BEFORE).alias("most")))
    dealt = suffixes.join(sizes, "short_key").withColumn("part", F.explode(F.when(F.col("n") > group_suffixes // 10, crowded).otherwise(usual)))
    dealt = stored(dealt.select("doc_id", "version", "at", "context", "part.*"), "suffixes")
    groups = max(1, -(-dealt.count() // group_suffixes))
    # At most one key for every ``group_suffixes`` rows, so this side of the joins is small.
    large = F.broadcast(dealt.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > group_suffixes).select("key"))
    trees = dealt.join(large, "key", "left_anti").withColumn("tree", F.pmod(F.xxhash64("key"), F.lit(groups)))
    found = trees.groupBy("tree").applyInPandas(_grow_trees, "doc_id long, version long, start long, end long")
    return found.union(_compare_windows(dealt.join(large, "key", "left_semi"))).union(copies)


def _whole_contexts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Contexts that a smaller document has whole: all their windows are repeats."""
    for rows in frames:
        codes = np.frombuffer(b"".join(rows["context"]), ">u4").reshape(len(rows), BEFORE + WINDOW) != 0
        start, end = rows["at"] - codes[:, :BEFORE].sum(axis=1), rows["at"] + codes[:, BEFORE:].sum(axis=1)
        yield rows[["doc_id", "version"]].assign(start=start, end=end)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = words(batch.column("text"))
        texts, raw = [], found.data.tobytes()
        counts, removed, digests = np.diff(found.first), np.zeros(batch.num_rows, np.int64), []
        stretches = batch.column("stretches").to_pylist()
        for i, (text, cuts) in enumerate(zip(batch.column("text").to_pylist(), stretches, strict=True)):
            a, b = found.first[i], found.first[i + 1]
            kept = np.ones(b - a, bool)
            for cut in cuts or ():
                kept[cut["start"] : cut["end"]] = False
            removed[i] = len(kept) - kept.sum()
            spans = zip(found.start[a:b][kept].tolist(), found.end[a:b][kept].tolist(), strict=True)
            left = b" ".join([raw[x:y] for x, y in spans])
            digests.append(hashlib.sha256(left).hexdigest())
            texts.append(left.decode() if removed[i] else text)
        new = {"text": pa.array(texts, pa.string()), "n_words": pa.array(counts), "n_removed": pa.array(removed), "kept_sha256": pa.array(digests)}
        names = [c for c in batch.schema.names if c not in new and c != "stretches"]
        yield pa.RecordBatch.from_arrays([*map(batch.column, names), *new.values()], [*names, *new])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` without the windows of 50 words that also start in a document with a smaller ``doc_id``.

    A text that loses words keeps the others, joined by one space; other texts stay as they are. Adds ``n_words``,
    ``n_removed`` and ``kept_sha256`` (of the kept words joined by one space), which replace input columns of those names.
    Rows with equal ids don't remove each other's words. Rows with a null id keep all theirs and remove none. A null text
    has no words.
    """
    new = ["text", "n_words", "n_removed", "kept_sha256"]
    others = [c for c in documents.columns if c not in [*new, "version", "stretches"]]
    rows = documents.select(*others, "text", F.xxhash64("text").alias("version"))
    found = repeated_stretches(rows.select("doc_id", "version", "text"))
    cuts = found.groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "end")).alias("stretches"))
    fields = [f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in others]
    schema = ", ".join([*fields, "text string, n_words long, n_removed long, kept_sha256 string"])
    return rows.join(cuts, ["doc_id", "version"], "left").select(*others, "text", "stretches").mapInArrow(_cut, schema)


def corpus_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to passages that an earlier document has, and a digest of what it keeps."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return remove_repeats(documents).select("doc_id", "n_words", "n_removed", "kept_sha256")
