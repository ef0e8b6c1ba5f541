"""Toxicity scores by the nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over words and word beginnings.
Only terms that clearly lean towards toxic examples have a place in the vectors, so neighbours
agree in what matters for the label and not in topic or language.
The examples lie in an inverted index in blocks: for each block and term, the largest weight
bounds every score in the block, and blocks are read until none left can change the nearest
ones. So the search is exact. The neighbours vote by similarity, against a prior that is the
toxic share of examples without any such term.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.arrays import PUNCTUATION, signed, slices, words
from tagloom.llm.corpus import read_corpus, read_documents

EXAMPLES = 20_000  # labelled rows that are learnt from, chosen by a hash of their ids
TERMS = 5_000
LEAST_EVIDENCE = 25.0  # log-likelihood ratio of a term's use; about one in a million by chance
BEGINNINGS = (4, 5, 6)
NEIGHBOURS = 16
PRIOR_VOTES = 0.5
BLOCK = 128
ROWS = 1024  # texts that are compared with the index at a time
HELD_TERMS = 500_000  # counts that a task adds up before it sends them on


def held_out(doc_id: Column, folds: int = 5, fold: int = 0) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def term_counts(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, term and count of each term in each text; only the sorted ``known`` terms, if given."""
    found = words(texts, lower=True, between=PUNCTUATION)
    parts = [(np.arange(len(found.hashes)), found.hashes), *(found.beginnings(size) for size in BEGINNINGS)]
    text, term = np.concatenate([found.text[at] for at, _ in parts]), np.concatenate([x for _, x in parts])
    if known is not None:
        low = np.zeros(1 << 16, bool)
        low[known.astype(np.uint16)] = True
        kept = low[term.astype(np.uint16)]  # most terms end here, without a search
        text, term = text[kept], term[kept]
        place = np.minimum(np.searchsorted(known, term), len(known) - 1)
        kept = known[place] == term if len(known) else np.zeros(len(term), bool)
        text, term = text[kept], term[kept]
    order = np.lexsort((term, text))
    text, term = text[order], term[order]
    new = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (text[1:] != text[:-1]))) if len(text) else np.zeros(0, np.int64)
    return text[new], term[new], np.diff(np.append(new, len(text)))


def count_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``term, df, a``: the number of texts with a term, and of toxic ones, added up over many slices of texts."""
    held, n = [], 0
    for batch in chain(slices(batches), [None]):
        if batch is not None:
            text, term, _ = term_counts(batch.column("text"))
            held.append(_added(term, np.ones(len(term)), batch.column("toxic").to_numpy(zero_copy_only=False)[text] == 1))
            n += len(held[-1][0])
        if held and (batch is None or n >= HELD_TERMS):
            term, df, a = _added(*map(np.concatenate, zip(*held)))
            yield pa.RecordBatch.from_arrays([signed(term), *(pa.array(x.astype(np.int64)) for x in (df, a))], ["term", "df", "a"])
            held, n = [], 0


def _added(term: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct terms and the sums of their counts."""
    distinct, which = np.unique(term, return_inverse=True)
    return distinct, *(np.bincount(which, weights=x, minlength=len(distinct)) for x in counts)


@dataclass
class Index:
    """Examples as unit vectors in an inverted index of blocks."""

    terms: np.ndarray
    idf: np.ndarray
    largest: np.ndarray  # of each block and term, the largest weight
    blocks: list[tuple[np.ndarray, np.ndarray]]  # the terms of each block, and their weights in its examples
    toxic: np.ndarray
    doc_id: np.ndarray
    prior: float

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The examples with the highest cosine to each vector, and the cosines; -1 and 0 where there are fewer.

        Each vector first reads the block with the highest bound, then the others in order, as long as their bound is
        above the cosines found. Of equal cosines, those read first stay.
        """
        n = len(vectors)
        bound = np.round(vectors @ self.largest.T, 9)
        rows, cosines = np.full((n, NEIGHBOURS), -1), np.zeros((n, NEIGHBOURS))

        def read(block: int, which: np.ndarray) -> None:
            terms, weights = self.blocks[block]
            scores = np.round(vectors[np.ix_(which, terms)] @ weights, 9)
            known = np.hstack([cosines[which], scores])
            names = np.hstack([rows[which], np.broadcast_to(block * BLOCK + np.arange(scores.shape[1]), scores.shape)])
            best = np.argsort(-known, axis=1, kind="stable")[:, :NEIGHBOURS]
            cosines[which], rows[which] = np.take_along_axis(known, best, 1), np.take_along_axis(names, best, 1)

        first = bound.argmax(axis=1)
        for block in np.unique(first):
            read(block, np.flatnonzero(first == block))
        for block in range(len(self.blocks)):
            which = np.flatnonzero((bound[:, block] > cosines[:, -1]) & (first != block))
            if len(which):
                read(block, which)
        return np.where(cosines > 0, rows, -1), cosines

    def score(self, text: np.ndarray, place: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of ``n`` texts, the row of each one's nearest example (-1: none) and how near that is."""
        score, nearest, near = np.full(n, self.prior), np.full(n, -1), np.zeros(n)
        known, row = np.unique(text, return_inverse=True)
        for start in range(0, len(known), ROWS):
            some = known[start : start + ROWS]
            of = (row >= start) & (row < start + ROWS)
            vectors = np.zeros((len(some), len(self.terms)))
            vectors[row[of] - start, place[of]] = (1 + np.log(counts[of])) * self.idf[place[of]]
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            rows, cosines = self.nearest(vectors)
            votes = (cosines * self.toxic[rows]).sum(axis=1) + PRIOR_VOTES * self.prior
            score[some] = votes / (cosines.sum(axis=1) + PRIOR_VOTES)
            nearest[some], near[some] = rows[:, 0], np.minimum(1, cosines[:, 0])
        return score, nearest, near


def build_index(terms: np.ndarray, idf: np.ndarray, row: np.ndarray, column: np.ndarray, weight: np.ndarray, toxic: np.ndarray, ids: np.ndarray, prior: float) -> Index:
    """The index of examples whose vectors have ``weight`` at ``row`` and ``column``."""
    largest, blocks = np.zeros((-(-len(ids) // BLOCK), len(terms))), []
    order = np.argsort(row, kind="stable")
    cut = np.searchsorted(row[order], np.arange(len(largest) + 1) * BLOCK)
    for block, (start, end) in enumerate(zip(cut[:-1], cut[1:], strict=True)):
        of = order[start:end]
        found, place = np.unique(column[of], return_inverse=True)
        weights = np.zeros((len(found), min(BLOCK, len(ids) - block * BLOCK)))
        weights[place, row[of] - block * BLOCK] = weight[of]
        largest[block, found] = weights.max(axis=1)
        blocks.append((found, weights))
    return Index(terms, idf, largest, blocks, toxic, ids, prior)


def learn(documents: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> Index:
    """Index at most ``examples`` labelled documents."""
    chosen = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    label = chosen.select("doc_id", "toxic").toPandas().sort_values("doc_id", ignore_index=True)
    n, n_toxic = len(label), int((label["toxic"] == 1).sum())
    if not 0 < n_toxic < n:
        none = np.zeros(0, np.int64)
        return build_index(none.view(np.uint64), *[none] * 6, n_toxic / n if n else 0.0)
    uses = sample.mapInArrow(count_uses, "term long, df long, a long").groupBy("term").agg(F.sum("df").alias("df"), F.sum("a").alias("a"))

    def part(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, 2 * observed * F.log(observed / expected)).otherwise(0.0)

    a, df = F.col("a"), F.col("df")
    evidence = part(a, df * n_toxic / n) + part(df - a, df * (n - n_toxic) / n)
    evidence += part(n_toxic - a, (n - df) * n_toxic / n) + part(n - df - n_toxic + a, (n - df) * (n - n_toxic) / n)
    best = uses.where((df > 2) & (a / df > n_toxic / n)).withColumn("evidence", evidence).where(F.col("evidence") >= LEAST_EVIDENCE)
    best = best.orderBy(F.desc("evidence"), "term").limit(TERMS).select("term", "df").toPandas()
    terms = best["term"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(terms)
    terms, idf = terms[order], np.log(1 + n / best["df"].to_numpy(float)[order])

    def count_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, term, count = term_counts(batch.column("text"), terms)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(text)), signed(term), pa.array(count)], ["doc_id", "term", "n"])

    rows = sample.mapInArrow(count_known, "doc_id long, term long, n long").toPandas().groupby(["doc_id", "term"], as_index=False)["n"].sum()
    ids, example = np.unique(rows["doc_id"].to_numpy(), return_inverse=True)
    column = np.searchsorted(terms, rows["term"].to_numpy(np.int64).view(np.uint64))
    weight = (1 + np.log(rows["n"].to_numpy(float))) * idf[column]
    weight /= np.sqrt(np.bincount(example, weight**2))[example]
    toxic = (label.set_index("doc_id")["toxic"] == 1).astype(float)
    rest = toxic.drop(ids)
    # Examples with the same heaviest term go to the same blocks, so that other blocks have low bounds.
    heaviest = np.zeros(len(ids), np.int64)
    heaviest[example[np.argsort(weight, kind="stable")]] = column[np.argsort(weight, kind="stable")]
    order = np.lexsort((ids, heaviest))
    place = np.argsort(order)
    prior = float((rest.sum() + 0.5) / (len(rest) + 1))
    return build_index(terms, idf, place[example], column, weight, toxic.loc[ids].to_numpy()[order], ids[order], prior)


RESULT = "score double, predicted int, nearest_doc_id long, similarity double"


def score_toxicity(documents: DataFrame, index: Index, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``score, predicted, nearest_doc_id, similarity`` for every row of ``documents``, after the columns ``keep``.

    A text without telling terms, a null or empty one too, gets the prior score and no neighbour.
    """
    names = [part.split()[0] for part in RESULT.split(", ")]
    keep = [c for c in keep if c not in names]
    sent = documents.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = sent.value
        for batch in slices(batches):
            text, term, count = term_counts(batch.column("text"), index.terms)
            score, nearest, near = index.score(text, np.searchsorted(index.terms, term), count, batch.num_rows)
            none = nearest < 0
            ids = pa.array(np.append(index.doc_id, 0)[nearest], pa.int64(), mask=none)
            columns = [pa.array(score), pa.array((score >= 0.5).astype(np.int32)), ids, pa.array(near)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, keep), *columns], [*keep, *names])

    fields = [f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in keep]
    return documents.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, ", ".join([*fields, RESULT]))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels; the others are held out to measure by."""
    documents, labels = read_documents(spark, data_dir), read_corpus(spark, data_dir, "labels")
    scores = score_toxicity(documents, learn(documents, labels.where(~held_out(F.col("doc_id")))))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "nearest_doc_id", "similarity")
