"""Document quality from the text itself and from where it was found.

A naive Bayes classifier over the text's shape (repetition, capitals, signs, lengths) gives
each document its evidence. How good a site's and a section's labelled documents are gives the
odds before that evidence. Both levels are empirical Bayes estimates: a site's share of good
documents shrinks towards the global share, and a section's share towards its site's, by as much
as shares at that level are found to be alike; so sparse sites lean on their parents. All
counts are grouped aggregations over every labelled row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.arrays import slices, words
from tagloom.llm.corpus import read_corpus, read_documents, stored

LEVELS = 12
SHAPES = ("n_words", "repeated", "in_a_row", "capitals", "signs", "word_length")


def _shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = words(batch.column("text"), lower=True)
        raw = words(batch.column("text"))
        n = batch.num_rows
        size = np.maximum(1, np.diff(found.first))
        order = np.lexsort((found.hashes, found.text))
        again = np.append(False, (np.diff(found.hashes[order]) == 0) & (np.diff(found.text[order]) == 0))[: len(order)]
        row = np.append(False, (np.diff(found.hashes) == 0) & (np.diff(found.text) == 0))[: len(order)]

        def per_text(at: np.ndarray) -> np.ndarray:
            return np.bincount(found.text[at], minlength=n) / size

        letters = raw.data
        upper = np.append(0, np.cumsum((letters >= 65) & (letters <= 90)))
        sign = np.append(0, np.cumsum((letters > 32) & (letters < 127) & ~np.isin(letters, np.frombuffer(b".,'-", np.uint8)) & ~np.array([chr(i).isalnum() for i in range(256)])[letters]))
        length = found.end - found.start
        total = np.maximum(1, np.bincount(found.text, weights=length, minlength=n))
        shares = [np.bincount(found.text, weights=x[found.end] - x[found.start], minlength=n) / total for x in (upper, sign)]
        values = [np.log2(size + 1) / 1.5, per_text(order[again]) * LEVELS, per_text(row) * LEVELS * 4, *(x * LEVELS * 4 for x in shares), total / size]
        levels = [pa.array(np.clip(np.ceil(x), 0, LEVELS - 1).astype(np.int32)) for x in values]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "site", "section")), *levels], ["doc_id", "site", "section", *SHAPES])


def _strength(groups: DataFrame, parent: Column) -> float:
    """How many rows a parent's share counts for, from how much the groups' shares differ more than by chance."""
    chance = parent * (1 - parent)
    row = groups.where("n > 1").agg(
        F.sum((F.col("good") / F.col("n") - parent) ** 2 * F.col("n")).alias("seen"), F.sum(chance).alias("chance"), F.sum(chance * (F.col("n") - 1)).alias("full")
    ).first()
    if not row["full"]:
        return 10.0
    alike = min(0.5, max(1e-3, (row["seen"] - row["chance"]) / row["full"]))  # correlation within groups
    return 1 / alike - 1


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score, predicted, site_share, section_share`` for every row of ``documents (doc_id, text, site, section)``.

    ``labels (doc_id, quality)``: rows with a null or an unknown id are not learnt from. A null site or section is one of its
    own. A null or empty text has the shape of one without words. Without labels of both kinds every score is the share of
    good labels, or a half.
    """
    rows = documents.select("doc_id", "text", *(F.coalesce(c, F.lit("")).alias(c) for c in ("site", "section")))
    schema = "doc_id long, site string, section string, " + ", ".join(f"{c} int" for c in SHAPES)
    shapes = stored(rows.mapInArrow(_shapes, schema), "text_shapes")
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("good"))
    known = shapes.join(known, "doc_id")
    n, good = (x or 0 for x in known.agg(F.count("*"), F.sum("good")).first())
    share = (good + 1) / (n + 2)

    sections = known.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("good").alias("good"))
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    weight = _strength(sites, F.lit(share))
    sites = sites.select("site", ((F.col("good") + weight * share) / (F.col("n") + weight)).alias("site_share"))
    sections = stored(sections.join(sites, "site"), "sections")
    weight = _strength(sections, F.col("site_share"))
    sections = sections.select("site", "section", ((F.col("good") + weight * F.col("site_share")) / (F.col("n") + weight)).alias("section_share"))

    cells = known.select("good", F.explode(F.array(*(F.struct(F.lit(i).alias("i"), F.col(c).alias("level")) for i, c in enumerate(SHAPES)))).alias("x"))
    counts = {(r["i"], r["level"]): (r["n"], r["good"]) for r in cells.groupBy("x.i", "x.level").agg(F.count("*").alias("n"), F.sum("good").alias("good")).collect()}

    def evidence(i: int, level: int) -> float:
        of, fine = counts.get((i, level), (0, 0))
        return float(np.log((fine + share) / (good + 1)) - np.log((of - fine + 1 - share) / (n - good + 1)))

    tables = [F.lit([evidence(i, level) for level in range(LEVELS)]) for i in range(len(SHAPES))]
    log_odds = sum((F.element_at(table, F.col(c) + 1) for table, c in zip(tables, SHAPES, strict=True)), F.lit(0.0))
    placed = shapes.join(sites, "site", "left").join(sections, ["site", "section"], "left")
    placed = placed.withColumn("site_share", F.coalesce("site_share", F.lit(share))).withColumn("section_share", F.coalesce("section_share", "site_share"))
    before = F.log(F.col("section_share") / (1 - F.col("section_share")))
    score = 1 / (1 + F.exp(-(before + (log_odds if 0 < good < n else F.lit(0.0)))))
    return placed.select("doc_id", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), "site_share", "section_share")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document of the corpus; a site's sections are its languages."""
    documents = read_documents(spark, data_dir).select("doc_id", "text", F.col("source").alias("site"), F.col("lang").alias("section"))
    return score_quality(documents, read_corpus(spark, data_dir, "labels").select("doc_id", "quality"))
