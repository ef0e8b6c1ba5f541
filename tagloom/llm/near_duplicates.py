"""Near-duplicate documents: an exact Jaccard join of word-shingle sets, and its components.

Two texts link when their sets of five-word shingles have a Jaccard similarity of 0.8
or more. All shingles have one global order: by hash, with very common shingles last.
The join works on distinct sets, so exact copies cost nothing.

1. Similar sets share several shingles among the first third of each in the global
   order. Only sets that share so many of these with other sets go on.
2. Of these, a set is dropped when too few of its shingles occur in any other set.
3. Pairs are counted by vertical partitioning: the global order is cut into fragments,
   the overlap of a pair is counted in each fragment by itself, and the sum decides.
4. To keep large groups of near copies from making all their pairs, each set is first
   compared with a few hubs among the sets that share a shingle with it. Links make
   components; after that, only pairs across different components are still compared.
   So every link either has been found or lies within one component already.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.arrays import mix, signed, slices, words
from tagloom.llm.components import components
from tagloom.llm.corpus import read_documents, stored

SHINGLE_WORDS = 5
PERCENT = 80
LEAST_PART = 8  # similar sets have more than this part of the smaller one in common among their leading shingles
FRAGMENTS = 8
PICK_BITS = 26  # documents that go on are marked in a bitmap of 8 MB; those marked by chance only cost time
HUBS = 4
COMMON_SHARE = 0.005  # shingles in more of the documents than this come last; at most (mean set size / share) of them


def shingle_sets(texts: pa.Array, common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in global order, and the number of the text that each belongs to."""
    found = words(texts, lower=True)
    at, shingles = found.spans(SHINGLE_WORDS)
    size = np.diff(found.first)
    short = np.flatnonzero((size > 0) & (size < SHINGLE_WORDS))
    shingles = np.concatenate([shingles, found.whole()[short]])
    text = np.concatenate([found.text[at], short])
    late = np.isin(shingles, common) if common is not None and len(common) else np.zeros(len(shingles), bool)
    order = np.lexsort((shingles, late, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], text[new]


def set_names(shingles: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and name of each text's set; equal sets have equal names."""
    size = np.bincount(text, minlength=n)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles))])
    ends = np.cumsum(size)
    return size, mix((sums[ends] - sums[ends - size]) ^ size.astype(np.uint64))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        n = batch.num_rows
        shingles, text = shingle_sets(batch.column("text"))
        size, name = set_names(shingles, text, n)
        often, times = np.unique(shingles, return_counts=True)
        often, times = often[times >= 3], times[times >= 3]
        lists = [pa.array([x.tolist()] + [[]] * (n - 1), pa.list_(pa.int64())) for x in (often.view(np.int64), times)]
        columns = [batch.column("doc_id"), pa.array(size), signed(name), *lists]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "node", "often", "times"])


def _leading(common: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task count once
        for batch in slices(batches):
            shingles, text = shingle_sets(batch.column("text"), common)
            size, name = set_names(shingles, text, batch.num_rows)
            fresh = np.array([x not in seen and not seen.add(x) for x in name.tolist()], bool)
            place = np.arange(len(text)) - (np.cumsum(size) - size)[text]
            leads = fresh[text] & (place < (size - (size * PERCENT + 99) // 100 + 1 + size // LEAST_PART)[text])
            yield pa.RecordBatch.from_arrays([signed(shingles[leads]), signed(name[text[leads]])], ["shingle", "node"])

    return run


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingle, node, met = np.zeros(0, np.int64), np.zeros(0, np.int64), False
    for batch in chain(batches, [None]):
        if batch is not None:
            shingle, node = (np.append(x, batch.column(c).to_numpy()) for x, c in ((shingle, "shingle"), (node, "node")))
        if not len(shingle):
            continue
        new = np.append(True, (shingle[1:] != shingle[:-1]) | (node[1:] != node[:-1]))
        shingle, node = shingle[new], node[new]
        same = shingle[1:] == shingle[:-1]
        before, after = np.append(met, same), np.append(same, False)
        # Whether the last row has company is known only with the next batch.
        out = np.flatnonzero((before | after)[: len(shingle) - (batch is not None)])
        yield pa.RecordBatch.from_arrays([pa.array(shingle[out]), pa.array(node[out])], ["shingle", "node"])
        shingle, node, met = shingle[-1:], node[-1:], bool(before[-1])


def _shared(rows: DataFrame) -> DataFrame:
    """The distinct ``rows (shingle, node)`` whose shingle another node has too, found in one pass over sorted rows."""
    return rows.repartition("shingle").sortWithinPartitions("shingle", "node").mapInArrow(_met, "shingle long, node long")


def _picked(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``doc_id`` is among ``ids``, and a few others, without a shuffle of texts."""
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(1 << PICK_BITS))
    marks = ids.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word"))
    marks = marks.agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")).toPandas()
    words_of_bits = np.zeros(1 << (PICK_BITS - 6), np.int64)
    words_of_bits[marks["word"].to_numpy(np.int64)] = marks["bits"].to_numpy(np.int64)
    sent = texts.sparkSession.sparkContext.broadcast(words_of_bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("bit").to_numpy()
            yield batch.select(["text"]).filter(pa.array((sent.value[at >> 6] >> (at & 63)) & 1 == 1))

    return texts.select("text", bit.alias("bit")).mapInArrow(run, "text string")


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        shingles, text = shingle_sets(batch.column("text"))
        _, name = set_names(shingles, text, batch.num_rows)
        part = (shingles >> np.uint64(32)).astype(np.int64) * FRAGMENTS >> 32
        start = np.flatnonzero(np.diff(text * FRAGMENTS + part, prepend=-1))
        lists = pa.ListArray.from_arrays(pa.array(np.append(start, len(text)), pa.int32()), signed(shingles))
        columns = [signed(name[text[start]]), pa.array(part[start], pa.int32()), lists]
        yield pa.RecordBatch.from_arrays(columns, ["node", "fragment", "shingles"])


def _similar(pairs: DataFrame, fragments: DataFrame, sizes: DataFrame) -> DataFrame:
    """Those of ``pairs (a, b)`` that link: overlaps are counted in each fragment and summed."""
    def side(name: str) -> DataFrame:
        return parts.withColumnsRenamed({"part": f"part_{name}", "shingles": f"in_{name}"})

    # One key for set and fragment, so that both sides read one shuffle of the fragments.
    parts = fragments.select(F.xxhash64("node", "fragment").alias("part"), "shingles").repartition("part")
    size_a, size_b = (sizes.select(F.col("node").alias(x), F.col("n_shingles").alias(f"n_{x}")) for x in "ab")
    possible = pairs.join(size_a, "a").join(size_b, "b").where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * PERCENT)
    each = possible.withColumn("fragment", F.explode(F.sequence(F.lit(0), F.lit(FRAGMENTS - 1))))
    return (
        each.withColumns({f"part_{x}": F.xxhash64(x, "fragment") for x in "ab"})
        .join(side("a"), "part_a")
        .join(side("b"), "part_b")
        .select("a", "b", "n_a", "n_b", F.size(F.array_intersect("in_a", "in_b")).alias("common"))
        .groupBy("a", "b", "n_a", "n_b")
        .agg(F.sum("common").alias("common"))
        .where(F.col("common") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("common")) * PERCENT)
        .select("a", "b")
    )


def _linkable(leads: DataFrame, fragments: DataFrame, sizes: DataFrame) -> DataFrame:
    """``shingle, node, n_shingles, largest`` without the sets that can link with none.

    Only shingles that another set has too can be common to a pair. So they bound the size of a partner from above:
    ``largest``. A set whose bound lies below its own smallest partner is dropped.
    """
    shared = _shared(fragments.select(F.explode("shingles").alias("shingle"), "node"))
    known = (
        shared.groupBy("node").agg(F.count("*").alias("n_shared")).join(sizes, "node")
        .withColumn("largest", F.floor(F.col("n_shared") * (100 + PERCENT) / PERCENT) - F.col("n_shingles"))
        .where(F.col("largest") * 100 >= F.col("n_shingles") * PERCENT)
        .select("node", "n_shingles", "largest")
    )
    return leads.join(known, "node")


def _across(leads: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs that share enough leading shingles, lie in different components and have sizes that allow a link."""
    placed = leads.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = stored(placed, "placed")
    each = placed.groupBy("shingle", "component").agg(F.count("*").alias("n"))
    main = each.groupBy("shingle").agg(F.max_by("component", "n").alias("main"), F.count("*").alias("parts")).where("parts > 1")
    mixed = placed.join(main, "shingle")
    few = mixed.where("component != main").select("shingle", *(F.col(c).alias(f"{c}_2") for c in ("node", "component", "n_shingles", "largest")))
    pairs = mixed.join(few, "shingle").where(
        (F.col("component") != F.col("component_2"))
        & ((F.col("component") == F.col("main")) | (F.col("node") < F.col("node_2")))  # each shared shingle once
        & (F.col("n_shingles") <= F.col("largest_2"))
        & (F.col("n_shingles_2") <= F.col("largest"))
    )
    smaller = F.least("n_shingles", "n_shingles_2").alias("smaller")
    pairs = pairs.groupBy(F.least("node", "node_2").alias("a"), F.greatest("node", "node_2").alias("b"), smaller).agg(F.count("*").alias("n"))
    return pairs.where(F.col("n") > F.floor(F.col("smaller") / LEAST_PART)).select("a", "b")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents (doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own included. A null text or one without
    words has no shingles and links with nothing; a text of fewer than five words is one shingle. Repeated rows are in
    one component; among rows with a null id only those linked to another row get a component.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text")
    described = stored(
        texts.mapInArrow(_describe, "doc_id long, n_shingles long, node long, often array<long>, times array<long>"), "shingle_sets"
    )
    often = described.where(F.size("often") > 0).select(F.explode(F.arrays_zip("often", "times")).alias("x"))
    common = often.groupBy("x.often").agg(F.sum("x.times").alias("n")).where(F.col("n") >= F.lit(COMMON_SHARE * described.count()))
    common = np.array([row[0] for row in common.collect()], np.int64).view(np.uint64)
    sets = described.where("n_shingles > 0").groupBy("node", "n_shingles").agg(F.min("doc_id").alias("doc_id"))

    leads = stored(_shared(texts.mapInArrow(_leading(common), "shingle long, node long")), "leading_shingles")
    least_partner = F.ceil(F.col("n_shingles") * PERCENT / 100)
    enough = F.col("n_leads") > F.floor(least_partner / LEAST_PART)
    n_leads = leads.groupBy("node").agg(F.count("*").alias("n_leads"))
    sizes = stored(sets.join(n_leads, "node").where(enough).drop("n_leads"), "sizes")
    fragments = _picked(texts, sizes).mapInArrow(_fragments, "node long, fragment int, shingles array<long>").dropDuplicates(["node", "fragment"])
    fragments = stored(fragments, "fragments")
    leads = stored(_linkable(leads, fragments, sizes.select("node", "n_shingles")), "linkable")

    choice = F.col("shingle").bitwiseAND(HUBS - 1)
    hubs = leads.groupBy("shingle").agg(F.min_by("node", F.xxhash64("node", choice)).alias("hub"))
    starts = leads.join(hubs, "shingle").where("node != hub").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))
    links = stored(_similar(starts.distinct(), fragments, sizes), "links")
    more = stored(_similar(_across(leads, components(links)), fragments, sizes), "links")
    labels = components(links.union(more)) if not more.isEmpty() else components(links)

    named = sets.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "component").select("node", "component_id")
    rows = described.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node"))
    return rows.join(named, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document of the corpus."""
    return near_duplicates(read_documents(spark, data_dir))
