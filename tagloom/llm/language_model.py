"""Log probabilities of whole texts under a model that mixes context predictors bit by bit.

A text is a sequence of words and one end token. First comes whether the next token is known from training: the more
unknown ones the text has had, the likelier is another. A known token falls into one of 4,096 classes by
its hash. The 12 bits of the class are predicted one after another: every predictor has counted,
over all training texts, how often a bit was set after its own hashed context and the bits before
it. Their predictions are combined in the logistic domain by weights that a gate selects (the place of the
bit), and the result is corrected by an adaptive map from predicted to observed probability. Weights and map
are refined online, by training texts only, while the texts of a chunk are scored. Within its class a token
has its share of the class's count. An unknown word is spelt out by a model of its letters. Last, tokens that the text has had
already become likelier, at the cost of all others. So the probabilities of all possible next tokens add up to at most 1.

Token counts cover the whole corpus. They never meet in one place: the words of a chunk of documents are
joined with their totals and brought back to that chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.llm.arrays import Words, mix, signed, slices, words
from tagloom.llm.corpus import read_documents, stored

CHUNK_BYTES = 16_000_000
BITS = 12
CONTEXT_BITS = (0, 6, 8, 8)
TABLE_STARTS = np.cumsum([0, *(1 << (bits + BITS) for bits in CONTEXT_BITS)])
MODEL_TRUST = 3000.0  # best on a validation fold of the training texts
NOVELTY_TRUST = 20  # tokens of a text that weigh as much as the corpus in the share of unknown ones
SPELLING_BITS = 13
SPELLING_SLOTS = 256 << SPELLING_BITS
PIECE = 4096
COMMON_WORDS = 63
END = np.uint64(0x5851F42D4C957F2D)  # stands for the hash of the end token
RATE = 1.0
MAP_CELLS = 33
SLICE_BYTES = 1 << 18


def in_training(doc_id: Column, folds: int = 7, fold: int = 2) -> Column:
    """Rows that the model may learn from; a null id counts as an empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds != fold


def tokens(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all tokens, and where each text's tokens begin."""
    n = len(found.first) - 1
    first = found.first + np.arange(n + 1)
    out = np.full(first[-1], END)
    out[np.arange(len(found.hashes)) + found.text] = found.hashes
    return out, first


def contexts(hashes: np.ndarray, first: np.ndarray, common: np.ndarray) -> list[np.ndarray]:
    """For each token: nothing; the last common word; the last two; the word before. Hashed to a few bits each."""
    n, start = len(hashes), np.repeat(first[:-1], np.diff(first))
    place = np.minimum(np.searchsorted(common, hashes), max(0, len(common) - 1))
    known = np.where(common[place] == hashes, place + 1, 0) if len(common) else np.zeros(n, np.int64)
    at = np.maximum.accumulate(np.where(known > 0, np.arange(n), -1))
    before = np.append(-1, at[:-1])
    last = np.where(before >= start, known[before], 0)
    earlier = np.where(before >= start, last[before], 0)
    word = np.append(np.uint64(0), hashes[:-1]) >> np.uint64(56)
    word[first[:-1]] = 0
    pair = mix((last * 64 + earlier).astype(np.uint64)) >> np.uint64(56)
    return [np.zeros(n, np.int64), last, pair.astype(np.int64), word.astype(np.int64)]


def _nodes(hashes: np.ndarray, bit: int) -> np.ndarray:
    """The bits of each token's class before ``bit``, with a leading one."""
    return ((hashes >> np.uint64(64 - BITS)) >> np.uint64(BITS - bit)).astype(np.int64) + (1 << bit)


def _bits(hashes: np.ndarray, bit: int) -> np.ndarray:
    return (hashes >> np.uint64(63 - bit) & np.uint64(1)).astype(np.int64)


def _letters(found: Words) -> np.ndarray:
    """For each byte, its slot in the spelling table: the three bytes before it in its word, hashed, and the byte itself.

    The byte after a word counts as the word's end, byte 0.
    """
    data = np.zeros(len(found.data) + 1, np.int64)
    data[:-1] = found.data
    data[found.end] = 0
    place = np.full(len(data), 3)
    for back in (2, 1, 0):
        inside = found.start[found.end - found.start >= back] + back
        place[inside] = back
    before = np.zeros(len(data), np.int64)
    for back, factor in ((1, 2531), (2, 509), (3, 31)):
        earlier = np.append(np.zeros(back, np.int64), data[:-back])[: len(data)]
        before += np.where(place >= back, earlier, 0) * factor
    return before % (1 << SPELLING_BITS) * 256 + data


def _spelling_counts(found: Words, chosen: np.ndarray) -> np.ndarray:
    steps = np.zeros(len(found.data) + 2, np.int64)
    steps[found.start[chosen]] += 1
    np.subtract.at(steps, found.end[chosen] + 1, 1)
    return np.bincount(_letters(found)[np.cumsum(steps)[:-1] > 0], minlength=SPELLING_SLOTS)


def _count_words(batches: pa.Table) -> pa.Table:
    """The distinct tokens of a chunk and how often each occurs in training texts."""
    seen, times = [], []
    for batch in slices(batches.to_batches()):
        hashes, first = tokens(words(batch.column("text"), lower=True))
        learns = np.repeat(batch.column("learns").to_numpy(zero_copy_only=False), np.diff(first))
        distinct, which = np.unique(hashes, return_inverse=True)
        seen.append(distinct)
        times.append(np.bincount(which, weights=learns, minlength=len(distinct)))
    distinct, which = np.unique(np.concatenate(seen), return_inverse=True)
    counts = np.bincount(which, weights=np.concatenate(times)).astype(np.int64)
    chunk = pa.array(np.full(len(distinct), batches.column("chunk")[0].as_py()))
    return pa.table([chunk, signed(distinct), pa.array(counts)], ["chunk", "word", "n"])


def _count_classes(common: np.ndarray):
    """Counts of every class after every context, and of letters, as the non-empty pieces of one long table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(TABLE_STARTS[-1] + SPELLING_SLOTS, np.int64)
        for batch in slices(batches):
            found = words(batch.column("text"), lower=True)
            counts[TABLE_STARTS[-1] :] += _spelling_counts(found, np.unique(found.hashes, return_index=True)[1])
            hashes, first = tokens(found)
            own = (hashes >> np.uint64(64 - BITS)).astype(np.int64)
            for context, begin, end in zip(contexts(hashes, first, common), TABLE_STARTS[:-1], TABLE_STARTS[1:], strict=True):
                counts[begin:end] += np.bincount((context << BITS) + own, minlength=end - begin)
        pieces = counts.astype(np.uint32).reshape(-1, PIECE)
        used = np.flatnonzero(pieces.any(axis=1))
        for some in np.array_split(used, max(1, len(used) // 256)):
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array([pieces[i].tobytes() for i in some], pa.binary())], ["piece", "counts"])

    return run


def log_odds(classes: np.ndarray) -> np.ndarray:
    """For each context, a row of class counts becomes a row of log odds of the next bit, one for each run of bits before it."""
    out = np.zeros(classes.shape, np.float32)
    for bit in range(BITS):
        off, on = np.moveaxis(classes.reshape(len(classes), 1 << bit, 2, -1).sum(axis=3), 2, 0)
        out[:, 1 << bit : 2 << bit] = np.log((on + 0.4) / (off + 0.4))
    return out


def _add_pieces(table: pa.Table) -> pa.Table:
    total = np.zeros(PIECE, np.uint64)
    for counts in table.column("counts"):
        total += np.frombuffer(counts.as_buffer(), np.uint32)
    return pa.table([table.column("piece")[:1], pa.array([total.tobytes()], pa.binary())], ["piece", "counts"])


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Mixer:
    """Combines the predictors' log odds, and keeps learning from training texts."""

    def __init__(self, odds: np.ndarray):
        self.odds = odds
        self.weights = np.full((BITS, len(CONTEXT_BITS)), 1.0 / len(CONTEXT_BITS), np.float32)
        self.weights[:, 2] += 0.3
        centre = _squash(np.linspace(-8, 8, MAP_CELLS))
        self.map = np.stack([np.tile(1 - centre, (BITS, 1)), np.tile(centre, (BITS, 1))]) * 64

    def bits(self, hashes: np.ndarray, first: np.ndarray, common: np.ndarray, learns: np.ndarray) -> np.ndarray:
        """The natural log probability of each token's class."""
        out = np.zeros(len(hashes))
        context = [(c << BITS) + start for c, start in zip(contexts(hashes, first, common), TABLE_STARTS[:-1], strict=True)]
        for bit in range(BITS):
            node, value = _nodes(hashes, bit), _bits(hashes, bit)
            inputs = np.stack([self.odds[c + node] for c in context])
            mixed = np.clip(self.weights[bit] @ inputs, -8, 8)
            p = _squash(mixed)
            cell = np.rint((mixed + 8) * (MAP_CELLS - 1) / 16).astype(np.int64)
            refined = self.map[1, bit] / self.map[:, bit].sum(axis=0)
            final = (p + refined[cell]) / 2
            out += np.log(np.where(value == 1, final, 1 - final))
            if learns.any():
                error = (value - p) * learns
                self.weights[bit] += RATE * (inputs @ error) / learns.sum()
                for v in (0, 1):
                    self.map[v, bit] += np.bincount(cell, weights=learns * (value == v), minlength=MAP_CELLS)
        return out


def novelty(new: np.ndarray, first: np.ndarray, share: float) -> np.ndarray:
    """The natural log probability that each token is new, or known, as it is, judged by the tokens of its text before it."""
    before = np.append(0, np.cumsum(new))[:-1]
    start = np.repeat(first[:-1], np.diff(first))
    p = (before - before[start] + NOVELTY_TRUST * share) / (np.arange(len(new)) - start + NOVELTY_TRUST)
    return np.log(np.where(new, p, 1 - p))


def earlier(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token, how often its text has had it before, and how many tokens its text has had before."""
    place = np.arange(len(hashes))
    start = np.repeat(first[:-1], np.diff(first))
    key = mix(hashes + start.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    fresh = np.append(True, key[order[1:]] != key[order[:-1]])[: len(key)]
    times = np.zeros(len(key), np.int64)
    times[order] = place - np.maximum.accumulate(np.where(fresh, place, 0))
    return times, place - start


def _score_chunk(sent, common: np.ndarray, total: int, distinct: int, new_share: float, trust: float):
    def run(texts: pa.Table, known: pa.Table) -> pa.Table:
        odds, class_total, letter_cost = sent.value
        mixer = Mixer(odds)
        word = known.column("word").to_numpy().view(np.uint64)
        order = np.argsort(word)
        word, count = word[order], known.column("total").to_numpy()[order]
        out = []
        for batch in slices(texts.sort_by([("doc_id", "ascending"), ("version", "ascending")]).to_batches(), limit=SLICE_BYTES):
            found = words(batch.column("text"), lower=True)
            hashes, first = tokens(found)
            size = np.diff(first)
            learns = np.repeat(batch.column("learns").to_numpy(zero_copy_only=False).astype(float), size)
            c = count[np.searchsorted(word, hashes)]
            base = np.log10((c + 1) / (total + distinct + 1))
            own = (hashes >> np.uint64(64 - BITS)).astype(np.int64)
            log = np.where(c > 0, mixer.bits(hashes, first, common, learns) + np.log(np.maximum(c, 1) / np.maximum(class_total[own], 1)), 0)
            log += novelty(c == 0, first, new_share)
            spelt = np.append(0.0, np.cumsum(letter_cost[_letters(found)]))
            new = np.flatnonzero(c[np.arange(len(found.hashes)) + found.text] == 0)
            log[new + found.text[new]] += spelt[found.end[new] + 1] - spelt[found.start[new]]
            times, before = earlier(hashes, first)
            with np.errstate(divide="ignore"):
                log = np.logaddexp(np.log(times), np.log(trust) + log) - np.log(before + trust)
            columns = [batch.column("doc_id"), pa.array(~batch.column("learns").to_numpy(zero_copy_only=False)), pa.array(size)]
            columns += [pa.array(np.add.reduceat((c > 0).astype(np.int64), first[:-1])), pa.array(np.full(len(size), total))]
            columns += [pa.array(np.add.reduceat(x, first[:-1])) for x in (base, log / np.log(10))]
            bits = np.add.reduceat(log, first[:-1]) / -np.log(2) / np.maximum(1, pa.compute.binary_length(batch.column("text")).to_numpy())
            out.append(pa.RecordBatch.from_arrays([*columns, pa.array(bits)], [part.split()[0] for part in SCORES.split(", ")]))
        return pa.Table.from_batches(out) if out else pa.table([pa.array([], f.type) for f in EMPTY], EMPTY)

    return run


SCORES = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
)
_KINDS = {"long": pa.int64(), "boolean": pa.bool_(), "double": pa.float64()}
EMPTY = pa.schema([(part.split()[0], _KINDS[part.split()[1]]) for part in SCORES.split(", ")])


def score_texts(documents: DataFrame, chunk_bytes: int = CHUNK_BYTES, trust: float = MODEL_TRUST) -> DataFrame:
    """A row for every row of ``documents (doc_id, text, learns)``: log10 probabilities of its text.

    The model and the unigram ``base_score`` learn from the rows where ``learns`` is true. A null text is empty: it has the
    end token only. ``chunk_bytes`` of text are scored together, and bound what a task holds. ``trust`` is how many tokens of
    a text weigh as much as the model.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "learns").withColumn("version", F.xxhash64("text"))
    chunks = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // chunk_bytes + 1
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "version"), F.lit(chunks)))
    counted = rows.groupBy("chunk").applyInArrow(_count_words, "chunk long, word long, n long")
    everywhere = Window.partitionBy("word")  # at most one row for each chunk
    counted = stored(
        counted.select("chunk", "word", F.sum("n").over(everywhere).alias("total"), (F.col("chunk") == F.min("chunk").over(everywhere)).alias("first")),
        "word_counts",
    )
    once = counted.where("first and total > 0")
    own = F.shiftrightunsigned("word", 64 - BITS)
    classes = once.groupBy(own.alias("class")).agg(F.sum("total"), F.count("*"), F.sum((F.col("total") == 1).cast("long"))).toPandas().to_numpy()
    class_total = np.zeros(1 << BITS)
    class_total[classes[:, 0].astype(int)] = classes[:, 1]
    total, distinct, single = (int(classes[:, i].sum()) for i in (1, 2, 3))
    common = [row[0] for row in once.orderBy(F.desc("total"), "word").limit(COMMON_WORDS).select("word").collect()]
    common = np.sort(np.array(common, np.int64).view(np.uint64))

    pieces = rows.where("learns").select("text").mapInArrow(_count_classes(common), "piece long, counts binary")
    flat = np.zeros((int(TABLE_STARTS[-1]) + SPELLING_SLOTS) // PIECE * PIECE).reshape(-1, PIECE)
    for row in pieces.groupBy("piece").applyInArrow(_add_pieces, "piece long, counts binary").toLocalIterator():
        flat[row[0]] = np.frombuffer(row[1], np.uint64)
    flat = flat.ravel()
    odds = log_odds(flat[: TABLE_STARTS[-1]].reshape(-1, 1 << BITS)).ravel()
    letters = flat[TABLE_STARTS[-1] :].reshape(-1, 256) + 0.01
    letter_cost = np.log(letters / letters.sum(axis=1, keepdims=True)).ravel().astype(np.float32)
    sent = spark.sparkContext.broadcast((odds, class_total, letter_cost))
    new_share = (single + 1) / (total + 2)
    scored = rows.groupBy("chunk").cogroup(counted.select("chunk", "word", "total").groupBy("chunk"))
    return scored.applyInArrow(_score_chunk(sent, common, total, distinct, new_share, trust), SCORES)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is, learnt from six sevenths of the corpus."""
    return score_texts(read_documents(spark, data_dir).select("doc_id", "text", in_training(F.col("doc_id")).alias("learns")))
