"""Packing of tokenized documents into training sequences of a fixed length.

Documents are tokenized once, each ended by a separator; only those longer than a
sequence are cut, and only the first piece of a cut document may be shorter than a
sequence. The pieces are then dealt at random into groups of bounded size, so each
task packs one group by itself and a group leaves at most about one sequence that
is not full. Within a group, pieces are first placed by best fit, longest first.
Then a local search moves pieces between underfull sequences: it moves one, or
exchanges one for one or two for one, whenever that raises the sum of squared fills,
until the emptiest sequences have been emptied or no exchange helps.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.arrays import slices
from tagloom.llm.byte_pairs import byte_pair_encoder
from tagloom.llm.corpus import read_documents, stored

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
SLICE_BYTES = 1 << 19  # larger slices repeat fewer strings, but take more memory
GROUP_PIECES = 20_000
SEARCH_ROUNDS = 200
EMPTIEST = 4  # sequences that a round tries to empty, one after another

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Place each item, longest first, into the bin that it fills most. Returns the items of each bin."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room r
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fitting = rooms >> lengths[item]
        if fitting:
            room = lengths[item] + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(bins)
            bins.append([])
        bins[at].append(item)
        room -= lengths[item]
        by_room[room].append(at)
        rooms |= 1 << room
    return bins


def _better(lengths: list[int], low: list[int], high: list[int], room: int) -> tuple[list[int], list[int]] | None:
    """Items to give from ``low`` to ``high`` and to take back, so that ``high`` gains most within its room."""
    best, gain = None, 0
    back = [((), 0), *(((j,), lengths[j]) for j in high)]
    back += [((i, j), lengths[i] + lengths[j]) for n, i in enumerate(high) for j in high[n + 1 :]]
    for i in low:
        for given, size in back:
            if gain < lengths[i] - size <= room:
                best, gain = ([i], list(given)), lengths[i] - size
    for n, i in enumerate(low):
        for j in low[n + 1 :]:
            for given, size in back[: 1 + len(high)]:
                if gain < lengths[i] + lengths[j] - size <= room:
                    best, gain = ([i, j], list(given)), lengths[i] + lengths[j] - size
    return best


def local_search(lengths: list[int], bins: list[list[int]], capacity: int, rounds: int = SEARCH_ROUNDS) -> list[list[int]]:
    """Empty the emptiest bins into the others by moves and exchanges that raise the sum of squared fills."""
    least = -(-sum(lengths) // capacity)
    fill = [sum(lengths[i] for i in items) for items in bins]
    for _ in range(rounds):
        open_bins = sorted((b for b in range(len(bins)) if 0 < fill[b] < capacity), key=fill.__getitem__)
        if sum(f > 0 for f in fill) <= least or len(open_bins) < 2:
            break
        changed = False
        for place, low in enumerate(open_bins[:EMPTIEST]):
            for high in reversed(open_bins[place + 1 :]):
                found = _better(lengths, bins[low], bins[high], capacity - fill[high])
                if found:
                    give, take = found
                    bins[low] = [i for i in bins[low] if i not in give] + take
                    bins[high] = [i for i in bins[high] if i not in take] + give
                    moved = sum(lengths[i] for i in give) - sum(lengths[i] for i in take)
                    fill[low], fill[high], changed = fill[low] - moved, fill[high] + moved, True
                if not fill[low]:
                    break
            if changed:
                break
        if not changed:
            break
    return [items for items in bins if items]


def pack(lengths: list[int], capacity: int) -> list[list[int]]:
    return local_search(lengths, best_fit(lengths, capacity), capacity)


def tokenized_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of every document: place, length and checksum of their ids.

    A null text is an empty document, which is the separator alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pair_encoder(tokenizer_file)
        for batch in slices(batches, limit=SLICE_BYTES):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text")), strict=True):
                ids = np.append(ids, SEPARATOR).astype("<u4")
                first = len(ids) % capacity or capacity
                cuts = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end])))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(run, PIECES)


def pack_documents(
    documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """One row per piece of ``documents (doc_id, text)``, with its sequence and its place there.

    Every row of the input is packed, repeated rows and empty texts too; sequences have no gaps from offset 0.
    No documents give no rows. ``group_pieces`` bounds what one task packs.
    """
    pieces = stored(tokenized_pieces(documents, tokenizer_file, capacity), "pieces")
    groups = max(1, -(-pieces.count() // group_pieces))

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        lengths = rows["length"].tolist()
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for number, items in enumerate(pack(lengths, capacity)):
            at = 0
            for item in items:
                sequence[item], offset[item] = (key[0] << 32) + number, at
                at += lengths[item]
        return rows.drop(columns="pack_group").assign(sequence_id=sequence, offset=offset)

    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInPandas(run, f"{PIECES}, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The corpus as 2,048-token training sequences of the 50k byte-level vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"))
