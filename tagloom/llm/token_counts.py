"""Token counts of whole documents, for cost and context-length planning.

A text of usual length is encoded at once. A huge one is encoded in overlapping
chunks: where two neighbouring chunks overlap, both encodings are searched for a
common token boundary that no piece of the vocabulary can cross, and the counts
are spliced there. If the overlap has no such place, it is widened, up to the
whole text. So memory stays bounded by the chunk, and the count is exactly that of
encoding the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.arrays import slices
from tagloom.llm.corpus import read_documents

CHUNK_CHARS = 100_000
OVERLAP_CHARS = 400
CONTEXT_TOKENS = 4096
SPACE = "▁"


class PieceCounter:
    """Counts a SentencePiece model's tokens, without begin and end tokens."""

    def __init__(self, model_file: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        self.chunk, self.overlap = chunk, overlap
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        # If no piece has a space after another character, none crosses the start of a run of spaces.
        self.can_splice = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)

    def count(self, text: str) -> int:
        if len(text) <= self.chunk or not self.can_splice:
            return len(self.model.encode(text))
        return self._spliced(text)

    def _starts(self, text: str, begin: int, end: int) -> list[int]:
        """Where the tokens of text[begin:end] start, as places in the whole text."""
        return [begin + at for at, _ in self.model.encode(text[begin:end], return_type="offset_mapping")["offsets"]]

    def _spliced(self, text: str) -> int:
        total, cut, begin, end = 0, 0, 0, self.chunk
        here = self._starts(text, begin, end)
        while end < len(text):
            overlap = self.overlap
            while True:
                after = max(cut, end - overlap)
                to = min(len(text), after + self.chunk + overlap)
                there = self._starts(text, after, to)
                ours, theirs = set(here), set(there)
                splice = next(
                    (
                        at
                        for at in range(end - 1, max(after, cut), -1)
                        if text[at] == " " and text[at - 1] != " " and text[at - 1] != SPACE and at in ours and at in theirs
                    ),
                    None,
                )
                if splice is not None:
                    break
                overlap *= 2
                if after == cut:  # no place to splice since the last one: the chunk itself must grow
                    end = min(len(text), end + overlap)
                    here = self._starts(text, begin, end)
                    if end == len(text):
                        return total + sum(at >= cut for at in here)
            total += sum(cut <= at < splice for at in here)
            cut, begin, end, here = splice, after, to, there
        return total + sum(at >= cut for at in here)


@lru_cache(maxsize=4)
def piece_counter(model_file: str) -> PieceCounter:
    return PieceCounter(model_file)


def count_tokens(documents: DataFrame, model_file: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row of ``documents (doc_id, text)``.

    A null text counts as empty; repeated rows are counted each; further columns are ignored.
    ``model_file`` must be readable under that path on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(model_file)
        for batch in slices(batches):
            texts = batch.column("text").fill_null("").to_pylist()
            counts = pa.array([counter.count(text) for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(text.encode()) for text in texts], pa.int64()), counts],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    rows = documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return rows.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Which documents fit a 4,096-token context, counted with the 32k-piece model."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_documents(spark, data_dir), os.path.join(folder, "piece_bpe_32k.model"))
