"""Token ids of many texts at once for byte-level BPE vocabularies.

Such a tokenizer splits a text into short strings (a word with the space before
it, a run of digits, of signs or of white space) and encodes each by itself. So
equal strings always get equal ids: here all texts of a slice are split in one
NumPy pass, every distinct string is encoded once by the tokenizer, and the ids
are put together from the results.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa

from tagloom.llm.arrays import PowerSums, utf8

KEPT_STRINGS = 1_000_000
ENCODED_AT_ONCE = 10_000  # the tokenizer's results take far more memory than the ids

SPACE, LETTER, NUMBER, OTHER = range(4)
# The code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

_SUMS = PowerSums(0xA0761D6478BD642F)


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    first = (unicodedata.category(chr(i))[0] for i in range(sys.maxunicode + 1))
    kinds = np.fromiter(({"L": LETTER, "N": NUMBER}.get(c, OTHER) for c in first), np.uint8, sys.maxunicode + 1)
    kinds[WHITE_SPACE] = SPACE
    return kinds


def string_starts(points: np.ndarray, text_start: np.ndarray) -> np.ndarray:
    """Where the strings begin that are encoded by themselves.

    ``points`` are the code points of all texts; ``text_start`` marks the first of each text, and the place after the last.
    """
    kind = character_kinds()[points]
    white = kind == SPACE
    start = text_start[:-1].copy()
    start[1:] |= kind[1:] != kind[:-1]
    # A plain space joins what follows; so the last white-space character of a run stands apart from the run.
    before_text = white[:-1] & ~white[1:] & ~text_start[1:-1]
    start[1:] &= ~(before_text & (points[:-1] == 0x20))
    start[:-1] |= before_text
    # English contractions: 's 't 'm 'd and 're 've 'll, where the apostrophe begins a string.
    for at in np.flatnonzero(start & (points == 0x27)):
        stop = at + 1
        while stop < min(at + 3, len(points)) and not text_start[stop]:
            stop += 1
        after = "".join(map(chr, points[at + 1 : stop]))
        length = 1 if after[:1] in tuple("stmd") else 2 if after in ("re", "ve", "ll") else 0
        if length:
            start[at + 1] = False
            if at + 1 + length < len(points):
                start[at + 1 + length] = True
    return np.flatnonzero(start)


class BytePairEncoder:
    """Encodes as ``Tokenizer.encode(text, add_special_tokens=False)`` does."""

    def __init__(self, tokenizer_file: str, kept: int = KEPT_STRINGS):
        from tokenizers import Tokenizer

        self.tokenizer, self.kept = Tokenizer.from_file(tokenizer_file), kept
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        # Hashes of the known strings in ascending order, and the number of each; string i has ids[start[i] : start[i + 1]].
        self.known, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.start = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, hashes: np.ndarray, strings: Iterator[str]) -> None:
        """Encode new strings, whose ``hashes`` ascend."""
        ids, sizes = [self.ids], []
        while some := list(islice(strings, ENCODED_AT_ONCE)):
            found = [x.ids for x in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
        self.ids = np.concatenate(ids)
        at = np.searchsorted(self.known, hashes)
        self.number = np.insert(self.number, at, np.arange(len(self.known), len(self.known) + len(hashes)))
        self.known = np.insert(self.known, at, hashes)
        self.start = np.concatenate([self.start, self.start[-1] + np.cumsum(np.concatenate(sizes))])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a null is an empty text."""
        data, offsets = utf8(texts)
        if not len(data):
            return [np.zeros(0, np.uint32)] * len(texts)
        whole = data.tobytes().decode()
        points = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        lead = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]  # offsets in code points
        text_start = np.zeros(len(points) + 1, bool)
        text_start[lead] = True
        begin = string_starts(points, text_start)
        sums = _SUMS.sums((points.astype(np.uint64) + np.uint64(1)) * np.uint64(0xE7037ED1A0B428DB))
        end = np.append(begin[1:], len(points))
        distinct, at, which = np.unique(_SUMS.between(sums, begin, end), return_index=True, return_inverse=True)
        if len(self.known) > self.kept:
            self._forget()
        place = np.searchsorted(self.known, distinct)
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[place] != distinct) if len(self.known) else np.arange(len(distinct))
        if len(new):
            first = at[new]
            self._learn(distinct[new], (whole[a:b] for a, b in zip(begin[first].tolist(), end[first].tolist(), strict=True)))
        numbers = self.number[np.searchsorted(self.known, distinct)][which]
        size = self.start[numbers + 1] - self.start[numbers]
        before = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(self.start[numbers] - before[:-1], size) + np.arange(before[-1])]
        cut = before[np.searchsorted(begin, lead)]
        out = [ids[a:b] for a, b in zip(cut[:-1], cut[1:], strict=True)]
        if any(special in whole for special in self.special):
            for i, (a, b) in enumerate(zip(lead[:-1], lead[1:], strict=True)):
                if any(special in whole[a:b] for special in self.special):
                    out[i] = np.array(self.tokenizer.encode(whole[a:b], add_special_tokens=False).ids, np.uint32)
        return out


@lru_cache(maxsize=4)
def byte_pair_encoder(tokenizer_file: str) -> BytePairEncoder:
    return BytePairEncoder(tokenizer_file)
