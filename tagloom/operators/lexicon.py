"""Cutting Chinese review text into words of a lexicon.

Every stretch of Han characters is looked up once, whatever number of reviews hold it: all its pieces
that could be words are joined to the lexicon, which may be of any size. Among the ways to cover the
stretch with the words found, the cheapest is chosen.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.shipping import ship_by_value
from tagloom.functions.text import HAN_RUN, TEXT_RUNS
from tagloom.sources.store import stored

ship_by_value(__name__)

UNLISTED_COST = 2000  # of a character that is in no chosen word


def cheapest_cut(text: str, costs: dict[tuple[int, int], int]) -> list[tuple[int, int]]:
    """Start and length of the words that cover ``text`` at the lowest total cost.

    ``costs`` holds the listed words by start and length. Among equally cheap ways, the one whose first
    differing word is longer is chosen. Unlisted characters side by side make up one word.
    """
    lengths: list[list[int]] = [[] for _ in text]
    for start, length in costs:
        lengths[start].append(length)
    total, chosen = [0] * (len(text) + 1), [(1, False)] * len(text)
    for at in reversed(range(len(text))):
        ways = [(costs[at, n] + total[at + n], -n, True) for n in lengths[at]]
        if (at, 1) not in costs:
            ways.append((UNLISTED_COST + total[at + 1], -1, False))
        total[at], n, listed = min(ways)
        chosen[at] = -n, listed
    words, at, joins = [], 0, False
    while at < len(text):
        n, listed = chosen[at]
        if joins and not listed:
            words[-1] = (words[-1][0], words[-1][1] + n)
        else:
            words.append((at, n))
        at, joins = at + n, not listed
    return words


def search_words(text: str, costs: dict[tuple[int, int], int]) -> list[str]:
    """The words of a stretch of Han characters, each long one after the shorter listed words inside it."""
    found = []
    for start, length in cheapest_cut(text, costs):
        for inner in (2, 3):
            if length > inner:
                found += [text[i : i + inner] for i in range(start, start + length - inner + 1) if (i, inner) in costs]
        if length > 1:
            found.append(text[start : start + length])
    return found


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        costs = [{(w["start"], w["length"]): w["cost"] for w in words} for words in batch["listed"]]
        yield pd.DataFrame({"run": batch["run"], "words": [search_words(text, found) for text, found in zip(batch["run"], costs)]})


def cut_runs(runs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``run, words`` for every distinct stretch of Han characters in ``runs (run)``."""
    runs = stored(runs.select("run").distinct(), "han_runs")
    longest = lexicon.agg(F.max(F.char_length("word"))).first()[0] or 0
    pieces = runs.select("run", F.explode(F.expr("sequence(1, char_length(run))")).alias("start"))
    pieces = pieces.select("run", "start", F.explode(F.expr(f"sequence(1, least({max(longest, 1)}, char_length(run) - start + 1))")).alias("length"))
    pieces = pieces.withColumn("word", F.expr("substring(run, start, length)"))
    word = F.struct((F.col("start") - 1).alias("start"), "length", F.col("cost").cast("long").alias("cost"))
    listed = pieces.join(lexicon.select("word", "cost"), "word").groupBy("run").agg(F.collect_list(word).alias("listed"))
    nothing = F.expr("cast(array() as array<struct<start: int, length: int, cost: bigint>>)")
    found = runs.join(listed, "run", "left").select("run", F.coalesce("listed", nothing).alias("listed"))
    return found.mapInPandas(_cut, "run string, words array<string>")


def dictionary_words(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``tokens`` of every distinct review: Han text cut into words of ``lexicon (word, cost)``, other words lower-cased.

    Tokens keep the order of the text and repeat as it does; those of one character are dropped. A
    NULL or blank text has none.
    """
    columns = ["user_id", "item_id", "content"]
    reviews = stored(reviews.select(*columns).distinct().withColumn("review", F.monotonically_increasing_id()), "reviews")
    runs = reviews.select("review", F.posexplode(F.regexp_extract_all(F.coalesce("content", F.lit("")), F.lit(TEXT_RUNS), 1)).alias("place", "run"))
    is_han = F.col("run").rlike(HAN_RUN)
    plain = runs.where(~is_han & (F.char_length("run") > 1)).select("review", "place", F.array(F.lower("run")).alias("words"))
    han = runs.where(is_han & (F.char_length("run") > 1))
    words = plain.unionByName(han.join(cut_runs(han, lexicon), "run").select("review", "place", "words"))
    tokens = words.groupBy("review").agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("place", "words"))), lambda w: w["words"])).alias("tokens"))
    found = reviews.join(tokens, "review", "left")
    return found.select(*columns, F.coalesce("tokens", F.array().cast("array<string>")).alias("tokens"))
