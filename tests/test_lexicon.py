"""Cutting Chinese text into lexicon words, against a version that tries every cut. All texts and words are made up."""

import itertools
import random

import pytest

from tagloom.operators.lexicon import UNLISTED_COST, dictionary_words, search_words

REVIEWS = "user_id string, item_id string, content string"


def plain_words(text, costs):
    """Try every way to cut a short text."""
    def ways(at):
        if at == len(text):
            yield ()
        for n in range(1, len(text) - at + 1):
            if n == 1 or text[at : at + n] in costs:
                for rest in ways(at + n):
                    yield (n, *rest)

    def price(way):
        ends = list(itertools.accumulate(way))
        return sum(costs.get(text[end - n : end], UNLISTED_COST) for n, end in zip(way, ends))

    best = min(ways(0), key=lambda way: (price(way), [-n for n in way]))
    pieces, at = [], 0
    for n in best:
        piece = text[at : at + n]
        if pieces and piece not in costs and pieces[-1][1]:
            pieces[-1] = (pieces[-1][0] + piece, True)
        else:
            pieces.append((piece, piece not in costs))
        at += n
    found = []
    for word, _ in pieces:
        for k in (2, 3):
            if len(word) > k:
                found += [word[i : i + k] for i in range(len(word) - k + 1) if word[i : i + k] in costs]
        found += [word] if len(word) > 1 else []
    return found


def test_cuts_are_the_cheapest():
    draw = random.Random(1)
    for _ in range(400):
        letters = "安装师傅好的"[: draw.randrange(2, 7)]
        words = {"".join(draw.choices(letters, k=draw.choice([1, 2, 2, 3, 4]))): draw.choice([500, 900, 1800, 3600, 5000]) for _ in range(8)}
        text = "".join(draw.choices(letters, k=draw.randrange(1, 9)))
        costs = {(i, n): words[text[i : i + n]] for i in range(len(text)) for n in range(1, 5) if i + n <= len(text) and text[i : i + n] in words}
        assert search_words(text, costs) == plain_words(text, words), (text, words)


@pytest.mark.parametrize("broadcast", ["10MB", "-1"])
def test_reviews_are_cut_into_words(spark, broadcast):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)  # -1: a lexicon too large to send to every task
    try:
        lexicon = spark.createDataFrame([("安装", 900), ("师傅", 900), ("安装师傅", 900), ("好", 300)], "word string, cost int")
        rows = [("u", "1", "安装师傅OK"), ("u", "2", "师傅很慢很慢, 师傅!a 好"), ("u", "3", None), ("u", "4", " "), ("u", "1", "安装师傅OK"), ("v", "1", "安装师傅OK" * 500)]
        found = dictionary_words(spark.createDataFrame(rows, REVIEWS), lexicon)
        assert found.columns == ["user_id", "item_id", "content", "tokens"]
        got = {(r.user_id, r.item_id): r.tokens for r in found.collect()}
        assert got == {
            ("u", "1"): ["安装", "师傅", "安装师傅", "ok"],
            ("u", "2"): ["师傅", "很慢很慢", "师傅"],
            ("u", "3"): [],
            ("u", "4"): [],
            ("v", "1"): ["安装", "师傅", "安装师傅", "ok"] * 500,
        }
        assert {len(r.tokens) for r in dictionary_words(spark.createDataFrame(rows, REVIEWS), lexicon.limit(0)).collect()} == {0, 2, 1000}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
