"""Corpus operators against brute force, round trips and held-out labels. All texts are made up for these tests."""

import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tagloom.llm import contamination, fingerprints, language_model, near_duplicates, packing, quality, repeats, sharding, token_counts, toxicity
from tagloom.llm.byte_pairs import BytePairEncoder

WORD = r"[^\x20\x09-\x0D]+"
DOCS = "doc_id long, text string, lang string, source string, shard int, version int"


def words(n, seed, vocabulary=400):
    draw = random.Random(seed)
    return [f"w{int(draw.paretovariate(0.7)) % vocabulary}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Texts with exact and near copies, shared passages, repeated rows, odd white space, nulls and empty ones."""
    base, shared = words(300, 1), words(70, 2)
    rows = {1: base, 2: base, 3: base[:150] + ["new"] + base[151:], 4: words(90, 3) + shared + words(30, 4), 5: shared + words(200, 5)}
    rows |= {i: [w if random.Random(i * 1000 + k).random() > 0.02 else f"x{i}{k}" for k, w in enumerate(base)] for i in range(10, 40)}
    rows |= {i: words(i * 3, i) for i in range(50, 90)}
    rows |= {100: ["only", "three", "words"], 101: ["Only", "THREE", "words"], 102: words(30_000, 6)}
    out = [(i, " ".join(w)) for i, w in rows.items()]
    return [*out, (5, " ".join(rows[5])), (200, None), (201, ""), (202, " \n\t"), (203, "é ö　x  y"), (204, "a <|endoftext|> it's  b\n")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", 7, 7) for i, t in texts], DOCS).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_equal_brute_force(docs, none, texts):
    sets = {}
    for i, text in texts:
        w = re.findall(WORD, (text or "").lower())
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in sets):
            break
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(got) == len(texts)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, len(s), group[i]) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(none).count() == 0


def test_repeats_equal_brute_force(docs, none, texts):
    found = {i: re.findall(WORD, text or "") for i, text in texts}
    first = {}
    for i in sorted(found):
        for j in range(len(found[i]) - 49):
            first.setdefault(tuple(found[i][j : j + 50]), i)
    want = set()
    for i, w in found.items():
        kept = [True] * len(w)
        for j in range(len(w) - 49):
            if first[tuple(w[j : j + 50])] < i:
                kept[j : j + 50] = [False] * 50
        digest = hashlib.sha256(" ".join(x for x, k in zip(w, kept, strict=True) if k).encode()).hexdigest()
        want.add((i, len(w), len(w) - sum(kept), digest))
    result = repeats.remove_repeats(docs)
    assert {(r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in result.collect()} == want
    assert repeats.remove_repeats(none).count() == 0


def test_a_passage_in_most_texts_stays_out_of_the_trees(spark, monkeypatch):
    quoted, limit = words(120, 7, 10_000), 100
    found = {i: words(60, 2000 + i, 10_000) + quoted[i % 3 :] + words(60, 3000 + i, 10_000) for i in range(400)}
    first, want = {}, set()
    for i, w in found.items():
        for j in range(len(w) - 49):
            if first.setdefault(tuple(w[j : j + 50]), i) < i:
                want.update((i, k) for k in range(j, j + 50))
    grow = repeats._grow_trees

    def grow_small(rows):
        assert len(rows) <= 5 * limit, f"{len(rows)} suffixes in one group"
        return grow(rows)

    monkeypatch.setattr(repeats, "_grow_trees", grow_small)
    texts = spark.createDataFrame([(i, 0, " ".join(w)) for i, w in found.items()], "doc_id long, version long, text string")
    got = repeats.repeated_stretches(texts, group_suffixes=limit).collect()
    assert {(r.doc_id, k) for r in got for k in range(r.start, r.end)} == want


def test_packing_keeps_every_token_once(docs, none, texts):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode = Tokenizer.from_file(file).encode
    want = Counter()
    for i, text in texts:
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        first = len(ids) % 2048 or 2048
        cuts = [0, *range(first, len(ids) + 1, 2048)]
        want.update((i, a, b - a, zlib.crc32(ids[a:b])) for a, b in zip(cuts, cuts[1:]))
    got = packing.pack_documents(docs, file).collect()
    assert Counter((r.doc_id, r.start, r.length, r.ids_crc32) for r in got) == want
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 2048
    assert packing.pack_documents(none, file).count() == 0


def test_mixed_lengths_fill_all_sequences_but_one():
    draw = random.Random(4)
    lengths = [min(2048, int(draw.paretovariate(0.8) * 100)) for _ in range(3000)]
    assert len(packing.pack(lengths, 2048)) <= -(-sum(lengths) // 2048) + 1


def test_local_search_empties_a_bin():
    lengths = [5, 3, 4, 4, 2, 2]
    bins = packing.local_search(lengths, [[0, 1], [2], [3], [4, 5]], 10)
    assert len(bins) == 2 and sorted(i for items in bins for i in items) == list(range(6))


def test_spliced_token_counts_are_exact(docs, none, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counter = token_counts.PieceCounter(file, chunk=60, overlap=4)
    for _, text in texts:
        assert counter.count(text or "") == len(counter.model.encode(text or ""))
    got = {(r.doc_id, r.n_tokens) for r in token_counts.count_tokens(docs, file).collect()}
    assert got == {(i, len(counter.model.encode(t or ""))) for i, t in texts}
    assert token_counts.count_tokens(none, file).count() == 0


def test_edit_distance_of_signatures():
    def plain(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    draw = np.random.default_rng(1)
    sizes = draw.integers(0, 65, (2, 200))
    codes = draw.integers(0, 4, (2, 200, 64)).astype(np.uint8)
    a, b = (fingerprints.Signatures(codes[k], sizes[k]) for k in (0, 1))
    want = [plain(codes[0, i, : sizes[0, i]], codes[1, i, : sizes[1, i]]) for i in range(200)]
    assert fingerprints.edit_distance(a, b).tolist() == want


def test_fingerprints_meet_the_next_document(docs, none, texts):
    got = fingerprints.fingerprint_edits(docs).collect()
    assert len(got) == len(texts)
    order = sorted({i: t or "" for i, t in texts}.items(), reverse=True)
    following = {i: order[(k + 1) % len(order)][1] for k, (i, _) in enumerate(order)}
    for r in got:
        text = dict(order)[r.doc_id]
        part = len(text) // 3
        if r.doc_id != 5:  # repeated rows follow each other
            assert r.edited_sha256 == hashlib.sha256((text[: len(text) - part] + following[r.doc_id][:part]).encode()).hexdigest()
    prints = {r.doc_id: r.fingerprint for r in got}
    assert prints[1] == prints[2] != prints[4]
    assert fingerprints.fingerprint_edits(none).count() == 0


def test_shards_are_even_and_stable():
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.claim_slots(names, 1009), sharding.claim_slots(names[:-1], 1009)
    counts = Counter(before)
    assert max(counts.values()) - min(counts.values()) <= 1
    moved = sum(a != b for a, b in zip(before, after, strict=True) if a != 9)
    assert moved < 0.2 * 1009


def test_placing_replaces_clashing_columns(docs, texts):
    placed = sharding.place(docs, ["doc_id"], ["a", "b"], 101)
    assert placed.count() == len(texts) and {r.shard for r in placed.collect()} == {"a", "b"}


def test_benchmark_passages_with_edits(spark, docs, none):
    item = "The quick brown fox jumps over the lazy dog while seven wizards quietly brew a bitter potion of thyme and rue."
    edited = item.replace("quick", "quack").replace("seven ", "sevn ")
    rows = [(1, f"before {item} after"), (2, f"x {edited.upper()}"), (3, item[:40]), (4, None), (5, item.replace(" ", "\n"))]
    found = contamination.benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(9, item), (8, None), (7, "a")], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found.collect()) == [(1, 9, 0), (2, 9, 2), (5, 9, 0)]
    assert contamination.benchmark_passages(docs, none.selectExpr("doc_id item_id", "text")).count() == 0


def test_benchmark_passages_at_the_start_of_a_text(spark):
    item = "The quick brown fox jumps over the lazy dog while seven wizards quietly brew a bitter potion of thyme and rue."
    # Damaged on purpose for this test: letters are missing near the start or the end.
    texts = [item, item[1:], item[:9] + item[10:], item[3:], item[:40] + item[41:], item[:-1], item[1:] + " and more", item[20:]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = contamination.benchmark_passages(rows, spark.createDataFrame([(9, item)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.edits, r.near_byte) for r in found) == [(0, 0, 0), (1, 1, 0), (2, 1, 0), (3, 3, 0), (4, 1, 0), (5, 1, 0), (6, 1, 0)]


def fewest_edits(passage, text):
    """Edit distance of ``passage`` to the part of ``text`` that is nearest to it."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(passage):
        new = [i + 1]
        for j, other in enumerate(text):
            new.append(min(row[j] + (letter != other), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def test_benchmark_passages_equal_plain_alignment():
    draw = random.Random(5)
    items = [
        "name the capital of each country: france ____________ peru ____________ chad",
        "_" * 60,
        "true or false? " * 5,
        " ".join(words(20, 8)) + " end",
        "which of the following is the largest planet of the solar system",
    ]
    texts = ["_" * 300, "true or false? " * 20, "which of the following " * 12, "", "short"]
    for n in range(60):  # Damaged on purpose for this test: letters are lost, changed and added.
        letters = list(items[n % 5])
        for _ in range(draw.randrange(8)):
            at = draw.randrange(len(letters))
            letters[at : at + 1] = draw.choice([[], ["z"], [letters[at], "q"]])
        texts.append(draw.choice(["", "before it ", "_" * 30]) + "".join(letters) + draw.choice(["", " and after", "_" * 20]))
    passages = contamination.Passages.of(list(enumerate(items)))
    got = {(t, i): edits for t, i, edits, _ in contamination.find_passages(pa.array(texts), passages)}
    want = {(t, i): fewest_edits(item, text) for t, text in enumerate(texts) for i, item in enumerate(items)}
    assert got == {key: edits for key, edits in want.items() if edits <= passages.edits[key[1]]}


def test_a_very_long_repetitive_text_is_searched_in_bounded_memory():
    items = [(i, f"question {i}: the answer is " + "_" * (20 + 10 * i) + f" because of reason {i}") for i in range(20)]
    text = "_" * 1_000_000 + items[3][1]
    tracemalloc.start()
    found = contamination.find_passages(pa.array([text]), contamination.Passages.of(items))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [(i, edits) for _, i, edits, _ in found if i == 3] == [(3, 0)]
    assert peak < 400_000_000


def labelled(spark):
    """300 texts; those with a word of abuse are toxic, and shouted ones are poor."""
    draw, rows = random.Random(3), []
    for i in range(300):
        text = words(60, 1000 + i)
        toxic, poor = i % 5 == 0, i % 7 == 0
        if toxic:
            text[draw.randrange(60)] = draw.choice(["scoundrel", "scoundrels"])
        rows.append((i, " ".join(text).upper() if poor else " ".join(text), int(toxic), int(not poor), f"s{i % 3}", "en"))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int, site string, section string")


def test_toxicity_and_quality_of_held_out_texts(spark, docs, none):
    rows = labelled(spark)
    known = rows.where("doc_id < 200")
    index = toxicity.learn(rows, known)
    scores = toxicity.score_toxicity(rows, index).join(rows, "doc_id").where("doc_id >= 200")
    assert scores.where("predicted != toxic").count() == 0
    assert toxicity.score_toxicity(docs, index).where("score not between 0 and 1 or score is null").count() == 0
    empty = toxicity.learn(rows, known.limit(0))
    assert {r.score for r in toxicity.score_toxicity(rows, empty).collect()} == {0.0}
    scores = quality.score_quality(rows, known).join(rows, "doc_id").where("doc_id >= 200")
    assert scores.where("predicted != quality").count() <= 2


def test_nearest_examples_are_exact():
    draw = np.random.default_rng(2)
    weights = draw.random((700, 12)) * (draw.random((700, 12)) < 0.3)
    weights = weights[weights.any(axis=1)]
    weights /= np.linalg.norm(weights, axis=1, keepdims=True)
    n = len(weights)
    index = toxicity.build_index(np.arange(12, dtype=np.uint64), np.ones(12), *np.nonzero(weights), weights[weights > 0], np.zeros(n), np.arange(n), 0.1)
    queries = draw.random((30, 12)) * (draw.random((30, 12)).argsort(axis=1) < 3)
    rows, cosines = index.nearest(queries)
    for query, found, near in zip(queries, rows, cosines, strict=True):
        assert np.allclose(near, np.sort(weights @ query)[::-1][: toxicity.NEIGHBOURS])
        assert np.allclose(near, weights[found] @ query)


def test_unigram_base_and_better_model(docs, none, texts):
    from pyspark.sql import functions as F

    rows = docs.withColumn("learns", language_model.in_training(F.col("doc_id")))
    learnt, found = Counter(), []
    for i, text in texts:
        tokens = [*re.findall(WORD, (text or "").lower()), None]
        found.append((i, tokens))
        if zlib.crc32(str(i).encode()) % 7 != 2:
            learnt.update(tokens)
    n, v = sum(learnt.values()), len(learnt)
    want = {i: (len(t), sum(learnt[w] > 0 for w in t), sum(math.log10((learnt[w] + 1) / (n + v + 1)) for w in t)) for i, t in found}
    got = language_model.score_texts(rows, chunk_bytes=100_000).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_tokens, r.n_known, r.train_tokens) == (*want[r.doc_id][:2], n)
        assert r.base_score == pytest.approx(want[r.doc_id][2]) and r.score < 0
    assert language_model.score_texts(none.withColumn("learns", F.lit(True))).count() == 0


def test_pipeline_decides_by_row_where_ids_are_missing_or_repeated(spark, scratch):
    leak = " ".join(words(30, 20, 10_000))
    a, b, c, d, e, f = (" ".join(words(80, 30 + i, 10_000)) for i in range(6))
    rows = [(None, a), (None, a), (3, a), (5, b), (5, f"{c} {leak}"), (7, d), (7, d), (None, f"{leak} {e}"), (None, f)]
    documents = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(3, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, scratch), name.replace(" ", "_"))
    left = Counter((r.doc_id, r.text) for r in docs.collect())
    assert left == Counter([(3, a), (5, b), (7, d), (None, f)])


def test_probabilities_of_all_short_texts_add_up_to_at_most_one(spark):
    draw = random.Random(4)
    known, new = "abcdefgh", "ijklmnopqrstuvwxyz"
    learnt = [(1000 + i, " ".join(draw.choice(known) for _ in range(draw.randrange(4))), True) for i in range(300)]
    every = ["", *known, *new, *(f"{a} {b}" for a in known + new for b in known + new)]
    rows = spark.createDataFrame([*((i, t, False) for i, t in enumerate(every)), *learnt], "doc_id long, text string, learns boolean")
    total = sum(10**r.score for r in language_model.score_texts(rows).where("held_out").collect())
    assert 0.3 < total <= 1


def test_known_strings_take_little_memory():
    # The words are made up for the test.
    encoder = BytePairEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [" ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676 % 26)}{chr(97 + i // 17576)}" for i in range(at, at + 10_000)) for at in range(0, 100_000, 10_000)]
    encoder.encode(pa.array(["first"]))
    tracemalloc.start()
    for text in texts:
        ids = encoder.encode(pa.array([text]))[0]
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 100 * 100_000


def test_uses_of_terms_are_added_up_over_many_slices():
    # Made-up texts of a slice and more each; every second one is marked toxic.
    text = "same made-up words " * 60_000
    batch = pa.RecordBatch.from_pydict({"text": [text] * 4 + [None], "toxic": pa.array([1, 0, 1, None, 1], pa.int32())})
    found = pa.Table.from_batches(toxicity.count_uses(iter([batch]))).to_pylist()
    assert len({r["term"] for r in found}) == len(found) > 3
    assert {(r["df"], r["a"]) for r in found} == {(4, 2)}
