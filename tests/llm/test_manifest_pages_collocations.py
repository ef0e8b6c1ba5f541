"""The manifest, page texts and collocations against plain versions of the same rules. All texts and pages are made up."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tagloom.llm import collocations, manifest, page_text


@pytest.fixture()
def shipped(monkeypatch):
    """Send these modules' functions to the tasks with the sizes that a test sets."""
    modules = [collocations, manifest]
    for module in modules:
        cloudpickle.register_pickle_by_value(module)
    yield monkeypatch
    for module in modules:
        cloudpickle.unregister_pickle_by_value(module)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The root of a tree and the path of each leaf, level by level."""
    paths, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for path, i in zip(paths, at):
            run, k = leaves[i // 16 * 16 : i // 16 * 16 + 16], i % 16
            path.append(("".join(run[:k]), "".join(run[k + 1 :])))
        at = [i // 16 for i in at]
        leaves = [sha("".join(leaves[i : i + 16])) for i in range(0, len(leaves), 16)]
    return leaves[0], paths


@pytest.mark.parametrize("block_height", [1, 3])
def test_manifest_equals_plain_trees(spark, shipped, block_height):
    shipped.setattr(manifest, "BLOCK_HEIGHT", block_height)
    shipped.setattr(manifest, "BLOCK", 16**block_height)
    sizes = {None: 2, "": 1, "a": 300, "b=/é": 16, "c": 17, **{f"s{i:02}": 1 for i in range(20)}}
    rows = [(i, source) for source, n in sizes.items() for i in range(n)]
    rows += [(None, "a"), (5, "a"), (5, "a")]
    random.Random(1).shuffle(rows)
    leaves = [(i, source, sha(f"{i} {source}"), "clashing") for i, source in rows]
    found = manifest.merkle_manifest(spark.createDataFrame(leaves, "doc_id long, source string, leaf string, root string").repartition(7))
    got = [(r.doc_id, r.source, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in found.collect()]
    sources = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((r for r in leaves if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0))
        trees.append((own, *plain_tree([r[2] for r in own])))
    root, tops = plain_tree([subroot for _, subroot, _ in trees])
    want = [(r[0], r[1], subroot, root, tuple(path + top)) for (own, subroot, paths), top in zip(trees, tops) for r, path in zip(own, paths)]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_proofs_show_tampering(spark):
    docs = spark.createDataFrame([(i, "s", f"Text {i}" if i else None) for i in range(40)], "doc_id long, source string, text string")
    found = manifest.merkle_manifest(docs.withColumn("leaf", manifest.digest_of("doc_id", "text")))
    changed = F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text"))
    checked = found.withColumn("genuine", manifest.folded(manifest.digest_of("doc_id", changed), "proof") == F.col("root"))
    assert {r.doc_id for r in checked.where("not genuine").collect()} == set(range(3, 40, 3))
    assert manifest.merkle_manifest(docs.limit(0).withColumn("leaf", F.lit("x"))).count() == 0
    row = spark.createDataFrame([(7, None, "é")], "a int, b string, c string")
    assert row.select(manifest.digest_of("a", "b", "c")).first()[0] == sha("1:7-2:é")


ARTICLE = """<article class="post has-sidebar"><header><h1>A &amp; B</h1></header><p>One
 <b>two</b>&nbsp;three<br>four<p>five<ul><li>six<li>seven</ul>
 <div class="share-box">Share</div><aside>See also</aside><!-- <p>no</p> --><script>if (a < b) "</p>"</script>
 <section id="comments"><article><p>Great post!</p></article></section></article>"""


def test_parts_of_a_page():
    page = f"""<!doctype html><html><head><title>T</title><style>p{{}}</style></head><body class="menu-open"><header>Site</header>
    <nav><a href=x>Home</a></nav><div class='ad'>Buy</div>{ARTICLE}<form>Search <input></form><footer>(c)"""
    assert page_text.read_page(page).text() == "A & B\nOne two three four\nfive\nsix\nseven"
    assert page_text.read_page("plain &lt;text&gt; <3 \n and <i>so</i>on").text() == "plain <text> <3 and soon"
    assert page_text.read_page('<p hidden>a</p><p style="display: none">b</p><div role="dialog">c</div><p title="a > b">d</p>').text() == "d"
    for odd in ("", "<", "<p", "</p></div>", "<p a='", "<!--", "<script>x", "<div>" * 5000, "&#xD800;&#0;"):
        assert isinstance(page_text.read_page(odd).text(), str)


def test_templates_of_a_site_are_removed(spark):
    def body(i):
        return f"<div><span>Site of things</span></div><div><p>Story {i}</p><p>told on day {i}</p></div><div>All rights reserved</div>"

    def marked(i):
        return f"<article><p>Common words.</p><p>Story {i}</p><div><a href=a>More</a> <a href=b>stories</a></div></article>"

    rows = [(i, f"https://Site.example/{i}", body(i), 1) for i in range(12)]
    rows += [(100 + i, f"https://small.example:80/{i}", body(i), 1) for i in range(3)]
    rows += [(200 + i, f"https://marked.example/{i}", marked(i), 1) for i in range(12)]
    rows += [(300, "https://copies.example/", "<p>Copied page</p>", 1)] * 12
    rows += [(None, None, None, None), (400, None, "", 1), (401, "no url", "<p>x</p>", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int").repartition(3)
    found = page_text.main_texts(pages)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    got = Counter((r.page_id, r.text) for r in found.collect())
    want = Counter((i, f"Story {i}\ntold on day {i}") for i in range(12))
    want.update((100 + i, f"Site of things\nStory {i}\ntold on day {i}\nAll rights reserved") for i in range(3))
    want.update((200 + i, f"Common words.\nStory {i}") for i in range(12))
    want.update({(300, "Copied page"): 12, (None, ""): 1, (400, ""): 1, (401, "x"): 1})
    assert got == want
    assert page_text.main_texts(pages.limit(0)).count() == 0


def plain_collocations(rows, support, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\v\f\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    frequent = {key: a for key, a in counts.items() if a >= support and len(key[1]) > 1}
    inside = {(lang, p[i : i + k]) for (lang, p), a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * counts[lang, p[i : i + k]]}
    found = {}
    for (lang, p), a in frequent.items():
        if (lang, p) not in inside:
            cuts = ((counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p)))
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), left, right))
    return {(lang, i, p.decode(), -a, x, y, totals[lang], -s) for lang, rows in found.items() for i, (s, a, p, x, y) in enumerate(sorted(rows)[:top], 1)}


def test_a_task_counts_each_phrase_in_one_row():
    # More distinct made-up words than fit into a slice or two, twice.
    words = [f"w{i}" for i in range(300_000)]
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "en"], "text": [" ".join(words), " \t ".join(words)]})
    every = np.full(1 << (collocations.TABLE_BITS - 6), 2**64 - 1, np.uint64)
    none = np.zeros_like(every)
    found = pa.Table.from_batches(collocations.count_exactly(iter([batch]), [every, none, none])).to_pylist()
    assert len(found) == len(words) + 1
    assert {r["phrase"]: r["n"] for r in found} == {None: 2 * len(words), **dict.fromkeys(words, 2)}


@pytest.mark.parametrize("chunk", [100_000, 200])
def test_collocations_equal_plain_counts(spark, shipped, chunk):
    for size in ("CHUNK_WORDS", "CHUNK_PHRASES", "RANGE_PHRASES"):
        shipped.setattr(collocations, size, chunk)
    draw = random.Random(5)
    vocabulary = ["New", "york", "CITY", "é", "hall", "of", "fame", "a", "b", "c", "x,", "y.", "z\n"]

    def text():
        return "".join(draw.choice(["New  York\tcity hall ", "hall of fame ", draw.choice(vocabulary) + " ", draw.choice(vocabulary) + " "]) for _ in range(draw.randrange(60)))

    rows = [(draw.choice(["en", "en", "de", None, "und"]), text()) for _ in range(150)]
    rows += [("en", None), ("fr", ""), (None, " . "), ("en", "same words here " * 40), ("en", "same words here " * 40), ("nl", "a b")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n long").repartition(4)
    got = {tuple(r) for r in collocations.collocations(docs, support=8, top=20).collect()}
    assert got == plain_collocations(rows, 8, 20) and len(got) > 30
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_bit_table_holds_every_key(spark):
    draw = random.Random(2)
    hashes = np.array([0, 2**64 - 1, 2**63, 2**24, *(draw.getrandbits(64) for _ in range(50))], np.uint64)
    keys = (hashes >> np.uint64(64 - collocations.KEY_BITS)).tolist()
    table = collocations.bit_table(spark.createDataFrame([(k,) for k in keys], "key long"))
    assert collocations._held(table, hashes).all()
    assert sum(int(part).bit_count() for part in table[table > 0]) == len({k % 2**collocations.TABLE_BITS for k in keys})
    ordered = np.unique(np.array(keys, np.uint64))
    again, counts = collocations.unpacked(*collocations.packed(ordered, np.arange(len(ordered))))
    assert again.tolist() == ordered.tolist() and counts.tolist() == list(range(len(ordered)))


def test_only_phrases_frequent_in_the_corpus_are_counted_by_text(spark, shipped):
    # Made-up texts: one pair of words comes 10 times, the other 9 times, and all in every second row of a task.
    counted = []
    table = collocations.bit_table
    shipped.setattr(collocations, "bit_table", lambda keys: counted.append(keys.count()) or table(keys))
    rows = [("en", text) for _ in range(10) for text in ("often together", ".")] + [("en", text) for _ in range(9) for text in ("together often", ".")]
    docs = spark.createDataFrame(rows, "lang string, text string").coalesce(1)
    phrases, _ = collocations.frequent_phrases(docs, support=10)
    assert {(r.phrase, r.n) for r in phrases.collect()} == {("often", 19), ("together", 19), ("often together", 10)}
    assert counted == [2, 1, 0]


def test_a_support_beyond_what_packed_counts_hold(spark):
    rows = [("en", "so it goes . " * 150)] * 2 + [("en", "it was so . " * 299)]
    phrases, _ = collocations.frequent_phrases(spark.createDataFrame(rows, "lang string, text string"), support=300)
    assert {(r.phrase, r.n) for r in phrases.collect()} == {("so", 599), ("it", 599), ("goes", 300), ("so it", 300), ("it goes", 300), ("so it goes", 300)}
