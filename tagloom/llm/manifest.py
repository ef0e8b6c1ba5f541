"""A Merkle manifest: one digest for a whole dataset, and for every row a proof that it belongs to it.

The rows of each source are the leaves of a tree in which every 16 neighbours share a parent; the
sources' roots are the leaves of one more tree. Trees are worked by time-forward processing: nodes
are labelled so that children come before their parents, and a priority queue ordered by label
delivers each digest to the parent. Within a task the queue holds a block of 4,096 leaves; between
blocks, Spark's sorted shuffle delivers the digests of the blocks' tops, which are the leaves of the
next, 4,096 times smaller round. A sweep back through the rounds then delivers to every node the
siblings on the way from its parent to the root, down to the leaves.
"""

from __future__ import annotations

import hashlib
from heapq import heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.corpus import read_documents, stored
from tagloom.operators.numbering import number_rows

FAN_OUT = 16
BLOCK_HEIGHT = 3
BLOCK = FAN_OUT**BLOCK_HEIGHT
DIGEST = 64  # characters

NODES = "tree string, at long, size long, digest string"
PROOF = "subroot string, root string, proof array<struct<left: string, right: string>>"
STEP = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

Path = tuple[list[str], list[str]]  # the siblings to the left and to the right, from a node up to the root


def digest_of(*columns: str | Column) -> Column:
    """SHA-256 of several values, each with its length in bytes, so that no two rows read the same."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def block_nodes(leaves: list[str], size: int) -> list[list[str]]:
    """The digests of a block's nodes, level by level; ``size`` is the number of leaves of the whole tree."""
    height = 0
    while size > 1 and height < BLOCK_HEIGHT:
        size, height = -(-size // FAN_OUT), height + 1
    levels = [leaves, *([] for _ in range(height))]
    queue = [(1, *divmod(i, FAN_OUT), digest) for i, digest in enumerate(leaves)]
    while queue[0][0] <= height:
        level, at = queue[0][:2]
        children = []
        while queue and queue[0][:2] == (level, at):
            children.append(heappop(queue)[3])
        digest = hashlib.sha256("".join(children).encode()).hexdigest()
        levels[level].append(digest)
        heappush(queue, (level + 1, *divmod(at, FAN_OUT), digest))
    return levels


def block_paths(levels: list[list[str]], above: Path) -> list[Path]:
    """The path of each leaf of a block, given that of the block's top."""
    paths = [above]
    for level in reversed(levels[:-1]):
        found = []
        for first in range(0, len(level), FAN_OUT):
            run = "".join(level[first : first + FAN_OUT])
            lefts, rights = paths[first // FAN_OUT]
            found += [([run[:i], *lefts], [run[i + DIGEST :], *rights]) for i in range(0, len(run), DIGEST)]
        paths = found
    return paths


def _top(block: pa.Table) -> pa.Table:
    tree, at, size = (block[c][0].as_py() for c in ("tree", "at", "size"))
    top = block_nodes(block.sort_by("at")["digest"].to_pylist(), size)[-1][0]
    return pa.table({"tree": [tree], "at": [at // BLOCK], "size": [-(-size // BLOCK)], "digest": [top]})


def _with_paths(block: pa.Table, above: pa.Table) -> pa.Table:
    block, top = block.sort_by("at"), above.to_pylist()[0]
    levels = block_nodes(block["digest"].to_pylist(), block["size"][0].as_py())
    paths = block_paths(levels, ([s["left"] for s in top["proof"]], [s["right"] for s in top["proof"]]))
    steps = len(paths[0][0])
    sides = [pa.array([s for path in paths for s in path[side]], pa.string()) for side in (0, 1)]
    proof = pa.ListArray.from_arrays(pa.array(range(0, steps * len(paths) + 1, steps) if steps else [0] * (len(paths) + 1), pa.int32()), pa.StructArray.from_arrays(sides, ["left", "right"]))
    # A tree's top is its subroot; the tree of the subroots has none yet.
    subroot = pa.array([top["subroot"]] * len(paths)) if top["subroot"] else block["digest"]
    return block.append_column("subroot", subroot).append_column("root", pa.array([top["root"]] * len(paths))).append_column("proof", pc.cast(proof, STEP))


def _rounds(leaves: DataFrame) -> list[DataFrame]:
    """The leaves, then the tops of their blocks, and so on until each tree has one node."""
    rounds, largest = [leaves], leaves.agg(F.max("size")).first()[0]
    while largest is not None:
        blocks = rounds[-1].select("tree", "at", "size", "digest").groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block"))
        rounds.append(stored(blocks.applyInArrow(_top, NODES), "nodes"))
        largest = -(-largest // BLOCK) if largest > BLOCK else None
    return rounds


def _deliver(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with the proofs that their blocks' tops pass on."""
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in nodes.schema)}, {PROOF}"
    blocks = nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block"))
    return blocks.cogroup(above.select("tree", "at", "subroot", "root", "proof").groupBy("tree", F.col("at").alias("block"))).applyInArrow(_with_paths, schema)


def merkle_manifest(rows: DataFrame, source: str = "source", key: str = "doc_id", digest: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``, which replace input columns of those names.

    The trees' leaves are the digests in column ``digest``, in ascending order of ``key`` and then of
    the digest, so repeated rows stand side by side. A null is a source, or a key, that comes first.
    ``proof`` holds for each level the digests to the left and to the right of the way to the root. No
    rows give no rows.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    leaves = rows.select(F.struct(*kept).alias("row"), F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("tree"), F.col(key).alias("key"), F.col(digest).alias("digest"))
    leaves = _numbered(leaves, ["key", "digest"], ["tree"]).drop("key")
    rounds = _rounds(leaves)
    sources = _numbered(rounds[-1].select(F.col("tree").alias("source"), "digest", F.lit("").alias("tree")), ["source"])
    upper = _rounds(sources)
    found = upper[-1].select("tree", "at", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), F.expr("cast(array() as array<struct<left: string, right: string>>)").alias("proof"))
    for nodes in reversed(upper[1:-1]):
        found = _deliver(nodes, found).withColumn("subroot", F.lit(None).cast("string"))
    found = stored(_deliver(sources, found).select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("at"), "subroot", "root", "proof"), "proofs")
    for nodes in reversed(rounds[1:-1]):
        found = stored(_deliver(nodes, found), "proofs")
    return _deliver(leaves, found).select("row.*", "subroot", "root", "proof")


def _numbered(nodes: DataFrame, order: list[str], within: list[str] = ()) -> DataFrame:
    found = number_rows(nodes, order, within, position="at", total="size")
    return stored(found.withColumn("at", F.col("at") - 1), "leaves")


def folded(digest: str | Column, proof: str | Column) -> Column:
    """The root that a leaf leads to by its proof; the leaf is genuine if that is the manifest's root."""
    return F.aggregate(proof, digest if isinstance(digest, Column) else F.col(digest), lambda found, step: F.sha2(F.concat(step["left"], found, step["right"]), 256))


def siblings(proof: str | Column) -> Column:
    """All digests of a proof, level by level and from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, tried on copies of which some were tampered with.

    In every fifth document or so, chosen by a hash of its id, the tampering lower-cases the letters A-Z.
    """
    docs = read_documents(spark, data_dir)
    chosen = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaf, tampered = (digest_of("doc_id", "source", "lang", "n_chars", text) for text in ("text", F.translate("text", UPPER, LOWER)))
    rows = docs.select("doc_id", "source", leaf.alias("leaf"), F.when(chosen, tampered).alias("tampered"))
    found = merkle_manifest(rows)
    found = found.withColumn("folded_root", folded(F.coalesce("tampered", "leaf"), "proof"))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings("proof"), 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
