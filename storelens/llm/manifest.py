"""A Merkle manifest of a document table: one root hash that covers every row, and proofs for each.

The documents of a language, in order of ``doc_id``, are the leaves of a tree whose nodes each cover
up to eight nodes below; the languages' roots are the leaves of one more such tree. A document's
proof holds the hashes beside its path to the root, so a holder of the root can check a single
document without the others.

Leaves are cut into superblocks of ``BLOCK`` neighbours. Each superblock is reduced to one hash, and
these are the leaves of the next, 512 times smaller forest, until one root is left. On the way back
down, each superblock's nodes are cogrouped with the outer hashes on its path; one function then
reduces the block again, joins both parts of each proof and folds the leaf up to the root. No text is
shuffled, only hashes.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.numbering import number_rows
from storelens.session import materialize

FANOUT = 8
BLOCK_LEVELS = 3
BLOCK = FANOUT ** BLOCK_LEVELS

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_NODE_COLUMNS = ("tree", "at", "size", "digest")
_NODE = "tree string, at bigint, size bigint, digest string"


def digest(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(columns: dict[str, Column]) -> Column:
    """Hash of a row: each field as its length in bytes, a colon and its value; ``-`` for a null."""
    texts = [columns[name].cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _height(size: int) -> int:
    """Levels between a tree's leaves and its root."""
    levels = 0
    while size > 1:
        size, levels = -(-size // FANOUT), levels + 1
    return levels


def block_levels(leaves: list[str], size: int) -> list[list[str]]:
    """The nodes of a superblock level by level, from its leaves to its one top node, in a tree of
    ``size`` leaves. In a larger tree even a short last block has ``BLOCK_LEVELS`` levels."""
    levels = [leaves]
    for _ in range(min(_height(size), BLOCK_LEVELS)):
        below = levels[-1]
        levels.append([digest(below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])
    return levels


def block_paths(levels: list[list[str]], outer: list[str]) -> list[list[str]]:
    """For each leaf, the siblings on its path: per level those to the left and those to the right,
    each joined to one text. ``outer`` continues the path from the block's top node."""
    paths = [outer]
    for nodes in reversed(levels[:-1]):
        paths = [["".join(nodes[i - i % FANOUT:i]), "".join(nodes[i + 1:i - i % FANOUT + FANOUT]), *paths[i // FANOUT]]
                 for i in range(len(nodes))]
    return paths


def folded(leaf: str, path: list[str]) -> str:
    """The root that follows from a leaf and the siblings on its path."""
    for left, right in zip(path[::2], path[1::2]):
        leaf = digest([left, leaf, right])
    return leaf


def _placed(nodes: DataFrame, order: list[Column]) -> DataFrame:
    """``nodes`` with their place ``at`` in their ``tree`` (from 0) and the tree's ``size``."""
    return number_rows(nodes, order, "at", keys=["tree"], total="size").withColumn("at", F.col("at") - 1)


def _tops(nodes: DataFrame) -> DataFrame:
    """The top node of every superblock, as nodes of the forest above."""
    def run(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        size = int(block["size"].iloc[0])
        top = block_levels(block.sort_values("at")["digest"].tolist(), size)[-1][0]
        return pd.DataFrame({"tree": [key[0]], "at": [key[1]], "size": [-(-size // BLOCK)], "digest": [top]})

    blocks = nodes.select(*_NODE_COLUMNS, (F.col("at") / BLOCK).cast("bigint").alias("block"))
    return blocks.groupBy("tree", "block").applyInPandas(run, _NODE)


def _downward(nodes: DataFrame, outer: DataFrame, finish, schema: str) -> DataFrame:
    """``finish(block, paths, outer row)`` of every superblock of ``nodes``, cogrouped with its outer path.

    ``outer`` has one row (``tree``, ``at``, ``path``, ...) for each superblock."""
    def run(_: tuple, block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at").reset_index(drop=True)
        above = above.iloc[0]
        levels = block_levels(block["digest"].tolist(), int(block["size"].iloc[0]))
        return finish(block, block_paths(levels, list(above["path"])), above)

    blocks = nodes.withColumn("block", (F.col("at") / BLOCK).cast("bigint"))
    return blocks.groupBy("tree", "block").cogroup(outer.groupBy("tree", "at")).applyInPandas(run, schema)


def _paths(nodes: DataFrame) -> DataFrame:
    """(``tree``, ``at``, ``path``, ``top``) of every node: the siblings on its way to the top of its tree."""
    tops = materialize(_tops(nodes), "manifest_tops")
    if tops.where("size > 1").limit(1).count():
        outer = _paths(tops)
    else:
        outer = tops.select("tree", "at", F.array().cast("array<string>").alias("path"), F.col("digest").alias("top"))

    def finish(block, paths, above):
        return pd.DataFrame({"tree": block["tree"], "at": block["at"], "path": paths, "top": above["top"]})

    return _downward(nodes, outer, finish, "tree string, at bigint, path array<string>, top string")


def proofs(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """The manifest's hashes and the proof of every row of ``docs``.

    (``doc_id``, ``leaf``, ``subroot``, ``root``, ``path``, ``folded_root``, ``verified``): ``path`` holds the
    siblings from the leaf up, per level those to the left and then those to the right. ``received`` is
    the text as another holder has it (by default the text itself); ``folded_root`` follows from the row
    with that text, which is ``verified`` if this gives the root.

    Languages stand in byte order, null first, and so do the documents of each by ``doc_id``; rows that
    share an id stand in the order of their hashes. A null and an empty field differ. Columns other than
    ``FIELDS`` are not covered. An empty table has no manifest."""
    fields = {name: F.col(name) for name in FIELDS}
    held = F.col("text") if received is None else received
    rows = docs.select(
        "doc_id", F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit("-")).alias("tree"),
        leaf_digest(fields).alias("digest"),
        F.when(~held.eqNullSafe(F.col("text")), leaf_digest(fields | {"text": held})).alias("held"))
    # Hashed once: the sort below reads its input twice, for its bounds and for its rows.
    leaves = materialize(rows, "manifest_leaves")
    placed = materialize(_placed(leaves, [F.col("doc_id").asc_nulls_first(), F.col("digest").asc()]), "manifest_places")
    tops = materialize(_tops(placed), "manifest_tops")
    inner = materialize(_paths(tops), "manifest_paths")
    languages = inner.where("at = 0").select(F.col("tree").alias("name"), F.lit("").alias("tree"), F.col("top").alias("digest"))
    languages = materialize(_placed(languages, [F.col("name").asc()]), "manifest_languages")
    upper = languages.join(_paths(languages).select("tree", "at", "path", F.col("top").alias("root")), ["tree", "at"])
    outer = inner.join(upper.select(F.col("name").alias("tree"), F.col("path").alias("rest"), "root"), "tree").select(
        "tree", "at", F.concat("path", "rest").alias("path"), F.col("top").alias("subroot"), "root")

    def finish(block, paths, above):
        held = block["held"].where(block["held"].notna(), block["digest"])
        roots = [folded(leaf, path) for leaf, path in zip(held, paths)]
        return pd.DataFrame({"doc_id": block["doc_id"], "leaf": block["digest"], "subroot": above["subroot"], "root": above["root"],
                             "path": paths, "folded_root": roots, "verified": [r == above["root"] for r in roots]})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return _downward(placed, outer, finish, f"doc_id {id_type}, leaf string, subroot string, root string, "
                                            "path array<string>, folded_root string, verified boolean")


def proof_digests(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """:func:`proofs` with ``proof_sha256``, the hash of all siblings, in place of the path."""
    return proofs(docs, received).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("path", "").cast("binary"), 256).alias("proof_sha256"),
        "folded_root", "verified")
