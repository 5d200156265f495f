"""Merkle manifest of a dataset: one root digest, and for every row a proof that leads to it.

Rows of one source form a tree, in id order; the sources' roots form a tree of their
own. Every 16 consecutive nodes are hashed to their parent. Trees are cut into
superblocks of 4,096 nodes: each is reduced on its own, and only its top node moves up,
so that a table shrinks to a 4,096th at every step. On the way down each superblock is
cogrouped with the one row of siblings that lie outside it; the same task then reduces
the block again, completes its rows' proofs and folds them up to the root.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treelift.llm.common import saved
from treelift.session import ship_package

# Nodes hashed together, the steps within a superblock and the nodes that it holds.
FAN = 16
STEPS = 3
BLOCK = FAN ** STEPS

_PATH = "lefts array<string>, rights array<string>, subroot string, root string"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, in lower-case hex: ``-`` for null, else UTF-8 length, colon and text."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def hashed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels_of(nodes: list[str], members: int) -> list[list[str]]:
    """All levels of a superblock, from its nodes up to the one on top.

    ``members`` counts the nodes of the whole tree. If they fill several superblocks,
    each rises by the same number of steps, even from a single node.
    """
    levels = [nodes]
    while len(levels[-1]) > 1 or members > BLOCK and len(levels) <= STEPS:
        below = levels[-1]
        levels.append([hashed("".join(below[at:at + FAN])) for at in range(0, len(below), FAN)])
    return levels


def siblings(levels: list[list[str]]) -> list[list[tuple[str, str]]]:
    """For each node of the lowest level, what stands left and right of its path, level by level."""
    above = [[]]
    for level in reversed(levels[:-1]):
        runs = [level[at:at + FAN] for at in range(0, len(level), FAN)]
        above = [[("".join(run[:at]), "".join(run[at + 1:])), *path] for run, path in zip(runs, above) for at in range(len(run))]
    return above


def _placed(rows: DataFrame, *order: str | Column) -> DataFrame:
    """Number the rows of every ``tree`` in ``order``: adds ``place`` (from 0), ``members`` and ``block``."""
    ordered = saved(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)), "ordered")
    # One row for each tree and sorted partition that holds some of it.
    runs = ordered.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("held"))
    tree = Window.partitionBy("tree")
    starts = runs.select("tree", "part", F.sum("held").over(tree).alias("members"),
                         (F.sum("held").over(tree.orderBy("part")) - F.col("held") - F.col("first")).alias("shift"))
    return (ordered.join(saved(starts, "starts"), ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift"))
            .withColumn("block", F.floor(F.col("place") / BLOCK)).drop("at", "part", "shift"))


def _reduced(block: pd.DataFrame) -> pd.DataFrame:
    """The top node of one superblock, as a row of the next table."""
    members, place = int(block["members"].iloc[0]), int(block["block"].iloc[0])
    top = levels_of(block.sort_values("place")["node"].tolist(), members)[-1][0]
    return pd.DataFrame({"tree": block["tree"].iloc[:1], "place": place, "members": -(-members // BLOCK), "block": place // BLOCK, "node": top})


def _risen(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the tables of superblock tops above them; the last holds one node per tree."""
    tables = [nodes]
    while True:
        tops = tables[-1].select("tree", "place", "members", "block", "node").groupBy("tree", "block").applyInPandas(
            _reduced, "tree string, place long, members long, block long, node string")
        tables.append(saved(tops, "tops"))
        if not tables[-1].where("members > 1").limit(1).count():
            return tables


def _paths(nodes: pd.DataFrame, outer: pd.DataFrame) -> tuple[pd.DataFrame, list[list[tuple[str, str]]]]:
    """The superblock's nodes in order, each with its whole path to the root."""
    nodes = nodes.sort_values("place")
    outside = list(zip(outer["lefts"].iloc[0], outer["rights"].iloc[0]))
    inside = siblings(levels_of(nodes["node"].tolist(), int(nodes["members"].iloc[0])))
    return nodes, [path + outside for path in inside]


def _descended(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    nodes, paths = _paths(nodes, outer)
    return pd.DataFrame({"tree": nodes["tree"], "place": nodes["place"], "node": nodes["node"], "lefts": [[left for left, _ in path] for path in paths],
                         "rights": [[right for _, right in path] for path in paths], "subroot": outer["subroot"].iloc[0], "root": outer["root"].iloc[0]})


def _folded(leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Proof and folded root of every leaf of one superblock."""
    leaves, paths = _paths(leaves, outer)
    proofs, roots = [], []
    for node, path in zip(leaves["found"], paths):
        proofs.append(hashed("".join([side for sides in path for side in sides])))
        for left, right in path:
            node = hashed(left + node + right)
        roots.append(node)
    return pd.DataFrame({"id": leaves["id"], "leaf": leaves["node"], "subroot": outer["subroot"].iloc[0], "root": outer["root"].iloc[0],
                         "proof_sha256": proofs, "folded_root": roots})


def _sent_down(tables: list[DataFrame], outer: DataFrame) -> DataFrame:
    """Paths of the nodes of ``tables[0]``, from those of the trees' top nodes."""
    for table in reversed(tables):
        blocks = table.select("tree", "place", "members", "block", "node").groupBy("tree", "block")
        outer = saved(blocks.cogroup(outer.groupBy("tree", "place")).applyInPandas(_descended, f"tree string, place long, node string, {_PATH}"), "paths")
    return outer


def merkle_proofs(rows: DataFrame) -> DataFrame:
    """Prove every row of ``rows`` (id long, source string, leaf, found) against one root.

    ``leaf`` is the digest that the manifest records, ``found`` that of the row as it is
    now. Returns id, leaf, subroot (its source's root), root, proof_sha256 (digest of all
    siblings on the way up), folded_root (the root that ``found`` leads to) and verified.
    Null ids come first in a source, and a null source before all others; rows that share
    an id are ordered by their digest. A source with one row has its leaf as subroot. An
    empty table gives an empty result. Other columns play no part.
    """
    ship_package(rows.sparkSession)
    # Ordered by the source's UTF-8 bytes, with null in front of the empty text.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    read = saved(rows.select(F.col("id").cast("long").alias("id"), tree.alias("tree"), F.col("leaf").alias("node"), "found")
                 .withColumn("row", F.monotonically_increasing_id()), "leaves")
    # Equal rows are interchangeable; their row number only spreads many copies over tasks.
    leaves = saved(_placed(read, "id", "node", "found", "row"), "placed")
    sources = _risen(leaves)
    tops = sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "node")
    subroots = saved(_placed(tops, "source"), "subroots")
    whole = _risen(subroots)
    none = F.array().cast("array<string>")
    root = whole[-1].select("tree", "place", none.alias("lefts"), none.alias("rights"), F.col("node").alias("subroot"), F.col("node").alias("root"))
    below = _sent_down(whole[:-1], root).drop("tree").join(subroots.select("place", "source"), "place")
    outer = below.select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("place"), "lefts", "rights", F.col("node").alias("subroot"), "root")
    outer = _sent_down(sources[1:-1], outer)
    folded = leaves.groupBy("tree", "block").cogroup(outer.groupBy("tree", "place")).applyInPandas(
        _folded, "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_proofs(docs: DataFrame) -> DataFrame:
    """Check ``docs`` (doc_id, source, lang, n_chars, text, found_text) against their manifest.

    ``found_text`` is the text as it was read back; it leads to the root if nothing changed.
    """
    def leaf(text: str) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), F.col(text))

    found = F.when(F.col("found_text").eqNullSafe(F.col("text")), F.col("leaf")).otherwise(leaf("found_text"))
    return merkle_proofs(docs.withColumn("leaf", leaf("text")).select(F.col("doc_id").alias("id"), "source", "leaf", found.alias("found"))) \
        .withColumnRenamed("id", "doc_id")
