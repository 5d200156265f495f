"""Nearest neighbours through a forest of hash prefixes.

Each tree names a vector by a string of marks; a mark is the axis of a random rotation
that the vector points along most. Sorted by their strings, a tree's vectors form an
array in which those that share a prefix with a query lie together. A search finds the
longest shared prefixes in all trees at once and shortens them together, one mark at a
time, until enough candidates share one; these are compared exactly. Vectors with the
same string count as one find, so that a large group of copies doesn't end a search.

The index is searched in blocks, and so are the queries, so that no task holds more
than one block of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treelift.llm.common import saved
from treelift.session import ship_package
from treelift.sources.tables import read_table

# Trees of the forest, and marks of their strings.
TREES = 96
MARKS = 4
# A search shortens its prefixes until this share of a block's rows is found, over all
# trees. Vectors without clusters need that many for nine in ten true neighbours.
SHARE = 0.25
# Rows of one block of the index, and queries of one block.
INDEX_BLOCK = 8192
QUERY_BLOCK = 2048


def marks(vectors: np.ndarray) -> np.ndarray:
    """One mark per vector and tree: the strongest axis of the tree's rotation and its sign."""
    rows, size = vectors.shape
    axes = min(size, 128)
    found = np.empty((rows, TREES), np.uint8)
    random = np.random.default_rng(size)
    for tree in range(TREES):
        rotation = np.linalg.qr(random.standard_normal((size, size)))[0][:, :axes].astype(np.float32)
        turned = vectors @ rotation
        axis = np.abs(turned).argmax(axis=1)
        found[:, tree] = 2 * axis + (turned[np.arange(rows), axis] > 0)
    return found


def strings(found: np.ndarray) -> np.ndarray:
    """The trees' strings as numbers, the first mark highest; tree t reads the marks from t on."""
    code = np.zeros(found.shape, np.uint32)
    for step in range(MARKS):
        code = code << np.uint32(8) | np.roll(found, -7 * step, axis=1)
    return code


class Forest:
    """The sorted strings of one block of vectors."""

    def __init__(self, found: np.ndarray):
        code = strings(found)
        self.order = np.argsort(code, axis=0, kind="stable")
        self.sorted = np.take_along_axis(code, self.order, axis=0)
        # How many different strings begin before each row.
        self.begun = np.zeros((len(code) + 1, TREES), np.int32)
        self.begun[1:] = 1
        self.begun[2:] = self.sorted[1:] != self.sorted[:-1]
        np.cumsum(self.begun, axis=0, out=self.begun)

    def candidates(self, found: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
        """For each query, the rows that share a prefix with it: the longest by which ``wanted`` different strings are found."""
        code = strings(found).astype(np.int64)
        low, high = np.zeros(code.shape, np.int64), np.full(code.shape, len(self.sorted))
        open_ = np.ones(len(code), bool)
        for cut in range(0, 8 * MARKS, 8):
            first = code[open_] >> cut << cut
            for tree in range(TREES):
                low[open_, tree] = np.searchsorted(self.sorted[:, tree], first[:, tree])
                high[open_, tree] = np.searchsorted(self.sorted[:, tree], first[:, tree] + (1 << cut) - 1, "right")
            strings_found = np.take_along_axis(self.begun, high, axis=0) - np.take_along_axis(self.begun, low, axis=0)
            open_ = open_ & (strings_found.sum(axis=1) < wanted)
            if not open_.any():
                break
        # What no prefix finds is only left to the empty one, which all rows share.
        low[open_], high[open_] = 0, len(self.sorted)
        for query in range(len(code)):
            seen = np.zeros(len(self.sorted), bool)
            for tree in range(TREES):
                seen[self.order[low[query, tree]:high[query, tree], tree]] = True
            yield np.flatnonzero(seen)


def _matrix(column: pa.ChunkedArray, rows: int, kind) -> np.ndarray:
    return np.asarray(column.combine_chunks().flatten(), kind).reshape(rows, -1)


def _search(k: int, share: float, index: pa.Table, queries: pa.Table) -> pa.Table:
    found = []
    if len(index) and len(queries):
        vectors, asked = _matrix(index["vector"], len(index), float), _matrix(queries["vector"], len(queries), float)
        ids, own = np.asarray(index["vec_id"]), np.asarray(queries["vec_id"])
        forest = Forest(np.frombuffer(b"".join(index["marks"].to_pylist()), np.uint8).reshape(len(index), TREES))
        # A tree holds a row once, so that many finds have k other rows among them.
        wanted = max(TREES * (k + 1), int(share * len(index)))
        near = forest.candidates(np.frombuffer(b"".join(queries["marks"].to_pylist()), np.uint8).reshape(len(queries), TREES), wanted)
        for query, rows in enumerate(near):
            rows = rows[ids[rows] != own[query]]
            score = np.sqrt(((vectors[rows] - asked[query]) ** 2).sum(axis=1))
            if len(rows) > k:
                close = score <= np.partition(score, k - 1)[k - 1]
                rows, score = rows[close], score[close]
            best = np.lexsort((ids[rows], score))[:k]
            found.append((np.full(len(best), own[query]), ids[rows[best]], score[best]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table({"query_id": columns[0], "vec_id": columns[1], "score": columns[2]})


def index_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Write the marks of every usable vector: vec_id, size, vector, marks.

    A vector that is null, empty or zero, or holds a null or a non-finite component,
    takes no part, nor does a row without an id. Repeated rows count once.
    """
    ship_package(table.sparkSession)
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = (table.select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0)).dropDuplicates(["vec_id", "vector"]))

    @F.arrow_udf("binary")
    def marked(vectors: pa.Array) -> pa.Array:
        sizes, out = np.asarray(vectors.value_lengths()), np.empty(len(vectors), object)
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            found = marks(np.asarray(vectors.take(pa.array(own)).flatten(), np.float32).reshape(len(own), size))
            out[own] = [row.tobytes() for row in found]
        return pa.array(out, pa.binary())

    return saved(rows.select("vec_id", F.size("vector").alias("size"), "vector", marked("vector").alias("marks")), "forest")


def nearest(index: DataFrame, queries: DataFrame, k: int = 10, share: float = SHARE) -> DataFrame:
    """The ``k`` nearest rows of ``index`` found for each row of ``queries``, by Euclidean distance.

    Both come from ``index_vectors``. Returns query_id, rank (from 1), vec_id and
    score, ties going to the smaller id. A query never finds its own id, and finds
    vectors of its own size only.
    """
    index_blocks = max(1, -(-index.count() // INDEX_BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def block(blocks: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    key = ["size", "index_block", "query_block"]
    held = index.withColumn("index_block", block(index_blocks)).withColumn("query_block", every(query_blocks))
    asked = queries.withColumn("query_block", block(query_blocks)).withColumn("index_block", every(index_blocks))
    found = (held.groupBy(*key).cogroup(asked.groupBy(*key))
             .applyInArrow(lambda left, right: _search(k, share, left, right), "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest ``embeddings`` of every one whose vec_id is divisible by 100."""
    index = index_vectors(read_table(spark, folder, "embeddings"))
    return nearest(index, index.where("vec_id % 100 = 0"))
