"""Near copies by word shingles: a chosen-path similarity join, verified exactly.

Equal texts are joined once, as one text with its number of copies. Each text's set of
shingles is represented by the smallest values of many hash functions, which two sets
share with the probability of their Jaccard similarity. A run splits all texts by one
of these shared tokens, splits buckets that are still large by another one, and so on;
small buckets are compared pair by pair. Runs repeat with other tokens until a similar
pair has met with the target probability. Texts that meet and look alike form
clusters, in which the whole shingle sets are compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treelift.llm.common import bitmap, components, in_bitmap, join_hot, saved
from treelift.llm.word_hashes import parts, shingle_hashes, word_hashes
from treelift.session import ship_package
from treelift.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
# Least probability with which a pair of exactly that similarity is found.
RECALL = 0.999
# A bucket over SMALL texts is split again, at most DEPTH times in all. What is then
# still larger holds texts that share DEPTH tokens; it is compared block by block.
SMALL = 256
DEPTH = 3
RUNS = math.ceil(math.log(1 - RECALL) / math.log(1 - SIMILARITY ** DEPTH))
TOKENS = 64
# Texts are compared exactly if they share this share of their tokens: pairs of the
# sought similarity fall four standard deviations below it.
ALIKE = SIMILARITY - 4 * math.sqrt(SIMILARITY * (1 - SIMILARITY) / TOKENS)
# Rows, and bytes of text, that one task compares.
TASK_ROWS, TASK_BYTES = 20_000, 4_000_000

_factors = np.random.default_rng(64).integers(1, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def smallest_hashes(texts: pa.Array) -> pa.Array:
    """The ``TOKENS`` tokens of each text's shingle set; null for a text without words."""
    return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *map(_smallest_hashes, parts(texts))])


def _smallest_hashes(texts: pa.Array) -> pa.Array:
    words, first = word_hashes(texts)
    shingles, first = shingle_hashes(words, first, WORDS)
    full = np.flatnonzero(np.diff(first))
    tokens = np.zeros((len(full), TOKENS), np.int32)
    if len(full):
        for low in range(0, len(full), 256):  # bounded arrays beside the shingles
            own = full[low:low + 256]
            part, starts = shingles[first[own[0]]:first[own[-1] + 1]], first[own] - first[own[0]]
            for token, factor in enumerate(_factors):
                tokens[low:low + 256, token] = np.minimum.reduceat(upper_hash(part, factor), starts).view(np.int32)
    held = np.zeros(len(texts), bool)
    held[full] = True
    ends = np.concatenate(([0], np.cumsum(held) * TOKENS))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens.ravel()), mask=pa.array(~held))


def upper_hash(shingles: np.ndarray, factor: np.uint64) -> np.ndarray:
    """One hash function of the shingles: the upper half of a product."""
    return ((shingles * factor) >> np.uint64(32)).astype(np.uint32)


def shingle_sets(texts: pa.Array) -> pa.Array:
    """Each text's distinct shingles as sorted 64-bit numbers."""
    sets = []
    for part in parts(texts):
        shingles, first = shingle_hashes(*word_hashes(part), WORDS)
        sets += [np.unique(shingles[a:b]).tobytes() for a, b in zip(first, first[1:])]
    return pa.array(sets, pa.binary())


def unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of rows ``a`` and ``b`` pair by pair; ``label`` holds each row's first group member."""
    while True:
        left, right = label[a], label[b]
        apart = left != right
        if not apart.any():
            return
        np.minimum.at(label, np.maximum(left, right)[apart], np.minimum(left, right)[apart])
        while (label[label] != label).any():
            label[:] = label[label]


def _cells(rows: DataFrame, members: str, size: int) -> DataFrame:
    """Deal each group's rows to cells of at most about two blocks of ``size`` rows, so that every pair meets in one.

    Adds ``own`` (the row's block), and ``low`` and ``high`` (the cell's blocks).
    """
    blocks = F.ceil(F.col(members) / size).cast("int")
    return (rows.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("blocks", "other"))


def _task_of(group: str, tasks: int):
    return F.pmod(F.xxhash64(group, "low", "high"), F.lit(tasks)).cast("int")


def _alike(rows: pa.Table) -> pa.Table:
    """Link the rows of each bucket whose tokens look alike: (a, b) with one b per group."""
    rows = rows.sort_by([("bucket", "ascending"), ("low", "ascending"), ("high", "ascending")])
    bucket, low, high = (np.asarray(rows[c]) for c in ("bucket", "low", "high"))
    opens = np.concatenate(([True], (bucket[1:] != bucket[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])))
    group = np.cumsum(opens)
    tokens = np.asarray(rows["tokens"].combine_chunks().flatten()).reshape(len(rows), TOKENS)
    label = np.arange(len(rows))
    for lag in range(1, len(rows)):
        at = np.flatnonzero(group[lag:] == group[:-lag])
        if not len(at):
            break
        at = at[label[at] != label[at + lag]]
        same = at[(tokens[at] == tokens[at + lag]).sum(axis=1) >= ALIKE * TOKENS]
        unite(label, same, same + lag)
    linked = np.flatnonzero(label != np.arange(len(rows)))
    return pa.table({"a": rows["key"].take(pa.array(linked)), "b": rows["key"].take(pa.array(label[linked]))})


def similar_pairs(sets: list[np.ndarray]) -> np.ndarray:
    """Which of the sets are pairwise similar, by their exact Jaccard similarity."""
    sizes = np.array([len(s) for s in sets], float)
    shared = np.zeros((len(sets), len(sets)))
    values, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, useful = np.repeat(np.arange(len(sets)), sizes.astype(int)), often[column] > 1
    place = np.cumsum(often > 1) - 1
    row, column = row[useful], place[column[useful]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (low, low + 4096))
        block = np.zeros((len(sets), 4096), np.float32)
        block[row[a:b], column[a:b] - low] = 1
        shared += block @ block.T
    alike = shared >= SIMILARITY * (sizes[:, None] + sizes - shared) - 1e-9
    np.fill_diagonal(alike, False)
    return alike


def _verified(rows: pa.Table) -> pa.Table:
    """Compare each cell's sets exactly: (key, other, links), links counting copies and other being one of the row's class."""
    rows = rows.sort_by([("root", "ascending"), ("low", "ascending"), ("high", "ascending")]).combine_chunks()
    keys, roots = np.array(rows["key"].to_pylist(), object), np.array(rows["root"].to_pylist(), object)
    low, high, own, copies = (np.asarray(rows[c]) for c in ("low", "high", "own", "copies"))
    cuts = np.flatnonzero(np.concatenate(([True], (roots[1:] != roots[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1]), [True])))
    label, links = np.arange(len(rows)), np.zeros(len(rows), np.int64)
    for a, b in zip(cuts, cuts[1:]):
        alike = similar_pairs([np.frombuffer(s.as_py(), np.uint64) for s in rows["shingles"][a:b]])
        if low[a] != high[a]:  # pairs within one block meet in that block's own cell
            alike &= own[a:b, None] != own[a:b]
        links[a:b] = alike @ copies[a:b]
        left, right = np.nonzero(np.triu(alike))
        unite(label, left + a, right + a)
    return pa.table({"key": pa.array(keys, pa.string()), "other": pa.array(keys[label], pa.string()), "links": links})


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.md5(F.coalesce("text", F.lit(""))).alias("key"))


def _row_name(id_column: str) -> list:
    """Columns that name a row by its text and id, none of them null, so that rows without an id can be joined."""
    return ["key", F.col(id_column).isNull().alias("no_id"), F.coalesce(id_column, F.lit(0)).alias("some_id")]


def _meetings(texts: DataFrame) -> DataFrame:
    """Rows (bucket, key, members) of the buckets in which ``texts`` (key, tokens) are compared."""
    runs = [F.struct(F.lit(run).alias("run"), F.array(*[F.col("tokens")[(run * DEPTH + step) % TOKENS] for step in range(DEPTH)]).alias("path"))
            for run in range(RUNS)]
    open_ = texts.where("tokens is not null").select("key", F.inline(F.array(*runs)))
    leaves = None
    for depth in range(1, DEPTH + 1):
        open_ = open_.withColumn("bucket", F.xxhash64("run", F.slice("path", 1, depth)))
        counts = open_.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
        found = saved(join_hot(open_, counts, ["bucket"], F.col("key")), "buckets")
        small = found if depth == DEPTH else found.where(F.col("members") <= SMALL)
        leaves = small if leaves is None else leaves.union(small)
        open_ = found.where(F.col("members") > SMALL).drop("bucket", "members")
    return leaves.select("bucket", "key", "members")


def near_copies(docs: DataFrame) -> DataFrame:
    """Classes of near copies among ``docs`` (doc_id, text): runs of five words, Jaccard similarity 0.8 or more.

    Returns one row per row of ``docs``: doc_id, class_id (smallest id of its class),
    class_size, links (rows it is similar to, copies included), key (names its text)
    and keeps (the row's text and id are those that stay for the class). A class holds
    all texts that similar pairs connect. Texts of fewer than five words are one
    shingle; texts without words are similar only to equal ones, and null is empty.
    Repeated rows are copies of one another. Other columns play no part.
    """
    ship_package(docs.sparkSession)
    tokens = F.arrow_udf(smallest_hashes, "array<int>")
    rows = saved(_texts(docs).select("doc_id", "key", F.length("text").alias("size"), tokens("text").alias("tokens")), "tokens")
    texts = saved(rows.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("tokens").alias("tokens"),
                                          F.first("size").alias("size")), "texts")
    meetings = saved(_cells(_meetings(texts), "members", SMALL), "meetings")
    tasks = max(1, meetings.count() // TASK_ROWS)
    links = (meetings.join(texts.select("key", "tokens"), "key").withColumn("task", _task_of("bucket", tasks))
             .groupBy("task").applyInArrow(_alike, "a string, b string"))
    clusters = saved(components(links), "clusters").withColumnRenamed("node", "key")
    sizes = clusters.groupBy("root").agg(F.count("*").alias("members"))
    members = saved(join_hot(clusters, sizes, ["root"], F.col("key")).join(texts.drop("tokens"), "key"), "members")
    tasks = max(1, (members.agg(F.sum("size")).first()[0] or 0) // TASK_BYTES)
    # One row of each text that has a partner; only repeated rows are left to drop. The id is null if all rows of the text have none.
    row = ["key", "no_id", "some_id"]
    # Only their texts are moved: a bitmap of the rows sorts out nearly all others where they are read.
    wanted = bitmap(members.select(*_row_name("first_id")).select(F.xxhash64(*row).alias("hash")))

    @F.arrow_udf("boolean")
    def has_partner(hashes: pa.Array) -> pa.Array:
        return pa.array(in_bitmap(wanted.value, np.asarray(hashes).view(np.uint64)))

    whole = (_texts(docs).select(*_row_name("doc_id"), "text").where(has_partner(F.xxhash64(*row)))
             .join(members.select(*_row_name("first_id"), "root", "members", "copies"), row).dropDuplicates(row)
             .withColumn("shingles", F.arrow_udf(shingle_sets, "binary")("text")))
    exact = (_cells(whole.select("key", "root", "members", "copies", "shingles"), "members", SMALL).withColumn("task", _task_of("root", tasks))
             .groupBy("task").applyInArrow(_verified, "key string, other string, links long"))
    exact = saved(exact, "verified")
    classes = components(exact.select(F.col("key").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "key")
    linked = (texts.drop("tokens", "size").where("copies > 1").join(classes, "key", "full").select("key", F.coalesce("root", "key").alias("root"))
              .join(texts.select("key", "first_id", "copies"), "key"))
    stays = linked.groupBy("root").agg(F.min(F.struct(F.col("first_id").isNull().alias("last"), "first_id", "key")).alias("stays"), F.sum("copies").alias("class_size"))
    partners = exact.groupBy("key").agg(F.sum("links").alias("others"))
    known = (join_hot(linked, stays, ["root"], F.col("key")).join(partners, "key", "left")
             .select("key", "stays", "class_size", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links")))
    joined = join_hot(rows.select("doc_id", "key"), saved(known, "classes"), ["key"], F.col("doc_id"), "left")
    alone = F.col("stays").isNull()
    return joined.select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("stays.first_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"), F.coalesce("links", F.lit(0)).alias("links"), "key",
        (alone | (F.col("key") == F.col("stays.key")) & F.col("doc_id").eqNullSafe(F.col("stays.first_id"))).alias("keeps"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each class of near copies, with the columns of ``docs``."""
    def key(text_key):
        return F.concat_ws("/", F.col("doc_id").cast("string"), text_key)

    kept = near_copies(docs).where("keeps").select(key("key").alias("_row_key"))
    stays = docs.withColumn("_row_key", key(F.md5(F.coalesce("text", F.lit(""))))).join(kept, "_row_key", "left_semi")
    return stays.dropDuplicates(["_row_key"]).select(*docs.columns)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class and the number of near copies of every document of ``documents``."""
    return near_copies(read_table(spark, folder, "documents")).drop("key")
