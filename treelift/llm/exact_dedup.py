"""Exact duplicates by content-defined chunk recipes.

Each text is cut where its own content says so, at the same places in every copy.
Chunks become short identifiers, which are verified against the chunks' SHA-256
digests, and a document becomes its recipe: the ordered list of its identifiers.
Equal texts are those with equal recipes. The text itself is read once and never
shuffled; only recipes and digests move, however long the documents are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treelift.llm.common import join_hot, saved
from treelift.session import ship_package
from treelift.sources.tables import read_table

# A chunk ends where the hash of the last WINDOW bytes has CUT_BITS zero bits: every
# 4 KB on average. No chunk is longer than LONGEST bytes. None but the last of a text is
# shorter than SHORTEST, so that repeated lines don't fall into a chunk each.
WINDOW = 32
CUT_BITS = 12
SHORTEST = 1 << 10
LONGEST = 1 << 16

_SPACES = re.compile(r"[ \t-\r]+")
_BYTE = np.random.default_rng(4096).integers(0, 2**32, 256, dtype=np.uint32)


def normalised(text: str | None) -> bytes:
    """The text with each run of ASCII white space as one space, in UTF-8; null is empty."""
    return _SPACES.sub(" ", text or "").encode("utf-8")


def cut_points(data: bytes) -> list[int]:
    """Ends of the content-defined chunks of ``data``.

    The hash of a window doubles in reach at each step (1, 2, 4 ... bytes), so all
    windows of the text are hashed at once.
    """
    ends, low = [], 0
    for begin in range(0, len(data), 1 << 20):  # bounded arrays for very long texts
        part = np.frombuffer(data, np.uint8, min(len(data), begin + (1 << 20)) - max(0, begin - WINDOW), max(0, begin - WINDOW))
        rolling, reach = _BYTE[part], 1
        while reach < WINDOW:
            rolling[reach:] = rolling[reach:] * np.uint32(0x01000193 ** reach % 2**32) + rolling[:-reach]
            reach *= 2
        for end in np.flatnonzero(rolling >> np.uint32(32 - CUT_BITS) == 0) + 1 + max(0, begin - WINDOW):
            if end >= max(begin, low + SHORTEST):
                while end - low > LONGEST:
                    low += LONGEST
                    ends.append(low)
                low = int(end)
                ends.append(low)
    while len(data) - low > LONGEST:
        low += LONGEST
        ends.append(low)
    return ends + [len(data)] * (low < len(data))


def chunk_id(chunk: bytes) -> int:
    """The chunk's 64-bit identifier, before it is verified."""
    return xxhash.xxh3_64_intdigest(chunk) - 2**63


def _recipes(identify, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = pa.list_(pa.struct([("id", pa.int64()), ("sha", pa.binary())]))
    for batch in batches:
        digests, recipes = [], []
        for text in batch.column("text"):
            data = normalised(text.as_py())
            digests.append(hashlib.sha256(data).hexdigest())
            low, recipe = 0, []
            for end in cut_points(data):
                chunk = data[low:end]
                recipe.append({"id": identify(chunk), "sha": hashlib.sha256(chunk).digest()})
                low = end
            recipes.append(recipe)
        yield pa.record_batch([batch.column("doc_id"), pa.array(digests, pa.string()), pa.array(recipes, chunks)],
                              ["doc_id", "text_sha256", "chunks"])


def exact_groups(docs: DataFrame, identify=chunk_id) -> DataFrame:
    """Group ``docs`` (doc_id, text) by equal text, runs of ASCII white space counting as one space.

    Returns one row per row of ``docs``: doc_id, keep_id (smallest id of the group),
    group_size, kept, text_sha256 and chunks. A null text counts as empty, and all
    empty texts are one group. One row of each group is kept, also when rows repeat
    an id; a null id comes last. Other columns play no part. ``identify`` names a
    chunk by a 64-bit number; two chunks that share one are told apart by their
    digests, so the result doesn't depend on it.
    """
    spark = docs.sparkSession
    ship_package(spark)
    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    mapped = read.mapInArrow(lambda batches: _recipes(identify, batches),
                             "doc_id long, text_sha256 string, chunks array<struct<id:long,sha:binary>>")
    rows = saved(mapped.withColumn("row", F.monotonically_increasing_id()), "recipes")
    # Different chunks with one identifier: of n chunks, about n * n / 2**65 pairs, a
    # few dozen for the chunks of 100 TB, so the list fits in any plan.
    shared = (rows.select(F.explode("chunks").alias("chunk")).groupBy("chunk.id")
              .agg(F.min("chunk.sha").alias("low"), F.max("chunk.sha").alias("high")).where("low <> high").select("id"))
    unclear = [r["id"] for r in shared.collect()]

    def verified(chunk):
        name = F.hex(chunk["id"])
        return F.when(chunk["id"].isin(unclear), F.hex(chunk["sha"])).otherwise(name) if unclear else name

    named = rows.select("row", "doc_id", "text_sha256", F.size("chunks").alias("chunks"),
                        F.concat_ws(",", F.transform("chunks", verified)).alias("recipe"))
    first = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")
    groups = named.groupBy("recipe").agg(F.min(first).alias("first"), F.count("*").alias("group_size"))
    return join_hot(named, groups, ["recipe"], F.col("row")).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256", "chunks")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without exact copies, with the columns of ``docs``.

    Of rows that repeat both the id and the text of the row that stays, one stays.
    """
    def key(sha):
        return F.concat_ws("/", F.col("doc_id").cast("string"), sha)

    kept = exact_groups(docs).where("kept").select(key("text_sha256").alias("_row_key"))
    spaced = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    stays = docs.withColumn("_row_key", key(F.sha2(spaced, 256))).join(kept, "_row_key", "left_semi")
    return stays.dropDuplicates(["_row_key"]).select(*docs.columns)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``documents`` with the equal one that stays."""
    return exact_groups(read_table(spark, folder, "documents"))
