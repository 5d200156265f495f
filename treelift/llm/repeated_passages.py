"""Passages that several documents share, by a sparse suffix array.

Of all suffixes of all texts, only those are looked at that begin where the content
says so: at the smallest hash of SEED words among neighbouring ones. Any passage of
``LEAST`` words has such a position, the same one wherever it stands. Where its seed
occurs in other texts too, the match is extended to the left and right: every run of
``LEAST`` words around the seed goes into one sorted array, in which equal runs are
neighbours. Overlapping runs that are found again make up a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treelift.llm.common import join_hot, saved
from treelift.llm.word_hashes import parts, run_hashes, word_hashes
from treelift.session import ship_package
from treelift.sources.tables import read_table

# Words of the shortest passage, and of the seeds that are looked for first.
LEAST = 50
SEED = 20
REACH = LEAST - SEED + 1
# Runs that one task sorts and compares.
PART = 1_000_000
FOUND, OPEN, WITNESS = 1, 0, 2


def _slide(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each window of ``size`` values from every place on; the last ones are cut short."""
    out, reach = values.copy(), 1
    while reach < size:
        step = min(reach, size - reach)
        out[:-step] = pick(out[:-step], out[step:])
        reach += step
    return out


def seeds(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the selected suffixes in ``words``, and the hashes of their seeds."""
    if len(words) < LEAST:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    values = run_hashes(words, SEED)
    end = np.repeat(first[1:], np.diff(first))[:len(values)]
    whole = np.arange(len(values)) + LEAST <= end
    smallest = np.where(whole, _slide(values, REACH, np.minimum), np.uint64(0))
    place = np.flatnonzero(_slide(smallest[::-1], REACH, np.maximum)[::-1] == values)
    return place, values[place]


def seed_lists(texts: pa.Array) -> pa.Array:
    """The distinct seeds of each text."""
    lists = []
    for part in parts(texts):
        words, first = word_hashes(part)
        place, values = seeds(words, first)
        cuts = np.searchsorted(place, first)
        lists += [np.unique(values[a:b]).view(np.int64) for a, b in zip(cuts, cuts[1:])]
    return pa.array(lists, pa.list_(pa.int64()))


def runs_around(texts: pa.Array, found: pa.Array) -> pa.Array:
    """Every run of ``LEAST`` words of a text that holds one of its seeds in ``found``: hash and first word."""
    out = []
    for text, own in zip(texts, found):
        words, first = word_hashes(pa.array([text.as_py()], pa.string()))
        place, values = seeds(words, first)
        near = np.zeros(max(0, len(words) - LEAST + 2), np.int32)
        for at in place[np.isin(values.view(np.int64), np.asarray(own.values))]:
            near[max(0, at - REACH + 1)] += 1
            near[min(at + 1, len(near) - 1)] -= 1
        at = np.flatnonzero(np.cumsum(near)[:-1])
        out.append(pa.StructArray.from_arrays([pa.array(run_hashes(words, LEAST)[at].view(np.int64)), pa.array(at, pa.int32())], ["run", "at"]))
    sizes = np.cumsum([0, *map(len, out)])
    kind = pa.struct([("run", pa.int64()), ("at", pa.int32())])
    return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.concat_arrays([pa.array([], kind), *out]))


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (run, text, at) of one part of the sorted array whose run another text has too: ``state`` is FOUND.

    The first and the last run of a part can continue in the one before or behind.
    Their rows come as OPEN if they are of one text here, and the first and last of
    them as WITNESS otherwise.
    """
    table = pa.Table.from_batches(batches) if (batches := [b for b in batches if len(b)]) else None
    if table is None:
        return
    run, text, at = (np.asarray(table[c]) for c in ("run", "text", "at"))
    begins = np.flatnonzero(np.concatenate(([True], run[1:] != run[:-1])))
    ends = np.append(begins[1:], len(run))
    several = text[begins] != text[ends - 1]  # texts are sorted within a run
    found = np.flatnonzero(np.repeat(several, ends - begins))
    edges = {0, len(begins) - 1}
    open_ = np.concatenate([np.arange(begins[e], ends[e]) for e in edges if not several[e]] or [np.zeros(0, int)])
    witness = np.array([row for e in edges if several[e] for row in (begins[e], ends[e] - 1)], int)
    rows = np.concatenate((found, open_, witness))
    state = np.repeat([FOUND, OPEN, WITNESS], [len(found), len(open_), len(witness)]).astype(np.int32)
    yield pa.record_batch([pa.array(run[rows]), pa.array(text[rows]), pa.array(at[rows]), pa.array(state)], ["run", "text", "at", "state"])


def joined_runs(starts: pa.Array) -> pa.Array:
    """The passages that overlapping runs make up, from the runs' first words in order."""
    out = []
    for own in starts:
        at = np.asarray(own.values)
        new = np.flatnonzero(np.concatenate(([True], at[1:] > at[:-1] + LEAST)))
        out.append([{"first_word": int(a), "words": int(b - a + LEAST)} for a, b in zip(at[new], at[np.append(new[1:], len(at)) - 1])])
    return pa.array(out, pa.list_(pa.struct([("first_word", pa.int32()), ("words", pa.int32())])))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of ``LEAST`` words or more that stand in several of ``docs`` (doc_id, text).

    Returns one row per document and passage: doc_id, first_word (from 0) and words.
    Words are runs of characters other than ASCII white space. A text that several
    rows have is one passage as a whole, if it is long enough; repeated rows count as
    such. What only repeats within one text is no passage. Null, empty and short texts
    have none, and other columns play no part.
    """
    ship_package(docs.sparkSession)
    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    key = F.md5(F.coalesce("text", F.lit("")))
    rows = saved(read.select("doc_id", key.alias("key"), F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("size"),
                             F.arrow_udf(seed_lists, "array<long>")("text").alias("seeds")).where(F.col("size") >= LEAST)
                 .withColumn("row", F.monotonically_increasing_id()), "seeds")
    texts = saved(rows.groupBy("key").agg(F.min(F.struct("row", "doc_id")).alias("first"), F.count("*").alias("copies"), F.first("size").alias("size"))
                  .select("key", F.col("first.row").alias("row"), F.col("first.doc_id").alias("first_id"), "copies", "size"), "texts")
    # Both sides are read from files, so that adaptive execution can split frequent seeds.
    sparse = saved(rows.select("row", "seeds").join(texts.select("row"), "row").select("row", F.explode("seeds").alias("seed")), "suffixes")
    shared = saved(sparse.groupBy("seed").agg(F.count("*").alias("texts")).where("texts > 1").select("seed"), "shared")
    found = sparse.join(shared, "seed").groupBy("row").agg(F.collect_list("seed").alias("found"))
    wanted = saved(found.join(texts, "row").select(F.col("row").alias("of"), "key", F.col("first_id").alias("doc_id"), "found"), "wanted")
    # One row of each text; only repeated rows are left to drop.
    whole = (read.select(F.col("doc_id").alias("id"), "text", key.alias("text_key"))
             .join(wanted, (F.col("text_key") == wanted["key"]) & F.col("id").eqNullSafe(wanted["doc_id"])).dropDuplicates(["of"]))
    runs = saved(whole.select(F.col("of").alias("text"), F.inline(F.arrow_udf(runs_around, "array<struct<run:long,at:int>>")("text", "found")))
                 .select("run", "text", "at"), "runs")
    order = ["run", "text", "at"]
    compared = saved(runs.repartitionByRange(max(1, runs.count() // PART), *order).sortWithinPartitions(*order)
                     .mapInArrow(compare_neighbours, "run long, text long, at int, state int"), "neighbours")
    edges = compared.where(F.col("state") != FOUND).groupBy("run").agg(F.min("text").alias("low"), F.max("text").alias("high")).where("low <> high").select("run")
    again = compared.where(F.col("state") == FOUND).union(compared.where(F.col("state") == OPEN).join(edges, "run", "left_semi").select(*compared.columns))
    passages = (again.groupBy("text").agg(F.array_sort(F.collect_set("at")).alias("starts"))
                .select(F.col("text").alias("row"), F.arrow_udf(joined_runs, "array<struct<first_word:int,words:int>>")("starts").alias("passages")))
    # A text with copies is a passage as a whole.
    entire = F.array(F.struct(F.lit(0).alias("first_word"), F.col("size").cast("int").alias("words")))
    own = (texts.join(passages, "row", "left").withColumn("passages", F.when(F.col("copies") > 1, entire).otherwise(F.col("passages")))
           .where("passages is not null").select("key", "passages"))
    return join_hot(rows.select("doc_id", "key", "row"), saved(own, "passages"), ["key"], F.col("row")).select("doc_id", F.inline("passages"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The passages that several ``documents`` share."""
    return repeated_passages(read_table(spark, folder, "documents"))
