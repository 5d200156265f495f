"""Steps that the corpus operators share: written tables, joins with hot keys, components."""

from __future__ import annotations

import os

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treelift.session import work_folder

# A key of a joined table is dealt to this many tasks, however many rows carry it.
SALTS = 16
# Size of bitmaps that filter rows before a shuffle: 8 MB.
BITS = 1 << 26


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it back.

    Later steps then start from files that survive a lost executor, and rows that
    were numbered or sampled stay as they were.
    """
    path = work_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_hot(rows: DataFrame, by_key: DataFrame, on: list[str], spread: Column, how: str = "inner") -> DataFrame:
    """Join ``rows``, where one key may hold a third of all rows, to a table with one row a key.

    ``spread`` is any column of ``rows`` that varies within a key. Every key's rows
    are split over ``SALTS`` tasks by it, and the one row of the key goes to each.
    Null keys match nothing.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int"))
    copies = by_key.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copies, [*on, "_salt"], how).drop("_salt")


def bitmap(hashes: DataFrame) -> Broadcast:
    """A broadcast bitmap of the column ``hash`` (long), to tell rows that may be among ``hashes`` from those that aren't.

    At most ``BITS`` / 64 rows reach the driver, however many hashes there are.
    """
    spark = hashes.sparkSession
    words = (hashes.groupBy(F.shiftright(F.col("hash").bitwiseAND(F.lit(BITS - 1)), 6).alias("at"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("bits")).toArrow())
    bits = np.zeros(BITS // 64, np.uint64)
    bits[np.asarray(words["at"])] = np.asarray(words["bits"]).view(np.uint64)
    return spark.sparkContext.broadcast(bits)


def in_bitmap(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each of ``hashes`` (unsigned) may be in the bitmap; false only if it isn't."""
    at = hashes & np.uint64(BITS - 1)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (a, b): one row (node, root) per node, the smallest node as root.

    Alternates two rewrites until nothing changes: every node's larger neighbours
    are linked to its smallest neighbour, then every node's smaller neighbours are.
    Both keep the components and turn each into a star. The number of passes grows
    with the logarithm of the longest chain, and each pass is written to disk.
    """
    links = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = (join_hot(both.where("b > a"), least, ["a"], F.col("b"))
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        large = saved(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        joined = join_hot(large, least, ["a"], F.col("b"))
        small = saved(joined.select("a", F.col("least").alias("b"))
                      .union(joined.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
                      .distinct(), "links")
        moved = small.exceptAll(links).limit(1).count() + links.exceptAll(small).limit(1).count()
        links = small
        if not moved:
            break
    roots = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def tokenizer_file(name: str) -> bytes:
    """Bytes of a tokenizer file; a bare name is looked up in the folder that TOKENIZER_DIR names."""
    path = name if os.path.dirname(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, "rb") as file:
        return file.read()
