"""Mix the documents of many sources to target weights by weighted fair queueing.

Every document of a source, in a shuffled order, gets a virtual finish time: the
words that its source has sent up to and including it, divided by the source's
target. Documents are taken in the order of their finish times until the total
budget is reached, so every source keeps its share at any point of the mix. A source
that must send more words than it has sends its documents again, at most
``MAX_REPEATS`` times in all. Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treelift.llm.common import saved
from treelift.sources.tables import read_table

# A source sends each of its documents at most so many times.
MAX_REPEATS = 3
# Weights of the sources in code point order, repeated.
WEIGHTS = (1, 2, 3)
# Running sums are taken within so many slices of a source, or of a unit of finish
# time, and over the slices' totals: no task holds a whole source.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """One row per source of ``sized`` (source, words): source, source_size, target.

    The targets share the words of all documents by weight. None exceeds
    ``MAX_REPEATS`` times its source's words; what is cut off is shared again by
    weight among the rest. Sources are capped in the order in which they reach
    their cap; the first one that stays below it sets the words per unit of weight
    for itself and all behind it. A null source comes last.
    """
    sizes = sized.groupBy("source").agg(F.sum("words").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    choices = F.array(*[F.lit(float(w)) for w in weights])
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()

    def left(column: str, total: str) -> Column:
        return F.sum(total).over(whole) - F.coalesce(F.sum(column).over(before), F.lit(0.0))

    steps = (sizes.withColumn("weight", F.get(choices, F.pmod(place, F.lit(len(weights)))))
             .withColumn("cap", F.lit(float(MAX_REPEATS)) * F.col("source_size"))
             .withColumn("full_at", F.col("cap") / F.col("weight"))
             .withColumn("level", left("cap", "source_size") / left("weight", "weight"))
             .withColumn("step", F.row_number().over(order)))
    below = F.col("full_at") >= F.col("level")
    level = F.min_by(F.when(below, F.col("level")), F.when(below, F.col("step"))).over(whole)
    return steps.select("source", "source_size", F.least("cap", F.col("weight") * level).alias("target"))


def _sent(entries: DataFrame) -> DataFrame:
    """Add ``sent``: the words of the source up to and including the entry, in shuffled order."""
    sliced = entries.withColumn("slice", F.shiftrightunsigned("place", 52))
    over = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (sliced.groupBy("source", "slice").agg(F.sum("words").alias("total"))
              .select(F.col("source").alias("of"), F.col("slice").alias("at"), F.coalesce(F.sum("total").over(over), F.lit(0)).alias("before")))
    within = Window.partitionBy("source", "slice").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    return (sliced.withColumn("within", F.sum("words").over(within))
            .join(before, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
            .withColumn("sent", F.col("before") + F.col("within")).drop("of", "at", "before", "within", "slice"))


def _last_finish(turns: DataFrame, budget: int) -> float:
    """The latest finish time up to which the ``turns`` (finish, words) fit the budget."""
    sliced = turns.withColumn("slice", F.floor(F.col("finish") * SLICES))
    totals = sliced.groupBy("slice").agg(F.sum("words").alias("total"))
    upto = F.sum("total").over(Window.orderBy("slice"))
    edge = totals.withColumn("upto", upto).where(F.col("upto") > budget).orderBy("slice").first()
    if edge is None:
        return float("inf")
    fits = (sliced.where(F.col("slice") == edge["slice"])
            .withColumn("upto", F.lit(edge["upto"] - edge["total"]) + F.sum("words").over(Window.orderBy("finish")))
            .where(F.col("upto") <= budget).agg(F.max("finish")).first()[0])
    # Nothing of the edge slice fits: all slices before it do.
    return fits if fits is not None else (edge["slice"] - 0.5) / SLICES


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, text, source).

    Returns one row per distinct (doc_id, source, text): doc_id, source, text_hash,
    repeats (rows of ``docs`` that are equal in these, taken alike), size (words;
    a null text has none), source_size and target of its source, and copies, from 0
    to ``MAX_REPEATS``. A null source is a source of its own, documents without
    words are never taken, and an empty table gives no rows. The shuffle is a hash
    of seed, id and text, so reruns agree. Other columns play no part.
    """
    sized = docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), word_count(F.col("text")).alias("size"))
    entries = saved(sized.groupBy("doc_id", "source", "text_hash", "size").agg(F.count("*").alias("repeats"))
                    .withColumn("words", F.col("size") * F.col("repeats"))
                    .withColumn("place", F.xxhash64(F.lit(seed), "doc_id", "text_hash")), "entries")
    targets = saved(source_targets(entries, weights), "targets").withColumnRenamed("source", "of")
    budget = targets.agg(F.sum("source_size")).first()[0] or 0
    queued = saved(_sent(entries).join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of"), "queued")

    def finish(turn: Column) -> Column:
        return (F.col("sent") + turn * F.col("source_size")) / F.col("target")

    rounds = F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1))
    turns = (queued.where("words > 0").withColumn("turn", F.explode(rounds)).select(finish(F.col("turn")).alias("finish"), "words"))
    last = _last_finish(turns, budget)
    taken = F.size(F.filter(rounds, lambda turn: finish(turn) <= F.lit(last)))
    return queued.select("doc_id", "source", "text_hash", "repeats", "size", "source_size", "target",
                         F.when(F.col("words") > 0, taken).otherwise(0).alias("copies"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """The mixed documents, with the columns of ``docs``: each as many times as the mix takes it."""
    plan = mix_plan(docs, weights, seed).where("copies > 0").select(
        F.col("doc_id").alias("_plan_id"), F.col("source").alias("_plan_source"), F.col("text_hash").alias("_plan_hash"), F.col("copies").alias("_plan_copies"))
    match = (F.col("doc_id").eqNullSafe(F.col("_plan_id")) & F.col("source").eqNullSafe(F.col("_plan_source"))
             & (F.xxhash64("text") == F.col("_plan_hash")))
    return (docs.join(plan, match).withColumn("_plan_turn", F.explode(F.sequence(F.lit(1), F.col("_plan_copies")))).select(*docs.columns))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all ``documents``: doc_id, size, source_size, target, taken (words, repeats counted)."""
    plan = mix_plan(read_table(spark, folder, "documents"))
    each = plan.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int"))))
    return each.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
