"""Text quality by votes of the nearest labelled documents in a latent-semantic space.

A bounded sample of labelled documents is turned into term vectors, whose largest
singular directions span the latent space. The sample's latent vectors go to every
task, which compares each document with all of them exactly, in blocks, and lets the
nearest ones vote with the weight of their similarity. Terms are byte trigrams of the
whole text and how soon its words repeat; who wrote a text, or where, plays no part.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treelift.llm.word_hashes import utf8, word_hashes
from treelift.session import ship_package
from treelift.sources.tables import read_table

# Labelled documents that vote: bounds what is fitted on one machine and sent to tasks.
VOTERS = 4096
# Directions of the latent space, and how many of the nearest voters are heard.
DIRECTIONS = 32
NEAREST = 15
# Votes count with this power of the cosine.
SHARPNESS = 8
# Trigrams are hashed to so many terms; words that repeat after 1, 2 ... words to so many.
TRIGRAMS = 2048
REPEATS = 4
BLOCK = 512

_codes = np.random.default_rng(1).integers(0, TRIGRAMS, (3, 256)).astype(np.uint16)


def term_counts(texts: pa.Array) -> np.ndarray:
    """One row per text: counts of its hashed trigrams, of words repeated after 1, 2 ... words, and of other words."""
    data, begins = utf8(texts)
    counts = np.zeros((len(texts), TRIGRAMS + REPEATS + 1), np.float32)
    for row, (low, high) in enumerate(zip(begins, begins[1:])):
        for at in range(low, high - 2, 1 << 20):  # bounded arrays for very long texts
            part = data[at:min(high, at + (1 << 20) + 2)]
            codes = _codes[0][part[:-2]] ^ _codes[1][part[1:-1]] ^ _codes[2][part[2:]]
            counts[row, :TRIGRAMS] += np.bincount(codes, minlength=TRIGRAMS)
    words, first = word_hashes(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    new = np.ones(len(words), bool)
    for gap in range(1, REPEATS + 1):
        again = np.zeros(len(words), bool)
        again[gap:] = (words[gap:] == words[:-gap]) & (text[gap:] == text[:-gap]) & new[gap:]
        counts[:, TRIGRAMS + gap - 1] = np.bincount(text[again], minlength=len(texts))
        new &= ~again
    counts[:, -1] = np.bincount(text[new], minlength=len(texts))
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class Voters:
    """Latent vectors and labels of the sample, and the way from term counts to the latent space."""

    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @staticmethod
    def weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
        return np.hstack([_unit(np.sqrt(counts[:, :TRIGRAMS]) * rarity), _unit(counts[:, TRIGRAMS:])])

    @classmethod
    def fitted(cls, counts: np.ndarray, labels: np.ndarray) -> Voters:
        rarity = np.log((1 + len(counts)) / (1 + (counts[:, :TRIGRAMS] > 0).sum(axis=0))).astype(np.float32) + 1

        def blocks():  # the weighted terms of all voters are never held at once
            return (cls.weighted(counts[low:low + BLOCK], rarity) for low in range(0, len(counts), BLOCK))

        directions = np.linalg.eigh(sum(terms.T @ terms for terms in blocks()))[1][:, -DIRECTIONS:].astype(np.float32)
        return cls(rarity, directions, np.concatenate([_unit(terms @ directions) for terms in blocks()]), labels.astype(np.float32))

    def scores(self, texts: pa.Array) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        near = _unit(self.weighted(term_counts(texts), self.rarity) @ self.directions) @ self.vectors.T
        heard = min(NEAREST, len(self.labels))
        best = np.argpartition(-near, heard - 1, axis=1)[:, :heard]
        weight = np.maximum(np.take_along_axis(near, best, axis=1), 0).astype(float) ** SHARPNESS
        total = weight.sum(axis=1)
        votes = (weight * self.labels[best]).sum(axis=1) / np.maximum(total, 1e-30)
        return np.clip(np.where(total > 1e-30, votes, self.labels.mean()), 0, 1)


_PARTS = tuple(field.name for field in fields(Voters))


def fit_voters(docs: DataFrame, labels: DataFrame, voters: int = VOTERS) -> Voters:
    """Fit on at most ``voters`` documents of ``docs`` (doc_id, text), chosen by a hash of their id.

    ``labels`` (doc_id, quality): 1 good, 0 bad; other values are left out, and an id
    with several labels votes for their mean.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.avg("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id")).limit(voters))

    @F.arrow_udf("array<float>")
    def counted(texts: pa.Array) -> pa.Array:
        blocks = [term_counts(texts.slice(low, BLOCK)) for low in range(0, len(texts), BLOCK)]
        flat = np.concatenate(blocks) if blocks else np.zeros((0, 1), np.float32)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1) * flat.shape[1], pa.int32()), pa.array(flat.ravel()))

    def fitted(found: pa.Table) -> pa.Table:
        counts = np.asarray(found["terms"].combine_chunks().flatten(), np.float32).reshape(len(found), TRIGRAMS + REPEATS + 1)
        voters = Voters.fitted(counts, np.asarray(found["quality"], float))
        return pa.table({name: pa.array([np.ascontiguousarray(getattr(voters, name), np.float32).tobytes()]) for name in _PARTS})

    # Repeated ids could match more rows than were chosen, so the bound holds again here.
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id", "text")).limit(voters)
    # One task holds all term counts; what comes back is a fiftieth of them.
    row = (found.select("quality", counted("text").alias("terms")).groupBy()
           .applyInArrow(fitted, ", ".join(f"{name} binary" for name in _PARTS)).first())
    parts = [np.frombuffer(row[name], np.float32) if row else np.zeros(0, np.float32) for name in _PARTS]
    return Voters(parts[0], parts[1].reshape(-1, DIRECTIONS), parts[2].reshape(-1, DIRECTIONS), parts[3])


def quality_score(text: Column | str, voters: Voters) -> Column:
    """The quality of a whole text from 0 to 1; 0.5 and more speaks for a good one.

    A null or empty text, or one that resembles no voter, gets the share of good
    voters. Without any voter every text gets 0.5.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        blocks = [voters.scores(texts.slice(low, BLOCK)) for low in range(0, len(texts), BLOCK)]
        return pa.array(np.concatenate(blocks) if blocks else np.zeros(0))

    return score(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from fitting, by a checksum of its id: one third of all."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_on_folder(spark: SparkSession, folder: str, docs: DataFrame) -> Voters:
    """Voters from ``docs`` and the ``labels`` table of ``folder``, without held-out labels."""
    return fit_voters(docs, read_table(spark, folder, "labels").where(~held_out(F.col("doc_id"))))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all ``documents``: doc_id, held_out, score, predicted (1 from 0.5)."""
    docs = read_table(spark, folder, "documents")
    voters = fit_on_folder(spark, folder, docs)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), voters).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
