import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from treelift.llm.quality_votes import document_quality, fit_voters, quality_score, term_counts
from treelift.llm.word_hashes import word_hashes

SCHEMA = "doc_id long, text string, score string"


def test_word_hashes_match_words():
    texts = ["a b  c", None, "", " lead", "c b\ta\n", "é b", "x" * 3_000_000 + " a", "a"]
    hashes, first = word_hashes(pa.array(texts))
    names = {}
    for text, low, high in zip(texts, first, first[1:]):
        words = (text or "").split()
        assert high - low == len(words)
        for word, value in zip(words, hashes[low:high]):
            assert names.setdefault(word, value) == value
    assert len(set(names.values())) == len(names)


def test_repeats_are_counted():
    counts = term_counts(pa.array(["a a a b", "a b a b", "", "ab"]))
    assert counts[:, -5:].tolist() == [[2, 0, 0, 0, 2], [0, 2, 0, 0, 2], [0] * 5, [0, 0, 0, 0, 1]]


def test_votes_follow_the_labels(spark):
    rng = random.Random(5)
    good = [(i, " ".join(rng.choice(["the", "house", "was", "green", "and", "tall"]) for _ in range(30)), "x") for i in range(60)]
    bad = [(i, " ".join(rng.choice(["BUY!!", "NOW!!", "$$$", "WIN!!"]) for _ in range(30)), "x") for i in range(60, 120)]
    odd = [(None, None, None), (500, "", "x"), (500, "", "x"), (501, "the house was green " * 50_000, None)]
    docs = spark.createDataFrame(good + bad + odd, SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)] + [(0, 1), (2, None), (None, 1), (9999, 0)], "doc_id long, quality int")
    voters = fit_voters(docs, labels)
    found = {r.doc_id: r.q for r in docs.select("doc_id", quality_score("text", voters).alias("q")).collect()}
    assert all((found[i] >= 0.5) == (i < 60) for i in range(120)) and found[501] > 0.5
    assert abs(found[500] - np.mean(voters.labels)) < 1e-6 and found[None] == found[500]
    assert 0 < len(fit_voters(docs, labels, voters=7).labels) <= 7


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "x")], SCHEMA)
    voters = fit_voters(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert docs.select(quality_score("text", voters)).first()[0] == 0.5
    assert docs.limit(0).select(quality_score("text", voters)).count() == 0


def test_held_out_accuracy(spark, sf001):
    scored = document_quality(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    right = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.97
