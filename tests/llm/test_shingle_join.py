import random

import numpy as np

from treelift.llm import shingle_join
from treelift.llm.shingle_join import drop_near_copies, near_copies

SCHEMA = "doc_id long, text string, key string, tokens string"


def brute_force(rows):
    def shingles(text):
        words = (text or "").split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(r[1]) for r in rows]
    root, links = list(range(len(rows))), [0] * len(rows)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            same = len(a & b) >= 0.8 * len(a | b) - 1e-9 if a and b else rows[i][1] == rows[j][1] or not (rows[i][1] or rows[j][1])
            if same:
                links[i] += 1
                links[j] += 1
                root[max(find(i), find(j))] = min(find(i), find(j))
    classes = {}
    for i in range(len(rows)):
        classes.setdefault(find(i), []).append(rows[i][0])
    return sorted((rows[i][0], min(classes[find(i)]), len(classes[find(i)]), links[i]) for i in range(len(rows)))


def documents():
    rng = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choice(words) for _ in range(60))
    rows = []
    for i in range(60):
        text = [rng.choice(words) for _ in range(rng.choice([4, 30, 120, 300]))]
        rows.append(" ".join(text))
        for _ in range(i % 4):
            copy = list(text)
            for _ in range(rng.choice([0, 1, 2, 6])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy))
    rows += [passage + " " + " ".join(rng.choice(words) for _ in range(90)) for _ in range(40)]
    rows += [None, "", "a b", "a  b", "a b", "long " * 40_000, "long " * 40_001, " "]
    ids = list(range(len(rows)))
    rng.shuffle(ids)
    return [(i, t, "x", "y") for i, t in zip(ids, rows)]


def check(found, rows):
    assert sorted((r.doc_id, r.class_id, r.class_size, r.links) for r in found) == brute_force(rows)


def test_matches_brute_force(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    check(near_copies(docs).collect(), rows)
    left = drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted({r[1] for r in brute_force(rows)})


def test_large_buckets_are_split_without_loss(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "SMALL", 4)
    rng = random.Random(2)
    base = [f"w{rng.randrange(10**6)}" for _ in range(200)]
    rows = []
    for i in range(40):
        copy = list(base)
        copy[rng.randrange(200)] = f"new{i}"
        rows.append((i, " ".join(copy), "x", "y"))
    check(near_copies(spark.createDataFrame(rows, SCHEMA)).collect(), rows)


def test_repeated_and_no_rows(spark):
    docs = spark.createDataFrame([(5, "a b c", "x", "y")] * 3 + [(None, "z", "x", "y")], SCHEMA)
    assert sorted((r.class_size, r.links) for r in near_copies(docs).collect()) == [(1, 0), (3, 2), (3, 2), (3, 2)]
    assert drop_near_copies(docs).count() == 2
    assert near_copies(docs.limit(0)).count() == 0


def test_near_copies_without_an_id(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(None, text), (None, text), (7, text + " end"), (None, "new " + text), (8, "another text of more than five words")]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    found = sorted((r.class_id, r.class_size, r.links, r.keeps) for r in near_copies(docs).collect())
    assert found == [(7, 4, 3, False)] * 3 + [(7, 4, 3, True), (8, 1, 0, True)]
    assert sorted(r.doc_id for r in drop_near_copies(docs).collect()) == [7, 8]


def test_tokens_estimate_similarity():
    import pyarrow as pa

    words = [str(i) for i in range(1000)]
    a, b = shingle_join.smallest_hashes(pa.array([" ".join(words), " ".join(words[:900])])).to_pylist()
    assert abs(np.mean(np.array(a) == np.array(b)) - 0.9) < 0.15
