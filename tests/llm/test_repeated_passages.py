import random

from treelift.llm import repeated_passages as module
from treelift.llm.repeated_passages import LEAST, repeated_passages

SCHEMA = "doc_id long, text string, key string, run string"


def brute_force(rows):
    texts = [(r[1] or "").split() for r in rows]
    holders = {}
    for row, words in enumerate(texts):
        for at in range(len(words) - LEAST + 1):
            holders.setdefault(tuple(words[at:at + LEAST]), set()).add(row)
    found = []
    for row, words in enumerate(texts):
        starts = [at for at in range(len(words) - LEAST + 1) if len(holders[tuple(words[at:at + LEAST])]) > 1]
        spans = []
        for at in starts:
            if spans and at <= spans[-1][1]:
                spans[-1][1] = at + LEAST
            else:
                spans.append([at, at + LEAST])
        found += [(rows[row][0], a, b - a) for a, b in spans]
    return sorted(found, key=str)


def documents():
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(5000)}"
    passages = [[word() for _ in range(n)] for n in (49, 50, 51, 80, 300)]
    rows = []
    for i in range(60):
        text = [word() for _ in range(rng.randrange(0, 300))]
        for passage in rng.sample(passages, rng.randrange(0, 3)):
            at = rng.randrange(len(text) + 1)
            text[at:at] = passage
        rows.append((i, " ".join(text), "x", "y"))
    long = " ".join(word() for _ in range(30_000))
    rows += [(70, long, "x", "y"), (71, long, "x", "y"), (72, "again " * 90, "x", "y"), (73, "again " * 60, "x", "y"), (74, "alone " * 90, "x", "y"),
             (None, " ".join(passages[3]), None, None), (75, None, "x", "y"), (76, "", "x", "y"), (77, "short text", "x", "y"), (78, "short text", "x", "y")]
    return rows


def passages(docs):
    return sorted(((r.doc_id, r.first_word, r.words) for r in repeated_passages(docs).collect()), key=str)


def test_matches_brute_force(spark):
    rows = documents()
    assert passages(spark.createDataFrame(rows, SCHEMA)) == brute_force(rows)


def test_runs_that_continue_in_the_next_part(spark, monkeypatch):
    monkeypatch.setattr(module, "PART", 40)
    rng = random.Random(8)
    passage = " ".join(f"w{rng.randrange(5000)}" for _ in range(70))
    rows = [(i, f"a{i} {passage} b{i}", "x", "y") for i in range(90)] + [(200, "same " * 80, "x", "y"), (201, "same " * 300, "x", "y"), (202, "one " * 300, "x", "y")]
    assert passages(spark.createDataFrame(rows, SCHEMA)) == brute_force(rows)


def test_repeated_and_no_rows(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text, "x", "y")] * 2, SCHEMA)
    assert passages(docs) == [(1, 0, 60), (1, 0, 60)]
    assert passages(docs.limit(0)) == passages(docs.limit(1)) == []
