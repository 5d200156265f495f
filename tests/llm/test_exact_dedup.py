import hashlib
import random
import re

from treelift.llm.exact_dedup import LONGEST, cut_points, drop_exact_copies, exact_groups

SCHEMA = "doc_id long, text string, chunks string, row string"


def texts():
    rng = random.Random(3)
    long = " ".join(rng.choice(["alpha", "beta", "gamma", "delta"]) + str(rng.randrange(99)) for _ in range(60_000))
    return ["a b", "a  b", "a\t\n b", "a b ", "a b", None, "", " ", long, long, long[:-1], long.replace("alpha7 ", "alpha8 ", 1), "x" * 300_000, "é", "é"]


def brute_force(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    return {(i, hashlib.sha256(t.encode()).hexdigest()): (min(ids), len(ids)) for t, ids in groups.items() for i in ids}


def check(spark, **options):
    rows = [(100 - i, t, "c", "r") for i, t in enumerate(texts())] + [(7, "a b", None, None), (7, "other", None, None)]
    found = exact_groups(spark.createDataFrame(rows, SCHEMA), **options).collect()
    assert len(found) == len(rows)
    expected = brute_force(rows)
    for r in found:
        assert expected[r.doc_id, r.text_sha256] == (r.keep_id, r.group_size)
    assert sum(r.kept for r in found) == len({r.text_sha256 for r in found})
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_matches_brute_force(spark):
    check(spark)


def test_clashing_identifiers_are_told_apart(spark):
    check(spark, identify=lambda chunk: len(chunk) % 3)


def test_chunks_follow_content():
    data = texts()[8].encode()
    ends = cut_points(data)
    assert ends[-1] == len(data) and ends == sorted(set(ends)) and max(b - a for a, b in zip([0] + ends, ends)) <= LONGEST
    moved = cut_points(b"a few more words in front " + data)
    assert len({e - 26 for e in moved} & set(ends)) > 0.95 * len(ends)


def test_rows_that_stay_keep_their_columns(spark):
    rows = [(1, "a b", "k", "r"), (1, "a b", "k", "r"), (2, "a  b", "k", "r"), (3, None, None, None), (4, "", None, None), (None, "z", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == [(0, "z"), (1, "a b"), (3, "")]
    assert drop_exact_copies(docs.limit(0)).count() == 0


def test_repeated_lines_make_few_chunks():
    from treelift.llm.exact_dedup import SHORTEST

    for line in range(200):  # some of these lines hold a place where texts are cut
        data = f"the same line, number {line} \n".encode() * 2000
        ends = cut_points(data)
        assert ends[-1] == len(data) and len(ends) <= len(data) // SHORTEST + 1
