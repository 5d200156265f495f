import numpy as np

from treelift.llm.prefix_forest import INDEX_BLOCK, SHARE, TREES, Forest, index_vectors, marks, nearest, nearest_embeddings

SCHEMA = "vec_id long, embedding array<float>, size string"


def brute_force(rows, queries, k=10):
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float32).astype(float)
    found = {}
    for q in queries:
        score = np.sqrt(((x - x[ids == q][0]) ** 2).sum(1))
        order = [i for i in np.lexsort((ids, score)) if ids[i] != q][:k]
        found[q] = [(int(ids[i]), float(score[i])) for i in order]
    return found


def by_query(frame):
    found = {}
    for r in frame.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def test_finds_neighbours_and_skips_odd_vectors(spark):
    random = np.random.default_rng(2)
    centres = random.standard_normal((12, 16)) * 4
    rows = [(i, [float(v) for v in np.float32(centres[i % 12] + random.standard_normal(16))]) for i in range(900)]
    rows += [(900 + i, rows[100][1]) for i in range(50)]  # copies of one query: ties
    odd = [(2000, None), (2100, [0.0] * 16), (2200, [float("nan")] * 16), (2300, [1.0, None] * 8), (2400, []), (2500, [float("inf")] * 16), (None, rows[0][1])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd + rows[:3]] + [(3000, [1.0, 2.0], "x"), (3001, [1.0, 3.0], "x")], SCHEMA)
    index = index_vectors(table)
    found = by_query(nearest(index, index.where("vec_id % 100 = 0")))
    expected = brute_force(rows, range(0, 950, 100))
    assert found.pop(3000) == [(3001, 1.0)]
    assert set(found) == set(expected)
    hits = sum(len(set(found[q]) & set(expected[q])) for q in expected)
    assert hits >= 0.95 * 10 * len(expected)
    assert found[100] == expected[100]


def test_few_and_no_rows(spark):
    index = index_vectors(spark.createDataFrame([(0, [1.0, 0.0], "x"), (5, [0.0, 1.0], "x")], SCHEMA))
    assert by_query(nearest(index, index.where("vec_id = 0"))) == {0: [(5, 2 ** 0.5)]}
    none = index_vectors(spark.createDataFrame([], SCHEMA))
    assert nearest(none, none).count() == 0


def test_recall_on_tables(spark, sf001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    found = by_query(nearest_embeddings(spark, sf001))
    expected = brute_force(rows, [r[0] for r in rows if r[0] % 100 == 0])
    assert sum(len(set(found[q]) & set(expected[q])) for q in expected) >= 0.9 * sum(map(len, expected.values()))


def searched(x, queries, k=10):
    """Each query's recall among the candidates of one block, and the mean share of the block that they are."""
    found = marks(np.float32(x))
    recall, share = [], []
    for query, rows in zip(queries, Forest(found).candidates(found[queries], max(TREES * (k + 1), int(SHARE * len(x))))):
        score = ((x - x[query]) ** 2).sum(1)
        score[query] = np.inf
        recall.append(np.isin(np.argsort(score, kind="stable")[:k], rows).mean())
        share.append(len(rows) / len(x))
    return np.array(recall), np.mean(share)


def test_a_group_of_copies_does_not_end_a_search():
    random = np.random.default_rng(5)
    x = random.standard_normal((4096, 16))
    x[-1365:] = x[-1] + random.standard_normal((1365, 16)) * 1e-3
    recall, _ = searched(x, np.arange(300))
    assert recall.min() >= 0.8


def test_recall_when_not_all_rows_are_compared(spark, data_root):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").collect()]
    found = by_query(nearest_embeddings(spark, f"{data_root}/sf0.1"))
    expected = brute_force(rows, [r[0] for r in rows if r[0] % 100 == 0])
    assert sum(len(set(found[q]) & set(expected[q])) for q in expected) >= 0.9 * sum(map(len, expected.values()))
    for x in (np.array([r[1] for r in rows], float), np.random.default_rng(3).standard_normal((INDEX_BLOCK, 64))):
        recall, share = searched(x, np.arange(0, len(x), len(x) // 200))
        assert recall.mean() >= 0.9 and share < 0.6
