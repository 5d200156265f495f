from pyspark.sql import functions as F

from treelift.llm.source_mix import mix_documents, mix_plan

SCHEMA = "doc_id long, text string, source string, slice string"


def shared(sizes, weights=(1, 2, 3)):
    """Targets by repeated sharing: cap, share the excess again, until none is above its cap."""
    names = sorted([s for s in sizes if s is not None]) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level > 3 * sizes[s]}
        if not over:
            return target | {s: weight[s] * level for s in open_}
        for s in over:
            target[s] = 3 * sizes[s]
            left -= target[s]
        open_ -= over
    return target


def test_targets_and_shares(spark):
    rows = [(i, "w " * (1 + i % 7), s, "x") for i, s in enumerate(["a"] * 600 + ["b"] * 40 + ["c"] * 30 + [None] * 50 + ["é"] * 300)]
    rows += [(5000, None, "b", None), (5001, "", "b", None), (None, "x y", "a", None), (7, "w", "a", "x"), (7, "w", "a", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = mix_plan(docs).toPandas()
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    expected = shared(sizes)
    assert plan.repeats.sum() == len(rows)
    for source, own in plan.groupby(plan.source.fillna("-"), dropna=False):
        key = None if source == "-" else source
        assert abs(own.target.iloc[0] - expected[key]) < 1e-6
        assert abs((own["size"] * own.copies * own.repeats).sum() - expected[key]) <= 14
        assert own.source_size.iloc[0] == sizes[key]
    assert plan.copies.max() <= 3 and (plan.copies[plan["size"] == 0] == 0).all()
    again = mix_plan(docs.repartition(5)).toPandas()
    key = ["doc_id", "text_hash"]
    assert plan.sort_values(key).copies.tolist() == again.sort_values(key).copies.tolist()


def test_mixed_documents_repeat_as_planned(spark):
    docs = spark.createDataFrame([(i, "a b c", "s" if i < 30 else "t", str(i)) for i in range(36)], SCHEMA)
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    planned = mix_plan(docs).agg(F.sum("copies")).first()[0]
    assert mixed.count() == planned > 0


def test_empty_table(spark):
    assert mix_plan(spark.createDataFrame([], SCHEMA)).count() == 0
