"""The boosted-tree trainer: worked examples, a brute-force split search, scoring paths."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from treelift.boosting import trainer
from treelift.boosting.model import BoostedTreesModel
from treelift.boosting.params import BoostParams
from treelift.boosting.trainer import train


def _frame(spark, xs, ys):
    rows = [(i, [float(v) for v in (x if isinstance(x, (list, tuple)) else [x])], float(y))
            for i, (x, y) in enumerate(zip(xs, ys))]
    return spark.createDataFrame(rows, "id long, features array<double>, label double")


def test_regression_worked_example(spark):
    df = _frame(spark, [1, 2, 3, 4], [1, 1, 5, 5])
    r = train(df, BoostParams(eta=0.3, max_depth=1, num_round=2, base_score=0.5, max_bin=0), key_cols=["id"])
    t1, t2 = r.model.trees
    assert (t1.feature[0], t1.threshold[0]) == (0, 3.0)
    assert math.isclose(t1.gain[0], 3.666667, rel_tol=1e-6)
    assert math.isclose(t1.weight[1], 1 / 3) and math.isclose(t1.weight[2], 3.0)
    assert math.isclose(t2.gain[0], 2.346667, rel_tol=1e-6)
    assert math.isclose(r.metrics[1].train_loss, 2.561250, rel_tol=1e-6)
    assert math.isclose(r.metrics[2].train_loss, 2.049000, rel_tol=1e-6)


def test_classification_worked_example(spark):
    df = _frame(spark, range(1, 9), [0] * 4 + [1] * 4)
    r = train(df, BoostParams(objective="binary:logistic", eta=0.3, max_depth=1, num_round=1, max_bin=0),
              key_cols=["id"])
    t = r.model.trees[0]
    assert (t.threshold[0], t.gain[0], t.weight[1], t.weight[2]) == (5.0, 2.0, -1.0, 1.0)
    probs = sorted({round(p, 6) for p in (x["prediction"] for x in r.model.transform(df).collect())})
    assert probs == [0.425557, 0.574443]


def _brute_force_stump(x, y, margin, lam=1.0):
    g = margin - y
    G, H = g.sum(), len(g)
    best = None
    for s in range(x.shape[1]):
        for t in np.unique(x[:, s])[1:]:
            left = x[:, s] < t
            gl, hl = g[left].sum(), left.sum()
            gr, hr = G - gl, H - hl
            if hl < 1 or hr < 1:
                continue
            gain = 0.5 * (gl * gl / (hl + lam) + gr * gr / (hr + lam) - G * G / (H + lam))
            if gain > 0 and (best is None or gain > best[0] * (1 + 1e-9)):
                best = (gain, s, t, -gl / (hl + lam), -gr / (hr + lam))
    return best


def test_depth_one_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 6, size=(300, 3)).astype(float)
    y = x[:, 1] * 2.0 + (x[:, 2] > 3) + rng.normal(0, 0.1, 300)
    df = _frame(spark, x.tolist(), y.tolist())
    r = train(df, BoostParams(eta=0.3, max_depth=1, num_round=2, max_bin=0), key_cols=["id"])
    margin = np.full(300, y.mean())
    for tree in r.model.trees:
        gain, s, t, wl, wr = _brute_force_stump(x, y, margin)
        assert (tree.feature[0], tree.threshold[0]) == (s, t)
        assert math.isclose(tree.gain[0], gain, rel_tol=1e-9)
        assert math.isclose(tree.weight[1], wl, rel_tol=1e-9) and math.isclose(tree.weight[2], wr, rel_tol=1e-9)
        margin = margin + 0.3 * np.where(x[:, s] < t, wl, wr)


@pytest.fixture(scope="module")
def deep_model(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(2000, 4))
    y = np.sin(x[:, 0]) + x[:, 1] * x[:, 2] + rng.normal(0, 0.05, 2000)
    df = _frame(spark, x.tolist(), y.tolist())
    r = train(df, BoostParams(eta=0.3, max_depth=4, num_round=12, max_bin=32), key_cols=["id"])
    return df, r


def test_training_error_never_rises(deep_model):
    _, r = deep_model
    losses = [m.train_loss for m in r.metrics]
    assert all(b <= a + 1e-12 for a, b in zip(losses, losses[1:]))
    assert losses[-1] < 0.5 * losses[0]


def _plain_margin(model, x):
    total = model.base_score
    for t in model.trees:
        node = 0
        while t.feature[node] >= 0:
            node = t.left[node] if x[t.feature[node]] < t.threshold[node] else t.right[node]
        total += model.params.eta * t.weight[node]
    return total


def test_scores_match_a_plain_walk_and_training(deep_model):
    df, r = deep_model
    rows = r.model.transform(df).select("features", "label", "prediction").collect()
    assert all(math.isclose(x["prediction"], _plain_margin(r.model, x["features"]), rel_tol=1e-12, abs_tol=1e-12) for x in rows)
    rmse = math.sqrt(sum((x["prediction"] - x["label"]) ** 2 for x in rows) / len(rows))
    assert math.isclose(rmse, r.metrics[-1].train_loss, rel_tol=1e-6)


def test_model_save_load(spark, deep_model, tmp_path):
    df, r = deep_model
    r.model.save(spark, str(tmp_path / "m"))
    loaded = BoostedTreesModel.load(spark, str(tmp_path / "m"))
    a = r.model.transform(df).agg(F.sum("prediction")).first()[0]
    b = loaded.transform(df).agg(F.sum("prediction")).first()[0]
    assert a == b


def test_subsample_is_reproducible_and_partition_independent(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(500, 2))
    y = x[:, 0] + rng.normal(0, 0.1, 500)
    df = _frame(spark, x.tolist(), y.tolist())
    p = BoostParams(eta=0.3, max_depth=2, num_round=3, subsample=0.7, max_bin=16)
    a = train(df.repartition(1), p, key_cols=["id"]).model.trees
    b = train(df.repartition(5), p, key_cols=["id"]).model.trees
    assert [t.threshold for t in a] == [t.threshold for t in b]
    assert all(np.allclose(s.weight, t.weight, rtol=1e-9) for s, t in zip(a, b))


def test_margins_are_not_written_after_every_tree(spark, monkeypatch):
    from pyspark.sql import DataFrameWriter

    x = np.random.default_rng(11).normal(size=(400, 2))
    binned = trainer.bin_features(_frame(spark, x.tolist(), x[:, 0].tolist()), "features", "label", ["id"])
    params = BoostParams(max_depth=2, num_round=5, subsample=0.7)
    tables, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *a, **k: (tables.append(path), write(self, path, *a, **k)))
    once = trainer.BoostTrainer(binned, params).fit()
    assert not tables
    monkeypatch.setattr(trainer, "TREES_PER_CHECKPOINT", 2)
    copied = trainer.BoostTrainer(binned, params).fit()
    assert [t.weight for t in copied.model.trees] == [t.weight for t in once.model.trees]
    binned.release()


def test_rows_are_drawn_by_sparks_hash(spark):
    from treelift.boosting.row_blocks import draws

    ids = spark.range(-50, 50).selectExpr("id * 92233720368547757 AS id")
    seed = ids.selectExpr("xxhash64(3, 7) AS h").first()["h"]
    rows = ids.selectExpr("id", "shiftrightunsigned(xxhash64(3, 7, id), 11) / 9007199254740992.0D AS draw").toPandas()
    assert draws(seed, rows["id"].to_numpy()).tolist() == rows["draw"].tolist()


def test_missing_features_raise(spark):
    df = spark.createDataFrame([(1, [1.0, None], 1.0), (2, [2.0, 3.0], 0.0)],
                               "id long, features array<double>, label double")
    with pytest.raises(Exception, match="NULL or NaN"):
        train(df, BoostParams(num_round=1), key_cols=["id"])


def test_params_validation():
    with pytest.raises(ValueError):
        BoostParams(subsample=1.5)
    with pytest.raises(ValueError):
        BoostParams(objective="count:poisson")
    with pytest.raises(ValueError):
        BoostParams.from_dict({"eta": 0.1, "colsample_bytree": 0.5})
    src = {"eta": 0.1, "lambda": 2.0, "ntreelimit": 1000}
    p = BoostParams.from_dict(src)
    assert (p.reg_lambda, p.tree_limit) == (2.0, 1000) and src == {"eta": 0.1, "lambda": 2.0, "ntreelimit": 1000}


@pytest.mark.parametrize("objective", ["reg:linear", "binary:logistic"])
def test_stumps_match_the_histogram_trainer(spark, objective):
    from treelift.boosting.stumps import fit_stumps

    rows = [(i, [float(i * 37 % 101) / 7, float(i % 3), 1.0], float((i * 37 % 101 > 40) ^ (i % 11 == 0))) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, features array<double>, label double").repartition(7)
    params = BoostParams(objective=objective, max_depth=1, num_round=3, max_bin=0)
    exact, histogram = fit_stumps(df, params), train(df, params, key_cols=["id"])
    for a, b in zip(exact.model.trees, histogram.model.trees, strict=True):
        assert (a.feature, a.threshold[0]) == (b.feature, b.threshold[0])
        assert a.weight == pytest.approx(b.weight)
    assert [m.train_loss for m in exact.metrics] == pytest.approx([m.train_loss for m in histogram.metrics])
    with pytest.raises(ValueError, match="no training rows"):
        fit_stumps(df.limit(0), params)


def test_stump_margins_need_no_user_function(spark, capsys):
    from treelift.boosting.stumps import _margin, fit_stumps

    df = spark.createDataFrame([([float(i % 9), float(i % 5)], float(i % 9 > 4) + i % 5) for i in range(90)], "features array<double>, label double")
    model = fit_stumps(df, BoostParams(max_depth=1, num_round=2, max_bin=0)).model
    df.select(_margin(F.col("features"), model)).explain()
    assert "Python" not in capsys.readouterr().out
    assert df.where(_margin(F.col("features"), model) != model.margin_column(F.col("features"))).isEmpty()


def test_only_slots_with_many_values_are_sketched(spark, monkeypatch):
    sketched = []
    quantiles = trainer.F.percentile_approx
    monkeypatch.setattr(trainer.F, "percentile_approx", lambda *args: sketched.append(args[0]) or quantiles(*args))
    rows = spark.range(4000).selectExpr("id", "array(double(id % 3), double(id), double(id % 20)) as features", "double(id) as label")
    binned = trainer.bin_features(rows, "features", "label", ["id"], max_bin=16)
    try:
        assert len(sketched) == 2
        assert binned.cuts[0].tolist() == [1.0, 2.0]
        for values, cuts in ((range(4000), binned.cuts[1]), ([i % 20 for i in range(4000)], binned.cuts[2])):
            ordered = sorted(values)
            assert cuts.tolist() == sorted({ordered[-(-4000 * k // 16) - 1] for k in range(1, 16)} - {0})
    finally:
        binned.release()
