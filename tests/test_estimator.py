"""The booster inside stock pyspark.ml tuning."""

import numpy as np
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from treelift.boosting.estimator import BoostedTreesEstimator


def test_grid_varies_the_model_in_train_validation_split(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(400, 2))
    y = 2 * x[:, 0] + np.where(x[:, 1] > 0, 1.0, -1.0) + rng.normal(0, 0.05, 400)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y)], "a double, b double, y double")
    df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)
    est = BoostedTreesEstimator(labelCol="y", maxDepth=2, maxBin=32)
    grid = ParamGridBuilder().addGrid(est.numRound, [1, 5]).addGrid(est.eta, [0.1, 0.5]).build()
    tvs = TrainValidationSplit(estimator=est, estimatorParamMaps=grid,
                               evaluator=RegressionEvaluator(labelCol="y"), trainRatio=0.8, seed=3)
    model = tvs.fit(df)
    metrics = model.validationMetrics
    assert len(set(round(m, 9) for m in metrics)) == 4
    best = int(np.argmin(metrics))
    assert grid[best][est.numRound] == 5 and grid[best][est.eta] == 0.5
    scored = model.transform(df)
    assert "prediction" in scored.columns and scored.count() == 400
