"""The booster as a ``pyspark.ml`` Estimator, so it works with ParamGridBuilder,
TrainValidationSplit, CrossValidator and Pipeline.

Every boosting setting is a declared Param; a grid over ``eta`` or ``numRound``
therefore really changes the model. Features may be a vector or an array of
doubles.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treelift.boosting.model import BoostedTreesModel
from treelift.boosting.params import BoostParams
from treelift.boosting.trainer import train

_FEATURES = "__features"


def _as_array(df: DataFrame, col: str) -> DataFrame:
    if isinstance(df.schema[col].dataType, VectorUDT):
        return df.withColumn(_FEATURES, vector_to_array(F.col(col)))
    return df.withColumn(_FEATURES, F.col(col).cast("array<double>"))


class _BoosterParams(HasFeaturesCol, HasLabelCol, HasPredictionCol):
    objective = Param(Params._dummy(), "objective", "reg:linear or binary:logistic",
                      typeConverter=TypeConverters.toString)
    eta = Param(Params._dummy(), "eta", "shrinkage applied to every tree", typeConverter=TypeConverters.toFloat)
    maxDepth = Param(Params._dummy(), "maxDepth", "most splits from root to leaf", typeConverter=TypeConverters.toInt)
    numRound = Param(Params._dummy(), "numRound", "number of trees", typeConverter=TypeConverters.toInt)
    subsample = Param(Params._dummy(), "subsample", "share of rows drawn per tree",
                      typeConverter=TypeConverters.toFloat)
    regLambda = Param(Params._dummy(), "regLambda", "L2 penalty on leaf weights", typeConverter=TypeConverters.toFloat)
    gamma = Param(Params._dummy(), "gamma", "least gain of a split", typeConverter=TypeConverters.toFloat)
    minChildWeight = Param(Params._dummy(), "minChildWeight", "least hessian sum per child",
                           typeConverter=TypeConverters.toFloat)
    maxBin = Param(Params._dummy(), "maxBin", "most candidate thresholds per feature (0: all)",
                   typeConverter=TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of the row draws", typeConverter=TypeConverters.toInt)
    keyCols = Param(Params._dummy(), "keyCols", "columns identifying a row (default: features and label)",
                    typeConverter=TypeConverters.toListString)

    def __init__(self):
        super().__init__()
        d = BoostParams()
        self._setDefault(objective=d.objective, eta=d.eta, maxDepth=d.max_depth, numRound=d.num_round,
                         subsample=d.subsample, regLambda=d.reg_lambda, gamma=d.gamma,
                         minChildWeight=d.min_child_weight, maxBin=d.max_bin, seed=d.seed, keyCols=[])

    def boost_params(self) -> BoostParams:
        g = self.getOrDefault
        return BoostParams(objective=g(self.objective), eta=g(self.eta), max_depth=g(self.maxDepth),
                           num_round=g(self.numRound), subsample=g(self.subsample), reg_lambda=g(self.regLambda),
                           gamma=g(self.gamma), min_child_weight=g(self.minChildWeight), max_bin=g(self.maxBin),
                           seed=g(self.seed))


class BoostedTreesEstimator(Estimator, _BoosterParams):
    """Fits boosted trees with the distributed histogram trainer."""

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", predictionCol="prediction",
                 objective=None, eta=None, maxDepth=None, numRound=None, subsample=None, regLambda=None,
                 gamma=None, minChildWeight=None, maxBin=None, seed=None, keyCols=None):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def setFeaturesCol(self, value):
        return self._set(featuresCol=value)

    def setLabelCol(self, value):
        return self._set(labelCol=value)

    def setPredictionCol(self, value):
        return self._set(predictionCol=value)

    def _fit(self, dataset: DataFrame) -> "BoostedTreesRegressionModel":
        label = self.getOrDefault(self.labelCol)
        df = _as_array(dataset, self.getOrDefault(self.featuresCol)) \
            .withColumn("__label", F.col(label).cast("double"))
        keys = self.getOrDefault(self.keyCols) or [_FEATURES, "__label"]
        result = train(df, self.boost_params(), _FEATURES, "__label", keys)
        model = BoostedTreesRegressionModel(result.model)
        return self._copyValues(model)


class BoostedTreesRegressionModel(Model, _BoosterParams):
    """Scores rows with fitted trees.

    The prediction is the margin for squared error. For logistic loss it is the class, 0
    or 1, and the column ``probability`` holds that of class 1.
    """

    def __init__(self, trees: BoostedTreesModel | None = None):
        super().__init__()
        self.trees = trees

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df = _as_array(dataset, self.getOrDefault(self.featuresCol))
        prediction = self.getOrDefault(self.predictionCol)
        if not self.trees.params.is_logistic:
            return self.trees.transform(df, _FEATURES, prediction).drop(_FEATURES)
        out = self.trees.transform(df, _FEATURES, "probability")
        return out.withColumn(prediction, F.col("probability_class").cast("double")).drop(_FEATURES, "probability_class")
