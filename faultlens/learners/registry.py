"""The learner catalogue: short names to distributed ``pyspark.ml`` estimators.

Every learner reads ``features`` (a vector) and ``label`` (a double) and writes
``predicted`` (and ``probability`` where the family has one). Names are
case-sensitive. Each entry states which label kinds it accepts; asking a
numeric-only learner for a class label is a failure of that learner, not of
the run.

Several classic single-machine learners are re-aimed at Spark's distributed
estimators; ``approximation`` says how each differs from the textbook method.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression,
                                       MultilayerPerceptronClassifier, NaiveBayes, RandomForestClassifier)
from pyspark.ml.feature import MinMaxScaler

SEED = 42


@dataclass(frozen=True)
class Context:
    """What a learner may size itself by: feature count, class count (0 = numeric) and rows."""
    features: int
    classes: int
    rows: int


@dataclass(frozen=True)
class Learner:
    name: str
    description: str
    nominal: bool
    numeric: bool
    build: Callable[[Context], Estimator]
    approximation: str = ""


def decided(est: Estimator) -> Estimator:
    """The same learner, writing its decisions to ``predicted``."""
    last = est.getStages()[-1] if isinstance(est, Pipeline) else est
    last.set(last.getParam("predictionCol"), "predicted")
    return est


def _scaled(est: Estimator) -> Pipeline:
    """Inputs scaled to [0, 1] before the learner, as the kernel learners expect."""
    return Pipeline(stages=[MinMaxScaler(inputCol="features", outputCol="scaled"),
                            est.setFeaturesCol("scaled")])


def _mlp(ctx: Context) -> Estimator:
    hidden = max(1, (ctx.features + ctx.classes) // 2)
    return _scaled(MultilayerPerceptronClassifier(layers=[ctx.features, hidden, max(ctx.classes, 2)],
                                                  maxIter=500, seed=SEED))


CATALOGUE: dict[str, Learner] = {le.name: le for le in [
    Learner("NBC", "Gaussian naive Bayes", True, False,
            lambda c: NaiveBayes(modelType="gaussian")),
    Learner("NBM", "multinomial naive Bayes, add-one smoothing", True, False,
            lambda c: NaiveBayes(modelType="multinomial", smoothing=1.0)),
    Learner("RF", "random forest of unpruned trees, log2 features per split", True, False,
            lambda c: RandomForestClassifier(numTrees=100, featureSubsetStrategy="log2", maxDepth=20,
                                             maxBins=64, seed=SEED, cacheNodeIds=True),
            "depth capped at 20"),
    Learner("LOG", "multinomial logistic regression, ridge 1e-8", True, False,
            lambda c: LogisticRegression(regParam=2e-8 / max(c.rows, 1), maxIter=200)),
    Learner("MP", "one-hidden-layer perceptron, sigmoid units", True, False, _mlp,
            "L-BFGS training"),
    Learner("SGD", "hinge-loss linear model", True, False,
            lambda c: _scaled(LinearSVC(regParam=1e-4, standardization=False, maxIter=200))),
]}

KNOWN_NAMES = ["ZEROR", "ONER", "NBC", "NBM", "BN", "DT", "J48", "REPTREE", "RF", "JRIP", "PART", "LOG",
               "SL", "SMO", "SVM", "VP", "MP", "IBK", "KSTAR", "LWL", "SLR", "SMOR", "M5P", "M5R",
               "RBFN", "SGD"]


def hold_out_models() -> dict[str, Estimator]:
    """The seven classifiers of the hold-out comparison, with their fixed settings."""
    models = {
        "svm_sgd": LinearSVC(maxIter=200, regParam=0.07, fitIntercept=True, standardization=False),
        "logistic_sgd": LogisticRegression(maxIter=200, regParam=0.08, fitIntercept=True, threshold=0.40,
                                           standardization=False),
        "logistic_lbfgs": LogisticRegression(maxIter=200, regParam=0.07, fitIntercept=True, threshold=0.45),
        "multinomial_nb": NaiveBayes(modelType="multinomial", smoothing=0.7),
        "decision_tree": DecisionTreeClassifier(impurity="entropy", maxDepth=4, maxBins=32, seed=SEED),
        "random_forest": RandomForestClassifier(numTrees=15, featureSubsetStrategy="auto", impurity="gini",
                                                maxDepth=12, maxBins=32, seed=SEED),
        "gradient_boosted_trees": GBTClassifier(maxIter=20, maxDepth=8, maxBins=32, stepSize=0.1, seed=SEED),
    }
    return {name: decided(model) for name, model in models.items()}


class UnknownLearner(KeyError):
    pass


class UnsuitableLabel(ValueError):
    pass


def build(name: str, ctx: Context) -> Estimator:
    """The estimator for a short name, checked against the label kind."""
    if name not in CATALOGUE:
        raise UnknownLearner(name)
    learner = CATALOGUE[name]
    if ctx.classes and not learner.nominal:
        raise UnsuitableLabel(f"{name} cannot take a class label")
    if not ctx.classes and not learner.numeric:
        raise UnsuitableLabel(f"{name} cannot take a numeric label")
    return decided(learner.build(ctx))
