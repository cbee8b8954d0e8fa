"""Fitting, saving, loading and scoring the job's classifiers.

Every fitted model is a ``pyspark.ml`` ``PipelineModel``, so any of them saves
to a folder and reloads with ``PipelineModel.load`` alone. Models read a
vector column ``features_vec`` built from the ``features`` array by the JVM
function ``array_to_vector``; the stepwise linear models read the array
directly. Scoring always yields ``score`` (the model's margin for class 1,
or class-1 minus class-0 log-posterior for naive Bayes and tree votes) and
``prediction`` in {0, 1}, with prediction = 1 exactly when score > 0.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import ElementwiseProduct, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixclass.models import linear_gd
from pixclass.operators.samples import usable_features
from pixclass.session import fixed_placement, path_exists
from pixclass.settings import JobSettings

VECTOR_COL = "features_vec"
SCALED_COL = "features_scaled"
STANDARDIZED_COL = "features_standardized"
TREE_MEMORY_MB = 1024
#: Deeper trees can have almost as many nodes as there are rows, too many to send to every task at every level.
SENT_TREE_DEPTH = 12
#: Boosting runs a short job for every level of every tree; fewer rows than this are not worth a task of their own.
BOOSTING_ROWS = 20_000

# Model kinds fitted by pyspark.ml estimators, and the two stepwise linear kinds.
ESTIMATOR_KINDS = (
    "naive_bayes",
    "linear_svm",
    "logistic",
    "decision_tree",
    "random_forest",
    "gbt",
    "perceptron",
)
STEPWISE_KINDS = ("svm_gd", "logistic_gd")

# Kinds whose raw prediction is (-m, m): the margin is its second element.
_SIGNED_RAW = ("LinearSVCModel", "LogisticRegressionModel", "GBTClassificationModel")


def with_vectors(samples: DataFrame, features_col: str = "features") -> DataFrame:
    """Add ``features_vec``, the features array as an ML vector (a JVM conversion)."""
    return samples.withColumn(VECTOR_COL, array_to_vector(F.col(features_col)))


def estimator(kind: str, settings: JobSettings, num_features: int):
    """The ``pyspark.ml`` estimator for one model kind with the job's settings."""
    common = dict(featuresCol=VECTOR_COL, labelCol="label")
    if kind == "naive_bayes":
        return NaiveBayes(modelType="multinomial", smoothing=1.0, **common)
    if kind == "linear_svm":
        return LinearSVC(
            maxIter=settings.linear_iterations,
            regParam=settings.svm_reg,
            fitIntercept=False,
            standardization=False,
            **common,
        )
    if kind == "logistic":
        return LogisticRegression(
            maxIter=settings.linear_iterations,
            regParam=0.0,
            fitIntercept=False,
            standardization=False,
            family="binomial",
            **common,
        )
    # A larger split-statistics buffer lets each pass over the data grow more
    # nodes, so deep trees need fewer passes (jobs) per level.
    trees = dict(
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        seed=settings.seed,
        maxMemoryInMB=TREE_MEMORY_MB,
        cacheNodeIds=settings.max_depth > SENT_TREE_DEPTH,
        **common,
    )
    if kind == "decision_tree":
        return DecisionTreeClassifier(impurity=settings.impurity, **trees)
    if kind == "random_forest":
        return RandomForestClassifier(
            numTrees=settings.num_trees,
            featureSubsetStrategy=settings.feature_subset,
            impurity=settings.impurity,
            **trees,
        )
    if kind == "gbt":
        return GBTClassifier(
            maxIter=settings.num_iteration,
            stepSize=settings.step_size,
            lossType="logistic",
            **trees,
        )
    if kind == "perceptron":
        return MultilayerPerceptronClassifier(
            layers=[num_features, 2], seed=settings.seed, stepSize=settings.step_size, **common
        )
    raise ValueError(f"unknown model kind {kind!r}")


def fit(
    kind: str,
    train: DataFrame,
    settings: JobSettings | None = None,
    divisor: float | None = None,
    placed: bool = False,
) -> PipelineModel:
    """Fit one kind on ``label, features`` rows; raise at once on an empty training set.

    With ``divisor`` the features are divided by it inside the saved pipeline
    (an ``ElementwiseProduct`` stage), so training and every later scoring of
    the reloaded model apply the same scaling. Rows that are not ``placed`` yet
    (see ``fixed_placement``) are placed and cached, so that a seed fixes the model.
    """
    settings = settings or JobSettings()
    d = settings.num_cols
    if kind == "svm_margin":
        kind = "svm_gd"
    if kind in STEPWISE_KINDS:
        if divisor is not None:
            raise ValueError("feature scaling is offered for pyspark.ml estimators only")
        loss = "hinge" if kind == "svm_gd" else "logistic"
        reg = settings.svm_reg if kind == "svm_gd" else 0.0
        w = linear_gd.fit_stepwise(train, loss, settings.linear_iterations, reg, d, placed)
        return linear_gd.linear_model(w)
    placed = placed or kind == "naive_bayes"  # its sums do not depend on the rows' order
    rows = with_vectors(train if placed else fixed_placement(train)).select("label", VECTOR_COL)
    if not placed:
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        count = rows.count()
        if not count:
            raise ValueError("the training set is empty: no eligible row to fit")
        if kind == "gbt":
            rows = rows.coalesce(-(-count // BOOSTING_ROWS))
        stages = []
        est = estimator(kind, settings, d)
        if divisor is not None:
            stages.append(
                ElementwiseProduct(
                    scalingVec=Vectors.dense([1.0 / divisor] * d),
                    inputCol=VECTOR_COL,
                    outputCol=SCALED_COL,
                )
            )
            est.setFeaturesCol(SCALED_COL)
        if kind == "perceptron":
            # Raw channel values reach thousands, where L-BFGS overflows. Scaling each
            # feature by its standard deviation keeps the same model family (weights
            # absorb the scale) and makes the cross-entropy well conditioned.
            stages.append(
                StandardScaler(
                    withMean=False,
                    withStd=True,
                    inputCol=est.getFeaturesCol(),
                    outputCol=STANDARDIZED_COL,
                )
            )
            est.setFeaturesCol(STANDARDIZED_COL)
        return Pipeline(stages=stages + [est]).fit(rows)
    finally:
        if not placed:
            rows.unpersist()


def final_stage(model: PipelineModel):
    """The fitted estimator at the end of a model pipeline."""
    return model.stages[-1]


def score(model: PipelineModel, samples: DataFrame) -> DataFrame:
    """Add ``score`` and ``prediction`` to every row of ``samples``."""
    stage = final_stage(model)
    if stage.__class__.__name__ == "SQLTransformer":
        return model.transform(samples)
    out = model.transform(with_vectors(samples))
    raw = vector_to_array(F.col("rawPrediction"))
    if stage.__class__.__name__ in _SIGNED_RAW:
        margin = raw[1]
    else:
        margin = raw[1] - raw[0]
    return out.select(
        *[F.col(c) for c in samples.columns],
        margin.alias("score"),
        F.col("prediction").cast("double").alias("prediction"),
    )


def save(model: PipelineModel, path: str, overwrite: bool = False) -> str:
    """Write ``model`` to ``path``; an existing folder is replaced only on request."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    elif path_exists(SparkSession.active(), path):
        raise FileExistsError(f"{path} exists; pass overwrite=True to replace it")
    writer.save(path)
    return path


def load(path: str) -> PipelineModel:
    """Load a model saved by ``save``."""
    return PipelineModel.load(path)


def width(model: PipelineModel) -> int:
    """How many channels ``model`` reads."""
    stage = final_stage(model)
    if stage.__class__.__name__ == "SQLTransformer":
        return linear_gd.weight_count(stage.getStatement())
    return stage.numFeatures


def readable(model: PipelineModel, features: str = "features") -> Column:
    """True for rows that ``model`` can score: enough finite values, for naive Bayes none negative."""
    negative = final_stage(model).__class__.__name__ != "NaiveBayesModel"
    return usable_features(features, width(model), negative)
