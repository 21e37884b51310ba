"""Model fitting and scoring with Spark ML: elastic-net logistic regression, least squares
and random forests, plus tables describing the fitted models.

Fits run Spark ML's distributed optimisers (tree aggregation over partitions). The
narrow training table is persisted for the duration of a fit, which reads it many times,
and released afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelab.session import work_root


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack numeric columns, in order, into one ML vector; a null value fails the job."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)


def feature_array(cols: Sequence[str]) -> F.Column:
    """The columns, in order, as an ``array<double>`` (zeros written out)."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the written
    copy: later jobs (fits, scoring, curve sampling) read it instead of recomputing its
    lineage, and a lost executor costs a re-read rather than a recomputation."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def persisted(df: DataFrame):
    """Keep ``df`` cached (memory, spilling to disk) while the block runs."""
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


# ---- logistic regression --------------------------------------------------------------------


def logreg_fit(
    train: DataFrame,
    max_iter: int = 10,
    reg: float = 0.3,
    elastic_net: float = 0.8,
    tol: float = 1e-6,
    features: str = "features",
    label: str = "label",
) -> LogisticRegressionModel:
    """Binary elastic-net logistic regression with an intercept on standardised features."""
    lr = LogisticRegression(
        featuresCol=features,
        labelCol=label,
        maxIter=max_iter,
        regParam=reg,
        elasticNetParam=elastic_net,
        tol=tol,
        standardization=True,
        fitIntercept=True,
        family="binomial",
    )
    with persisted(train.select(label, features)) as narrow:
        return lr.fit(narrow)


def logreg_score(model: LogisticRegressionModel, df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``margin`` (intercept plus coefficients times features), ``probability`` of the
    positive class and ``prediction`` (1.0 when probability exceeds ``threshold``)."""
    scored = model.transform(df)
    margin = vector_to_array(F.col("rawPrediction"))[1]
    prob = vector_to_array(F.col("probability"))[1]
    return scored.drop("prediction").select(
        *[c for c in df.columns],
        margin.alias("margin"),
        prob.alias("probability"),
    ).withColumn("prediction", F.when(F.col("probability") > threshold, 1.0).otherwise(0.0))


def logreg_coefficients(spark: SparkSession, model: LogisticRegressionModel, names: Sequence[str]) -> DataFrame:
    """One row per feature plus the intercept: (term, coefficient) on the original scale."""
    rows = [(n, float(c)) for n, c in zip(names, model.coefficients.toArray())]
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "term string, coefficient double")


def logreg_loss_history(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    """The regularised training objective after each iteration, from iteration 0."""
    history = model.summary.objectiveHistory
    return spark.createDataFrame(
        [(i, float(v)) for i, v in enumerate(history)], "iteration int, loss double"
    )


# ---- linear regression -----------------------------------------------------------------------


def linear_fit(train: DataFrame, features: str = "features", label: str = "label") -> LinearRegressionModel:
    """Least squares with an intercept and no penalty, from one pass of summed products.
    Columns that depend on each other are allowed; the solver then iterates on those sums."""
    lr = LinearRegression(
        featuresCol=features, labelCol=label, solver="normal", regParam=0.0, maxIter=10_000, tol=1e-14
    )
    return lr.fit(train.select(label, features))


# ---- random forest --------------------------------------------------------------------------


def forest_fit(
    train: DataFrame,
    trees: int = 20,
    depth: int = 3,
    impurity: str = "gini",
    subset: str = "auto",
    bins: int = 32,
    seed: int = 5043,
    features: str = "features",
    label: str = "label",
) -> RandomForestClassificationModel:
    """A random-forest classifier with bootstrap samples and per-node feature subsets."""
    rf = RandomForestClassifier(
        featuresCol=features,
        labelCol=label,
        numTrees=trees,
        maxDepth=depth,
        impurity=impurity,
        featureSubsetStrategy=subset,
        maxBins=bins,
        seed=seed,
    )
    with persisted(train.select(label, features)) as narrow:
        return rf.fit(narrow)


def forest_score(model: RandomForestClassificationModel, df: DataFrame) -> DataFrame:
    """Add ``raw0``/``raw1`` (per-tree leaf class proportions summed over the trees),
    ``probability0``/``probability1`` and ``prediction`` (the larger raw value, 0.0 on a
    tie)."""
    scored = model.transform(df)
    raw = vector_to_array(F.col("rawPrediction"))
    prob = vector_to_array(F.col("probability"))
    return scored.select(
        *df.columns,
        raw[0].alias("raw0"),
        raw[1].alias("raw1"),
        prob[0].alias("probability0"),
        prob[1].alias("probability1"),
    ).withColumn("prediction", F.when(F.col("raw1") > F.col("raw0"), 1.0).otherwise(0.0))


def forest_trees(spark: SparkSession, model: RandomForestClassificationModel) -> DataFrame:
    """One row per tree: its depth and number of nodes (leaves and splits)."""
    rows = [(i, int(t.depth), int(t.numNodes)) for i, t in enumerate(model.trees)]
    return spark.createDataFrame(rows, "tree int, depth int, nodes int")


def forest_nodes(spark: SparkSession, model: RandomForestClassificationModel, path: str) -> DataFrame:
    """Every split and leaf of the forest as a table, read from the saved model files.

    Columns: tree, node, is_leaf, prediction, impurity, gain, left_child, right_child,
    feature (split feature index, null for leaves), threshold (null for leaves),
    class_counts (impurity statistics at the node).
    """
    model.write().overwrite().save(path)
    data = spark.read.parquet(f"{path}/data")
    nd = F.col("nodeData")
    is_leaf = nd["leftChild"] < 0
    split = nd["split"]
    return data.select(
        F.col("treeID").cast("int").alias("tree"),
        nd["id"].cast("int").alias("node"),
        is_leaf.alias("is_leaf"),
        nd["prediction"].alias("prediction"),
        nd["impurity"].alias("impurity"),
        F.when(~is_leaf, nd["gain"]).alias("gain"),
        F.when(~is_leaf, nd["leftChild"]).cast("int").alias("left_child"),
        F.when(~is_leaf, nd["rightChild"]).cast("int").alias("right_child"),
        F.when(~is_leaf, split["featureIndex"]).cast("int").alias("feature"),
        F.when(~is_leaf & (split["numCategories"] < 0), F.get(split["leftCategoriesOrThreshold"], 0))
        .cast(T.DoubleType())
        .alias("threshold"),
        nd["impurityStats"].alias("class_counts"),
    )
