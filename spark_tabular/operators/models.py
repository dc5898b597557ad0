"""Model families, class-balanced row weights, baselines and scoring.

Real families are MLlib estimators fitted on the selected feature vector. Baselines
need no fit beyond class counts and are expressed as ``SQLTransformer`` stages, so a
baseline pipeline saves and reloads like any other.

Where MLlib has no exact counterpart, the family is an approximation, named as such:
extra trees are a forest without bootstrap using MLlib's best-split search instead of
random thresholds; histogram boosting bins each column into at most 255 bins and
limits tree depth (5, at most 32 leaves) instead of leaf count; MLlib's boosting
starts from a first tree of weight 1.0 rather than the training log-odds. The search uses
these; ``grown_trees`` has the exact methods for single fits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_tabular.functions.text import sql_string
from spark_tabular.operators.features import SELECTED, Preprocessing, q, slicer
from spark_tabular.spec import TRIPS, TableSpec

WEIGHT = "__w"
LABEL = "__label"
# MLlib's deepest tree; an unlimited depth maps to it.
MAX_TREE_DEPTH = 30
SEED = 42

# Family names as reported: a baseline is its class plus its strategy, a class-weighted
# family its class plus '_balanced'.
MOST_FREQUENT = "DummyClassifier_most_frequent"
STRATIFIED = "DummyClassifier_stratified"
LOGISTIC = "LogisticRegression_balanced"
TREE = "DecisionTreeClassifier_balanced"
FOREST = "RandomForestClassifier_balanced"
EXTRA = "ExtraTreesClassifier_balanced"
BOOSTING = "GradientBoostingClassifier"
HIST_BOOSTING = "HistGradientBoostingClassifier"
BOOST_DEPTH_RATE = "boost_depth_rate"
BOOST_ROUNDS_DEPTH = "boost_rounds_depth"
BOOST_ROUNDS_LEAVES = "boost_rounds_leaves"

BALANCED = {LOGISTIC, TREE, FOREST, EXTRA}
TREES = {TREE, FOREST, EXTRA, BOOSTING, HIST_BOOSTING, BOOST_DEPTH_RATE, BOOST_ROUNDS_DEPTH, BOOST_ROUNDS_LEAVES}

# Deep trees (this depth or more) keep each row's node id between levels instead of
# walking every tree from the root; for shallow trees the cache costs more than it saves.
DEEP_TREE_DEPTH = 16


# With more columns than this hardly two rows are alike.
GROUPED_COLUMNS = 32


def _node_cache(depth: int) -> dict:
    return {"cacheNodeIds": depth >= DEEP_TREE_DEPTH}
BASELINES = {MOST_FREQUENT, STRATIFIED}


def _int_or_none(v: str | None) -> int | None:
    return None if v in (None, "None") else int(v)


def _depth(v: str | None) -> int:
    d = _int_or_none(v)
    if d is not None and d > MAX_TREE_DEPTH:
        raise ValueError(f"tree depth {d} is above {MAX_TREE_DEPTH}, the deepest that MLlib grows")
    return MAX_TREE_DEPTH if d is None else d


def class_counts(df: DataFrame, label: str) -> dict[int, int]:
    """Rows per class of ``df`` (one small aggregation)."""
    counts = {0: 0, 1: 0}
    for r in df.groupBy(label).count().collect():
        counts[int(r[0])] = int(r[1])
    return counts


def balanced_weight_expr(counts: dict[int, int], label: str) -> Column:
    """Row weight n / (2 n_c): both classes carry the same total weight."""
    n = counts[0] + counts[1]
    w0 = n / (2.0 * counts[0]) if counts[0] else 0.0
    w1 = n / (2.0 * counts[1]) if counts[1] else 0.0
    return F.when(F.col(label) == 1, F.lit(w1)).otherwise(F.lit(w0))


def estimator(family: str, params: dict[str, str], counts: dict[int, int], seed: int = SEED):
    """The MLlib estimator of one family setting, reading ``features`` and ``__label``
    (and ``__w`` for class-balanced families)."""
    common = dict(featuresCol=SELECTED, labelCol=LABEL)
    n = counts[0] + counts[1]
    if family == LOGISTIC:
        c = float(params.get("C", "1.0"))
        # C scales a summed weighted loss; MLlib averages the loss over the total
        # weight, which is n for balanced weights.
        return LogisticRegression(
            weightCol=WEIGHT, regParam=1.0 / (c * n), elasticNetParam=0.0, standardization=False,
            maxIter=1000, tol=1e-9, **common,
        )
    if family == "LogisticRegression":
        c = float(params.get("C", "1.0"))
        return LogisticRegression(
            regParam=1.0 / (c * n), elasticNetParam=0.0, standardization=False, maxIter=1000, tol=1e-9, **common
        )
    if family == TREE:
        depth = _depth(params.get("max_depth"))
        return DecisionTreeClassifier(weightCol=WEIGHT, maxDepth=depth, seed=seed, **_node_cache(depth), **common)
    if family in (FOREST, EXTRA):
        depth = _depth(params.get("max_depth"))
        return RandomForestClassifier(
            weightCol=WEIGHT, numTrees=int(params.get("n_estimators", "100")), maxDepth=depth,
            featureSubsetStrategy="sqrt", bootstrap=(family == FOREST), seed=seed, **_node_cache(depth), **common,
        )
    if family == BOOSTING:
        return GBTClassifier(
            maxIter=int(params.get("n_estimators", "100")), stepSize=float(params.get("learning_rate", "0.1")),
            maxDepth=int(params.get("max_depth", "3")), lossType="logistic", seed=seed, **common,
        )
    if family == HIST_BOOSTING:
        return GBTClassifier(
            maxIter=int(params.get("max_iter", "100")), stepSize=float(params.get("learning_rate", "0.1")),
            maxDepth=5, maxBins=255, minInstancesPerNode=20, lossType="logistic", seed=seed, **common,
        )
    if family == BOOST_DEPTH_RATE:
        return GBTClassifier(
            maxIter=100, maxDepth=int(params.get("depth", "6")), stepSize=float(params.get("learning_rate", "0.1")),
            seed=seed, **common,
        )
    if family == BOOST_ROUNDS_DEPTH:
        return GBTClassifier(
            maxIter=int(params.get("n_estimators", "100")), maxDepth=int(params.get("max_depth", "3")),
            stepSize=0.1, seed=seed, **common,
        )
    if family == BOOST_ROUNDS_LEAVES:
        return GBTClassifier(
            maxIter=int(params.get("n_estimators", "100")), maxDepth=leaves_to_depth(int(params.get("num_leaves", "31"))),
            stepSize=0.1, seed=seed, **common,
        )
    raise ValueError(f"unknown model family '{family}'")


def leaves_to_depth(leaves: int) -> int:
    """Depth limit standing in for a leaf-count limit: the smallest depth whose
    full binary tree has at least that many leaves (15 -> 4, 31 -> 5)."""
    d = 0
    while 2 ** d < leaves:
        d += 1
    return d


def baseline_stage(family: str, counts: dict[int, int], spec: TableSpec = TRIPS, seed: int = SEED) -> SQLTransformer:
    """A baseline as a SQL stage adding ``prediction`` and ``__score``."""
    if family == MOST_FREQUENT:
        c = 1 if counts[1] > counts[0] else 0
        return SQLTransformer(
            statement=f"SELECT *, CAST({c} AS DOUBLE) AS prediction, CAST({c} AS DOUBLE) AS __score FROM __THIS__"
        )
    if family == STRATIFIED:
        n = counts[0] + counts[1]
        p = counts[1] / n if n else 0.0
        # A uniform draw per key from a salted 64-bit hash, independent of the
        # split's MD5 order.
        u = f"(pmod(xxhash64({sql_string(f'stratified:{seed}')}, CAST({q(spec.key)} AS STRING)), 9007199254740992) / 9007199254740992.0)"
        draw = f"CAST(CASE WHEN {u} < CAST({sql_string(repr(p))} AS DOUBLE) THEN 1 ELSE 0 END AS DOUBLE)"
        return SQLTransformer(statement=f"SELECT *, {draw} AS prediction, {draw} AS __score FROM __THIS__")
    raise ValueError(f"unknown baseline '{family}'")


@dataclass
class FittedModel:
    family: str
    params: dict[str, str]
    pipeline: PipelineModel
    selected: list[int]

    @property
    def model(self):
        return self.pipeline.stages[-1]


def training_frame(prep: Preprocessing, df: DataFrame, label: str, counts: dict[int, int] | None = None) -> DataFrame:
    """Encoded rows with ``__label`` and the balanced weight ``__w``."""
    enc = prep.encode(df).withColumn(LABEL, F.col(label).cast("double"))
    if counts is not None:
        enc = enc.withColumn(WEIGHT, balanced_weight_expr(counts, label))
    return enc


def grouped(rows: DataFrame) -> DataFrame:
    """Rows alike in ``features``, label and weight as one that carries the weight of all.

    A learner that only adds up weighted rows finds the same model in them. There are far fewer: their number is
    limited by what the columns can hold, not by how often it occurs.
    """
    alike = rows.groupBy(SELECTED, LABEL, WEIGHT).count()
    return alike.select(SELECTED, LABEL, (F.col(WEIGHT) * F.col("count")).alias(WEIGHT))


def fit_model(prep: Preprocessing, selected: list[int], family: str, params: dict[str, str], train: DataFrame,
              label: str, counts: dict[int, int] | None = None, encoded: DataFrame | None = None,
              spec: TableSpec = TRIPS) -> FittedModel:
    """Fit one family on ``train`` (or its already encoded form) and return the whole
    pipeline: preprocessing stages, column selection and model."""
    counts = counts or class_counts(train, label)
    if family in BASELINES:
        stage = baseline_stage(family, counts, spec)
        return FittedModel(family, params, PipelineModel(prep.stages + [stage]), [])
    sl = slicer(selected)
    if encoded is None:
        encoded = training_frame(prep, train, label, counts)
    elif WEIGHT not in encoded.columns:
        encoded = encoded.withColumn(WEIGHT, balanced_weight_expr(counts, label))
    est, rows = estimator(family, params, counts), sl.transform(encoded)
    # MLlib's trees draw single rows to find their cuts, so they get all of them.
    if family not in TREES and len(selected) <= GROUPED_COLUMNS:
        rows = grouped(rows if family in BALANCED else rows.withColumn(WEIGHT, F.lit(1.0)))
        est = est.setWeightCol(WEIGHT)
    model = est.fit(rows)
    return FittedModel(family, params, PipelineModel(prep.stages + [sl, model]), selected)


def score_columns(transformed: DataFrame) -> tuple[Column, Column]:
    """(predicted int, score double): class-1 probability, else the decision margin,
    else none."""
    cols = transformed.columns
    pred = F.col("prediction").cast("int")
    if "__score" in cols:
        return pred, F.col("__score")
    if "probability" in cols:
        return pred, vector_to_array(F.col("probability"))[1]
    if "rawPrediction" in cols:
        return pred, vector_to_array(F.col("rawPrediction"))[1]
    return pred, F.lit(None).cast("double")


def score(pipeline: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """Apply a fitted pipeline: the ``keep`` columns plus ``predicted`` and ``score``."""
    out = pipeline.transform(df)
    pred, sc = score_columns(out)
    return out.select(*keep, pred.alias("predicted"), sc.alias("score"))


