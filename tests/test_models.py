import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from spark_tabular.functions import metrics as M
from spark_tabular.operators import features as FT
from spark_tabular.operators import models as MD
from spark_tabular.plans import modeling


def _auc(df):
    return M.roc_auc(df.withColumn("g", F.lit(1)), ["g"], "delayed", "score").first()["roc_auc"]


def _newton_logistic(x, y, s, c, iters=100):
    """Minimise 0.5 |w|^2 + C sum s_i log(1 + exp(-y_i (w.x_i + b))); b unpenalised."""
    n, d = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    w = np.zeros(d + 1)
    reg = np.ones(d + 1)
    reg[-1] = 0.0
    for _ in range(iters):
        z = y * (xa @ w)
        p = 1.0 / (1.0 + np.exp(z))
        grad = reg * w - c * xa.T @ (s * y * p)
        h = np.diag(reg) + c * (xa.T * (s * p * (1 - p))) @ xa
        step = np.linalg.solve(h, grad)
        w -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return w


def test_logistic_coefficients_match_newton_solution(spark, sf0001):
    f = modeling.fitted_default(spark, sf0001)
    coef = {r["feature_name"]: r["coefficient"] for r in modeling.logistic_regression(spark, sf0001).collect()}
    sel = [i for i, _ in FT.select_k_best(f.stats, 10)]
    rows = f.encoded.select(FT.ENCODED, MD.LABEL, MD.WEIGHT).collect()
    x = np.array([[r[FT.ENCODED][i] for i in sel] for r in rows])
    y = np.array([1.0 if r[MD.LABEL] == 1 else -1.0 for r in rows])
    s = np.array([r[MD.WEIGHT] for r in rows])
    w = _newton_logistic(x, y, s, 1.0)
    names = [f.stats.names[i] for i in sel] + ["(intercept)"]
    for name, ref in zip(names, w):
        assert coef[name] == pytest.approx(ref, rel=1e-3, abs=1e-4), name
    assert coef["traffic_congestion_index"] > 0


@pytest.mark.parametrize(
    "job,low",
    [
        (modeling.fit_default_model, 0.72),
        (modeling.decision_tree, 0.66),
        (modeling.random_forest, 0.72),
        (modeling.extra_trees, 0.70),
        (modeling.boosted_trees, 0.72),
        (modeling.gradient_boosting, 0.72),
        (modeling.hist_gradient_boosting, 0.72),
    ],
    ids=["default", "tree", "forest", "extra", "boosted", "boosting", "hist"],
)
def test_holdout_scores_laws(spark, sf001, job, low):
    df = job(spark, sf001).cache()
    assert df.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert df.filter((F.col("predicted") == 1) != (F.col("score") > 0.5)).count() == 0
    assert low <= _auc(df) <= 0.95


def test_tree_has_at_most_256_scores(spark, sf001):
    assert modeling.decision_tree(spark, sf001).select("score").distinct().count() <= 256


def test_baselines(spark, sf001):
    mf = modeling.baseline_most_frequent(spark, sf001)
    assert mf.select("predicted").distinct().count() == 1
    assert _auc(mf) == 0.5
    st = modeling.baseline_stratified(spark, sf001)
    f = modeling.fitted_default(spark, sf001)
    p = f.counts[1] / (f.counts[0] + f.counts[1])
    m = st.count()
    share = st.filter("predicted = 1").count() / m
    assert abs(share - p) <= 4 * (p * (1 - p) / m) ** 0.5
    again = {r[0]: r[1] for r in modeling.baseline_stratified(spark, sf001).select("trip_id", "predicted").collect()}
    assert again == {r[0]: r[1] for r in st.select("trip_id", "predicted").collect()}


def test_feature_importance_ranks(spark, sf001):
    rows = modeling.feature_importance(spark, sf001).orderBy("rank").collect()
    imps = [r["importance"] for r in rows]
    assert imps == sorted(imps, reverse=True) and all(v >= 0 for v in imps) and sum(imps) <= 1 + 1e-9
    assert "traffic_congestion_index" in [r["feature_name"] for r in rows[:2]]


def test_saved_pipeline_scores_identically(spark, sf0001, tmp_path):
    f = modeling.fitted_default(spark, sf0001)
    fm = modeling.fit_family(spark, sf0001, MD.FOREST, {"n_estimators": "10", "max_depth": "4"})
    path = str(tmp_path / "model")
    fm.pipeline.write().save(path)
    before = {r[0]: (r[2], r[3]) for r in MD.score(fm.pipeline, f.holdout, ["trip_id", "delayed"]).collect()}
    after = {r[0]: (r[2], r[3]) for r in MD.score(PipelineModel.load(path), f.holdout, ["trip_id", "delayed"]).collect()}
    assert before == after


def test_holdout_row_changes_only_itself(spark, sf0001):
    f = modeling.fitted_default(spark, sf0001)
    fm = modeling.fit_family(spark, sf0001, "LogisticRegression", {"C": "1.0"})
    hold = f.holdout
    a = {r[0]: r[3] for r in MD.score(fm.pipeline, hold, ["trip_id", "delayed"]).collect()}
    first = hold.orderBy("trip_id").first()["trip_id"]
    changed = hold.withColumn(
        "traffic_congestion_index",
        F.when(F.col("trip_id") == first, F.lit(100)).otherwise(F.col("traffic_congestion_index")),
    )
    b = {r[0]: r[3] for r in MD.score(fm.pipeline, changed, ["trip_id", "delayed"]).collect()}
    assert all(a[k] == b[k] for k in a if k != first)


def test_leaves_to_depth():
    assert MD.leaves_to_depth(15) == 4 and MD.leaves_to_depth(31) == 5


def test_alike_rows_are_fitted_as_one_of_their_weight(spark):
    rows = spark.createDataFrame([(Vectors.dense(v), y, 0.1) for v, y in [([1.0, 2.0], 1.0)] * 3 + [([1.0, 2.0], 0.0), ([1.0, 3.0], 1.0)]], [FT.SELECTED, MD.LABEL, MD.WEIGHT])
    found = {(tuple(r[FT.SELECTED].toArray()), r[MD.LABEL]): r[MD.WEIGHT] for r in MD.grouped(rows).collect()}
    assert found == {((1.0, 2.0), 1.0): pytest.approx(0.3), ((1.0, 2.0), 0.0): 0.1, ((1.0, 3.0), 1.0): 0.1}
