import json

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from spark_tabular.operators import features as FT
from spark_tabular.operators import models as MD
from spark_tabular.operators import search as S
from spark_tabular.plans import experiments as E
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def grid(spark):
    return S.grid_rows(spark.read.parquet(sf_dir("sf0.001") + "/model_grid.parquet"))


def test_candidate_counts(grid):
    assert len(S.candidate_grid(grid, 16)) == 324
    assert len(S.candidate_grid(grid, 5)) == 243
    assert len(S.candidate_grid(grid, 16, include_optional=True)) == 436


def test_candidate_order(grid):
    c = S.candidate_grid(grid, 16)
    assert [x.candidate_id for x in c] == list(range(1, 325))
    assert (c[0].family, c[0].selector, c[0].k) == ("DummyClassifier_most_frequent", "passthrough", None)
    assert [(x.selector, x.k) for x in c[1:4]] == [("k_best", "5"), ("k_best", "10"), ("k_best", "all")]
    lr = [x for x in c if x.family == "LogisticRegression_balanced"]
    assert [x.param_dict["C"] for x in lr[:3]] == ["0.1", "1.0", "10.0"]
    gb = [x for x in c if x.family == "GradientBoostingClassifier" and x.selector == "passthrough"]
    # Parameters by name: learning_rate, max_depth, n_estimators (fastest).
    assert [x.param_dict["n_estimators"] for x in gb[:6]] == ["10", "30", "50", "70", "100", "200"]
    assert gb[6].param_dict["max_depth"] == "3"


def test_best_params_text(grid):
    c = {x.candidate_id: x for x in S.candidate_grid(grid, 16)}
    d = json.loads(S.best_params(c[2]))
    assert d == {"model": "DummyClassifier", "selector": "k_best", "selector__k": "5", "strategy": "most_frequent"}
    lr = json.loads(S.best_params(c[9]))
    assert lr == {"C": "0.1", "model": "LogisticRegression", "selector": "passthrough"}
    tree = [x for x in c.values() if x.family == "DecisionTreeClassifier_balanced"][0]
    assert json.loads(S.best_params(tree))["max_depth"] == "None"


def test_boosting_prefix_equals_shorter_fit(spark, sf0001):
    enc = E.encodings_for(spark, sf0001)
    fd = enc.folds[0]
    sel = [i for i, _ in FT.select_k_best(fd.stats, 10)]
    sl = FT.slicer(sel)
    data = sl.transform(fd.fit_rows)
    val = sl.transform(fd.val_rows).select("trip_id", "delayed", FT.SELECTED)
    long = GBTClassifier(maxIter=12, maxDepth=2, stepSize=0.1, seed=1, featuresCol=FT.SELECTED,
                         labelCol=MD.LABEL).fit(data)
    short = GBTClassifier(maxIter=5, maxDepth=2, stepSize=0.1, seed=1, featuresCol=FT.SELECTED,
                          labelCol=MD.LABEL).fit(data)
    scored, cols = S._prefix_scores(long, val, [5, 12])
    pre = scored.select("trip_id", cols[5][1].alias("p")).collect()
    pred, sc = MD.score_columns(short.transform(val))
    ref = {r[0]: r[1] for r in short.transform(val).select("trip_id", sc).collect()}
    assert all(abs(ref[r[0]] - r[1]) < 1e-9 for r in pre)


def test_small_search_laws(spark, sf0001, grid):
    small = []
    for fam, name, vals, opt in grid:
        if fam.startswith(("Random", "Extra", "Gradient", "Hist")):
            continue
        small.append((fam, name, vals[:2], opt))
    cands = S.candidate_grid(small, 16)
    enc = E.encodings_for(spark, sf0001)
    c = E.compare(enc.prepared, enc.features, cands, folds=enc.folds, full=enc.full)
    cv = {r["candidate_id"]: r for r in c.search.cv.collect()}
    assert len(cv) == len(cands)
    mf = [x for x in cands if x.family == MD.MOST_FREQUENT]
    assert all(cv[x.candidate_id]["cv_roc_auc"] == 0.5 and cv[x.candidate_id]["cv_balanced_accuracy"] == 0.5
               for x in mf)
    # No selection and k='all' fit the same model.
    for x in cands:
        if x.selector == "passthrough":
            twin = [y for y in cands if y.family == x.family and y.params == x.params and y.k == "all"][0]
            a, b = cv[x.candidate_id], cv[twin.candidate_id]
            assert all(a[f"cv_{m}"] == b[f"cv_{m}"] for m in ("accuracy", "roc_auc", "f1_macro"))
    best = max(r["cv_roc_auc"] for r in cv.values())
    assert c.winner.cv_score == best and c.winner.refit_metric == "roc_auc"
    assert c.winner.candidate.candidate_id == min(k for k, r in cv.items() if r["cv_roc_auc"] == best)
    table = c.table.collect()
    assert {r["model_name"] for r in table} == {x.family for x in cands}
    order = [(-(r["roc_auc"] or -1), -(r["f1_macro"] or -1), -(r["balanced_accuracy"] or -1)) for r in table]
    assert order == sorted(order)
    for r in table:
        n = r["tn"] + r["fp"] + r["fn"] + r["tp"]
        assert r["accuracy"] == pytest.approx((r["tp"] + r["tn"]) / n)
    dummy = [r for r in table if r["model_name"] == MD.MOST_FREQUENT][0]
    assert dummy["roc_auc"] == 0.5 and dummy["balanced_accuracy"] == 0.5


def test_cross_val_score_folds(spark, sf0001):
    rows = E.cross_val_score(spark, sf0001).collect()
    per = [r["roc_auc"] for r in rows if r["fold"] is not None]
    mean = [r["roc_auc"] for r in rows if r["fold"] is None][0]
    assert len(per) == 3 and mean == pytest.approx(sum(per) / 3)
    folds_before = E.encodings_for(spark, sf0001).prepared.select("trip_id", "fold").collect()
    E.cross_val_score(spark, sf0001, ("traffic_congestion_index", "weather_condition", "peak_hour")).collect()
    assert E.encodings_for(spark, sf0001).prepared.select("trip_id", "fold").collect() == folds_before


def test_split_parts_disjoint_and_complete(spark, sf0001):
    p = E.encodings_for(spark, sf0001).prepared
    assert p.filter(F.col("part").isNull()).count() == 0
    assert p.select("trip_id").distinct().count() == p.count()
    assert p.filter("part = 'holdout' AND fold IS NOT NULL").count() == 0
