import math

from spark_tabular.sources.tracking import RunRecord, RunStore, child_records, log_child_runs, search_params


def test_log_run_records(spark, tmp_path):
    store = RunStore(spark, str(tmp_path / "store"))
    existing = tmp_path / "artifact.txt"
    existing.write_text("x")
    rec = RunRecord(
        run_name="train - LogisticRegression_balanced",
        tags={"mode": "train"},
        params=search_params("LogisticRegression_balanced", {"C": "1.0", "selector": "passthrough"}, "roc_auc", 0.75,
                             {"feature_count": 16}),
        # A number, an undefined number, a text and a flag: only numbers are metrics.
        metrics={"f1": 0.8, "roc_auc": math.nan, "note": "text", "single": True},
        artifacts=[str(existing), str(tmp_path / "missing.txt"), None],
    )
    recs = {(r["kind"], r["key"]): r["value"] for r in store.log(rec).collect()}
    assert recs[("param", "model_name")] == "LogisticRegression_balanced"
    assert recs[("param", "best_C")] == "1.0" and recs[("param", "cv_best_roc_auc")] == "0.75"
    assert recs[("metric", "f1")] == "0.8" and recs[("metric", "roc_auc")] is None
    assert ("metric", "note") not in recs and ("metric", "single") not in recs
    assert [k for k in recs if k[0] == "artifact"] == [("artifact", "artifact.txt")]
    assert store.table("runs").count() == 1
    store.log(RunRecord(run_name="again"))
    assert store.table("runs").count() == 2


def test_child_runs(spark, tmp_path):
    rows = [("set_a", "LogisticRegression_balanced", 0.7, float("nan")), (None, "DummyClassifier_stratified", 0.5, 0.5)]
    comp = spark.createDataFrame(rows, "feature_set string, model_name string, roc_auc double, best_cv_roc_auc double")
    recs = child_records(comp, "p1").collect()
    names = {r["run_name"] for r in recs}
    assert names == {"set_a - LogisticRegression_balanced", "DummyClassifier_stratified"}
    undefined = [r for r in recs if r["key"] == "best_cv_roc_auc" and r["run_name"].startswith("set_a")][0]
    assert undefined["value"] is None
    store = RunStore(spark, str(tmp_path / "store"))
    out = log_child_runs(store, comp, "p1")
    assert out.count() == len(recs)
    runs = store.table("runs").collect()
    assert {r["parent_run_id"] for r in runs} == {"p1"} and {r["run_type"] for r in runs} == {"model_comparison"}


def test_full_comparison_row_has_fourteen_metrics(spark):
    from spark_tabular.spec import METRICS

    cols = ["model_name string"] + [f"best_cv_{m} double" for m in METRICS] + [f"{m} double" for m in METRICS]
    comp = spark.createDataFrame([tuple(["M"] + [0.5] * 14)], ", ".join(cols))
    assert child_records(comp, "p").filter("kind = 'metric'").count() == 14
