import pytest

from spark_tabular.plans import scores as S
from tests.helpers import assert_same, duck, spark_rows

CASES = [
    (S.confusion_matrix, S.CONFUSION_MATRIX_SQL),
    (S.accuracy, S.ACCURACY_SQL),
    (S.balanced_accuracy, S.BALANCED_ACCURACY_SQL),
    (S.precision, S.PRECISION_SQL),
    (S.recall, S.RECALL_SQL),
    (S.f1_macro, S.F1_MACRO_SQL),
    (S.roc_auc, S.ROC_AUC_SQL),
    (S.evaluate, S.EVALUATE_SQL),
    (S.segment_metrics, S.SEGMENT_METRICS_SQL),
    (S.classification_report, S.CLASSIFICATION_REPORT_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, sf):
    from tests.conftest import sf_dir

    d = sf_dir(sf)
    assert_same(job(spark, d), duck(d), sql)


def test_prediction_diagnostics(spark, sf001):
    df = S.prediction_diagnostics(spark, sf001)
    assert_same(df, duck(sf001), S.PREDICTION_DIAGNOSTICS_SQL)
    for r in df.collect():
        assert (r["prediction_warning"] is not None) == r["single_class_prediction"]
        assert sum(r["predicted_class_counts"].values()) == r["n_predicted_0"] + r["n_predicted_1"]


def test_roc_auc_approx_within_bound(spark, sf001):
    exact = {(r[0], r[1], r[2]): r[3] for r in spark_rows(S.roc_auc(spark, sf001))}
    approx = {(r[0], r[1], r[2]): r[3] for r in spark_rows(S.roc_auc_approx(spark, sf001))}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        if v is None:
            assert approx[k] is None
        else:
            assert abs(approx[k] - v) <= 0.01, (k, v, approx[k])


def test_classification_report_rows(spark, sf001):
    rep = S.classification_report(spark, sf001).collect()
    by = {}
    for r in rep:
        by.setdefault((r["run_id"], r["split"], r["fold"]), {})[r["row_label"]] = r
    for rows in by.values():
        assert {"accuracy", "macro avg", "weighted avg"} <= rows.keys()
        n = rows["accuracy"]["support"]
        assert sum(rows[c]["support"] for c in ("0", "1") if c in rows) == n
