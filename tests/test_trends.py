import pytest

from spark_tabular.functions import metrics as M
from spark_tabular.plans import scores, trends
from tests.conftest import sf_dir
from tests.helpers import assert_same, duck

CASES = [
    (trends.delay_factors, trends.DELAY_FACTORS_SQL),
    (trends.feature_drift, trends.FEATURE_DRIFT_SQL),
    (scores.decision_threshold, scores.DECISION_THRESHOLD_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, sf):
    assert_same(job(spark, sf_dir(sf)), duck(sf_dir(sf)), sql)


def test_ranked_scores_split_a_narrow_band(spark):
    """Nearly all scores lie close together, with one outlier: the AUC stays exact."""
    rows = [("a", k % 3 == 0, 0.5 + k * 1e-9) for k in range(2000)] + [("a", True, 1e6), ("b", True, 0.5)]
    df = spark.createDataFrame([(g, int(y), s) for g, y, s in rows], "g string, label int, score double")
    late, early = ([s for g, y, s in rows if g == "a" and y == k] for k in (True, False))
    pairs = sum((p > n) + 0.5 * (p == n) for p in late for n in early)
    got = {r["g"]: r["roc_auc"] for r in M.roc_auc(df, ["g"]).collect()}
    assert got["a"] == pytest.approx(pairs / len(late) / len(early), abs=1e-12)
    assert got["b"] is None
