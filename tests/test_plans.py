"""Physical plans: no Python UDF in any query, no window or exchange that gathers
row-level data into a single partition, and column pruning at the Parquet scan."""

import pytest

from spark_tabular.operators.prepare import prepare_features
from spark_tabular.operators.quality import quarantine_invalid_trips
from spark_tabular.operators.split import assign_parts
from spark_tabular.plans import modeling, runs, scores, trips
from spark_tabular.plans.prepared import marked_rows
from spark_tabular.sources.readers import read_labeled


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    scores.evaluate, scores.roc_auc, scores.roc_auc_approx, scores.segment_metrics, scores.classification_report,
    runs.best_per_family, runs.lift_over_baseline, runs.run_leaderboard, runs.run_metric_history,
    trips.prepare_features, trips.delay_share_by_route, trips.class_balance,
    modeling.preprocess, modeling.one_hot, modeling.fit_default_model,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_single_partition(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert bad not in plan
    assert "SinglePartition" not in plan


def test_scan_prunes_columns(spark, sf0001):
    plan = _plan(trips.stratified_split(spark, sf0001))
    assert "ReadSchema: struct<trip_id:string,delayed:int,part:string>" in plan
    plan = _plan(runs.run_metric_history(spark, sf0001))
    assert "ReadSchema: struct<run_id:string,metric_key:string,value:double,step:bigint,logged_at:timestamp>" in plan


def test_rows_are_shuffled_once_to_mark_and_once_to_split(spark, sf0001):
    raw = read_labeled(spark, f"{sf0001}/transit_trips.parquet", nan_as_null=False)
    assert _plan(quarantine_invalid_trips(raw)).count("Exchange hashpartitioning") == 1
    clean = prepare_features(raw.filter("delayed in (0, 1)").dropDuplicates(["trip_id"])).localCheckpoint()
    parted = assign_parts(clean, partitions=5)
    assert _plan(parted).count("REPARTITION_BY_NUM") == 1 and "RoundRobin" not in _plan(parted)
    assert parted.rdd.getNumPartitions() == 5


def test_preparation_shuffles_whole_rows_once(spark, sf0001, tmp_path):
    raw = read_labeled(spark, f"{sf0001}/transit_trips.parquet", nan_as_null=False)
    marked = marked_rows(raw)
    assert _plan(marked).count("Exchange") == 1
    marked.write.parquet(f"{tmp_path}/marked")
    clean = prepare_features(spark.read.parquet(f"{tmp_path}/marked").filter("reason is null").drop("reason"))
    parted = assign_parts(clean)
    # What is left are the counts by bucket, and their sums.
    assert "temperature_C" not in "".join(line for line in _plan(parted).splitlines() if "Exchange" in line)
    assert _plan(parted).count("Exchange hashpartitioning") == 2
    assert set(parted.collect()) == set(assign_parts(clean.drop("__bucket", "__place")).select(parted.columns).collect())
