import pytest

from spark_tabular.plans import runs as R
from tests.helpers import assert_same, duck, spark_rows

CASES = [
    (R.best_per_family, R.BEST_PER_FAMILY_SQL),
    (R.lift_over_baseline, R.LIFT_OVER_BASELINE_SQL),
    (R.flatten_metrics, R.FLATTEN_METRICS_SQL),
    (R.union_feature_sets, R.UNION_FEATURE_SETS_SQL),
    (R.best_feature_set, R.BEST_FEATURE_SET_SQL),
    (R.quality_gate, R.QUALITY_GATE_SQL),
    (R.resource_summary, R.RESOURCE_SUMMARY_SQL),
    (R.run_metric_history, R.RUN_METRIC_HISTORY_SQL),
    (R.run_leaderboard, R.RUN_LEADERBOARD_SQL),
    (R.write_results_csv, R.WRITE_RESULTS_CSV_SQL),
    (R.write_metrics_json, R.WRITE_METRICS_JSON_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, sf):
    from tests.conftest import sf_dir

    d = sf_dir(sf)
    assert_same(job(spark, d), duck(d), sql)


def test_metric_value_rules(spark):
    """Latest logged_at wins, then step, then value; NaN ranks below numbers."""
    import datetime as dt

    t0 = dt.datetime(2025, 1, 1)
    t1 = dt.datetime(2025, 1, 2)
    rows = [
        ("a", "f1", 0.5, 0, t0), ("a", "f1", 0.7, 1, t1), ("a", "f1", 0.6, 0, t1),
        ("b", "f1", float("nan"), 0, t0), ("b", "f1", 0.2, 0, t0),
        ("c", "f1", float("nan"), 0, t0),
    ]
    df = spark.createDataFrame(rows, "run_id string, metric_key string, value double, step long, logged_at timestamp")
    got = dict((r[0], r[2]) for r in spark_rows(R.current_metrics(df)))
    assert got == {"a": 0.7, "b": 0.2, "c": None}


def test_leaderboard_spreads_the_runs_of_a_type(spark, tmp_path):
    """Every run has the same roc_auc, and still no task ranks most of them."""
    from pyspark.sql import functions as F

    runs = spark.range(3000).select(
        F.format_string("r%05d", "id").alias("run_id"), F.lit("train").alias("run_type"), F.lit("run").alias("run_name"),
        F.lit("ann").alias("user_name"), F.lit("FINISHED").alias("status"), F.lit(None).cast("string").alias("parent_run_id"),
        F.timestamp_seconds(F.lit(0)).alias("start_time"), F.timestamp_seconds("id").alias("end_time"),
    )
    runs.write.parquet(f"{tmp_path}/tracking_runs.parquet")
    runs.select("run_id", F.lit("x").alias("param_key"), F.lit("1").alias("param_value")).write.parquet(f"{tmp_path}/run_params.parquet")
    runs.select(
        "run_id", F.lit("roc_auc").alias("metric_key"), F.lit(0.5).alias("value"), F.lit(0).cast("long").alias("step"), F.col("end_time").alias("logged_at")
    ).write.parquet(f"{tmp_path}/run_metrics.parquet")
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions")}
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        rows = R.run_leaderboard(spark, str(tmp_path)).select("run_id", "rank", F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert [r["run_id"] for r in sorted(rows, key=lambda r: r["rank"])] == [f"r{k:05d}" for k in range(3000)]
    tasks = [r["task"] for r in rows]
    assert max(map(tasks.count, set(tasks))) < 1500


def test_every_failing_row_is_a_warning(spark, sf0001, tmp_path):
    gate = R.quality_gate(spark, sf0001, str(tmp_path / "warnings"))
    failing = {(r["run_id"], r["metric_name"]) for r in gate.where("status != 'pass'").collect()}
    warned = [(r["run_id"], r["metric_name"]) for r in spark.read.parquet(str(tmp_path / "warnings")).where("warning is not null").collect()]
    assert sorted(warned) == sorted(failing)
