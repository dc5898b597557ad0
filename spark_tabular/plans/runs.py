"""Analytics over the tracking tables: runs, parameters, metrics and resource samples.

A run's metric value is the row with the greatest ``logged_at``, then the greatest
``step``, then the greatest value (NaN ranking below every number); NaN and missing
keys read as NULL. A child run's model family is its ``model_name`` parameter, else
its run name after the last ``' - '``. All "best row" choices are ``min_by``/``max_by``
aggregates over an ordering struct, so they combine map-side and a family or
experiment with very many runs never lands in a single window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_tabular.functions import metrics as M
from spark_tabular.session import scratch_path
from spark_tabular.sources.readers import read_table
from spark_tabular.spec import METRICS

CV_METRICS = tuple(f"best_cv_{m}" for m in METRICS)
RESOURCE_METRICS = ("cpu_percent_mean", "cpu_percent_max", "memory_percent_mean", "memory_percent_max")


def _value_key() -> Column:
    not_nan = ~F.isnan(F.col("value"))
    return F.struct(
        F.col("logged_at"), F.col("step"), not_nan.alias("nn"),
        F.when(not_nan, F.col("value")).alias("v"),
    )


def current_metrics(run_metrics: DataFrame) -> DataFrame:
    """(run_id, metric_key, value): the current value of each logged metric."""
    return run_metrics.groupBy("run_id", "metric_key").agg(
        F.max_by(F.nanvl(F.col("value"), F.lit(None).cast("double")), _value_key()).alias("value")
    )


def metric_wide(run_metrics: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row per run with one column per listed metric key (NULL when missing)."""
    cur = current_metrics(run_metrics.filter(F.col("metric_key").isin(*keys)))
    return cur.groupBy("run_id").agg(
        *[F.max(F.when(F.col("metric_key") == k, F.col("value"))).alias(k) for k in keys]
    )


def param_wide(run_params: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row per run with one column per listed parameter (exact keys)."""
    p = run_params.filter(F.col("param_key").isin(*keys)).distinct()
    return p.groupBy("run_id").agg(
        *[F.max(F.when(F.col("param_key") == k, F.col("param_value"))).alias(k) for k in keys]
    )


def family_expr() -> Column:
    return F.coalesce(F.col("model_name"), F.substring_index(F.col("run_name"), " - ", -1))


def children(tracking_runs: DataFrame, run_params: DataFrame, extra_params: tuple[str, ...] = ()) -> DataFrame:
    """Child runs with their family (``model_name``) and the listed parameters."""
    keys = ("model_name",) + tuple(k for k in extra_params if k != "model_name")
    kids = tracking_runs.filter(F.col("parent_run_id").isNotNull())
    joined = kids.join(param_wide(run_params, keys), "run_id", "left")
    return joined.withColumn("model_name", family_expr())


def _tables(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "tracking_runs"),
        read_table(spark, data_dir, "run_params"),
        read_table(spark, data_dir, "run_metrics"),
    )


def _desc_nulls_last(c: Column) -> list[Column]:
    """Ordering-struct fields that sort a value descending with NULL last under min_by."""
    return [c.isNull(), -c]


def best_per_family(spark: SparkSession, data_dir: str) -> DataFrame:
    runs, params, mets = _tables(spark, data_dir)
    kids = children(runs, params).filter(F.col("status") == "FINISHED")
    kids = kids.join(metric_wide(mets, CV_METRICS), "run_id", "left")
    order = F.struct(*_desc_nulls_last(F.col("best_cv_roc_auc")), F.col("start_time"), F.col("run_id"))
    best = kids.groupBy("model_name").agg(
        F.min_by(F.struct("run_id", "parent_run_id", *CV_METRICS), order).alias("b")
    )
    return best.select("model_name", "b.*")


def lift_over_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    runs, params, mets = _tables(spark, data_dir)
    keys = ("roc_auc", "f1_macro", "balanced_accuracy")
    kids = children(runs, params).join(metric_wide(mets, keys), "run_id", "left")
    long = kids.select(
        "parent_run_id", "run_id", "run_name", "model_name",
        F.explode(F.array(*[F.struct(F.lit(k).alias("metric"), F.col(k).alias("value")) for k in keys])).alias("m"),
    ).select("parent_run_id", "run_id", "run_name", "model_name", "m.metric", "m.value")
    order = F.struct(*_desc_nulls_last(F.col("value")), F.col("run_name"), F.col("run_id"))
    is_dummy = F.col("model_name").startswith("DummyClassifier")
    agg = long.groupBy("parent_run_id", "metric").agg(
        F.min_by(F.struct(F.col("model_name").alias("best_model"), F.col("value").alias("best_value")), order).alias("b"),
        F.max(F.when(is_dummy, F.col("value"))).alias("best_dummy"),
    )
    return agg.select(
        "parent_run_id", "metric", "b.best_model", "b.best_value", "best_dummy",
        (F.col("b.best_value") - F.col("best_dummy")).alias("gain"),
    )


def _children_of_type(runs: DataFrame, params: DataFrame, run_type: str, extra=()) -> DataFrame:
    parents = runs.filter(F.col("parent_run_id").isNull() & (F.col("run_type") == run_type)).select(
        F.col("run_id").alias("parent_run_id")
    )
    return children(runs, params, extra).join(parents, "parent_run_id", "left_semi")


def flatten_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    runs, params, mets = _tables(spark, data_dir)
    kids = _children_of_type(runs, params, "train").select("run_id", "parent_run_id", "model_name")
    cur = current_metrics(mets.filter(F.col("metric_key").isin(*METRICS)))
    return kids.join(cur, "run_id").select(
        "parent_run_id",
        F.concat(F.col("model_name"), F.lit("_"), F.col("metric_key")).alias("flat_key"),
        "value",
    )


def union_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    runs, params, mets = _tables(spark, data_dir)
    kids = _children_of_type(runs, params, "ablation", ("feature_set", "feature_count", "features"))
    kids = kids.join(metric_wide(mets, METRICS), "run_id", "left")
    return kids.select(
        "parent_run_id", "run_id", "feature_set",
        F.expr("try_cast(feature_count AS INT)").alias("feature_count"),
        "features", "model_name", *METRICS, F.col("model_name").alias("best_model"),
    )


def best_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    u = union_feature_sets(spark, data_dir)
    order = F.struct(
        *_desc_nulls_last(F.col("roc_auc")), *_desc_nulls_last(F.col("f1_macro")),
        *_desc_nulls_last(F.col("balanced_accuracy")), F.col("run_id"),
    )
    agg = u.groupBy("parent_run_id").agg(
        F.min_by(F.struct("feature_set", "model_name", "roc_auc", "f1_macro", "balanced_accuracy"), order).alias("b"),
        F.count_distinct("feature_set").alias("n_feature_sets"),
    )
    return agg.select("parent_run_id", "b.*", "n_feature_sets")


def quality_gate(spark: SparkSession, data_dir: str, warnings_dir: str | None = None) -> DataFrame:
    """Every finished train run against every threshold: 'pass', 'below' or 'undefined'.

    Each row that doesn't pass becomes a warning in a table at ``warnings_dir`` (a new folder by default); the log
    names the folder. The job never fails on one."""
    import logging

    runs, _, mets = _tables(spark, data_dir)
    gate = quality_gate_of(runs, mets, read_table(spark, data_dir, "quality_thresholds"))
    folder = warnings_dir or scratch_path(spark, "quality-warnings")
    message = F.format_string("%s of run %s is %s: %s, at least %s is asked for", "metric_name", "run_id", "status", F.coalesce(F.col("value").cast("string"), F.lit("none")), "min_value")
    gate.filter(F.col("status") != "pass").select("run_id", "metric_name", "status", message.alias("warning")).write.mode("append").parquet(folder)
    logging.getLogger(__name__).warning("runs below a quality threshold are listed in %s", folder)
    return gate


def quality_gate_of(runs: DataFrame, mets: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Each finished train run with each threshold, of which there may be any number."""
    limits = thresholds.select("metric_name", F.col("min_value").cast("double").alias("min_value"))
    train = runs.filter(
        F.col("parent_run_id").isNull() & (F.col("run_type") == "train") & (F.col("status") == "FINISHED")
    ).select("run_id").crossJoin(limits)
    cur = current_metrics(mets.join(limits.select(F.col("metric_name").alias("metric_key")).distinct(), "metric_key", "left_semi"))
    cur = cur.withColumnRenamed("metric_key", "metric_name")
    out = train.join(cur, ["run_id", "metric_name"], "left")
    status = (
        F.when(F.col("value").isNull(), F.lit("undefined"))
        .when(F.col("value") < F.col("min_value"), F.lit("below"))
        .otherwise(F.lit("pass"))
    )
    return out.select("run_id", "metric_name", "value", "min_value", status.alias("status"))


def resource_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Resource use per top-level run, also merged into a copy of the run metrics
    (one row per run and summary metric, step 0)."""
    import datetime as dt


    runs = read_table(spark, data_dir, "tracking_runs")
    samples = read_table(spark, data_dir, "resource_samples")
    summary = resource_summary_of(runs, samples).persist()
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    merged = summary.select(
        "run_id",
        F.explode(F.array(*[F.struct(F.lit(k).alias("metric_key"), F.col(k).alias("value")) for k in RESOURCE_METRICS]))
        .alias("m"),
    ).select("run_id", "m.metric_key", "m.value", F.lit(0).cast("long").alias("step"), F.lit(now).alias("logged_at"))
    base = out_dir or scratch_path(spark, "run-metrics")
    read_table(spark, data_dir, "run_metrics").select(*merged.columns).unionByName(merged).write.parquet(base)
    return summary


def resource_summary_of(runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Mean and peak CPU and memory per top-level run over non-NULL readings; zeros
    when a run has none."""
    s = samples.distinct()
    agg = s.groupBy("run_id").agg(
        F.avg("cpu_percent").alias("cpu_percent_mean"), F.max("cpu_percent").alias("cpu_percent_max"),
        F.avg("memory_percent").alias("memory_percent_mean"), F.max("memory_percent").alias("memory_percent_max"),
        F.count_distinct("sample_no").alias("n_samples"),
    )
    top = runs.filter(F.col("parent_run_id").isNull()).select("run_id")
    out = top.join(agg, "run_id", "left")
    return out.select(
        "run_id",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in RESOURCE_METRICS],
        F.coalesce(F.col("n_samples"), F.lit(0)).cast("long").alias("n_samples"),
    )


def run_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    m = read_table(spark, data_dir, "run_metrics").distinct()
    return m.groupBy("run_id", "metric_key").agg(
        F.max_by(F.nanvl(F.col("value"), F.lit(None).cast("double")), _value_key()).alias("value"),
        F.count(F.lit(1)).alias("n_logged"),
        F.count_distinct("step").alias("n_steps"),
        F.min("logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"),
    )


def ranked_runs(top: DataFrame) -> DataFrame:
    """``top`` with each run's ``rank`` within its type: by roc_auc, then start time, then id.

    No window holds all runs of a type. A sample of them, one of each bucket of ids, cuts
    their order into ranges of about equal size, however many runs have the same roc_auc.
    Runs are numbered within a range, and those of the ranges before it are added."""
    place = F.struct(F.col("roc_auc").isNull().alias("unscored"), (-F.col("roc_auc")).alias("score"), "start_time", "run_id")
    placed = top.withColumn("__place", place)
    bucket = F.pmod(F.xxhash64("run_id"), F.lit(1024)).alias("__bucket")
    sample = placed.groupBy("run_type", bucket).agg(F.min_by("__place", F.hash("run_id")).alias("__place"))
    cuts = sample.groupBy("run_type").agg(F.array_sort(F.collect_list("__place")).alias("__cuts"))
    cuts = cuts.withColumn("__cuts", F.filter("__cuts", lambda _, i: i % 8 == 7))
    range_of = F.size(F.filter("__cuts", lambda cut: cut < F.col("__place")))
    ranged = M._null_safe_join(placed, F.broadcast(cuts), ["run_type"]).withColumn("__range", range_of).drop("__cuts")

    earlier = Window.partitionBy("run_type").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("run_type", "__range").agg(F.count(F.lit(1)).alias("__n"))
    before = before.select("run_type", "__range", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    within = F.row_number().over(Window.partitionBy("run_type", "__range").orderBy("__place"))
    numbered = M._null_safe_join(ranged.withColumn("__within", within), F.broadcast(before), ["run_type", "__range"])
    rank = (F.col("__before") + F.col("__within")).cast("int")
    return numbered.withColumn("rank", rank).drop("__place", "__range", "__within", "__before")


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished top-level runs ranked within their type by holdout roc_auc."""
    runs, _, mets = _tables(spark, data_dir)
    top = runs.filter(F.col("parent_run_id").isNull() & (F.col("status") == "FINISHED"))
    top = top.join(metric_wide(mets, ("roc_auc", "f1")), "run_id", "left")
    duration = (F.unix_micros("end_time") - F.unix_micros("start_time")) / 1e6
    return ranked_runs(top).select(
        "run_type", "rank", "run_id", "run_name", "user_name", "roc_auc", "f1", duration.alias("duration_s")
    )


def comparison_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each child run as a row of its experiment's comparison table."""
    runs, params, mets = _tables(spark, data_dir)
    kids = children(runs, params, ("feature_set", "best_params"))
    kids = kids.join(metric_wide(mets, CV_METRICS + METRICS), "run_id", "left")
    return kids.select(
        "parent_run_id", "run_id", "run_name", "model_name", "feature_set", "best_params", *CV_METRICS, *METRICS
    )


def metric_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout metrics and resource use of every top-level run, as logged."""
    runs, _, mets = _tables(spark, data_dir)
    top = runs.filter(F.col("parent_run_id").isNull()).select("run_id", "run_type")
    wide = metric_wide(mets, METRICS + RESOURCE_METRICS)
    return top.join(wide, "run_id", "left").select("run_id", "run_type", *METRICS, *RESOURCE_METRICS)


def write_results_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export every experiment's comparison table as headed CSV, one folder per
    parent run, and return what reads back."""
    from spark_tabular.sources.writers import write_csv

    path = out_dir or scratch_path(spark, "comparison-csv")
    rows = comparison_rows(spark, data_dir).persist()
    back = write_csv(rows, path, partition_by=["parent_run_id"])
    if back.exceptAll(rows).count() or rows.exceptAll(back).count():
        raise AssertionError(f"the CSV files under {path} do not read back as written")
    return back


def write_metrics_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export each top-level run's metric bundle as JSON lines and return what reads back."""
    from spark_tabular.sources.writers import write_json_lines

    path = out_dir or scratch_path(spark, "metrics-json")
    return write_json_lines(metric_bundles(spark, data_dir), path)


# Reference SQL (DuckDB dialect) for the jobs above.
_CURRENT_SQL = """
cur0 AS (
  SELECT run_id, metric_key,
         arg_max(value, (logged_at, step, NOT isnan(value), CASE WHEN isnan(value) THEN NULL ELSE value END)) AS v
  FROM run_metrics GROUP BY run_id, metric_key),
cur AS (SELECT run_id, metric_key, CASE WHEN isnan(v) THEN NULL ELSE v END AS value FROM cur0)
"""

_KIDS_SQL = """
prm AS (SELECT DISTINCT run_id, param_key, param_value FROM run_params),
kids AS (
  SELECT r.*, coalesce((SELECT max(param_value) FROM prm WHERE prm.run_id = r.run_id AND param_key = 'model_name'),
                       regexp_replace(r.run_name, '^.* - ', '')) AS model_name
  FROM tracking_runs r WHERE parent_run_id IS NOT NULL)
"""


def _m(key: str, alias: str | None = None) -> str:
    return f"(SELECT value FROM cur WHERE cur.run_id = k.run_id AND metric_key = '{key}') AS {alias or key}"


BEST_PER_FAMILY_SQL = f"""
WITH {_CURRENT_SQL}, {_KIDS_SQL},
w AS (SELECT k.model_name, k.run_id, k.parent_run_id, k.start_time,
             {', '.join(_m(c) for c in CV_METRICS)}
      FROM kids k WHERE status = 'FINISHED'),
r AS (SELECT *, row_number() OVER (PARTITION BY model_name
        ORDER BY best_cv_roc_auc DESC NULLS LAST, start_time, run_id) AS rn FROM w)
SELECT model_name, run_id, parent_run_id, {', '.join(CV_METRICS)} FROM r WHERE rn = 1
"""

LIFT_OVER_BASELINE_SQL = f"""
WITH {_CURRENT_SQL}, {_KIDS_SQL},
w AS (SELECT k.parent_run_id, k.run_id, k.run_name, k.model_name, m.metric,
             (SELECT value FROM cur WHERE cur.run_id = k.run_id AND metric_key = m.metric) AS value
      FROM kids k, (VALUES ('roc_auc'), ('f1_macro'), ('balanced_accuracy')) m(metric)),
r AS (SELECT *, row_number() OVER (PARTITION BY parent_run_id, metric
        ORDER BY value DESC NULLS LAST, run_name, run_id) AS rn FROM w),
d AS (SELECT parent_run_id, metric, max(value) FILTER (WHERE starts_with(model_name, 'DummyClassifier')) AS best_dummy
      FROM w GROUP BY parent_run_id, metric)
SELECT r.parent_run_id, r.metric, r.model_name AS best_model, r.value AS best_value, d.best_dummy,
       r.value - d.best_dummy AS gain
FROM r JOIN d USING (parent_run_id, metric) WHERE rn = 1
"""

FLATTEN_METRICS_SQL = f"""
WITH {_CURRENT_SQL}, {_KIDS_SQL}
SELECT k.parent_run_id, k.model_name || '_' || cur.metric_key AS flat_key, cur.value
FROM kids k JOIN cur ON cur.run_id = k.run_id
WHERE cur.metric_key IN ({', '.join(repr(m) for m in METRICS)})
  AND k.parent_run_id IN (SELECT run_id FROM tracking_runs WHERE parent_run_id IS NULL AND run_type = 'train')
"""

UNION_FEATURE_SETS_SQL = f"""
WITH {_CURRENT_SQL}, {_KIDS_SQL}
SELECT k.parent_run_id, k.run_id,
  (SELECT max(param_value) FROM prm WHERE prm.run_id = k.run_id AND param_key = 'feature_set') AS feature_set,
  TRY_CAST((SELECT max(param_value) FROM prm WHERE prm.run_id = k.run_id AND param_key = 'feature_count') AS INT) AS feature_count,
  (SELECT max(param_value) FROM prm WHERE prm.run_id = k.run_id AND param_key = 'features') AS features,
  k.model_name, {', '.join(_m(m) for m in METRICS)}, k.model_name AS best_model
FROM kids k
WHERE k.parent_run_id IN (SELECT run_id FROM tracking_runs WHERE parent_run_id IS NULL AND run_type = 'ablation')
"""

BEST_FEATURE_SET_SQL = f"""
WITH u AS ({UNION_FEATURE_SETS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY parent_run_id ORDER BY roc_auc DESC NULLS LAST,
        f1_macro DESC NULLS LAST, balanced_accuracy DESC NULLS LAST, run_id) AS rn FROM u),
n AS (SELECT parent_run_id, count(DISTINCT feature_set) AS n_feature_sets FROM u GROUP BY parent_run_id)
SELECT r.parent_run_id, feature_set, model_name, roc_auc, f1_macro, balanced_accuracy, n_feature_sets
FROM r JOIN n USING (parent_run_id) WHERE rn = 1
"""

QUALITY_GATE_SQL = f"""
WITH {_CURRENT_SQL}
SELECT r.run_id, t.metric_name, c.value, t.min_value,
  CASE WHEN c.value IS NULL THEN 'undefined' WHEN c.value < t.min_value THEN 'below' ELSE 'pass' END AS status
FROM tracking_runs r JOIN quality_thresholds t ON TRUE
LEFT JOIN cur c ON c.run_id = r.run_id AND c.metric_key = t.metric_name
WHERE r.parent_run_id IS NULL AND r.run_type = 'train' AND r.status = 'FINISHED'
"""

RESOURCE_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT * FROM resource_samples),
a AS (SELECT run_id, avg(cpu_percent) AS cm, max(cpu_percent) AS cx, avg(memory_percent) AS mm,
             max(memory_percent) AS mx, count(DISTINCT sample_no) AS n FROM s GROUP BY run_id)
SELECT r.run_id, coalesce(cm, 0.0) AS cpu_percent_mean, coalesce(cx, 0.0) AS cpu_percent_max,
       coalesce(mm, 0.0) AS memory_percent_mean, coalesce(mx, 0.0) AS memory_percent_max,
       coalesce(n, 0) AS n_samples
FROM tracking_runs r LEFT JOIN a USING (run_id) WHERE r.parent_run_id IS NULL
"""

RUN_METRIC_HISTORY_SQL = """
WITH m AS (SELECT DISTINCT * FROM run_metrics),
h AS (SELECT run_id, metric_key,
  arg_max(value, (logged_at, step, NOT isnan(value), CASE WHEN isnan(value) THEN NULL ELSE value END)) AS v,
  count(*) AS n_logged, count(DISTINCT step) AS n_steps,
  min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
FROM m GROUP BY run_id, metric_key)
SELECT run_id, metric_key, CASE WHEN isnan(v) THEN NULL ELSE v END AS value, n_logged, n_steps,
  first_logged_at, last_logged_at FROM h
"""

RUN_LEADERBOARD_SQL = f"""
WITH {_CURRENT_SQL},
t AS (SELECT r.*,
        (SELECT value FROM cur WHERE cur.run_id = r.run_id AND metric_key = 'roc_auc') AS roc_auc,
        (SELECT value FROM cur WHERE cur.run_id = r.run_id AND metric_key = 'f1') AS f1
      FROM tracking_runs r WHERE parent_run_id IS NULL AND status = 'FINISHED')
SELECT run_type, row_number() OVER (PARTITION BY run_type ORDER BY roc_auc DESC NULLS LAST, start_time, run_id) AS rank,
  run_id, run_name, user_name, roc_auc, f1,
  (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_s
FROM t
"""

WRITE_RESULTS_CSV_SQL = f"""
WITH {_CURRENT_SQL}, {_KIDS_SQL}
SELECT k.parent_run_id, k.run_id, k.run_name, k.model_name,
  (SELECT max(param_value) FROM prm WHERE prm.run_id = k.run_id AND param_key = 'feature_set') AS feature_set,
  (SELECT max(param_value) FROM prm WHERE prm.run_id = k.run_id AND param_key = 'best_params') AS best_params,
  {', '.join(_m(c) for c in CV_METRICS + METRICS)}
FROM kids k
"""

WRITE_METRICS_JSON_SQL = f"""
WITH {_CURRENT_SQL}
SELECT k.run_id, k.run_type, {', '.join(_m(c) for c in METRICS + RESOURCE_METRICS)}
FROM tracking_runs k WHERE k.parent_run_id IS NULL
"""
