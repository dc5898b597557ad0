"""Evaluation of stored predictions (``trip_scores``) per model run and slice.

Each slice is a (run_id, split, fold) group; the holdout has a NULL fold and forms
its own group. Identical repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_tabular.functions import metrics as M
from spark_tabular.sources.readers import read_table

GROUP = ["run_id", "split", "fold"]


def stored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of ``trip_scores`` with only the columns evaluation needs."""
    return (
        read_table(spark, data_dir, "trip_scores")
        .select("run_id", "trip_id", "split", "fold", "delayed", "predicted", "score", "scored_at")
        .distinct()
        .select("run_id", "trip_id", "split", "fold", "delayed", "predicted", "score")
    )


def score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (run, slice, label, prediction, score), persisted: every metric of the
    jobs below derives from this one aggregate, so the stored rows are read once."""
    return M.score_counts(stored_scores(spark, data_dir), GROUP, "delayed", "predicted", "score").persist()


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion_from(score_table(spark, data_dir), GROUP)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _counts(spark, data_dir)
    matrix = F.array(F.array("tn", "fp"), F.array("fn", "tp"))
    return c.select(*GROUP, "tn", "fp", "fn", "tp", matrix.alias("matrix"))


def _one_metric(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return M.with_count_metrics(_counts(spark, data_dir)).select(*GROUP, name)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_metric(spark, data_dir, "accuracy")


def balanced_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_metric(spark, data_dir, "balanced_accuracy")


def precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_metric(spark, data_dir, "precision")


def recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_metric(spark, data_dir, "recall")


def f1_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_metric(spark, data_dir, "f1_macro")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.auc_from(score_table(spark, data_dir), GROUP)


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_auc_approx(stored_scores(spark, data_dir), GROUP, "delayed", "score")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.classification_report(_counts(spark, data_dir), GROUP)


def prediction_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.prediction_diagnostics(_counts(spark, data_dir), GROUP)


def evaluate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The metric bundle of every run and slice, written as JSON lines and read back."""
    from spark_tabular.session import scratch_path
    from spark_tabular.sources.writers import write_json_lines

    sc = score_table(spark, data_dir)
    ev = M.with_count_metrics(M.confusion_from(sc, GROUP))
    ev = M._null_safe_join(ev, M.auc_from(sc, GROUP), GROUP, how="left")
    n_classes = (F.col("tn") + F.col("fn") > 0).cast("int") + (F.col("tp") + F.col("fp") > 0).cast("int")
    bundle = ev.withColumn("single_class_prediction", n_classes == 1).select(
        *GROUP, "n", "tn", "fp", "fn", "tp", "accuracy", "balanced_accuracy", "precision", "recall",
        "f1", "f1_macro", "roc_auc", "single_class_prediction",
    )
    return write_json_lines(bundle, out_dir or scratch_path(spark, "metric-bundles"))


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout quality per run and route. Trips whose export rows disagree on the
    route are left out; NULL route forms its own group."""
    trips = read_table(spark, data_dir, "transit_trips").select("trip_id", "route_id")
    routes = trips.groupBy("trip_id").agg(
        F.count_distinct(F.coalesce(F.col("route_id"), F.lit("\u0000null"))).alias("__nr"),
        F.max("route_id").alias("route_id"),
    ).filter(F.col("__nr") == 1).drop("__nr")
    hold = stored_scores(spark, data_dir).filter(F.col("split") == "holdout").join(routes, "trip_id")
    g = ["run_id", "route_id"]
    sc = M.score_counts(hold, g, "delayed", "predicted", "score").persist()
    out = M._null_safe_join(M.confusion_from(sc, g), M.auc_from(sc, g), g, how="left")
    return out.select(
        "run_id", "route_id", "n", (F.col("tp") + F.col("fn")).alias("n_delayed"),
        M.accuracy_expr().alias("accuracy"), M.recall_expr().alias("recall"), "roc_auc",
    )


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what the jobs above return; the tests compare the jobs with it.
_SCORE_COUNTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM trip_scores)
SELECT run_id, split, fold,
       count(*) FILTER (WHERE delayed = 0 AND predicted = 0) AS tn,
       count(*) FILTER (WHERE delayed = 0 AND predicted = 1) AS fp,
       count(*) FILTER (WHERE delayed = 1 AND predicted = 0) AS fn,
       count(*) FILTER (WHERE delayed = 1 AND predicted = 1) AS tp
FROM s GROUP BY run_id, split, fold
"""

CONFUSION_MATRIX_SQL = f"""
SELECT run_id, split, fold, tn, fp, fn, tp, [[tn, fp], [fn, tp]] AS matrix
FROM ({_SCORE_COUNTS_SQL}) c
"""

ACCURACY_SQL = f"""
SELECT run_id, split, fold, (tp + tn) / (tn + fp + fn + tp) AS accuracy FROM ({_SCORE_COUNTS_SQL}) c
"""

BALANCED_ACCURACY_SQL = f"""
SELECT run_id, split, fold,
  CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp / (tp + fn) + tn / (tn + fp)) / 2
       WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE tn / (tn + fp) END AS balanced_accuracy
FROM ({_SCORE_COUNTS_SQL}) c
"""

PRECISION_SQL = f"""
SELECT run_id, split, fold, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision
FROM ({_SCORE_COUNTS_SQL}) c
"""

RECALL_SQL = f"""
SELECT run_id, split, fold, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
FROM ({_SCORE_COUNTS_SQL}) c
"""

F1_MACRO_SQL = f"""
WITH c AS ({_SCORE_COUNTS_SQL}),
f AS (SELECT *, CASE WHEN 2*tp+fp+fn = 0 THEN 0.0 ELSE 2*tp / (2*tp+fp+fn) END AS f1p,
                CASE WHEN 2*tn+fp+fn = 0 THEN 0.0 ELSE 2*tn / (2*tn+fp+fn) END AS f1n,
                tp + fn + fp > 0 AS has1, tn + fp + fn > 0 AS has0 FROM c)
SELECT run_id, split, fold,
  CASE WHEN has1 AND has0 THEN (f1p + f1n) / 2 WHEN has1 THEN f1p ELSE f1n END AS f1_macro
FROM f
"""

ROC_AUC_SQL = """
WITH s AS (SELECT DISTINCT * FROM trip_scores),
g AS (SELECT DISTINCT run_id, split, fold FROM s),
p AS (SELECT run_id, split, fold, score,
             count(*) FILTER (WHERE delayed = 1) AS pos, count(*) FILTER (WHERE delayed = 0) AS neg
      FROM s WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY run_id, split, fold, score),
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id, split, fold ORDER BY score
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM p),
a AS (SELECT run_id, split, fold,
        CASE WHEN sum(pos) > 0 AND sum(neg) > 0
             THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc
      FROM c GROUP BY run_id, split, fold)
SELECT g.run_id, g.split, g.fold, a.roc_auc FROM g LEFT JOIN a
  ON g.run_id = a.run_id AND g.split = a.split AND g.fold IS NOT DISTINCT FROM a.fold
"""

PREDICTION_DIAGNOSTICS_SQL = f"""
SELECT run_id, split, fold, tn + fn AS n_predicted_0, tp + fp AS n_predicted_1,
  map_from_entries(list_filter([{{'key': 0, 'value': tn + fn}}, {{'key': 1, 'value': tp + fp}}],
                               lambda e: e.value > 0)) AS predicted_class_counts,
  (tn + fn > 0)::INT + (tp + fp > 0)::INT = 1 AS single_class_prediction,
  CASE WHEN (tn + fn > 0)::INT + (tp + fp > 0)::INT = 1
       THEN 'the model predicts only class ' || CASE WHEN tn + fn > 0 THEN '0' ELSE '1' END END AS prediction_warning
FROM ({_SCORE_COUNTS_SQL}) c
"""

EVALUATE_SQL = f"""
WITH c AS ({_SCORE_COUNTS_SQL}), r AS ({ROC_AUC_SQL})
SELECT c.run_id, c.split, c.fold, tn + fp + fn + tp AS n, tn, fp, fn, tp,
  (tp + tn) / (tn + fp + fn + tp) AS accuracy,
  CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp / (tp + fn) + tn / (tn + fp)) / 2
       WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE tn / (tn + fp) END AS balanced_accuracy,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2*tp+fp+fn = 0 THEN 0.0 ELSE 2*tp / (2*tp+fp+fn) END AS f1,
  CASE WHEN tp+fn+fp > 0 AND tn+fp+fn > 0 THEN
         ((CASE WHEN 2*tp+fp+fn = 0 THEN 0.0 ELSE 2*tp / (2*tp+fp+fn) END)
        + (CASE WHEN 2*tn+fp+fn = 0 THEN 0.0 ELSE 2*tn / (2*tn+fp+fn) END)) / 2
       WHEN tp+fn+fp > 0 THEN 2*tp / (2*tp+fp+fn) ELSE 2*tn / (2*tn+fp+fn) END AS f1_macro,
  r.roc_auc,
  (tn + fn > 0)::INT + (tp + fp > 0)::INT = 1 AS single_class_prediction
FROM c JOIN r ON c.run_id = r.run_id AND c.split = r.split AND c.fold IS NOT DISTINCT FROM r.fold
"""

SEGMENT_METRICS_SQL = """
WITH s AS (SELECT DISTINCT * FROM trip_scores WHERE split = 'holdout'),
rt AS (SELECT trip_id, max(route_id) AS route_id FROM transit_trips GROUP BY trip_id
       HAVING count(DISTINCT coalesce(route_id, chr(0) || 'null')) = 1),
h AS (SELECT s.*, rt.route_id FROM s JOIN rt USING (trip_id)),
c AS (SELECT run_id, route_id, count(*) AS n,
        count(*) FILTER (WHERE delayed = 1) AS n_delayed,
        count(*) FILTER (WHERE delayed = predicted) AS correct,
        count(*) FILTER (WHERE delayed = 1 AND predicted = 1) AS tp
      FROM h GROUP BY run_id, route_id),
p AS (SELECT run_id, route_id, score,
             count(*) FILTER (WHERE delayed = 1) AS pos, count(*) FILTER (WHERE delayed = 0) AS neg
      FROM h WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY run_id, route_id, score),
b AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id, route_id ORDER BY score
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM p),
a AS (SELECT run_id, route_id,
        CASE WHEN sum(pos) > 0 AND sum(neg) > 0
             THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc
      FROM b GROUP BY run_id, route_id)
SELECT c.run_id, c.route_id, c.n, c.n_delayed, c.correct / c.n AS accuracy,
  CASE WHEN c.n_delayed = 0 THEN 0.0 ELSE c.tp / c.n_delayed END AS recall, a.roc_auc
FROM c LEFT JOIN a ON c.run_id = a.run_id AND c.route_id IS NOT DISTINCT FROM a.route_id
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS (SELECT *, tn + fp + fn + tp AS n FROM ({_SCORE_COUNTS_SQL}) x),
cls AS (
  SELECT run_id, split, fold, '0' AS row_label,
         CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS precision,
         CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS recall,
         CASE WHEN 2*tn + fp + fn = 0 THEN 0.0 ELSE 2*tn / (2*tn + fp + fn) END AS f1_score,
         tn + fp AS support, n
  FROM c WHERE tn + fp + fn > 0
  UNION ALL
  SELECT run_id, split, fold, '1',
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END,
         CASE WHEN 2*tp + fp + fn = 0 THEN 0.0 ELSE 2*tp / (2*tp + fp + fn) END,
         tp + fn, n
  FROM c WHERE tp + fn + fp > 0)
SELECT run_id, split, fold, row_label, precision, recall, f1_score, support FROM cls
UNION ALL
SELECT run_id, split, fold, 'accuracy', NULL, NULL, (tp + tn) / n, n FROM c
UNION ALL
SELECT run_id, split, fold, 'macro avg', avg(precision), avg(recall), avg(f1_score), any_value(n)
FROM cls GROUP BY run_id, split, fold
UNION ALL
SELECT run_id, split, fold, 'weighted avg', sum(precision * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1_score * support) / sum(support), any_value(n)
FROM cls GROUP BY run_id, split, fold
"""


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score against observed delay share per run, split and score decile.

    A row's decile follows from how many rows of its run and split score strictly lower, so equal
    scores share one. Rows are summed by distinct score first; the running count is then taken over
    1,024 ranges of scores and within each, so no task needs all scores of a run.
    """
    group = ["run_id", "split"]
    valid = stored_scores(spark, data_dir).filter("score between 0 and 1 and not isnan(score)")
    by_score = valid.groupBy(*group, "score").agg(F.count("*").alias("n"), F.sum("delayed").alias("late"))
    by_score = by_score.withColumn("range", F.floor(F.col("score") * 1024))
    ranges = by_score.groupBy(*group, "range").agg(F.sum("n").alias("range_n"))
    whole = Window.partitionBy(*group)
    lower = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(*group, "range", F.coalesce(F.sum("range_n").over(lower), F.lit(0)).alias("below"), F.sum("range_n").over(whole).alias("m"))
    within = Window.partitionBy(*group, "range").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    ranked = by_score.withColumn("within", F.coalesce(F.sum("n").over(within), F.lit(0))).join(ranges, [*group, "range"])
    decile = (F.lit(1) + F.floor(10 * (F.col("below") + F.col("within")) / F.col("m"))).cast("int")
    return ranked.groupBy(*group, decile.alias("decile")).agg(
        F.sum("n").alias("n"), (F.sum(F.col("score") * F.col("n")) / F.sum("n")).alias("mean_score"), (F.sum("late") / F.sum("n")).alias("delayed_share")
    )


CALIBRATION_BINS_SQL = """
WITH s AS (
  SELECT DISTINCT * FROM trip_scores WHERE score BETWEEN 0 AND 1 AND NOT isnan(score)
), r AS (
  SELECT *, rank() OVER (PARTITION BY run_id, split ORDER BY score) - 1 AS b, count(*) OVER (PARTITION BY run_id, split) AS m FROM s
)
SELECT run_id, split, CAST(1 + (10 * b) // m AS INTEGER) AS decile, count(*) AS n, avg(score) AS mean_score, avg(delayed) AS delayed_share
FROM r GROUP BY ALL
"""


# Cutoffs whose F1 differs by no more than this count as equally good.
SAME_F1 = 1e-9


def decision_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the score cutoff with the best macro F1 in cross-validation, and its holdout quality.

    A row is predicted delayed when its score reaches the cutoff; of equally good cutoffs the largest is
    taken. Holdout rows never influence it. Rows without a score are left out.
    """
    scored = stored_scores(spark, data_dir).filter("score is not null and not isnan(score)")
    run = ["run_id"]
    at = M.ranked_scores(M.score_counts(scored.filter("split = 'cv'"), run, "delayed", "predicted"), run)
    totals = at.groupBy(*run).agg(F.sum("__pos").alias("p"), F.sum("__neg").alias("n"))
    cutoffs = at.join(totals, run).select(
        *run, F.col("__s").alias("threshold"),
        F.col("__neg_below").alias("tn"), (F.col("n") - F.col("__neg_below")).alias("fp"),
        F.col("__pos_below").alias("fn"), (F.col("p") - F.col("__pos_below")).alias("tp"),
    ).select(*run, "threshold", M.f1_macro_expr().alias("cv_f1_macro"))
    highest = cutoffs.groupBy(*run).agg(F.max("cv_f1_macro").alias("highest"))
    best = cutoffs.join(highest, run).filter(F.col("cv_f1_macro") >= F.col("highest") - SAME_F1).groupBy(*run).agg(
        F.max("threshold").alias("threshold"), F.max_by("cv_f1_macro", "threshold").alias("cv_f1_macro")
    )
    holdout = scored.filter("split = 'holdout'").join(best, run).withColumn("above", (F.col("score") >= F.col("threshold")).cast("int"))

    def quality(prediction: str, name: str) -> DataFrame:
        return M.confusion_counts(holdout, run, "delayed", prediction).select(*run, F.col("n").alias(f"n_{prediction}"), M.f1_macro_expr().alias(name))

    out = best.join(quality("above", "holdout_f1_macro"), run, "left").join(quality("predicted", "stored_f1_macro"), run, "left")
    return out.select(
        *run, "threshold", "cv_f1_macro", F.coalesce("n_above", F.lit(0)).alias("n_holdout"), "holdout_f1_macro", "stored_f1_macro"
    )


_F1_MACRO = "coalesce(list_avg([2 * {tp} / nullif(2 * {tp} + {fp} + {fn}, 0), 2 * {tn} / nullif(2 * {tn} + {fp} + {fn}, 0)]), 0)"
_HOLDOUT_F1 = _F1_MACRO.format(
    tp="count(*) FILTER (WHERE delayed = 1 AND {p} = 1)", fp="count(*) FILTER (WHERE delayed = 0 AND {p} = 1)",
    fn="count(*) FILTER (WHERE delayed = 1 AND {p} = 0)", tn="count(*) FILTER (WHERE delayed = 0 AND {p} = 0)",
)

DECISION_THRESHOLD_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM trip_scores WHERE score IS NOT NULL AND NOT isnan(score)),
c AS (SELECT run_id, score, sum(delayed) AS pos, sum(1 - delayed) AS neg FROM s WHERE split = 'cv' GROUP BY ALL),
a AS (SELECT run_id, score, sum(pos) OVER up AS tp, sum(neg) OVER up AS fp,
             sum(pos) OVER r - sum(pos) OVER up AS fn, sum(neg) OVER r - sum(neg) OVER up AS tn
      FROM c WINDOW up AS (PARTITION BY run_id ORDER BY score DESC), r AS (PARTITION BY run_id)),
f AS (SELECT run_id, score, {_F1_MACRO.format(tp="tp", fp="fp", fn="fn", tn="tn")} AS f1 FROM a),
t AS (SELECT run_id, max(score) AS threshold, arg_max(f1, score) AS cv_f1_macro
      FROM (SELECT *, max(f1) OVER (PARTITION BY run_id) AS best FROM f) x WHERE f1 >= best - 1e-9 GROUP BY run_id),
h AS (SELECT run_id, count(*) AS n_holdout, {_HOLDOUT_F1.format(p="CAST(score >= threshold AS INT)")} AS holdout_f1_macro,
             {_HOLDOUT_F1.format(p="predicted")} AS stored_f1_macro
      FROM s JOIN t USING (run_id) WHERE split = 'holdout' GROUP BY run_id)
SELECT run_id, threshold, cv_f1_macro, coalesce(n_holdout, 0) AS n_holdout, holdout_f1_macro, stored_f1_macro
FROM t LEFT JOIN h USING (run_id)
"""


# Standard deviations above one half from which a run counts as better than guessing.
BEYOND_CHANCE = 2.0


def better_than_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each run ranks delayed holdout trips better than the same scores dealt out at random would.

    ``chance_sd`` is the standard deviation of the ROC AUC over all such deals. Scores that tie lower it, down to
    0 when all are equal; their sizes are summed as exact decimals. Without scored trips of both classes there is no AUC,
    and the run is not better.
    """
    run = ["run_id"]
    counts = M.score_counts(stored_scores(spark, data_dir).filter("split = 'holdout'"), run, "delayed", "predicted")
    late = F.coalesce(F.sum(F.when(F.col("__y") == 1, F.col("__n"))), F.lit(0))
    tied = counts.filter("__s is not null and not isnan(__s)").groupBy(*run, "__s").agg(late.alias("late"), F.sum("__n").alias("n"))
    size = F.col("n").cast("decimal(38,0)")
    totals = tied.groupBy(*run).agg(
        F.sum("late").alias("n_delayed"), F.sum(F.col("n") - F.col("late")).alias("n_on_time"),
        F.sum("n").cast("decimal(38,0)").alias("n"), F.sum(size * size * size - size).alias("ties"),
    )
    all_tied = F.col("n") * F.col("n") * F.col("n") - F.col("n")
    spread = (F.col("n") + 1).cast("double") * (1 - F.col("ties").cast("double") / all_tied.cast("double"))
    sd = F.sqrt(spread / (12.0 * F.col("n_delayed") * F.col("n_on_time")))
    scored = M.auc_from(counts, run).join(totals, run, "left").withColumn("chance_sd", F.when(F.col("roc_auc").isNotNull(), sd))
    return scored.select(
        *run, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_delayed", "n_on_time")], "roc_auc", "chance_sd",
        F.coalesce(F.col("roc_auc") > 0.5 + BEYOND_CHANCE * F.col("chance_sd"), F.lit(False)).alias("better"),
    )


BETTER_THAN_CHANCE_SQL = """
WITH h AS (SELECT DISTINCT * FROM trip_scores WHERE split = 'holdout'),
s AS (SELECT run_id, score, sum(delayed) AS p, sum(1 - delayed) AS q FROM h WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY ALL),
b AS (SELECT *, coalesce(sum(q) OVER (PARTITION BY run_id ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM s),
t AS (SELECT run_id, CAST(sum(p) AS DOUBLE) AS p, CAST(sum(q) AS DOUBLE) AS q, CAST(sum(p + q) AS DOUBLE) AS n,
             CAST(sum((p + q) ** 3 - (p + q)) AS DOUBLE) AS ties, CAST(sum(p * (below + q / 2)) AS DOUBLE) AS pairs FROM b GROUP BY run_id),
a AS (SELECT run_id, p, q, CASE WHEN p > 0 AND q > 0 THEN pairs / (p * q) END AS roc_auc,
             CASE WHEN p > 0 AND q > 0 THEN sqrt(greatest(n + 1 - ties / (n * (n - 1)), 0) / (12 * p * q)) END AS chance_sd FROM t)
SELECT run_id, CAST(coalesce(p, 0) AS BIGINT) AS n_delayed, CAST(coalesce(q, 0) AS BIGINT) AS n_on_time, roc_auc, chance_sd,
       coalesce(roc_auc > 0.5 + 2 * chance_sd, false) AS better
FROM (SELECT DISTINCT run_id FROM h) r LEFT JOIN a USING (run_id)
"""
