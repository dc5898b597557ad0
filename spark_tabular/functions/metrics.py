"""Grouped binary-classification metrics.

Everything derives from two aggregates per group: the confusion counts
(tn, fp, fn, tp) and, for the ROC AUC, the positive and negative counts per
distinct score. Both are partial (map-side) aggregations, so one job evaluates any
number of models, folds or segments and a hot group is combined before the shuffle.

Divisions use ``try_divide`` so that an undefined ratio is 0 (or NULL for AUC)
instead of an ANSI error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of score ranges per group in the two-level running counts by score.
SCORE_RANGES = 128
# Quantiles per class of the sketch-based approximate AUC.
APPROX_AUC_QUANTILES = 400
APPROX_AUC_ACCURACY = 20000


def _div0(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def confusion_counts(df: DataFrame, group: list[str], label: str = "label", pred: str = "prediction") -> DataFrame:
    """One row per group: n, tn, fp, fn, tp (label and prediction are 0/1)."""
    y = F.col(label).cast("int")
    p = F.col(pred).cast("int")
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def accuracy_expr() -> Column:
    return _div0(F.col("tp") + F.col("tn"), F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp"))


def precision_expr() -> Column:
    return _div0(F.col("tp"), F.col("tp") + F.col("fp"))


def recall_expr() -> Column:
    return _div0(F.col("tp"), F.col("tp") + F.col("fn"))


def f1_expr() -> Column:
    return _div0(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))


def f1_negative_expr() -> Column:
    return _div0(2 * F.col("tn"), 2 * F.col("tn") + F.col("fp") + F.col("fn"))


def balanced_accuracy_expr() -> Column:
    """Mean recall over the classes present in the truth."""
    pos = F.col("tp") + F.col("fn")
    neg = F.col("tn") + F.col("fp")
    r1 = _div0(F.col("tp"), pos)
    r0 = _div0(F.col("tn"), neg)
    return (
        F.when((pos > 0) & (neg > 0), (r1 + r0) / 2)
        .when(pos > 0, r1)
        .when(neg > 0, r0)
        .otherwise(F.lit(0.0))
    )


def f1_macro_expr() -> Column:
    """Mean F1 over the classes present in the truth or the predictions."""
    has1 = (F.col("tp") + F.col("fn") + F.col("fp")) > 0
    has0 = (F.col("tn") + F.col("fp") + F.col("fn")) > 0
    f1p, f1n = f1_expr(), f1_negative_expr()
    return (
        F.when(has1 & has0, (f1p + f1n) / 2)
        .when(has1, f1p)
        .when(has0, f1n)
        .otherwise(F.lit(0.0))
    )


def with_count_metrics(counts: DataFrame) -> DataFrame:
    """Add the six count-based metrics to a table of confusion counts."""
    return counts.withColumns(
        {
            "accuracy": accuracy_expr(),
            "balanced_accuracy": balanced_accuracy_expr(),
            "precision": precision_expr(),
            "recall": recall_expr(),
            "f1": f1_expr(),
            "f1_macro": f1_macro_expr(),
        }
    )


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (a NULL fold is a real group)."""
    tmp = [f"__rk{i}" for i in range(len(keys))]
    r = right.select(
        *[F.col(k).alias(t) for k, t in zip(keys, tmp)], *[c for c in right.columns if c not in keys]
    )
    cond = [F.col(k).eqNullSafe(F.col(t)) for k, t in zip(keys, tmp)]
    return left.join(r, on=cond, how=how).drop(*tmp)


def score_counts(df: DataFrame, group: list[str], label: str = "label", pred: str = "prediction",
                 score: str | None = "score") -> DataFrame:
    """Rows per (group, label, prediction, score): the one aggregate every metric of
    a group derives from, computed in a single pass over the scored rows."""
    sc = F.col(score).cast("double") if score is not None else F.lit(None).cast("double")
    return df.groupBy(
        *group, F.col(label).cast("int").alias("__y"), F.col(pred).cast("int").alias("__p"), sc.alias("__s")
    ).agg(F.count(F.lit(1)).alias("__n"))


def confusion_from(counts: DataFrame, group: list[str]) -> DataFrame:
    y, p, n = F.col("__y"), F.col("__p"), F.col("__n")
    return counts.groupBy(*group).agg(
        F.sum(n).alias("n"),
        F.coalesce(F.sum(F.when((y == 0) & (p == 0), n)), F.lit(0)).alias("tn"),
        F.coalesce(F.sum(F.when((y == 0) & (p == 1), n)), F.lit(0)).alias("fp"),
        F.coalesce(F.sum(F.when((y == 1) & (p == 0), n)), F.lit(0)).alias("fn"),
        F.coalesce(F.sum(F.when((y == 1) & (p == 1), n)), F.lit(0)).alias("tp"),
    )


def roc_auc(df: DataFrame, group: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """Exact ROC AUC per group, ties counting one half; NULL with one class."""
    counts = score_counts(df, group, label, label, score)
    return auc_from(counts, group)


def ranked_scores(counts: DataFrame, group: list[str]) -> DataFrame:
    """Per group and distinct score ``__s``: its positives and negatives (``__pos``,
    ``__neg``) and those with a lower score (``__pos_below``, ``__neg_below``).

    Rows with a NULL or NaN score are left out. The running counts are taken in two
    levels so that no window holds a whole group: quantiles of the group's distinct
    scores cut them into ranges of about equal size, however close together the scores
    lie; a window over the small per-range table gives each range's starting counts,
    and a window per (group, range) finishes the sums.
    """
    s = F.col("__s")

    def of_class(label: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("__y") == label, F.col("__n"))), F.lit(0))

    per_score = counts.filter(s.isNotNull() & ~F.isnan(s)).groupBy(*group, "__s").agg(
        of_class(1).alias("__pos"), of_class(0).alias("__neg")
    )
    shares = F.array(*[F.lit(i / SCORE_RANGES) for i in range(1, SCORE_RANGES)])
    cuts = per_score.groupBy(*group).agg(F.percentile_approx("__s", shares).alias("__cuts"))
    range_of = F.size(F.filter("__cuts", lambda cut: cut < F.col("__s")))
    ranged = _null_safe_join(per_score, cuts, group).withColumn("__r", range_of).drop("__cuts")

    earlier = Window.partitionBy(*group).orderBy("__r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy(*group, "__r")
        .agg(F.sum("__pos").alias("__rp"), F.sum("__neg").alias("__rn"))
        .select(*group, "__r", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}0") for c in ("__rp", "__rn")])
    )
    lower = Window.partitionBy(*group, "__r").orderBy("__s").rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumns(
        {f"{c}_within": F.coalesce(F.sum(c).over(lower), F.lit(0)) for c in ("__pos", "__neg")}
    )
    return _null_safe_join(within, offsets, group + ["__r"]).select(
        *group, "__s", "__pos", "__neg",
        (F.col("__rp0") + F.col("__pos_within")).alias("__pos_below"),
        (F.col("__rn0") + F.col("__neg_within")).alias("__neg_below"),
    )


def auc_from(counts: DataFrame, group: list[str]) -> DataFrame:
    """Exact ROC AUC per group from per-score counts; every group of ``counts`` is
    returned, with NULL when it lacks a scored positive or negative row. The pair
    count is summed as an exact decimal."""
    pairs = F.col("__pos").cast("decimal(38,0)") * (2 * F.col("__neg_below") + F.col("__neg")).cast("decimal(38,0)")
    agg = ranked_scores(counts, group).groupBy(*group).agg(
        F.sum(pairs).alias("__num2"), F.sum("__pos").alias("__P"), F.sum("__neg").alias("__N")
    )
    auc = F.when(
        (F.col("__P") > 0) & (F.col("__N") > 0),
        F.col("__num2").cast("double") / (2.0 * F.col("__P").cast("double") * F.col("__N").cast("double")),
    )
    return _with_all_groups(counts, agg.select(*group, auc.alias("roc_auc")), group)


def _with_all_groups(df: DataFrame, out: DataFrame, group: list[str]) -> DataFrame:
    """Keep groups whose rows are all unscored, with a NULL result."""
    groups = df.select(*group).distinct()
    return _null_safe_join(groups, out, group, how="left")


def roc_auc_approx(df: DataFrame, group: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """Approximate ROC AUC per group from two quantile sketches.

    One aggregation computes ``APPROX_AUC_QUANTILES`` mid-rank quantiles of the
    positive and of the negative scores per group; the AUC is the mean, over the
    positive quantiles, of the negatives' mid-CDF at that point (ties counting one
    half). The error is about one over the number of quantiles plus the sketch's
    rank error, well under 0.01; NULL exactly when one class has no scored row.
    """
    s = F.col(score)
    scored = df.filter(s.isNotNull() & ~F.isnan(s)).select(
        *group, F.col(label).cast("int").alias("__y"), s.cast("double").alias("__s")
    )
    qs = [(i + 0.5) / APPROX_AUC_QUANTILES for i in range(APPROX_AUC_QUANTILES)]
    pct = F.array(*[F.lit(q) for q in qs])
    sk = scored.groupBy(*group).agg(
        F.percentile_approx(F.when(F.col("__y") == 1, F.col("__s")), pct, APPROX_AUC_ACCURACY).alias("__qp"),
        F.percentile_approx(F.when(F.col("__y") == 0, F.col("__s")), pct, APPROX_AUC_ACCURACY).alias("__qn"),
        F.count_if(F.col("__y") == 1).alias("__P"),
        F.count_if(F.col("__y") == 0).alias("__N"),
    )
    b = float(APPROX_AUC_QUANTILES)
    mid_cdf = F.aggregate(
        F.col("__qp"),
        F.lit(0.0),
        lambda acc, x: acc
        + F.size(F.filter(F.col("__qn"), lambda y: y < x))
        + 0.5 * F.size(F.filter(F.col("__qn"), lambda y: y == x)),
    )
    auc = F.when((F.col("__P") > 0) & (F.col("__N") > 0), mid_cdf / (b * b))
    return _with_all_groups(df, sk.select(*group, auc.alias("roc_auc_approx")), group)


def evaluate(df: DataFrame, group: list[str], label: str = "label", pred: str = "prediction",
             score: str | None = "score") -> DataFrame:
    """All seven metrics, confusion counts and the single-class flag per group, from
    one pass over the rows: the per-(label, prediction, score) counts feed both the
    confusion counts and the AUC (the shared aggregate's shuffle is reused)."""
    sc = score_counts(df, group, label, pred, score)
    counts = with_count_metrics(confusion_from(sc, group))
    if score is not None:
        counts = _null_safe_join(counts, auc_from(sc, group), group, how="left")
    else:
        counts = counts.withColumn("roc_auc", F.lit(None).cast("double"))
    n_classes = (F.col("tn") + F.col("fn") > 0).cast("int") + (F.col("tp") + F.col("fp") > 0).cast("int")
    return counts.withColumn("single_class_prediction", n_classes == 1)


def prediction_diagnostics(counts: DataFrame, group: list[str]) -> DataFrame:
    """Predicted-class counts, their map, the single-class flag and a warning."""
    n0 = F.col("tn") + F.col("fn")
    n1 = F.col("tp") + F.col("fp")
    entries = F.filter(
        F.array(
            F.struct(F.lit(0).alias("key"), n0.alias("value")),
            F.struct(F.lit(1).alias("key"), n1.alias("value")),
        ),
        lambda e: e["value"] > 0,
    )
    single = ((n0 > 0).cast("int") + (n1 > 0).cast("int")) == 1
    only = F.when(n0 > 0, F.lit("0")).otherwise(F.lit("1"))
    return counts.select(
        *group,
        n0.alias("n_predicted_0"),
        n1.alias("n_predicted_1"),
        F.map_from_entries(entries).alias("predicted_class_counts"),
        single.alias("single_class_prediction"),
        F.when(single, F.concat(F.lit("the model predicts only class "), only)).alias("prediction_warning"),
    )


def classification_report(counts: DataFrame, group: list[str]) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and
    weighted averages; classes are those present in truth or predictions."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    present0 = (tn + fp + fn) > 0
    present1 = (tp + fn + fp) > 0
    cls0 = F.struct(
        F.lit("0").alias("row_label"), _div0(tn, tn + fn).alias("precision"), _div0(tn, tn + fp).alias("recall"),
        f1_negative_expr().alias("f1_score"), (tn + fp).alias("support"), present0.alias("present"),
    )
    cls1 = F.struct(
        F.lit("1").alias("row_label"), precision_expr().alias("precision"), recall_expr().alias("recall"),
        f1_expr().alias("f1_score"), (tp + fn).alias("support"), present1.alias("present"),
    )
    rows = counts.select(*group, "tn", "fp", "fn", "tp", F.explode(F.array(cls0, cls1)).alias("r")).filter(
        F.col("r.present")
    )
    classes = rows.select(
        *group, "tn", "fp", "fn", "tp",
        F.col("r.row_label").alias("row_label"), F.col("r.precision").alias("precision"),
        F.col("r.recall").alias("recall"), F.col("r.f1_score").alias("f1_score"),
        F.col("r.support").cast("long").alias("support"),
    )
    w = F.col("support").cast("double")
    avgs = classes.groupBy(*group).agg(
        F.first("tn").alias("tn"), F.first("fp").alias("fp"), F.first("fn").alias("fn"), F.first("tp").alias("tp"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1_score").alias("mf"),
        (F.sum(F.col("precision") * w) / F.sum(w)).alias("wp"),
        (F.sum(F.col("recall") * w) / F.sum(w)).alias("wr"),
        (F.sum(F.col("f1_score") * w) / F.sum(w)).alias("wf"),
    )
    summary = avgs.select(
        *group,
        F.explode(
            F.array(
                F.struct(F.lit("accuracy").alias("row_label"), F.lit(None).cast("double").alias("precision"),
                         F.lit(None).cast("double").alias("recall"), accuracy_expr().alias("f1_score"),
                         n.cast("long").alias("support")),
                F.struct(F.lit("macro avg").alias("row_label"), F.col("mp").alias("precision"),
                         F.col("mr").alias("recall"), F.col("mf").alias("f1_score"), n.cast("long").alias("support")),
                F.struct(F.lit("weighted avg").alias("row_label"), F.col("wp").alias("precision"),
                         F.col("wr").alias("recall"), F.col("wf").alias("f1_score"), n.cast("long").alias("support")),
            )
        ).alias("r"),
    ).select(*group, "r.*")
    return classes.select(*group, "row_label", "precision", "recall", "f1_score", "support").unionByName(summary)
