"""Cross-validated model search over a candidate grid.

The grid crosses every family's parameter settings with no selection and with each
top-k selection. The search fits every candidate on every stratified training fold
and scores the held-out fold with the seven metrics; the per-candidate result is the
unweighted fold mean.

Work that Catalyst cannot share between separate fits is shared here:

* preprocessing and encoded-column statistics are fitted once per fold, and the
  encoded fold is written once and read by every fit;
* candidates whose selected columns coincide (no selection and ``k='all'``, or a
  ``k`` at least the number of columns) are one fit;
* baselines need only the fold's class counts;
* boosted models that differ only in their number of rounds are one fit of the largest
  size: the first N rounds are the N-round model, so each smaller size is scored from a
  prefix of the trees, exactly and without refitting. Forests are fitted at every size.

Independent fits are submitted concurrently from a bounded pool of driver threads;
every fit is itself a distributed MLlib job. Each fit scores its held-out fold and
writes only the per-candidate metrics, one row per candidate and fold.
"""

from __future__ import annotations

import itertools
import json
import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.functions import metrics as M
from spark_tabular.operators import features as FT
from spark_tabular.operators import models as MD
from spark_tabular.session import scratch_path
from spark_tabular.spec import METRICS, TRIPS, TableSpec

# Parameter that sets the number of rounds, per boosted family: smaller sizes are prefixes.
PREFIX_PARAM = {
    MD.BOOSTING: "n_estimators",
    MD.HIST_BOOSTING: "max_iter",
    MD.BOOST_ROUNDS_DEPTH: "n_estimators",
    MD.BOOST_ROUNDS_LEAVES: "n_estimators",
}


@dataclass(frozen=True)
class Candidate:
    candidate_id: int
    family: str
    params: tuple[tuple[str, str], ...]
    selector: str
    k: str | None

    @property
    def param_dict(self) -> dict[str, str]:
        return dict(self.params)


def k_values(n_raw: int) -> list[str]:
    ks = sorted({min(5, n_raw), min(10, n_raw)})
    return [str(k) for k in ks] + ["all"]


def candidate_grid(grid_rows: list[tuple[str, str, list[str], bool]], n_raw: int,
                   include_optional: bool = False) -> list[Candidate]:
    """Ordered candidates from (family, param_name, param_values, optional) rows in
    table order: per family, the no-selection block then the top-k block; parameters
    by name with the last varying fastest, values in list order, k fastest of all."""
    families: dict[str, dict[str, list[str]]] = {}
    optional: dict[str, bool] = {}
    for fam, name, values, opt in grid_rows:
        families.setdefault(fam, {})[name] = list(values)
        optional[fam] = bool(opt)
    out: list[Candidate] = []
    ks = k_values(n_raw)
    for fam, params in families.items():
        if optional[fam] and not include_optional:
            continue
        names = sorted(params)
        combos = [tuple(zip(names, vals)) for vals in itertools.product(*[params[n] for n in names])]
        for combo in combos:
            out.append(Candidate(len(out) + 1, fam, combo, "passthrough", None))
        for combo in combos:
            for k in ks:
                out.append(Candidate(len(out) + 1, fam, combo, "k_best", k))
    return out


def grid_rows(model_grid: DataFrame) -> list[tuple[str, str, list[str], bool]]:
    """The model_grid table in its stored order (a small fixed table)."""
    rows = model_grid.select("family", "param_name", "param_values", "optional").collect()
    return [(r[0], r[1], list(r[2]), bool(r[3])) for r in rows]


def model_label(family: str) -> str:
    """The 'model' entry of a candidate's parameters: the class name of a fixed
    family, else the family itself."""
    if family in (MD.MOST_FREQUENT, MD.STRATIFIED, MD.LOGISTIC, MD.TREE, MD.FOREST, MD.EXTRA):
        return family.split("_", 1)[0]
    return family


def best_params(c: Candidate) -> str:
    """JSON object of text values: model, model parameters, selector and its k."""
    d = {"model": model_label(c.family), "selector": c.selector}
    d.update(c.param_dict)
    if c.selector == "k_best":
        d["selector__k"] = str(c.k)
    return json.dumps(d, sort_keys=True)


def grid_frame(spark: SparkSession, cands: list[Candidate]) -> DataFrame:
    rows = [(c.candidate_id, c.family, json.dumps(c.param_dict, sort_keys=True), c.selector, c.k) for c in cands]
    return spark.createDataFrame(rows, "candidate_id int, family string, params string, selector string, k string")


def label_frame(spark: SparkSession, cands: list[Candidate]) -> DataFrame:
    rows = [(c.candidate_id, c.family, best_params(c)) for c in cands]
    return spark.createDataFrame(rows, "candidate_id int, model_name string, best_params string")


@dataclass
class FoldData:
    fold: int
    prep: FT.Preprocessing
    counts: dict[int, int]
    fit_rows: DataFrame
    val_rows: DataFrame
    stats: FT.ColumnStats


def _write_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# Rows per partition of an encoded fold. Many fits read each fold concurrently, so a
# fold is split only as far as its size needs: small folds make one task per job
# (one merged histogram per tree level), large ones spread over many executors.
ROWS_PER_PARTITION = 1_000_000


def partitions_for(rows: int) -> int:
    return max(1, math.ceil(rows / ROWS_PER_PARTITION))


def prepare_fold(prepared: DataFrame, features: list[str], fold: int | None, spec: TableSpec,
                 base: str) -> FoldData:
    """Fit preprocessing on the fold's fitting rows and write both encoded parts.

    ``fold`` None fits on every training row and encodes the holdout."""
    train = prepared.filter(F.col("part") == "train")
    if fold is None:
        fit_rows, val_rows = train, prepared.filter(F.col("part") == "holdout")
    else:
        fit_rows, val_rows = train.filter(F.col("fold") != fold), train.filter(F.col("fold") == fold)
    prep = FT.fit_preprocessing(fit_rows, features, spec)
    counts = MD.class_counts(fit_rows, spec.label)
    n_val = sum(MD.class_counts(val_rows, spec.label).values())
    keep = [spec.key, spec.label, FT.ENCODED, MD.LABEL, MD.WEIGHT]
    enc_fit = MD.training_frame(prep, fit_rows, spec.label, counts).select(*keep)
    enc_val = MD.training_frame(prep, val_rows, spec.label, counts).select(*keep)
    n_fit = partitions_for(sum(counts.values()))
    if fold is None:
        # Few fits run on the full training rows (one per family), so each may use
        # every core instead of one task per job.
        n_fit = max(n_fit, prepared.sparkSession.sparkContext.defaultParallelism)
    enc_fit = _write_read(enc_fit.repartition(n_fit), f"{base}/fit")
    enc_val = _write_read(enc_val.repartition(partitions_for(n_val)), f"{base}/val")
    stats = FT.column_stats(enc_fit, prep, spec.label)
    return FoldData(-1 if fold is None else fold, prep, counts, enc_fit, enc_val, stats)


def selection_for(stats: FT.ColumnStats, c: Candidate, sources: set[str] | None = None) -> tuple[int, ...]:
    k = None if c.selector == "passthrough" else c.k
    return tuple(i for i, _ in FT.select_k_best(stats, k, sources))


@dataclass
class FitTask:
    fold: FoldData
    family: str
    params: dict[str, str]
    selection: tuple[int, ...]
    # Ensemble size (or 0) -> candidate ids scored with that size.
    variants: dict[int, list[int]]


def plan_tasks(fd: FoldData, cands: list[Candidate], sources: set[str] | None = None,
               per_candidate: dict[int, set[str]] | None = None) -> list[FitTask]:
    """Group the candidates of one fold into fits: same family, same parameters apart
    from the ensemble size, same selected columns. ``per_candidate`` gives a
    candidate its own raw columns (a column subset to cross-validate)."""
    groups: dict[tuple, FitTask] = {}
    for c in cands:
        params = c.param_dict
        prefix = PREFIX_PARAM.get(c.family)
        size = int(params[prefix]) if prefix else 0
        base_params = tuple(sorted((k, v) for k, v in params.items() if k != prefix))
        own = (per_candidate or {}).get(c.candidate_id, sources)
        sel = () if c.family in MD.BASELINES else selection_for(fd.stats, c, own)
        key = (c.family, base_params, sel)
        t = groups.get(key)
        if t is None:
            t = FitTask(fd, c.family, dict(base_params), sel, {})
            groups[key] = t
        t.variants.setdefault(size, []).append(c.candidate_id)
    # Largest ensembles first, so the longest fits do not trail at the end.
    return sorted(groups.values(), key=lambda t: -max(t.variants))


def _prefix_scores(model: GBTClassificationModel, df: DataFrame, sizes: list[int]) -> tuple[DataFrame, dict[int, tuple[Column, Column]]]:
    """Per-tree outputs chained in one projection, summed over each prefix."""
    out, acc = df, F.lit(0.0)
    cols: dict[int, tuple[Column, Column]] = {}
    for i, (tree, weight) in enumerate(zip(model.trees[: max(sizes)], model.treeWeights)):
        out = tree.copy().setPredictionCol(f"__t{i}").transform(out)
        acc = acc + F.col(f"__t{i}") * F.lit(float(weight))
        if i + 1 in sizes:
            cols[i + 1] = ((acc > 0).cast("int"), 1.0 / (1.0 + F.exp(-2.0 * acc)))
    return out, cols


def run_task(t: FitTask, spec: TableSpec, out_path: str) -> None:
    """Fit one task on its fold, score the held-out rows and write the seven metrics
    of each of its candidates: (candidate_id, fold, metrics). Row-level scores are
    only an intermediate of that aggregation, so the written output stays one row
    per candidate and fold whatever the data size."""
    fd = t.fold
    val = fd.val_rows
    if t.family in MD.BASELINES:
        stage = MD.baseline_stage(t.family, fd.counts, spec)
        scored = stage.transform(val)
        pred, sc = MD.score_columns(scored)
        cols = {0: (pred, sc)}
    else:
        sl = FT.slicer(list(t.selection))
        params = dict(t.params)
        prefix = PREFIX_PARAM.get(t.family)
        sizes = sorted(t.variants)
        if prefix:
            params[prefix] = str(max(sizes))
        est = MD.estimator(t.family, params, fd.counts)
        model = est.fit(sl.transform(fd.fit_rows))
        base = sl.transform(val).select(spec.key, spec.label, FT.SELECTED)
        if prefix:
            scored, cols = _prefix_scores(model, base, sizes)
        else:
            scored = model.transform(base)
            cols = {0: MD.score_columns(scored)}
    entries = []
    for size, ids in t.variants.items():
        pred, sc = cols[size]
        for cid in ids:
            entries.append(F.struct(F.lit(cid).alias("candidate_id"), pred.alias("predicted"), sc.alias("score")))
    out = scored.select(spec.key, spec.label, F.explode(F.array(*entries)).alias("e")).select(
        F.col("e.candidate_id").alias("candidate_id"), F.lit(fd.fold).alias("fold"),
        spec.key, spec.label, "e.predicted", "e.score",
    )
    sc = M.score_counts(out, ["candidate_id", "fold"], spec.label, "predicted", "score").persist()
    ev = M.with_count_metrics(M.confusion_from(sc, ["candidate_id", "fold"]))
    ev = M._null_safe_join(ev, M.auc_from(sc, ["candidate_id", "fold"]), ["candidate_id", "fold"], how="left")
    ev.select("candidate_id", "fold", *METRICS).write.parquet(f"{out_path}/task={uuid.uuid4().hex}")
    sc.unpersist()


def default_workers(spark: SparkSession) -> int:
    return max(2, min(16, spark.sparkContext.defaultParallelism))


def run_tasks(tasks: list[FitTask], spec: TableSpec, out_path: str, workers: int) -> None:
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [pool.submit(run_task, t, spec, out_path) for t in tasks]
        try:
            for f in futures:
                f.result()
        except BaseException:
            for f in futures:
                f.cancel()
            raise


CV_COLUMNS = tuple(f"cv_{m}" for m in METRICS)


@dataclass
class SearchResult:
    candidates: list[Candidate]
    cv: DataFrame  # candidate_id, model_name, selector, k, cv_<m>
    fold_metrics: DataFrame  # candidate_id, fold, seven metrics


def prepare_folds(prepared: DataFrame, features: list[str], spec: TableSpec = TRIPS) -> list[FoldData]:
    """Preprocessing fitted and applied once per cross-validation fold."""
    base = scratch_path(prepared.sparkSession, "folds")
    return [prepare_fold(prepared, features, f, spec, f"{base}/fold{f}") for f in range(spec.folds)]


def grid_search_cv(prepared: DataFrame, features: list[str], cands: list[Candidate],
                   spec: TableSpec = TRIPS, workers: int | None = None,
                   folds: list[FoldData] | None = None, columns: list[str] | None = None,
                   per_candidate: dict[int, set[str]] | None = None) -> SearchResult:
    """Fit and score every candidate on every fold; one row per candidate with
    the fold means of the seven metrics (NULL when a fold's value is undefined).

    ``folds`` reuses encoded folds fitted on a superset of ``columns``; the search
    then uses only the encoded columns derived from ``columns``."""
    spark = prepared.sparkSession
    base = scratch_path(spark, "search")
    folds = folds or prepare_folds(prepared, features, spec)
    sources = set(columns) if columns is not None else None
    tasks = [t for fd in folds for t in plan_tasks(fd, cands, sources, per_candidate)]
    run_tasks(tasks, spec, f"{base}/scores", workers or default_workers(spark))
    per_fold = spark.read.parquet(f"{base}/scores").select("candidate_id", "fold", *METRICS)
    agg = per_fold.groupBy("candidate_id").agg(
        *[
            F.when(F.count(m) == spec.folds, F.avg(m)).alias(f"cv_{m}")
            for m in METRICS
        ]
    )
    labels = spark.createDataFrame(
        [(c.candidate_id, c.family, c.selector, c.k) for c in cands],
        "candidate_id int, model_name string, selector string, k string",
    )
    cv = labels.join(agg, "candidate_id").select("candidate_id", "model_name", "selector", "k", *CV_COLUMNS)
    cv = _write_read(cv, f"{base}/cv")
    return SearchResult(cands, cv, per_fold)


@dataclass
class Winner:
    candidate: Candidate
    refit_metric: str
    cv_score: float | None


def choose_winner(res: SearchResult, cands: list[Candidate] | None = None) -> Winner:
    """Best mean roc_auc (smallest candidate_id on ties); macro F1 instead when any
    candidate's roc_auc is undefined on some fold."""
    cands = cands or res.candidates
    rows = res.cv.select("candidate_id", "cv_roc_auc", "cv_f1_macro").collect()
    metric = "roc_auc" if all(r["cv_roc_auc"] is not None for r in rows) else "f1_macro"
    col = f"cv_{metric}"
    best = min(rows, key=lambda r: (r[col] is None, -(r[col] or 0.0), r["candidate_id"]))
    by_id = {c.candidate_id: c for c in cands}
    return Winner(by_id[best["candidate_id"]], metric, best[col])


def best_per_family(res: SearchResult, metric: str) -> DataFrame:
    """Each family's best candidate by the refit metric (smallest id on ties), with
    its seven fold means renamed best_cv_<m>."""
    col = f"cv_{metric}"
    order = F.struct(F.col(col).isNull(), -F.col(col), F.col("candidate_id"))
    agg = res.cv.groupBy("model_name").agg(F.min_by(F.struct("candidate_id", *CV_COLUMNS), order).alias("b"))
    return agg.select(
        "model_name", F.col("b.candidate_id").alias("candidate_id"),
        *[F.col(f"b.cv_{m}").alias(f"best_cv_{m}") for m in METRICS],
    )


def refit(full: FoldData, c: Candidate, spec: TableSpec = TRIPS, sources: set[str] | None = None) -> MD.FittedModel:
    """Refit one candidate on every training row (``full`` is the fold-less data)."""
    sel = [] if c.family in MD.BASELINES else list(selection_for(full.stats, c, sources))
    return MD.fit_model(full.prep, sel, c.family, c.param_dict, full.fit_rows, spec.label, full.counts,
                        encoded=full.fit_rows, spec=spec)


def holdout_frame(full: FoldData, fitted: MD.FittedModel, spec: TableSpec = TRIPS) -> DataFrame:
    """(key, label, predicted, score) of the holdout rows from a refitted model,
    applying only its selection and model to the already encoded holdout."""
    tail = fitted.pipeline.stages[len(full.prep.stages):]
    out = full.val_rows
    for s in tail:
        out = s.transform(out)
    pred, sc = MD.score_columns(out)
    return out.select(spec.key, spec.label, pred.alias("predicted"), sc.alias("score"))
