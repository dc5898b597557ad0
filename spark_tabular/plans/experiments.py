"""Experiments: model search, tuning, family comparison, the train experiment, the
feature-set ablation and greedy forward selection.

A search over one list of columns is memoised within a session until its tables are
written anew, so the train experiment, the comparison and the ablation share it. Later
sessions search again; a saved winner is scored by giving its folder to the scoring jobs.
"""

from __future__ import annotations

import json
import logging
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.functions import metrics as M
from spark_tabular.operators import models as MD
from spark_tabular.operators import search as S
from spark_tabular.plans.prepared import prepared_from_dir, source_key
from spark_tabular.session import path_exists, scratch_path
from spark_tabular.sources.readers import read_table, table_path
from spark_tabular.spec import DEFAULT_THRESHOLDS, METRICS, TRIPS, TableSpec

log = logging.getLogger(__name__)

KEY, LABEL = TRIPS.key, TRIPS.label
COMPARISON_ORDER = ("roc_auc", "f1_macro", "balanced_accuracy")


def features_of(prepared: DataFrame, spec: TableSpec = TRIPS) -> list[str]:
    return [c for c in prepared.columns if c not in spec.dropped and c not in ("part", "fold")]


def raw_features(spark: SparkSession, data_dir: str, spec: TableSpec = TRIPS) -> list[str]:
    """Feature columns of the export, from its schema alone."""
    return [c for c in read_table(spark, data_dir, "transit_trips").columns if c not in spec.dropped]


def candidates_for(spark: SparkSession, data_dir: str, n_raw: int, include_optional: bool = False) -> list[S.Candidate]:
    return S.candidate_grid(S.grid_rows(read_table(spark, data_dir, "model_grid")), n_raw, include_optional)


@dataclass
class Comparison:
    search: S.SearchResult
    winner: S.Winner
    full: S.FoldData
    table: DataFrame  # one row per family, sorted
    fitted: dict[str, MD.FittedModel]  # family -> refitted family winner
    sources: set[str] | None = None  # raw columns the search was restricted to


_LOCK = threading.Lock()
_SEARCHES: dict[tuple, Comparison] = {}


def _sorted(df: DataFrame, extra: tuple[str, ...] = ("model_name",)) -> DataFrame:
    return df.orderBy(*[F.col(m).desc_nulls_last() for m in COMPARISON_ORDER], *extra)


def compare(prepared: DataFrame, features: list[str], cands: list[S.Candidate], spec: TableSpec = TRIPS,
            workers: int | None = None, folds: list[S.FoldData] | None = None, full: S.FoldData | None = None,
            columns: list[str] | None = None) -> Comparison:
    """Search, pick the winner, refit each family's best candidate on all training
    rows and score the holdout: the model-comparison table.

    ``folds`` and ``full`` reuse encodings fitted on ``features``; ``columns`` then
    restricts the search to the encoded columns derived from those raw columns."""
    spark = prepared.sparkSession
    res = S.grid_search_cv(prepared, features, cands, spec, workers, folds, columns)
    winner = S.choose_winner(res)
    full = full or S.prepare_fold(prepared, features, None, spec, scratch_path(spark, "full"))
    sources = set(columns) if columns is not None else None
    best = S.best_per_family(res, winner.refit_metric).collect()
    by_id = {c.candidate_id: c for c in cands}
    picks = {r["model_name"]: by_id[r["candidate_id"]] for r in best}
    with ThreadPoolExecutor(max_workers=workers or S.default_workers(spark)) as pool:
        futs = {fam: pool.submit(S.refit, full, c, spec, sources) for fam, c in picks.items()}
        fitted = {fam: f.result() for fam, f in futs.items()}
    scored = None
    for fam, fm in fitted.items():
        part = S.holdout_frame(full, fm, spec).withColumn("model_name", F.lit(fam))
        scored = part if scored is None else scored.unionByName(part)
    ev = M.evaluate(scored, ["model_name"], spec.label, "predicted", "score")
    params = spark.createDataFrame(
        [(fam, c.candidate_id, S.best_params(c)) for fam, c in picks.items()],
        "model_name string, candidate_id int, best_params string",
    )
    cvbest = S.best_per_family(res, winner.refit_metric).drop("candidate_id")
    table = (
        cvbest.join(ev, "model_name")
        .join(params, "model_name")
        .select(
            "model_name", *[f"best_cv_{m}" for m in METRICS], *METRICS, "tn", "fp", "fn", "tp",
            "single_class_prediction", "best_params",
        )
    )
    table = S._write_read(table, scratch_path(spark, "comparison"))
    return Comparison(res, winner, full, _sorted(table), fitted, sources)


@dataclass
class Encodings:
    prepared: DataFrame
    features: list[str]
    folds: list[S.FoldData]
    full: S.FoldData


_ENCODINGS: dict[tuple, Encodings] = {}


def encodings_for(spark: SparkSession, data_dir: str) -> Encodings:
    """Fold and full-training encodings of all features, fitted once per session and input."""
    key = source_key(spark, table_path(data_dir, "transit_trips"))
    with _LOCK:
        hit = _ENCODINGS.get(key)
    if hit is not None:
        return hit
    prepared = prepared_from_dir(spark, data_dir)
    feats = features_of(prepared)
    prepared = prepared.select(KEY, LABEL, *feats, "part", "fold")
    folds = S.prepare_folds(prepared, feats)
    full = S.prepare_fold(prepared, feats, None, TRIPS, scratch_path(spark, "full"))
    enc = Encodings(prepared, feats, folds, full)
    with _LOCK:
        _ENCODINGS[key] = enc
    return enc


def comparison_for(spark: SparkSession, data_dir: str, columns: list[str] | None = None,
                   include_optional: bool = False) -> Comparison:
    """The search over ``columns`` (all features by default), run once per session and input."""
    enc = encodings_for(spark, data_dir)
    if columns is not None and set(columns) == set(enc.features):
        columns = None
    cols = list(columns) if columns is not None else list(enc.features)
    tables = [table_path(data_dir, name) for name in ("transit_trips", "model_grid")]
    key = source_key(spark, *tables) + (tuple(cols), include_optional)
    with _LOCK:
        hit = _SEARCHES.get(key)
    if hit is not None:
        return hit
    cands = candidates_for(spark, data_dir, len(cols), include_optional)
    cmp_ = compare(enc.prepared, enc.features, cands, TRIPS, None, enc.folds, enc.full,
                   None if columns is None else cols)
    with _LOCK:
        _SEARCHES[key] = cmp_
    return cmp_


def candidate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    n = len(raw_features(spark, data_dir))
    return S.grid_frame(spark, candidates_for(spark, data_dir, n))


def label_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    n = len(raw_features(spark, data_dir))
    return S.label_frame(spark, candidates_for(spark, data_dir, n))


def grid_search_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparison_for(spark, data_dir).search.cv.orderBy("candidate_id")


def tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search's winner, which the comparison has refitted on all training trips."""
    w = comparison_for(spark, data_dir).winner
    row = [(w.candidate.candidate_id, w.candidate.family, S.best_params(w.candidate), w.refit_metric, w.cv_score)]
    return spark.createDataFrame(
        row, "candidate_id int, model_name string, best_params string, refit_metric string, cv_score double"
    )


def model_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The family comparison, written as CSV (nested values as JSON text)."""
    from spark_tabular.sources.writers import write_csv

    table = comparison_for(spark, data_dir).table
    write_csv(table, out_dir or scratch_path(spark, "model-comparison"))
    return table


def quality_warnings(metrics: dict[str, float | None], thresholds: dict[str, float]) -> list[str]:
    """Names of metrics below their minimum or undefined; a warning, never a failure."""
    out = []
    for name, minimum in thresholds.items():
        v = metrics.get(name)
        if v is None or v != v or v < minimum:
            out.append(name)
            log.warning("quality gate: %s = %s is below %s or undefined", name, v, minimum)
    return out


def _thresholds(spark: SparkSession, data_dir: str) -> dict[str, float]:
    """The thresholds of the table, or the default ones where there is no such table."""
    if not path_exists(spark, table_path(data_dir, "quality_thresholds")):
        return dict(DEFAULT_THRESHOLDS)
    rows = read_table(spark, data_dir, "quality_thresholds").collect()
    return {r["metric_name"]: float(r["min_value"]) for r in rows}


TRAIN_SCHEMA = (
    "model_name string, refit_metric string, cv_score double, best_params string, accuracy double, "
    "balanced_accuracy double, precision double, recall double, f1 double, f1_macro double, roc_auc double, "
    "tn bigint, fp bigint, fn bigint, tp bigint, single_class_prediction boolean, warnings array<string>"
)


@dataclass
class TrainResult:
    summary: DataFrame
    comparison: DataFrame
    model_path: str


def train_experiment_result(spark: SparkSession, data_dir: str, store: str | None = None) -> TrainResult:
    """Search, refit the winner on all training trips, score the holdout, apply the
    quality gate, save the winner's pipeline, write the comparison and metrics and log
    the run to the run store at ``store`` (a new one by default)."""
    from spark_tabular.sources.tracking import search_params
    from spark_tabular.sources.writers import write_csv, write_json_lines

    c = comparison_for(spark, data_dir)
    full = encodings_for(spark, data_dir).full
    fm = S.refit(full, c.winner.candidate, TRIPS)
    hold = S.holdout_frame(full, fm).withColumn("g", F.lit(1))
    ev = M.evaluate(hold, ["g"], LABEL, "predicted", "score").collect()[0].asDict()
    warnings = quality_warnings({m: ev[m] for m in METRICS}, _thresholds(spark, data_dir))
    run = scratch_path(spark, "trained")
    model_path = f"{run}/model"
    fm.pipeline.write().save(model_path)
    write_csv(c.table, f"{run}/model_comparison")
    w = c.winner
    row = (
        w.candidate.family, w.refit_metric, w.cv_score, S.best_params(w.candidate),
        *[ev[m] for m in METRICS], ev["tn"], ev["fp"], ev["fn"], ev["tp"], ev["single_class_prediction"], warnings,
    )
    summary = spark.createDataFrame([row], TRAIN_SCHEMA)
    write_json_lines(summary, f"{run}/metrics")
    report = M.classification_report(M.confusion_counts(hold, ["g"], LABEL, "predicted"), ["g"]).drop("g")
    write_json_lines(report, f"{run}/classification_report")
    params = search_params(w.candidate.family, json.loads(S.best_params(w.candidate)), w.refit_metric, w.cv_score)
    _log_outcome(spark, f"train - {w.candidate.family}", "train", {m: ev[m] for m in METRICS}, params, c.table,
                 [model_path, f"{run}/model_comparison", f"{run}/metrics"], store)
    return TrainResult(summary, c.table, model_path)


def train_experiment(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return train_experiment_result(spark, data_dir, store).summary


def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the saved winner and rescore the holdout from the reloaded copy."""
    from pyspark.ml import PipelineModel

    t = train_experiment_result(spark, data_dir)
    reloaded = PipelineModel.load(t.model_path)
    holdout = prepared_from_dir(spark, data_dir).filter(F.col("part") == "holdout")
    return MD.score(reloaded, holdout, [KEY, LABEL])


LOGISTIC_C1 = S.Candidate(1, MD.LOGISTIC, (("C", "1.0"),), "passthrough", None)


def cross_val_score(spark: SparkSession, data_dir: str,
                    columns: tuple[str, ...] = ("traffic_congestion_index", "weather_condition")) -> DataFrame:
    """Per-fold roc_auc of balanced logistic regression (C = 1, no selection) on the
    given raw columns, plus the fold mean (fold NULL). Only these columns are encoded."""
    prepared = prepared_from_dir(spark, data_dir).select(KEY, LABEL, *columns, "part", "fold")
    res = S.grid_search_cv(prepared, list(columns), [LOGISTIC_C1], folds=S.prepare_folds(prepared, list(columns)))
    per = res.fold_metrics.select(F.col("fold").cast("int").alias("fold"), "roc_auc")
    mean = res.cv.select(F.lit(None).cast("int").alias("fold"), F.col("cv_roc_auc").alias("roc_auc"))
    return per.unionByName(mean)


# -- logging experiment outcomes ---------------------------------------------------


def _log_outcome(spark: SparkSession, run_name: str, run_type: str, metrics: dict, params: dict,
                 comparison: DataFrame, artifacts: list[str], store_path: str | None = None) -> str:
    """Log a top-level run and one child run per comparison row; returns the store folder."""
    from spark_tabular.sources.tracking import RunRecord, RunStore, log_child_runs

    store = RunStore(spark, store_path or scratch_path(spark, "runs"))
    rec = RunRecord(run_name=run_name, run_type=run_type, params=params, metrics=metrics, artifacts=artifacts,
                    tags={"mode": run_type})
    store.log(rec)
    log_child_runs(store, comparison, store.last_run_id)
    return store.path


# -- feature-set ablation ----------------------------------------------------------

ABLATION_SCHEMA_ORDER = ("feature_set", "model_name")


def ablation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search and compare the families on each named feature set (shared folds,
    holdout and per-column encodings); one row per set and family."""
    from spark_tabular.operators.prepare import all_feature_sets

    sets = all_feature_sets(read_table(spark, data_dir, "feature_sets"))
    parts = None
    for name, cols in sets.items():
        c = comparison_for(spark, data_dir, cols)
        part = c.table.select(
            F.lit(name).alias("feature_set"), F.lit(len(cols)).cast("int").alias("feature_count"),
            F.lit(json.dumps(cols)).alias("features"), "*", F.col("model_name").alias("best_model"),
        )
        parts = part if parts is None else parts.unionByName(part)
    return _sorted(parts, ABLATION_SCHEMA_ORDER)


def ablation_experiment(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The ablation table, written as CSV and logged as a run named after its best row."""
    from spark_tabular.sources.writers import write_csv

    table = S._write_read(ablation_table(spark, data_dir), scratch_path(spark, "ablation"))
    table = _sorted(table, ABLATION_SCHEMA_ORDER)
    base = scratch_path(spark, "ablation-out")
    write_csv(table, f"{base}/ablation_results")
    top = table.first()
    n_sets = table.select(F.count_distinct("feature_set")).first()[0]
    metrics = {m: top[m] for m in METRICS}
    params = {"best_feature_set": top["feature_set"], "best_model": top["model_name"], "feature_sets": n_sets}
    _log_outcome(spark, f"ablation - {top['feature_set']} - {top['model_name']}", "ablation", metrics, params,
                 table, [f"{base}/ablation_results"], store)
    return table


# -- greedy forward selection ------------------------------------------------------

MAX_SELECTED = 8
MIN_GAIN = 0.0


def _usable(enc: Encodings, cols: list[str]) -> bool:
    """True when some fold keeps at least one non-constant encoded column of ``cols``."""
    return all(
        any(fd.stats.sources[i] in set(cols) for i in fd.stats.non_constant) for fd in enc.folds
    )


def _cv_auc_many(enc: Encodings, subsets: list[list[str]], workers: int | None = None) -> list[float | None]:
    """Mean fold roc_auc of balanced logistic regression for several column subsets,
    as one search: every (subset, fold) fit runs from one pool and all validation
    scores are evaluated in one job."""
    cands = [S.Candidate(i + 1, MD.LOGISTIC, (("C", "1.0"),), "passthrough", None) for i in range(len(subsets))]
    per = {i + 1: set(cols) for i, cols in enumerate(subsets)}
    res = S.grid_search_cv(enc.prepared, enc.features, cands, TRIPS, workers, enc.folds, None, per)
    got = {r["candidate_id"]: r["cv_roc_auc"] for r in res.cv.select("candidate_id", "cv_roc_auc").collect()}
    return [got.get(i + 1) for i in range(len(subsets))]


def greedy_forward(columns: list[str], score_many, usable=lambda cols: True, max_selected: int = MAX_SELECTED,
                   min_gain: float = MIN_GAIN) -> list[tuple[int, str, float]]:
    """Greedy forward selection over ``columns`` (in order); ``score_many`` scores a
    list of column subsets at once.

    Each step scores every remaining column added to the selection and takes the
    best (the earlier column on ties); the first step always accepts, later steps
    accept while the gain over the previous score is at least ``min_gain``. A column
    whose addition leaves nothing usable, or whose score is undefined, is skipped.
    Returns (step, column, score) per accepted step; fails when none is accepted."""
    remaining = list(columns)
    selected: list[str] = []
    best = float("-inf")
    history: list[tuple[int, str, float]] = []
    while remaining and len(selected) < max_selected:
        trials = [c for c in remaining if usable(selected + [c])]
        if not trials:
            break
        scores = score_many([selected + [c] for c in trials])
        ranked = [(s, i, c) for i, (c, s) in enumerate(zip(trials, scores)) if s is not None]
        if not ranked:
            break
        value, _, col = min(ranked, key=lambda t: (-t[0], t[1]))
        if history and value - best < min_gain:
            break
        selected.append(col)
        remaining.remove(col)
        best = value
        history.append((len(history) + 1, col, value))
    if not history:
        raise ValueError("forward selection selected no column")
    return history


def forward_selection_history(spark: SparkSession, data_dir: str,
                              max_selected: int = MAX_SELECTED) -> list[tuple[int, str, float]]:
    """Forward selection of raw columns by mean fold roc_auc of balanced logistic
    regression (C = 1, constant columns dropped, no selector)."""
    enc = encodings_for(spark, data_dir)
    return greedy_forward(
        enc.features, lambda subsets: _cv_auc_many(enc, subsets), lambda cols: _usable(enc, cols), max_selected,
        MIN_GAIN,
    )


FORWARD_SCHEMA = (
    "step int, selected_feature string, cv_score double, metric string, selected_features string, "
    + ", ".join(f"test_{m} double" for m in METRICS)
)


def forward_selection(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Selection history, with the holdout metrics of the search winner on the
    chosen columns repeated on every row; written as CSV and logged as a run."""
    from spark_tabular.sources.writers import write_csv

    history = forward_selection_history(spark, data_dir)
    cols = [c for _, c, _ in history]
    c = comparison_for(spark, data_dir, cols)
    full = encodings_for(spark, data_dir).full
    fm = S.refit(full, c.winner.candidate, TRIPS, set(cols))
    hold = S.holdout_frame(full, fm).withColumn("g", F.lit(1))
    ev = M.evaluate(hold, ["g"], LABEL, "predicted", "score").collect()[0].asDict()
    rows = [
        (step, col, score, "roc_auc", ", ".join(cols[:step]), *[ev[m] for m in METRICS])
        for step, col, score in history
    ]
    out = spark.createDataFrame(rows, FORWARD_SCHEMA)
    base = scratch_path(spark, "forward-selection")
    write_csv(out, f"{base}/forward_selection_history")
    params = {"selected_features": ", ".join(cols), "selected_feature_count": len(cols), "selection_metric": "roc_auc"}
    _log_outcome(spark, f"forward_selection - {c.winner.candidate.family}", "forward_selection",
                 {m: ev[m] for m in METRICS}, params, c.table, [f"{base}/forward_selection_history"], store)
    return out


EXPERIMENTS = {"train": train_experiment, "ablation": ablation_experiment, "forward_selection": forward_selection}


def run_experiment(spark: SparkSession, data_dir: str, mode: str, store: str | None = None) -> DataFrame:
    """Run the experiment called ``mode`` and log it to the run store at ``store``, where later runs find it."""
    if mode not in EXPERIMENTS:
        raise ValueError(f"unknown experiment {mode!r}; there are {', '.join(sorted(EXPERIMENTS))}")
    return EXPERIMENTS[mode](spark, data_dir, store)
