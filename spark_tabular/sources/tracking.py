"""An append-only run store of Parquet tables: runs, parameters, metrics, tags and
artifacts, keyed by ``run_id``.

Logging a run appends one new file per table; earlier files are never rewritten, so
concurrent writers and re-runs only ever add runs. Readers see the union of all
appended files.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.session import path_exists
from spark_tabular.spec import METRICS

RUNS_SCHEMA = (
    "run_id string, parent_run_id string, experiment_name string, run_name string, run_type string, "
    "status string, start_time timestamp, end_time timestamp, user_name string"
)
PARAMS_SCHEMA = "run_id string, param_key string, param_value string"
METRICS_SCHEMA = "run_id string, metric_key string, value double, step long, logged_at timestamp"
TAGS_SCHEMA = "run_id string, tag_key string, tag_value string"
ARTIFACTS_SCHEMA = "run_id string, path string"
RECORDS_SCHEMA = "run_id string, kind string, key string, value string"


def _number(v) -> float | None | bool:
    """A metric's stored value: a float, None for an undefined number, or False when
    the value is not numeric (booleans and text are not metrics)."""
    import numbers

    if isinstance(v, bool) or not (v is None or isinstance(v, numbers.Number)):
        return False
    if v is None:
        return None
    f = float(v)
    return None if math.isnan(f) else f


@dataclass
class RunRecord:
    run_name: str
    experiment_name: str = "delay-classification"
    run_type: str = "train"
    user_name: str = "spark_tabular"
    tags: dict[str, str] = field(default_factory=dict)
    params: dict[str, object] = field(default_factory=dict)
    metrics: dict[str, object] = field(default_factory=dict)
    artifacts: list[str | None] = field(default_factory=list)
    parent_run_id: str | None = None
    status: str = "FINISHED"


class RunStore:
    """Run tables under one folder: ``runs``, ``params``, ``metrics``, ``tags``, ``artifacts``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.last_run_id: str | None = None

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    def _append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(f"{self.path}/{name}")

    def seed(self, runs: DataFrame, params: DataFrame, metrics: DataFrame) -> None:
        """Start the store with existing run tables."""
        self._append("runs", runs.select(*[c.split()[0] for c in RUNS_SCHEMA.split(", ")]))
        self._append("params", params.select("run_id", "param_key", "param_value"))
        self._append("metrics", metrics.select("run_id", "metric_key", "value", "step", "logged_at"))

    def log(self, rec: RunRecord, now: dt.datetime | None = None) -> DataFrame:
        """Append one run; returns the records written as (run_id, kind, key, value)."""
        now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        run_id = uuid.uuid4().hex
        sp = self.spark
        runs = sp.createDataFrame(
            [(run_id, rec.parent_run_id, rec.experiment_name, rec.run_name, rec.run_type, rec.status, now, now,
              rec.user_name)],
            RUNS_SCHEMA,
        )
        params = [(run_id, k, None if v is None else str(v)) for k, v in rec.params.items()]
        metrics = []
        for k, v in rec.metrics.items():
            num = _number(v)
            if num is False:
                continue
            metrics.append((run_id, k, num, 0, now))
        tags = [(run_id, k, str(v)) for k, v in rec.tags.items()]
        arts = [(run_id, p) for p in rec.artifacts if p and path_exists(sp, p)]
        self._append("runs", runs)
        self._append("params", sp.createDataFrame([p for p in params if p[2] is not None], PARAMS_SCHEMA))
        self._append("metrics", sp.createDataFrame(metrics, METRICS_SCHEMA))
        self._append("tags", sp.createDataFrame(tags, TAGS_SCHEMA))
        self._append("artifacts", sp.createDataFrame(arts, ARTIFACTS_SCHEMA))
        records = (
            [(run_id, "tag", k, v) for _, k, v in tags]
            + [(run_id, "param", k, v) for _, k, v in params if v is not None]
            + [(run_id, "metric", k, None if v is None else repr(v)) for _, k, v, _, _ in metrics]
            + [(run_id, "artifact", os.path.basename(p.rstrip("/")), p) for _, p in arts]
        )
        self.last_run_id = run_id
        return sp.createDataFrame(records, RECORDS_SCHEMA)


def search_params(winner_family: str, best_params: dict[str, str], refit_metric: str, cv_score: float | None,
                  given: dict[str, object] | None = None) -> dict[str, object]:
    """Parameters of a search run: the winner's family, ``best_<name>`` for each of
    its parameters, ``cv_best_<refit metric>``, then the given parameters."""
    out: dict[str, object] = {"model_name": winner_family}
    for k, v in best_params.items():
        out[f"best_{k}"] = v
    out[f"cv_best_{refit_metric}"] = cv_score
    out.update(given or {})
    return out


def log_run(store: RunStore, rec: RunRecord) -> DataFrame:
    return store.log(rec)


def child_records(comparison: DataFrame, parent_run_id: str) -> DataFrame:
    """One child run per comparison row, as (parent_run_id, run_name, kind, key, value).

    The run is named after the model, prefixed by the feature set when present.
    Params: feature_set, feature_count, features, model_name, best_params (those
    present). Metrics: best_cv_<m> and <m> for the seven metrics (those present);
    an undefined value is stored as NULL."""
    cols = comparison.columns
    name = (
        F.concat_ws(" - ", F.col("feature_set"), F.col("model_name")) if "feature_set" in cols else F.col("model_name")
    )
    params = [c for c in ("feature_set", "feature_count", "features", "model_name", "best_params") if c in cols]
    mets = [c for c in [f"best_cv_{m}" for m in METRICS] + list(METRICS) if c in cols]
    entries = [
        F.struct(F.lit("param").alias("kind"), F.lit(p).alias("key"), F.col(p).cast("string").alias("value"))
        for p in params
    ] + [
        F.struct(
            F.lit("metric").alias("kind"), F.lit(m).alias("key"),
            F.when(~F.isnan(F.col(m)), F.col(m).cast("string")).alias("value"),
        )
        for m in mets
    ]
    return comparison.select(
        F.lit(parent_run_id).alias("parent_run_id"), name.alias("run_name"), F.explode(F.array(*entries)).alias("e")
    ).select("parent_run_id", "run_name", "e.kind", "e.key", "e.value")


def log_child_runs(store: RunStore, comparison: DataFrame, parent_run_id: str,
                   experiment_name: str = "delay-classification") -> DataFrame:
    """Append one child run per comparison row under ``parent_run_id``."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    recs = child_records(comparison, parent_run_id)
    named = recs.select("run_name").distinct().withColumn("run_id", F.md5(F.concat(F.lit(uuid.uuid4().hex), "run_name")))
    recs = recs.join(named, "run_name")
    runs = named.select(
        "run_id", F.lit(parent_run_id).alias("parent_run_id"), F.lit(experiment_name).alias("experiment_name"),
        "run_name", F.lit("model_comparison").alias("run_type"), F.lit("FINISHED").alias("status"),
        F.lit(now).alias("start_time"), F.lit(now).alias("end_time"), F.lit("spark_tabular").alias("user_name"),
    )
    store._append("runs", runs)
    store._append(
        "params",
        recs.filter((F.col("kind") == "param") & F.col("value").isNotNull()).select(
            "run_id", F.col("key").alias("param_key"), F.col("value").alias("param_value")
        ),
    )
    store._append(
        "metrics",
        recs.filter(F.col("kind") == "metric").select(
            "run_id", F.col("key").alias("metric_key"), F.col("value").cast("double").alias("value"),
            F.lit(0).cast("long").alias("step"), F.lit(now).alias("logged_at"),
        ),
    )
    return recs.select("parent_run_id", "run_name", "kind", "key", "value")
