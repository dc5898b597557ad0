"""The prepared experiment table: clean trips, model features, holdout part and folds.

Every search, fit and feature query starts from this table, so it is written once per
source under the shared checkpoint folder and read back: later jobs scan a compact
Parquet copy instead of recomputing the cleaning, and a lost executor re-reads files
rather than re-running the lineage.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.operators.prepare import prepare_features
from spark_tabular.operators.quality import quarantine_invalid_trips
from spark_tabular.operators.split import BUCKET, PLACE, assign_parts, bucket, place
from spark_tabular.session import input_stamp, scratch_path
from spark_tabular.sources.readers import read_labeled, table_path
from spark_tabular.spec import TRIPS, TableSpec

_LOCK = threading.Lock()
_WRITTEN: dict[tuple, str] = {}


def source_key(spark: SparkSession, *sources: str) -> tuple:
    """Names what a session derives from these tables; changes when one of them is written anew."""
    stamps = tuple((source, input_stamp(spark, source)) for source in sources)
    return (id(spark.sparkContext), spark.sparkContext.getCheckpointDir(), stamps)


def marked_rows(raw: DataFrame, spec: TableSpec = TRIPS) -> DataFrame:
    """The distinct rows with their ``reason`` and what the split needs, from a single shuffle of whole rows."""
    marked = quarantine_invalid_trips(raw.withColumn(BUCKET, bucket(spec)), spec, dealt_by=BUCKET)
    return marked.withColumn(PLACE, place(spec, "reason"))


def write_prepared(spark: SparkSession, source: str, path: str, spec: TableSpec = TRIPS) -> None:
    """Write the quarantined rows and the prepared table under ``path``.

    The de-duplicated, marked rows feed three passes (the quarantine table, the class
    counts of the split and the prepared table), so they are written once first and
    read back, instead of being recomputed from the export each time. Their files hold
    about as many rows each, so later jobs are spread evenly."""
    raw = read_labeled(spark, source, spec, nan_as_null=False)
    marked_rows(raw, spec).write.parquet(f"{path}/marked")
    marked = spark.read.parquet(f"{path}/marked")
    marked.filter(F.col("reason").isNotNull()).drop(BUCKET, PLACE).write.parquet(f"{path}/quarantine")
    clean = marked.filter(F.col("reason").isNull()).drop("reason")
    assign_parts(prepare_features(clean, spec), spec).write.parquet(f"{path}/prepared")


def prepared_trips(spark: SparkSession, source: str, spec: TableSpec = TRIPS) -> DataFrame:
    """The prepared table of ``source``, written once per session and reused."""
    key = source_key(spark, source) + (spec,)
    with _LOCK:
        path = _WRITTEN.get(key)
        if path is None:
            base = scratch_path(spark, "prepared")
            write_prepared(spark, source, base, spec)
            path = f"{base}/prepared"
            _WRITTEN[key] = path
    return spark.read.parquet(path)


def prepared_from_dir(spark: SparkSession, data_dir: str, spec: TableSpec = TRIPS) -> DataFrame:
    return prepared_trips(spark, table_path(data_dir, "transit_trips"), spec)
