"""Jobs over the raw trip export: reading, quarantine, column preparation, splitting
and label balance. Each job takes the folder holding the tables and returns a
DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.operators import prepare as P
from spark_tabular.operators import split as SP
from spark_tabular.operators.quality import DIGEST, narrowed
from spark_tabular.operators.quality import quarantine_invalid_trips as mark_rows
from spark_tabular.plans.prepared import prepared_from_dir
from spark_tabular.session import scratch_path
from spark_tabular.sources.readers import read_labeled as read_export
from spark_tabular.sources.readers import table_path
from spark_tabular.spec import TRIPS


def _raw(spark: SparkSession, data_dir: str, nan_as_null: bool = True) -> DataFrame:
    return read_export(spark, table_path(data_dir, "transit_trips"), TRIPS, nan_as_null=nan_as_null)


def read_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir)


def quarantine_invalid_trips(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mark every distinct export row clean or quarantined; write the clean rows and
    the quarantined rows (all columns, with their reason) as two tables and return
    (trip_id, delayed, reason) read back from both."""
    marked = mark_rows(_raw(spark, data_dir, nan_as_null=False), TRIPS).persist()
    base = out_dir or scratch_path(spark, "quarantine")
    marked.filter(F.col("reason").isNull()).drop("reason").write.parquet(f"{base}/clean")
    marked.filter(F.col("reason").isNotNull()).write.parquet(f"{base}/quarantined")
    marked.unpersist()
    clean = spark.read.parquet(f"{base}/clean").select("trip_id", "delayed", F.lit(None).cast("string").alias("reason"))
    held = spark.read.parquet(f"{base}/quarantined").select("trip_id", "delayed", "reason")
    return clean.unionByName(held)


def clean_trips(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The clean trips; with ``columns``, only these besides key and label, for which less is shuffled."""
    raw = _raw(spark, data_dir, nan_as_null=False)
    if columns:
        raw = narrowed(raw, list(dict.fromkeys((TRIPS.key, TRIPS.label, *columns))))
    return mark_rows(raw, TRIPS).filter(F.col("reason").isNull()).drop("reason", *DIGEST)


def drop_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.drop_leakage(_raw(spark, data_dir))


def split_features_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.split_features_label(P.drop_leakage(_raw(spark, data_dir)))


def repair_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.repair_sentinel(_raw(spark, data_dir)).select("trip_id", "event_type", "event_attendance_est")


def drop_raw_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.drop_raw_time(_raw(spark, data_dir))


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.prepare_features(_raw(spark, data_dir))


def select_feature_set(spark: SparkSession, data_dir: str, set_name: str = "weather_time_events_only") -> DataFrame:
    sets = spark.read.parquet(table_path(data_dir, "feature_sets"))
    return P.select_feature_set(P.prepare_features(_raw(spark, data_dir)), P.feature_set_columns(sets, set_name))


def route_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = P.prepare_features(_raw(spark, data_dir)).schema
    rows = P.route_by_type(schema, TRIPS)
    return spark.createDataFrame(rows, "column_name string, data_type string, branch string, position int")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_from_dir(spark, data_dir).select("trip_id", "delayed", "part")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_from_dir(spark, data_dir).filter(F.col("part") == "train").select("trip_id", "delayed", "fold")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.class_balance(prepared_from_dir(spark, data_dir).select("delayed", "part"), TRIPS)


def prepare_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_from_dir(spark, data_dir)


def delay_share_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay counts, share and mean arrival delay of clean trips per exact route_id."""
    clean = clean_trips(spark, data_dir)
    return clean.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count_if(F.col("delayed") == 1).alias("n_delayed"),
        (F.count_if(F.col("delayed") == 1) / F.count(F.lit(1))).alias("delayed_share"),
        F.avg("actual_arrival_delay_min").alias("mean_arrival_delay"),
    )


# Reference SQL (DuckDB dialect) for the jobs above.
_WS_SQL = "(SELECT string_agg(chr(CAST(c AS INTEGER)), '') FROM range(0, 12289) t(c) WHERE c IN (9,10,11,12,13,28,29,30,31,32,133,160,5760,8192,8193,8194,8195,8196,8197,8198,8199,8200,8201,8202,8232,8233,8239,8287,12288))"

_DISTINCT_SQL = "SELECT DISTINCT * FROM transit_trips"

_MARKED_SQL = f"""
WITH d AS ({_DISTINCT_SQL}),
v AS (SELECT trip_id, count(*) AS nv FROM d WHERE delayed IN (0, 1) GROUP BY trip_id)
SELECT d.*, CASE WHEN d.delayed IS NULL OR d.delayed NOT IN (0, 1) THEN 'invalid_label'
                 WHEN v.nv > 1 THEN 'conflicting_duplicate' END AS reason
FROM d LEFT JOIN v USING (trip_id)
"""

QUARANTINE_INVALID_TRIPS_SQL = f"SELECT trip_id, delayed, reason FROM ({_MARKED_SQL}) m"

DELAY_SHARE_BY_ROUTE_SQL = f"""
SELECT route_id, count(*) AS n_trips, count(*) FILTER (WHERE delayed = 1) AS n_delayed,
       count(*) FILTER (WHERE delayed = 1) / count(*) AS delayed_share,
       avg(actual_arrival_delay_min) AS mean_arrival_delay
FROM ({_MARKED_SQL}) m WHERE reason IS NULL GROUP BY route_id
"""

REPAIR_SENTINEL_SQL = f"""
SELECT trip_id, event_type,
  CASE WHEN lower(trim(event_type, {_WS_SQL})) = 'none' THEN 0 ELSE event_attendance_est END AS event_attendance_est
FROM transit_trips
"""

_PREPARED_COLS = """trip_id, delayed, transport_type, route_id, origin_station, destination_station,
  weather_condition, CASE WHEN isnan(temperature_C) THEN NULL ELSE temperature_C END AS temperature_C,
  humidity_percent, wind_speed_kmh,
  CASE WHEN isnan(precipitation_mm) THEN NULL ELSE precipitation_mm END AS precipitation_mm, event_type,
  CASE WHEN lower(trim(event_type, {ws})) = 'none' THEN 0 ELSE event_attendance_est END AS event_attendance_est,
  traffic_congestion_index, holiday, peak_hour, weekday, season"""

PREPARE_FEATURES_SQL = f"SELECT {_PREPARED_COLS.format(ws=_WS_SQL)} FROM transit_trips"

_RANKED_SQL = f"""
WITH c AS (SELECT {_PREPARED_COLS.format(ws=_WS_SQL)} FROM ({_MARKED_SQL}) m WHERE reason IS NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY delayed ORDER BY md5('42:' || trip_id), trip_id) AS rk,
             count(*) OVER () AS n, count(*) OVER (PARTITION BY delayed) AS nc FROM c),
h AS (SELECT *, CAST(ceil(n * 2 / 10.0) AS BIGINT) AS total FROM r),
b AS (SELECT *, (total * nc) // n AS base, (total * nc) % n AS rem FROM h),
s AS (SELECT delayed, any_value(base) AS base, any_value(rem) AS rem, any_value(nc) AS nc,
             any_value(total) AS total FROM b GROUP BY delayed),
o AS (SELECT *, row_number() OVER (ORDER BY rem DESC, nc DESC, delayed) AS pri,
             total - sum(base) OVER () AS leftover FROM s),
qt AS (SELECT delayed, base + CASE WHEN pri <= leftover THEN 1 ELSE 0 END AS quota FROM o)
SELECT b.*, qt.quota FROM b JOIN qt USING (delayed)
"""

PREPARE_EXPERIMENT_SQL = f"""
SELECT * EXCLUDE (rk, n, nc, total, base, rem, quota),
  CASE WHEN rk <= quota THEN 'holdout' ELSE 'train' END AS part,
  CASE WHEN rk <= quota THEN NULL ELSE CAST((rk - quota - 1) % 3 AS INTEGER) END AS fold
FROM ({_RANKED_SQL}) x
"""

STRATIFIED_SPLIT_SQL = f"SELECT trip_id, delayed, part FROM ({PREPARE_EXPERIMENT_SQL}) p"

STRATIFIED_FOLDS_SQL = f"SELECT trip_id, delayed, fold FROM ({PREPARE_EXPERIMENT_SQL}) p WHERE part = 'train'"

CLASS_BALANCE_SQL = f"""
WITH p AS ({PREPARE_EXPERIMENT_SQL}),
s AS (SELECT 'all' AS scope, delayed FROM p UNION ALL SELECT 'train', delayed FROM p WHERE part = 'train')
SELECT scope, delayed, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY scope) AS share
FROM s GROUP BY scope, delayed
"""
