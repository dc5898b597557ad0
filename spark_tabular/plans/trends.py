"""What goes with delays, and whether the trips to be scored still look like those learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_tabular.functions.stats import exact_medians
from spark_tabular.functions.text import normalized_token
from spark_tabular.operators.features import clean_numeric_sql
from spark_tabular.operators.prepare import route_by_type
from spark_tabular.plans import trips
from spark_tabular.plans.prepared import prepared_from_dir
from spark_tabular.sources.readers import read_table
from spark_tabular.spec import TRIPS
from spark_tabular.streaming.requests import MESSAGE_COLUMNS, distinct_messages, latest_per_trip

FACTORS = ("weather_condition", "event_type", "peak_hour", "traffic_congestion_index")

# A text feature has drifted when more requests than this have a value that no training trip has.
MOST_UNSEEN = 0.05
# A numeric feature has drifted when its median moved by more than this many standard deviations.
MOST_SHIFT = 0.1


def delay_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delayed share of clean trips per level of each factor, beside the share expected from the other three.

    Trips are first summed by their four levels; everything else works on that small table. A missing
    value is a level of its own.
    """
    clean = trips.clean_trips(spark, data_dir, *FACTORS)
    levels = {
        "weather_condition": normalized_token(F.col("weather_condition")),
        "event_type": normalized_token(F.col("event_type")),
        "peak_hour": F.col("peak_hour").cast("string"),
        "traffic_congestion_index": (F.floor(F.col("traffic_congestion_index") / 10) * 10).cast("string"),
    }
    cells = clean.groupBy(*[level.alias(name) for name, level in levels.items()]).agg(
        F.count("*").alias("n"), F.sum(F.col(TRIPS.label).cast("long")).alias("late")
    )
    out = None
    for factor in FACTORS:
        alike = Window.partitionBy(*[f for f in FACTORS if f != factor])
        share = F.sum("late").over(alike) / F.sum("n").over(alike)
        part = cells.withColumn("share", share).groupBy(F.lit(factor).alias("factor"), F.col(factor).alias("level")).agg(
            F.sum("n").alias("n_trips"), F.sum("late").alias("n_delayed"),
            (F.sum("late") / F.sum("n")).alias("delayed_share"),
            (F.sum(F.col("n") * F.col("share")) / F.sum("n")).alias("expected_share"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def _by_value(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per text column and value, a missing value as the fill value of the models."""
    values = [F.struct(F.lit(c).alias("feature"), F.coalesce(c, F.lit(TRIPS.unknown)).alias("value")) for c in columns]
    return rows.select(F.explode(F.array(*values)).alias("v")).groupBy("v.feature", "v.value").count()


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature of the latest message per requested trip against the training trips.

    Text features: the share of requests with a value unseen in training. Numeric features: how far the
    median moved, in standard deviations of the imputed training values.
    """
    train = prepared_from_dir(spark, data_dir).filter(F.col("part") == "train")
    requests = latest_per_trip(distinct_messages(read_table(spark, data_dir, "trip_requests").select(*MESSAGE_COLUMNS)))
    branches = {name: branch for name, _, branch, _ in route_by_type(train.select(*TRIPS.features).schema, TRIPS)}
    numeric = [c for c, branch in branches.items() if branch == "numeric"]
    text = [c for c in branches if c not in numeric]

    seen = _by_value(train, text).select("feature", "value", F.lit(1).alias("known"))
    unseen = _by_value(requests, text).join(seen, ["feature", "value"], "left").groupBy("feature").agg(
        (F.sum(F.when(F.col("known").isNull(), F.col("count")).otherwise(0)) / F.sum("count")).alias("unseen_share")
    )

    def cleaned(rows: DataFrame) -> DataFrame:
        return rows.select(*[F.expr(clean_numeric_sql(rows.schema, c, TRIPS)).alias(c) for c in numeric])

    learned, now = exact_medians(cleaned(train), numeric), exact_medians(cleaned(requests), numeric)
    known = [c for c in numeric if learned[c] is not None and now[c] is not None]
    spread = cleaned(train).agg(F.count("*"), *[F.stddev_pop(F.coalesce(c, F.lit(learned[c]))).alias(c) for c in known]).first()
    shifts = [(c, (now[c] - learned[c]) / (spread[c] or 1.0) if c in known else None, c in numeric) for c in branches]
    drifted = F.coalesce(F.col("unseen_share") > MOST_UNSEEN, F.lit(False)) | (
        F.col("is_numeric") & F.coalesce(F.abs("median_shift") > MOST_SHIFT, F.lit(True))
    )
    return (
        spark.createDataFrame(shifts, "feature string, median_shift double, is_numeric boolean")
        .join(unseen, "feature", "left")
        .select("feature", "unseen_share", "median_shift", drifted.alias("drifted"))
    )


# Reference SQL (DuckDB dialect) for the jobs above.
_LEVELS_SQL = f"""
SELECT lower(trim(weather_condition, {trips._WS_SQL})) AS weather_condition, lower(trim(event_type, {trips._WS_SQL})) AS event_type,
       CAST(peak_hour AS VARCHAR) AS peak_hour,
       CAST(CAST(floor(traffic_congestion_index / 10) * 10 AS BIGINT) AS VARCHAR) AS traffic_congestion_index, delayed
FROM ({trips._MARKED_SQL}) m WHERE reason IS NULL
"""

DELAY_FACTORS_SQL = f"WITH t AS ({_LEVELS_SQL})" + " UNION ALL ".join(
    f"""
SELECT '{factor}' AS factor, {factor} AS level, count(*) AS n_trips, sum(delayed) AS n_delayed, avg(delayed) AS delayed_share, avg(e) AS expected_share
FROM (SELECT *, avg(delayed) OVER (PARTITION BY {', '.join(f for f in FACTORS if f != factor)}) AS e FROM t) x GROUP BY ALL
"""
    for factor in FACTORS
)

_TEXT = ("transport_type", "route_id", "origin_station", "destination_station", "weather_condition", "event_type", "season")
_DRIFT_TEXT_SQL = """
SELECT '{c}' AS feature, avg(CAST(coalesce({c}, 'unknown') NOT IN (SELECT coalesce({c}, 'unknown') FROM t) AS INT)) AS unseen_share,
       NULL AS median_shift, unseen_share > 0.05 AS drifted FROM r
"""
_DRIFT_NUMBER_SQL = """
SELECT '{c}', NULL, shift, coalesce(abs(shift) > 0.1, true) FROM (
  SELECT (now - m) / coalesce(nullif(stddev_pop(coalesce({c}, m)), 0), 1) AS shift
  FROM t, (SELECT median({c}) AS m FROM t), (SELECT median({c}) AS now FROM r) GROUP BY m, now)
"""

FEATURE_DRIFT_SQL = f"""
WITH t AS (SELECT * FROM ({trips.PREPARE_EXPERIMENT_SQL}) p WHERE part = 'train'),
l AS (SELECT * FROM trip_requests QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY sent_at DESC, request_id DESC) = 1),
r AS (SELECT * REPLACE (
        CASE WHEN lower(trim(event_type, {trips._WS_SQL})) = 'none' THEN 0 ELSE event_attendance_est END AS event_attendance_est,
        CASE WHEN isnan(temperature_C) THEN NULL ELSE temperature_C END AS temperature_C,
        CASE WHEN isnan(precipitation_mm) THEN NULL ELSE precipitation_mm END AS precipitation_mm) FROM l)
""" + " UNION ALL ".join((_DRIFT_TEXT_SQL if c in _TEXT else _DRIFT_NUMBER_SQL).format(c=c) for c in TRIPS.features)
