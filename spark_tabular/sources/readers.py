"""Readers for labelled exports and the tracking tables."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_tabular.spec import TRIPS, TableSpec

# Declared schema of the raw trip export, in stored order.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("scheduled_departure", T.StringType()),
        T.StructField("scheduled_arrival", T.StringType()),
        T.StructField("transport_type", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("origin_station", T.StringType()),
        T.StructField("destination_station", T.StringType()),
        T.StructField("weather_condition", T.StringType()),
        T.StructField("temperature_C", T.DoubleType()),
        T.StructField("humidity_percent", T.LongType()),
        T.StructField("wind_speed_kmh", T.LongType()),
        T.StructField("precipitation_mm", T.DoubleType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_attendance_est", T.LongType()),
        T.StructField("traffic_congestion_index", T.LongType()),
        T.StructField("holiday", T.IntegerType()),
        T.StructField("peak_hour", T.IntegerType()),
        T.StructField("weekday", T.IntegerType()),
        T.StructField("season", T.StringType()),
        T.StructField("actual_departure_delay_min", T.LongType()),
        T.StructField("actual_arrival_delay_min", T.LongType()),
        T.StructField("delayed", T.IntegerType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column, keeping column order."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def _source_schema(spark: SparkSession, path: str, fmt: str, options: dict) -> T.StructType:
    try:
        return spark.read.format(fmt).options(**options).load(path).schema
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            raise FileNotFoundError(f"source not found: {path}") from e
        raise


def read_labeled(
    spark: SparkSession,
    path: str,
    spec: TableSpec = TRIPS,
    schema: T.StructType = TRIP_SCHEMA,
    fmt: str = "parquet",
    null_tokens: tuple[str, ...] = (),
    options: dict | None = None,
    nan_as_null: bool = True,
) -> DataFrame:
    """Read a labelled export with a declared schema.

    Fails with ``FileNotFoundError`` when the source is missing and with
    ``ValueError`` naming the label when the source has no label column. Text is
    left untouched (the text ``None`` stays text); NaN becomes NULL unless
    ``nan_as_null`` is false (duplicate detection compares the raw values). For CSV, the
    header is required, quoted multi-line cells are accepted, and ``null_tokens``
    lists the texts that mean NULL (none by default).
    """
    options = dict(options or {})
    if fmt == "csv":
        options.setdefault("header", "true")
        options.setdefault("multiLine", "true")
        options.setdefault("escape", '"')
        if not null_tokens:
            # An empty field is NULL; no text is turned into NULL.
            options.setdefault("nullValue", "")
    if fmt != "parquet" and not os.path.exists(path) and "://" not in path:
        raise FileNotFoundError(f"source not found: {path}")
    names = [f.name for f in _source_schema(spark, path, fmt, options).fields]
    if spec.label not in names:
        raise ValueError(f"label column '{spec.label}' is missing from {path}")
    df = spark.read.format(fmt).options(**options).schema(schema).load(path)
    for token in null_tokens:
        df = df.select(
            *[
                F.when(F.col(f.name) == token, F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
                if isinstance(f.dataType, T.StringType)
                else F.col(f.name)
                for f in df.schema.fields
            ]
        )
    return nan_to_null(df) if nan_as_null else df
