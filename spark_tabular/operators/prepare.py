"""Column-level preparation: leakage and time removal, label split, sentinel repair,
feature-set projection and routing of features by type.

All functions are pure projections; Catalyst fuses them into a single scan-side
``Project`` and prunes the dropped columns from the Parquet read schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_tabular.functions.text import normalized_token
from spark_tabular.sources.readers import nan_to_null
from spark_tabular.spec import TRIPS, TableSpec


def drop_leakage(df: DataFrame, spec: TableSpec = TRIPS) -> DataFrame:
    """Drop the after-the-fact columns (absent ones are ignored) and put the key first.

    The key stays only as the row identifier; every later step excludes it from
    the features through ``spec.dropped``.
    """
    rest = [c for c in df.columns if c not in spec.leakage and c != spec.key]
    lead = [spec.key] if spec.key in df.columns else []
    return df.select(*lead, *rest)


def split_features_label(df: DataFrame, spec: TableSpec = TRIPS) -> DataFrame:
    """Separate the label from the features: (key, label, features array of names)."""
    if spec.label not in df.columns:
        raise ValueError(f"label column '{spec.label}' is missing")
    feats = [c for c in df.columns if c not in (spec.key, spec.label)]
    return df.select(
        F.col(spec.key),
        F.col(spec.label).alias("label"),
        F.array(*[F.lit(c) for c in feats]).cast(T.ArrayType(T.StringType())).alias("features"),
    )


def repair_sentinel(df: DataFrame, spec: TableSpec = TRIPS) -> DataFrame:
    """Set the repaired column to its repair value where the sentinel column means
    "nothing" (stripped of any white space and lower-cased). NULL never matches.
    Does nothing unless both columns exist."""
    if spec.sentinel_column not in df.columns or spec.repaired_column not in df.columns:
        return df
    dtype = df.schema[spec.repaired_column].dataType
    fixed = (
        F.when(
            normalized_token(F.col(spec.sentinel_column)) == F.lit(spec.sentinel_value),
            F.lit(spec.repaired_to).cast(dtype),
        )
        .otherwise(F.col(spec.repaired_column))
        .alias(spec.repaired_column)
    )
    return df.select(*[fixed if c == spec.repaired_column else F.col(c) for c in df.columns])


def drop_raw_time(df: DataFrame, spec: TableSpec = TRIPS) -> DataFrame:
    """Drop the raw date and clock columns; nothing is derived from them."""
    return df.select(*[c for c in df.columns if c not in spec.raw_time])


def prepare_features(df: DataFrame, spec: TableSpec = TRIPS) -> DataFrame:
    """Raw rows to model inputs: key and label first, then the feature columns in
    input order; leakage and raw time columns removed, NaN as NULL, sentinel repaired.
    Idempotent."""
    df = drop_raw_time(drop_leakage(df, spec), spec)
    df = nan_to_null(repair_sentinel(df, spec))
    lead = [c for c in (spec.key, spec.label) if c in df.columns]
    return df.select(*lead, *[c for c in df.columns if c not in lead])


def feature_set_columns(feature_sets: DataFrame, set_name: str) -> list[str]:
    """Column names of one named feature set, in position order (a small fixed table)."""
    rows = (
        feature_sets.filter(F.col("set_name") == set_name)
        .select("position", "feature")
        .distinct()
        .orderBy("position")
        .collect()
    )
    if not rows:
        raise ValueError(f"unknown feature set '{set_name}'")
    return [r["feature"] for r in rows]


def all_feature_sets(feature_sets: DataFrame) -> dict[str, list[str]]:
    """Every named feature set with its ordered columns, sets in name order."""
    rows = feature_sets.select("set_name", "position", "feature").distinct().collect()
    out: dict[str, list[tuple[int, str]]] = {}
    for r in rows:
        out.setdefault(r["set_name"], []).append((r["position"], r["feature"]))
    return {k: [f for _, f in sorted(v)] for k, v in sorted(out.items())}


def select_feature_set(df: DataFrame, columns: list[str], spec: TableSpec = TRIPS) -> DataFrame:
    """Project onto the listed columns in order, after key and label.

    Fails with a message naming every absent column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing feature columns: {', '.join(missing)}")
    lead = [c for c in (spec.key, spec.label) if c in df.columns]
    return df.select(*lead, *columns)


_NUMERIC = (T.NumericType, T.BooleanType)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, _NUMERIC)


def route_by_type(schema: T.StructType, spec: TableSpec = TRIPS) -> list[tuple[str, str, str, int]]:
    """Assign each feature column to the numeric or categorical branch by type.

    Returns (column_name, data_type, branch, position within branch)."""
    out = []
    counters = {"numeric": 0, "categorical": 0}
    for f in schema.fields:
        if f.name in spec.dropped:
            continue
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            raise TypeError(f"nested column '{f.name}' cannot be a feature")
        branch = "numeric" if is_numeric(f.dataType) else "categorical"
        out.append((f.name, f.dataType.simpleString(), branch, counters[branch]))
        counters[branch] += 1
    return out
