"""Connected components of an edge table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_tabular.session import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches; nodes without an edge have no row.

    ``edges`` has two columns of ids. Each round ties the neighbours of a node to the smallest of
    them; the number of rounds grows with the logarithm of the graph.
    """
    a, b = edges.columns
    now = saved(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct(), "edges")
    before = None
    while before != (state := now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) and state[0]:
        before = state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("b"))
        small = large.join(least.withColumnRenamed("b", "m"), "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        now = saved(small.union(least).distinct(), "edges")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
