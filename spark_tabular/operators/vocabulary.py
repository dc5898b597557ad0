"""One-hot encoding and its statistics by joins and counts, for columns of any number of values.

The vocabulary is a table on the cluster: one row per column and value seen in training, with its place among the
indicators and its rows in each class. Variance and ANOVA F of an indicator follow from these counts alone, so the
indicators are never built to measure them.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_tabular.session import scratch_path

# Values held by at least one in this many training rows are common: each column has no more of them than this.
COMMON = 1000
# monotonically_increasing_id() counts rows in its lower bits and partitions above them.
_PARTITION_BITS = 33


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with each row's place (from 0) in ``order`` as the column ``name``.

    Rows are sorted over the cluster and written with their place within a partition; the sizes of the partitions
    before it then give the rest. No task holds all rows.
    """
    path = scratch_path(df.sparkSession, "ordered")
    df.orderBy(*order).withColumn("__at", F.monotonically_increasing_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path).withColumn("__part", F.shiftright("__at", _PARTITION_BITS))
    sizes = sorted(rows.groupBy("__part").count().collect())  # one row per partition of the sort
    upto = accumulate((n for _, n in sizes), initial=0)
    starts = df.sparkSession.createDataFrame([(part, start) for (part, _), start in zip(sizes, upto)], "__part bigint, __start bigint")
    within = F.col("__at") - F.shiftleft("__part", _PARTITION_BITS)
    return rows.join(F.broadcast(starts), "__part").withColumn(name, (within + F.col("__start")).cast("int")).drop("__at", "__part", "__start")


def values_of(df: DataFrame, columns: list[str], missing: str, keep: list[str]) -> DataFrame:
    """One row per row of ``df`` and listed column: ``keep``, the column's place, ``source_column`` and ``value``,
    with ``missing`` for NULL."""
    pairs = [
        F.struct(F.lit(i).alias("place"), F.lit(c).alias("source_column"), F.coalesce(F.col(c).cast("string"), F.lit(missing)).alias("value"))
        for i, c in enumerate(columns)
    ]
    return df.select(*keep, F.explode(F.array(*pairs)).alias("__pair")).select(*keep, "__pair.*")


def fit_vocabulary(train: DataFrame, columns: list[str], missing: str, label: str) -> DataFrame:
    """``source_column``, ``value``, its training rows ``n0`` and ``n1`` by class, and ``position``: columns as listed,
    values in code-point order. Written once to the shared folder."""
    counts = values_of(train, columns, missing, [label]).groupBy("place", "source_column", "value").agg(
        F.count_if(F.col(label) == 0).alias("n0"), F.count_if(F.col(label) == 1).alias("n1")
    )
    return numbered(counts, [F.col("place"), F.col("value")], "position").drop("place")


def indicators(df: DataFrame, key: str, columns: list[str], missing: str, vocabulary: DataFrame, trained: int) -> DataFrame:
    """The indicators that are 1: ``key`` with the row of ``vocabulary`` for each listed column; unseen values have none.

    ``trained`` is the number of training rows. Common values, of which there are at most ``COMMON`` a column, are
    looked up in a broadcast table, so the join of all others by value has no hot key.
    """
    on = ["source_column", "value"]
    values = values_of(df, columns, missing, [key]).drop("place")
    is_common = (F.col("n0") + F.col("n1")) * COMMON >= trained
    common = F.broadcast(vocabulary.filter(is_common))
    rare = values.join(common, on, "left_anti").join(vocabulary.filter(~is_common), on)
    return values.join(common, on).unionByName(rare)


def indicator_f(counts: dict[int, int]) -> Column:
    """One-way ANOVA F of an indicator that isn't constant, from its rows ``n0`` and ``n1`` in classes of ``counts`` rows."""
    n = counts[0] + counts[1]
    if n <= 2:
        return F.lit(None).cast("double")
    mean = (F.col("n0") + F.col("n1")) / F.lit(float(n))
    between, within = F.lit(0.0), F.lit(0.0)
    for ones, rows in (("n0", counts[0]), ("n1", counts[1])):
        if rows:
            size = F.lit(float(rows))
            between += size * F.pow(F.col(ones) / size - mean, F.lit(2.0))
            within += F.col(ones) * (size - F.col(ones)) / size
    return F.when(within == 0, F.lit(float("inf"))).otherwise(between / (within / F.lit(float(n - 2))))
