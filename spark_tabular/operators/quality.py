"""Row quality: unusable labels and conflicting duplicate keys.

Identical repeated rows collapse first (Spark's grouping treats NaN as equal to
NaN and NULL as equal to NULL). A key that still appears on several rows with a
valid label is quarantined with all its rows, since its label is ambiguous.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_tabular.spec import TRIPS, TableSpec

INVALID_LABEL = "invalid_label"
CONFLICTING_DUPLICATE = "conflicting_duplicate"
# A task compares whole rows and sorts them by key; so many fit its memory.
TASK_ROWS = 250_000
DIGEST = ("__digest_a", "__digest_b")


def valid_label(spec: TableSpec = TRIPS):
    return F.col(spec.label).isNotNull() & F.col(spec.label).isin(0, 1)


def narrowed(df: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``df``, and a 128-bit digest of whole rows by which ``distinct`` still tells these apart.

    Shuffling this instead of whole rows moves far fewer bytes. Hashes skip nulls, so the digest also covers which
    columns are null."""
    every = [F.col(c) for c in df.columns]
    digest = [F.xxhash64(F.lit(salt), *every, *[c.isNull() for c in every]).alias(name) for salt, name in enumerate(DIGEST)]
    return df.select(*columns, *digest)


def quarantine_invalid_trips(df: DataFrame, spec: TableSpec = TRIPS, dealt_by: str | None = None) -> DataFrame:
    """Every distinct input row with a ``reason``: ``invalid_label``,
    ``conflicting_duplicate`` or NULL (clean).

    The rows are shuffled once, by key: repeats are removed and the valid rows of a
    key counted within that partitioning. Rows without a key never conflict. Large tables
    are dealt to as many tasks as it takes for each to work in memory. ``dealt_by`` names a column that follows from
    the key; the result is then partitioned by it.
    """
    by = dealt_by or spec.key
    tasks = math.ceil(df.count() / TASK_ROWS)
    by_key = df.repartition(tasks, by) if tasks > df.sparkSession.sparkContext.defaultParallelism else df.repartition(by)
    rows = by_key.distinct()
    valid_rows = F.count(F.when(valid_label(spec), 1)).over(Window.partitionBy(*dict.fromkeys((by, spec.key))))
    out = rows.withColumn("__n_valid", F.when(F.col(spec.key).isNotNull(), valid_rows))
    reason = (
        F.when(~valid_label(spec) | F.col(spec.label).isNull(), F.lit(INVALID_LABEL))
        .when(F.col("__n_valid") > 1, F.lit(CONFLICTING_DUPLICATE))
        .otherwise(F.lit(None).cast("string"))
    )
    return out.select(*[F.col(c) for c in df.columns], reason.alias("reason"))


