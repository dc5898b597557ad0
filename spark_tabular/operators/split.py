"""Exact, reproducible stratified holdout split and cross-validation folds.

Within each class, rows are ordered by the lower-case hex MD5 of ``'<seed>:' || key``,
then by the key. The holdout takes the first ``quota`` rows of each class, where the
quotas share ``ceil(share * n)`` between the classes by largest remainder. Training
rows get ``fold = (rank among training rows of the class - 1) mod k``.

Ranking a whole class with one window would put each class in a single task. We rank
in two levels instead: rows fall into 65,536 buckets by the first four hex digits of
the hash (bucket order agrees with hash order), a small aggregate counts rows per
(class, bucket), a window over that small table gives each bucket's starting offset,
and a window partitioned by (class, bucket) ranks rows inside their bucket. The
offsets table has at most 131,072 rows, so broadcasting it is bounded by construction.
Membership depends only on the keys, never on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_tabular.spec import TRIPS, TableSpec

BUCKET_HEX_DIGITS = 4
# A row's bucket, and its place among the rows of its class there. Tables that bring both are split without a shuffle.
BUCKET, PLACE = "__bucket", "__place"


def hash_order(spec: TableSpec = TRIPS):
    return F.md5(F.concat(F.lit(f"{spec.seed}:"), F.col(spec.key).cast("string")))


def bucket(spec: TableSpec = TRIPS):
    return F.conv(F.substring(hash_order(spec), 1, BUCKET_HEX_DIGITS), 16, 10).cast("int")


def place(spec: TableSpec = TRIPS, *within: str):
    return F.row_number().over(Window.partitionBy(BUCKET, spec.label, *within).orderBy(hash_order(spec), spec.key))


def class_quotas(counts: dict[int, int], share: float) -> dict[int, int]:
    """Holdout size per class: ceil(share * n) split by largest remainder.

    A leftover row goes to the class with the larger fractional part; on a tie,
    to the larger class, then to class 0."""
    n = sum(counts.values())
    for c, nc in counts.items():
        if nc < 2:
            raise ValueError(f"class {c} has {nc} row(s); at least two are needed to split")
    # ceil(share * n) with the share as an exact decimal fraction.
    num, den = _fraction(share)
    total = -((-num * n) // den)
    quotas = {c: (total * nc) // n for c, nc in counts.items()}
    left = total - sum(quotas.values())
    order = sorted(counts, key=lambda c: (-((total * counts[c]) % n), -counts[c], c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def _fraction(x: float) -> tuple[int, int]:
    from fractions import Fraction

    f = Fraction(str(x))
    return f.numerator, f.denominator


def ranked_within_class(df: DataFrame, spec: TableSpec = TRIPS, partitions: int | None = None) -> tuple[DataFrame, dict[int, int]]:
    """Add ``__rank`` (1-based rank within class in hash order); return class counts.

    ``partitions`` sets how many partitions the result has, without a further shuffle."""
    placed = PLACE in df.columns
    rows = df if placed else df.withColumn(BUCKET, bucket(spec))
    counts = rows.groupBy(spec.label, BUCKET).agg(F.count(F.lit(1)).alias("__cnt"))
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__cnt").over(
                Window.partitionBy(spec.label)
                .orderBy(BUCKET)
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("__cnt")
    dealt = rows.repartition(partitions, spec.label, BUCKET) if partitions else rows
    ranked = (
        dealt.join(F.broadcast(offsets), on=[spec.label, BUCKET], how="inner")
        .withColumn("__rank", F.col("__offset") + (F.col(PLACE) if placed else place(spec)))
        .drop(BUCKET, PLACE, "__offset")
    )
    class_counts = {
        int(r[0]): int(r[1])
        for r in counts.groupBy(spec.label).agg(F.sum("__cnt")).collect()
    }
    return ranked, class_counts


def assign_parts(df: DataFrame, spec: TableSpec = TRIPS, partitions: int | None = None) -> DataFrame:
    """Add ``part`` ('train' or 'holdout') and ``fold`` (NULL on holdout rows), in so many ``partitions`` if given.

    ``df`` must hold one row per key with a 0/1 label."""
    ranked, counts = ranked_within_class(df, spec, partitions)
    if set(counts) != {0, 1}:
        raise ValueError(f"both classes are needed to split; found {sorted(counts)}")
    quotas = class_quotas(counts, spec.holdout_share)
    quota = F.when(F.col(spec.label) == 0, F.lit(quotas[0])).otherwise(F.lit(quotas[1]))
    is_holdout = F.col("__rank") <= quota
    return ranked.select(
        *[c for c in df.columns if c not in (BUCKET, PLACE)],
        F.when(is_holdout, F.lit("holdout")).otherwise(F.lit("train")).alias("part"),
        F.when(is_holdout, F.lit(None).cast("int"))
        .otherwise(((F.col("__rank") - quota - 1) % spec.folds).cast("int"))
        .alias("fold"),
    )


def stratified_split(df: DataFrame, spec: TableSpec = TRIPS) -> DataFrame:
    """(key, label, part) for every row."""
    return assign_parts(df.select(spec.key, spec.label), spec).select(spec.key, spec.label, "part")


def stratified_folds(df: DataFrame, spec: TableSpec = TRIPS) -> DataFrame:
    """(key, label, fold) for the training rows only."""
    return (
        assign_parts(df.select(spec.key, spec.label), spec)
        .filter(F.col("part") == "train")
        .select(spec.key, spec.label, "fold")
    )


def class_balance(parted: DataFrame, spec: TableSpec = TRIPS) -> DataFrame:
    """Count and share per class, for scope 'all' and scope 'train'.

    ``parted`` carries the label and ``part``."""
    both = parted.select(
        F.explode(
            F.when(F.col("part") == "train", F.array(F.lit("all"), F.lit("train"))).otherwise(
                F.array(F.lit("all"))
            )
        ).alias("scope"),
        F.col(spec.label).cast("int").alias(spec.label),
    )
    counts = both.groupBy("scope", spec.label).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy("scope"))
    ).select("scope", spec.label, "n", "share")
