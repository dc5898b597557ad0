"""Column statistics: exact medians by ranked ranges, and approximate medians.

``exact_medians`` counts the rows of each distinct value and takes running totals in two
levels: quantiles cut a column's distinct values into ranges, and only the ranges that hold
the middle ranks are summed value by value. At most two values of each column reach the
driver, and no task holds a whole column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SKETCH_ACCURACY = 10000
RANGES = 1024


def _value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(c, x, n): rows of each distinct non-NULL, non-NaN value of each column, as double."""
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("x")) for c in cols])
    values = df.select(F.explode(pairs).alias("p")).select("p.c", "p.x")
    return values.filter(F.col("x").isNotNull() & ~F.isnan("x")).groupBy("c", "x").agg(F.count("*").alias("n"))


def exact_medians(df: DataFrame, cols: list[str], ranges: int = RANGES) -> dict[str, float | None]:
    """Exact median of each column over its non-NULL values (the mean of the two
    middle values for an even count); None for a column without values."""
    if not cols:
        return {}
    counts = _value_counts(df, cols).persist()
    shares = F.array(*[F.lit(k / ranges) for k in range(1, ranges)])
    cuts = counts.groupBy("c").agg(F.percentile_approx("x", shares).alias("cuts"), F.sum("n").alias("total"))
    range_of = F.size(F.filter("cuts", lambda cut: cut < F.col("x")))
    ranged = counts.join(F.broadcast(cuts), "c").select("c", "x", "n", "total", range_of.alias("r"))

    def holds_middle(before: str, n: str):
        """Whether rank (total + 1) div 2 or total div 2 + 1 is among the ``n`` rows after ``before``."""
        return F.expr(f"{before} < total div 2 + 1 and {before} + {n} >= (total + 1) div 2")

    earlier = Window.partitionBy("c").orderBy("r").rowsBetween(Window.unboundedPreceding, -1)
    middle = ranged.groupBy("c", "r", "total").agg(F.sum("n").alias("rows")).withColumn("start", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    middle = middle.filter(holds_middle("start", "rows")).select("c", "r", "start")
    lower = Window.partitionBy("c", "r").orderBy("x").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.join(F.broadcast(middle), ["c", "r"]).withColumn("before", F.col("start") + F.coalesce(F.sum("n").over(lower), F.lit(0)))
    found = placed.filter(holds_middle("before", "n")).groupBy("c").agg(((F.min("x") + F.max("x")) / 2).alias("median")).collect()
    counts.unpersist()
    return dict.fromkeys(cols) | {r["c"]: r["median"] for r in found}


def approx_medians(df: DataFrame, cols: list[str], accuracy: int = SKETCH_ACCURACY) -> dict[str, float | None]:
    """Median of each column from one quantile-sketch pass; the rank error is at
    most ``n / accuracy``. The value returned is a value of the column."""
    if not cols:
        return {}
    row = df.agg(
        *[F.percentile_approx(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")), 0.5, accuracy).alias(c)
          for c in cols]
    ).collect()[0]
    return {c: (None if row[c] is None else float(row[c])) for c in cols}
