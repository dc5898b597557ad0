"""Preprocessing fitted on training rows: median imputation and standard scaling of
numeric columns, constant imputation and one-hot encoding of categorical columns,
then a constant-column filter and ANOVA-F top-k selection.

Fitting collects only statistics (medians, means, deviations, vocabularies, per-class
moments of the encoded columns); the data never leaves the executors. The fitted
preprocessing is a list of built-in ``pyspark.ml`` stages (``SQLTransformer``,
``StringIndexerModel``, ``OneHotEncoderModel``, ``VectorAssembler``,
``VectorSlicer``), so a model pipeline built on it saves, reloads and scores batch or
streaming input without Python in the row path.

Encoded order: the numeric block (input order), then each categorical column's
indicators ordered by value in code-point order. A numeric column is named as itself,
an indicator ``<column>_<value>``. Values unseen in training encode as all zeros.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.ml import Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
    VectorSlicer,
)
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_tabular.functions.stats import exact_medians
from spark_tabular.functions.text import normalized_token_sql, sql_string
from spark_tabular.operators.prepare import route_by_type
from spark_tabular.spec import TRIPS, TableSpec

ENCODED = "__x"
SELECTED = "features"


def q(name: str) -> str:
    """Backtick-quote an identifier for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def _double_sql(v: float) -> str:
    return f"CAST({sql_string(repr(float(v)))} AS DOUBLE)"


def clean_numeric_sql(df_schema: T.StructType, name: str, spec: TableSpec) -> str:
    """SQL of a numeric input as double: NaN as NULL, the sentinel repair applied."""
    col = f"CAST({q(name)} AS DOUBLE)"
    col = f"nanvl({col}, CAST(NULL AS DOUBLE))"
    if name == spec.repaired_column and spec.sentinel_column in df_schema.names:
        cond = f"{normalized_token_sql(q(spec.sentinel_column))} = {sql_string(spec.sentinel_value)}"
        col = f"CASE WHEN {cond} THEN CAST({spec.repaired_to} AS DOUBLE) ELSE {col} END"
    return col


@dataclass
class Preprocessing:
    """Statistics of a preprocessing fitted on training rows."""

    numeric: list[str]
    categorical: list[str]
    medians: dict[str, float]
    means: dict[str, float]
    stds: dict[str, float]
    vocab: dict[str, list[str]]
    dropped_numeric: list[str]
    clean_sql: dict[str, str]
    spec: TableSpec = TRIPS
    stages: list[Transformer] = field(default_factory=list)

    @property
    def scale(self) -> dict[str, float]:
        return {c: (s if s > 0 else 1.0) for c, s in self.stds.items()}

    @property
    def feature_names(self) -> list[str]:
        names = list(self.numeric)
        for c in self.categorical:
            names += [f"{c}_{v}" for v in self.vocab[c]]
        return names

    @property
    def source_columns(self) -> list[str]:
        src = list(self.numeric)
        for c in self.categorical:
            src += [c] * len(self.vocab[c])
        return src

    @property
    def offsets(self) -> dict[str, int]:
        off, pos = {}, len(self.numeric)
        for c in self.categorical:
            off[c] = pos
            pos += len(self.vocab[c])
        return off

    def statement(self) -> str:
        """SQL of the first stage: cleaned, imputed and scaled numeric columns and
        filled categorical columns."""
        parts = []
        for i, c in enumerate(self.numeric):
            parts.append(
                f"(coalesce({self.clean_sql[c]}, {_double_sql(self.medians[c])}) - {_double_sql(self.means[c])})"
                f" / {_double_sql(self.scale[c])} AS {q(f'__n{i}')}"
            )
        for i, c in enumerate(self.categorical):
            parts.append(f"coalesce(CAST({q(c)} AS STRING), {sql_string(self.spec.unknown)}) AS {q(f'__c{i}')}")
        return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"

    def encode(self, df: DataFrame) -> DataFrame:
        """Apply the fitted stages: adds the encoded vector column ``__x``."""
        for s in self.stages:
            df = s.transform(df)
        return df

    def columns(self, df: DataFrame) -> DataFrame:
        """Cleaned, imputed, scaled numeric values and filled categorical values,
        named as the input columns."""
        out = SQLTransformer(statement=self.statement()).transform(df)
        return out.select(
            *[F.col(f"__n{i}").alias(c) for i, c in enumerate(self.numeric)],
            *[F.col(f"__c{i}").alias(c) for i, c in enumerate(self.categorical)],
        )


def _stage_list(p: Preprocessing, train: DataFrame) -> list[Transformer]:
    stages: list[Transformer] = [SQLTransformer(statement=p.statement())]
    assemble = [f"__n{i}" for i in range(len(p.numeric))]
    if p.categorical:
        # One indexer per column: a multi-column indexer pads shorter label lists.
        indexers = [
            StringIndexerModel.from_labels(p.vocab[c], inputCol=f"__c{i}", outputCol=f"__i{i}", handleInvalid="keep")
            for i, c in enumerate(p.categorical)
        ]
        stages += indexers
        # The indexers' column metadata (labels plus one slot for unseen values) sizes
        # the encoder; dropping that last slot makes unseen values all zeros.
        head = stages[0].transform(train.limit(0))
        for ix in indexers:
            head = ix.transform(head)
        ohe = OneHotEncoder(
            inputCols=[f"__i{i}" for i in range(len(p.categorical))],
            outputCols=[f"__o{i}" for i in range(len(p.categorical))],
            dropLast=True,
        ).fit(head)
        stages.append(ohe)
        assemble += [f"__o{i}" for i in range(len(p.categorical))]
    stages.append(VectorAssembler(inputCols=assemble, outputCol=ENCODED, handleInvalid="error"))
    return stages


def fit_preprocessing(train: DataFrame, features: list[str], spec: TableSpec = TRIPS) -> Preprocessing:
    """Fit imputation, scaling and encoding on ``train`` for the listed feature columns."""
    routed = route_by_type(T.StructType([train.schema[c] for c in features]), spec)
    numeric = [r[0] for r in routed if r[2] == "numeric"]
    categorical = [r[0] for r in routed if r[2] == "categorical"]
    clean_sql = {c: clean_numeric_sql(train.schema, c, spec) for c in numeric}
    cleaned = train.select(
        *[F.expr(clean_sql[c]).alias(c) for c in numeric],
        *[F.coalesce(F.col(c).cast("string"), F.lit(spec.unknown)).alias(c) for c in categorical],
    )
    medians = exact_medians(cleaned, numeric)
    kept = [c for c in numeric if medians.get(c) is not None]
    dropped = [c for c in numeric if c not in kept]
    means: dict[str, float] = {}
    stds: dict[str, float] = {}
    if kept:
        row = cleaned.agg(
            *[F.avg(F.coalesce(F.col(c), F.lit(medians[c]))).alias(f"m{i}") for i, c in enumerate(kept)],
            *[F.stddev_pop(F.coalesce(F.col(c), F.lit(medians[c]))).alias(f"s{i}") for i, c in enumerate(kept)],
        ).collect()[0]
        for i, c in enumerate(kept):
            means[c] = float(row[f"m{i}"])
            s = float(row[f"s{i}"] or 0.0)
            stds[c] = 0.0 if (math.isnan(s) or s < 1e-12 * max(1.0, abs(means[c]))) else s
    vocab: dict[str, list[str]] = {c: [] for c in categorical}
    if categorical:
        pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in categorical])
        for r in cleaned.select(F.explode(pairs).alias("p")).select("p.c", "p.v").distinct().collect():
            vocab[r["c"]].append(r["v"])
        vocab = {c: sorted(v) for c, v in vocab.items()}
    p = Preprocessing(kept, categorical, medians, means, stds, vocab, dropped, clean_sql, spec)
    p.stages = _stage_list(p, train)
    return p


@dataclass
class ColumnStats:
    """Per encoded column, over the rows being fitted: min, max and ANOVA F."""

    names: list[str]
    sources: list[str]
    minimum: list[float]
    maximum: list[float]
    f_score: list[float | None]

    @property
    def non_constant(self) -> list[int]:
        return [i for i in range(len(self.names)) if self.minimum[i] < self.maximum[i]]


def anova_f(n_c: list[float], mean_c: list[float], var_c: list[float]) -> float | None:
    """One-way ANOVA F over classes from counts, means and population variances.

    A zero denominator gives +inf with a positive numerator and None (undefined)
    with a zero one."""
    n = sum(n_c)
    if n <= 2:
        return None
    grand = sum(k * m for k, m in zip(n_c, mean_c)) / n
    between = sum(k * (m - grand) ** 2 for k, m in zip(n_c, mean_c))
    within = sum(k * v for k, v in zip(n_c, var_c)) / (n - 2)
    if within <= 0 or within < 1e-15 * max(1.0, between):
        return math.inf if between > 1e-15 else None
    return between / within


def column_stats(encoded: DataFrame, p: Preprocessing, label: str) -> ColumnStats:
    """Per-class count, mean, variance, min and max of the encoded vector in one
    distributed aggregation (``Summarizer``), then F per column on the driver."""
    summ = Summarizer.metrics("count", "mean", "variance", "min", "max")
    rows = encoded.groupBy(label).agg(summ.summary(F.col(ENCODED)).alias("s")).collect()
    width = len(p.feature_names)
    n_c, means, vars_, mins, maxs = [], [], [], [], []
    for r in rows:
        s = r["s"]
        n = float(s["count"])
        n_c.append(n)
        means.append(s["mean"].toArray().tolist())
        v = s["variance"].toArray().tolist()
        vars_.append([x * (n - 1) / n if n > 1 else 0.0 for x in v])
        mins.append(s["min"].toArray().tolist())
        maxs.append(s["max"].toArray().tolist())
    f = []
    lo, hi = [], []
    for j in range(width):
        f.append(anova_f(n_c, [m[j] for m in means], [v[j] for v in vars_]))
        lo.append(min(m[j] for m in mins))
        hi.append(max(m[j] for m in maxs))
    return ColumnStats(p.feature_names, p.source_columns, lo, hi, f)


def select_k_best(stats: ColumnStats, k: int | str | None,
                  sources: set[str] | None = None) -> list[tuple[int, int]]:
    """(position, rank) of the kept columns in original order.

    Columns are the non-constant ones (of the listed source columns, when given);
    ``k`` None or 'all' keeps every one. Ranking: highest F first, +inf highest,
    undefined F last, ties to the larger position. Every statistic is per column, so
    selecting among a subset's columns equals fitting on that subset alone."""
    cand = stats.non_constant
    if sources is not None:
        cand = [i for i in cand if stats.sources[i] in sources]
    if not cand:
        raise ValueError("no non-constant encoded column is left to fit on")

    def key(i: int):
        f = stats.f_score[i]
        return (0 if f is not None else 1, -(f if f is not None else 0.0), -i)

    ranked = sorted(cand, key=key)
    ranks = {i: r + 1 for r, i in enumerate(ranked)}
    if k is None or k == "all" or int(k) >= len(cand):
        keep = cand
    else:
        keep = sorted(ranked[: int(k)])
    return [(i, ranks[i]) for i in keep]


def slicer(indices: list[int]) -> VectorSlicer:
    return VectorSlicer(inputCol=ENCODED, outputCol=SELECTED, indices=[int(i) for i in indices])


def long_form(p: Preprocessing, df: DataFrame, key: str, numeric: bool = True, categorical: bool = True) -> DataFrame:
    """One row per (row key, encoded column) with a non-zero value:
    key, feature_name, position, value, source_column."""
    base = p.stages[0].transform(df)
    for ix in p.stages[1:1 + len(p.categorical)]:
        base = ix.transform(base)
    entries = []
    if numeric:
        for i, c in enumerate(p.numeric):
            entries.append(
                F.struct(F.lit(c).alias("feature_name"), F.lit(i).alias("position"),
                         F.col(f"__n{i}").alias("value"), F.lit(c).alias("source_column"))
            )
    if categorical:
        off = p.offsets
        for i, c in enumerate(p.categorical):
            idx = F.col(f"__i{i}").cast("int")
            known = idx < F.lit(len(p.vocab[c]))
            entries.append(
                F.struct(
                    F.concat(F.lit(f"{c}_"), F.col(f"__c{i}")).alias("feature_name"),
                    F.when(known, F.lit(off[c]) + idx).alias("position"),
                    F.when(known, F.lit(1.0)).otherwise(F.lit(0.0)).alias("value"),
                    F.lit(c).alias("source_column"),
                )
            )
    out = base.select(F.col(key), F.explode(F.array(*entries)).alias("e")).select(key, "e.*")
    return out.filter(F.col("value") != 0.0)
