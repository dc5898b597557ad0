"""Jobs that fit the default preprocessing and single models on the training trips of
the prepared table and report statistics, encodings or holdout scores."""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.functions.stats import approx_medians
from spark_tabular.operators import features as FT
from spark_tabular.operators import grown_trees as GT
from spark_tabular.operators import models as MD
from spark_tabular.operators import search as S
from spark_tabular.operators import vocabulary as V
from spark_tabular.operators.prepare import route_by_type as route
from spark_tabular.plans.prepared import prepared_from_dir, source_key
from spark_tabular.session import scratch_path
from spark_tabular.sources.readers import TRIP_SCHEMA, read_table, table_path
from spark_tabular.spec import TRIPS

KEY, LABEL = TRIPS.key, TRIPS.label
DEFAULT_K = 10


@dataclass
class Fitted:
    prepared: DataFrame
    train: DataFrame
    holdout: DataFrame
    prep: FT.Preprocessing
    encoded: DataFrame
    stats: FT.ColumnStats
    counts: dict[int, int]


@dataclass
class Encoding:
    """Statistics of the numeric features; the values of the others stay in a table."""

    prepared: DataFrame
    train: DataFrame
    numeric: FT.Preprocessing
    categorical: list[str]


_LOCK = threading.RLock()
_FITTED: dict[tuple, object] = {}
T = TypeVar("T")


def _once(spark: SparkSession, data_dir: str, name: str, fit: Callable[[], T]) -> T:
    """What ``fit`` returns, kept for the session until the trips are written anew."""
    key = (name, source_key(spark, table_path(data_dir, "transit_trips")))
    with _LOCK:
        if key not in _FITTED:
            _FITTED[key] = fit()
        return _FITTED[key]


def feature_list(prepared: DataFrame) -> list[str]:
    return [c for c in prepared.columns if c not in TRIPS.dropped and c not in ("part", "fold")]


def fitted_default(spark: SparkSession, data_dir: str) -> Fitted:
    """Preprocessing and encoded-column statistics fitted on all training trips, for models."""

    def fit() -> Fitted:
        prepared = prepared_from_dir(spark, data_dir)
        train = prepared.filter(F.col("part") == "train")
        holdout = prepared.filter(F.col("part") == "holdout")
        prep = FT.fit_preprocessing(train, feature_list(prepared))
        counts = MD.class_counts(train, LABEL)
        # Encoded anew in each pass: encoded trips take many times the room of prepared ones, which are spread evenly.
        encoded = MD.training_frame(prep, train, LABEL, counts).select(KEY, LABEL, FT.ENCODED, MD.LABEL, MD.WEIGHT)
        return Fitted(prepared, train, holdout, prep, encoded, FT.column_stats(encoded, prep, LABEL), counts)

    return _once(spark, data_dir, "default", fit)


def spread_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded training trips spread over every core and kept, for trees that pass over single rows many times."""
    f = fitted_default(spark, data_dir)
    parts = max(S.partitions_for(f.counts[0] + f.counts[1]), spark.sparkContext.defaultParallelism)
    return _once(spark, data_dir, "spread", lambda: f.encoded.repartition(parts).persist())


def categorical_features(prepared: DataFrame) -> list[str]:
    return [r[0] for r in route(prepared.select(*feature_list(prepared)).schema) if r[2] == "categorical"]


def fitted_encoding(spark: SparkSession, data_dir: str) -> Encoding:
    """Medians, means and deviations of the numeric features of all training trips."""

    def fit() -> Encoding:
        prepared = prepared_from_dir(spark, data_dir)
        train, categorical = prepared.filter(F.col("part") == "train"), categorical_features(prepared)
        return Encoding(prepared, train, FT.fit_preprocessing(train, [c for c in feature_list(prepared) if c not in categorical]), categorical)

    return _once(spark, data_dir, "encoding", fit)


def fitted_vocabulary(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[int, int]]:
    """The values of the categorical features on training trips, and the number of these trips by class."""

    def fit() -> tuple[DataFrame, dict[int, int]]:
        prepared = prepared_from_dir(spark, data_dir)
        train = prepared.filter(F.col("part") == "train")
        return V.fit_vocabulary(train, categorical_features(prepared), TRIPS.unknown, LABEL), MD.class_counts(train, LABEL)

    return _once(spark, data_dir, "vocabulary", fit)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    f = fitted_encoding(spark, data_dir)
    p = f.numeric
    cols = [
        F.coalesce(F.expr(p.clean_sql[c]), F.lit(p.medians[c])).alias(c) for c in p.numeric
    ]
    return f.prepared.select(KEY, *cols)


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill values of the numeric features from one pass over the training trips."""
    train = prepared_from_dir(spark, data_dir).filter(F.col("part") == "train")
    numeric = [r[0] for r in route(train.select(*feature_list(train)).schema) if r[2] == "numeric"]
    cleaned = train.select(*[F.expr(FT.clean_numeric_sql(train.schema, c, TRIPS)).alias(c) for c in numeric])
    med = approx_medians(cleaned, numeric)
    rows = [(c, v) for c, v in med.items() if v is not None]
    return spark.createDataFrame(rows, "column_name string, fill_value double")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    f = fitted_encoding(spark, data_dir)
    out = f.numeric.stages[0].transform(f.prepared)
    return out.select(KEY, *[F.col(f"__n{i}").alias(c) for i, c in enumerate(f.numeric.numeric)])


def impute_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = prepared_from_dir(spark, data_dir)
    return prepared.select(KEY, *[F.coalesce(F.col(c), F.lit(TRIPS.unknown)).alias(c) for c in categorical_features(prepared)])


def _indicator_name() -> Column:
    return F.concat_ws("_", "source_column", "value")


def _indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    vocabulary, counts = fitted_vocabulary(spark, data_dir)
    prepared = prepared_from_dir(spark, data_dir)
    found = V.indicators(prepared, KEY, categorical_features(prepared), TRIPS.unknown, vocabulary, counts[0] + counts[1])
    return found.withColumn("feature_name", _indicator_name())


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indicators that are 1 for each trip; values unseen in training have none."""
    return _indicators(spark, data_dir).select(KEY, "source_column", "feature_name")


def preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every encoded value that isn't 0: scaled numeric features, then indicators."""
    f = fitted_encoding(spark, data_dir)
    first = len(f.numeric.numeric)
    numeric = FT.long_form(f.numeric, f.prepared, KEY, categorical=False).select(KEY, "feature_name", "position", "value")
    ones = _indicators(spark, data_dir).select(KEY, "feature_name", (F.col("position") + first).alias("position"), F.lit(1.0).alias("value"))
    return numeric.unionByName(ones)


def varying_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded columns that differ among training trips: feature_name, source_column, position and f_score."""

    def fit() -> DataFrame:
        f = fitted_encoding(spark, data_dir)
        vocabulary, counts = fitted_vocabulary(spark, data_dir)
        names = f.numeric.numeric
        stats = FT.column_stats(f.numeric.encode(f.train), f.numeric, LABEL)
        schema = "feature_name string, source_column string, position int, f_score double"
        numeric = spark.createDataFrame([(names[i], names[i], i, stats.f_score[i]) for i in stats.non_constant], schema)
        varying = vocabulary.filter(F.col("n0") + F.col("n1") < counts[0] + counts[1])
        indicators = varying.select(
            _indicator_name().alias("feature_name"), "source_column", (F.col("position") + len(names)).alias("position"),
            V.indicator_f(counts).alias("f_score"),
        )
        columns = numeric.unionByName(indicators)
        if columns.isEmpty():
            raise ValueError("every encoded column is constant on the training rows")
        return columns

    return _once(spark, data_dir, "varying", fit)


def variance_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return varying_columns(spark, data_dir).select("feature_name", "position")


def anova_f(spark: SparkSession, data_dir: str) -> DataFrame:
    return varying_columns(spark, data_dir).select("feature_name", "position", "f_score")


def _best_columns(spark: SparkSession, data_dir: str, k: int | str) -> DataFrame:
    """The ``k`` varying columns of highest F with their ``rank``; an undefined F is last, equal ones go by position."""
    columns = varying_columns(spark, data_dir)
    order = [F.col("f_score").desc_nulls_last(), F.col("position").desc()]
    best = columns if k == "all" else columns.orderBy(*order).limit(int(k))
    return V.numbered(best, order, "rank").withColumn("rank", F.col("rank") + 1)


def select_k_best(spark: SparkSession, data_dir: str, k: int | str = DEFAULT_K) -> DataFrame:
    return _best_columns(spark, data_dir, k).select("feature_name", "position", "f_score", "rank")


def feature_lineage(spark: SparkSession, data_dir: str, k: int | str = DEFAULT_K) -> DataFrame:
    """The selected columns in encoded order, each with the raw feature it comes from."""
    kept = _best_columns(spark, data_dir, k).select("feature_name", "source_column", F.col("position").alias("encoded"))
    return V.numbered(kept, [F.col("encoded")], "position").drop("encoded")


def preprocessing_summary_rows(prep: FT.Preprocessing, raw_columns: list[str]) -> list[tuple]:
    rows = []
    for c in raw_columns:
        if c in prep.numeric:
            rows.append((c, "numeric", ["median_impute", "standard_scale"], repr(float(prep.medians[c])), None))
        elif c in prep.categorical:
            rows.append((c, "categorical", ["constant_impute", "one_hot"], prep.spec.unknown, len(prep.vocab[c])))
        else:
            rows.append((c, "dropped", [], None, None))
    return rows


def preprocessing_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per raw column: role, steps and what was learned; written as JSON next to the
    saved default pipeline."""
    from spark_tabular.session import scratch_path
    from spark_tabular.sources.writers import write_json_lines

    f = fitted_default(spark, data_dir)
    rows = preprocessing_summary_rows(f.prep, TRIP_SCHEMA.names)
    summary = spark.createDataFrame(
        rows, "column_name string, role string, steps array<string>, fill_value string, n_categories int"
    )
    base = out_dir or scratch_path(spark, "default-model")
    fit_family(spark, data_dir, "LogisticRegression", {"C": "1.0"}).pipeline.write().save(f"{base}/model")
    return write_json_lines(summary, f"{base}/preprocessing_summary")


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    train = prepared_from_dir(spark, data_dir).filter(F.col("part") == "train")
    return train.select(KEY, LABEL, MD.balanced_weight_expr(MD.class_counts(train, LABEL), LABEL).alias("weight"))


def fit_family(spark: SparkSession, data_dir: str, family: str, params: dict[str, str],
               k: int | str | None = DEFAULT_K) -> MD.FittedModel:
    """One family fitted on all training trips after the default preprocessing,
    constant-column filter and top-k selection."""
    f = fitted_default(spark, data_dir)
    selected = [i for i, _ in FT.select_k_best(f.stats, k)]
    encoded = spread_rows(spark, data_dir) if family in MD.TREES else f.encoded
    return MD.fit_model(f.prep, selected, family, params, f.train, LABEL, f.counts, encoded=encoded)


def holdout_scores(spark: SparkSession, data_dir: str, family: str, params: dict[str, str],
                   k: int | str | None = DEFAULT_K) -> DataFrame:
    if family in MD.BASELINES:  # these need class counts only
        prepared = prepared_from_dir(spark, data_dir)
        counts = MD.class_counts(prepared.filter(F.col("part") == "train"), LABEL)
        baseline = PipelineModel([MD.baseline_stage(family, counts)])
        return MD.score(baseline, prepared.filter(F.col("part") == "holdout"), [KEY, LABEL])
    f = fitted_default(spark, data_dir)
    fm = fit_family(spark, data_dir, family, params, k)
    return MD.score(fm.pipeline, f.holdout, [KEY, LABEL])


def baseline_most_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_scores(spark, data_dir, MD.MOST_FREQUENT, {"strategy": "most_frequent"})


def baseline_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_scores(spark, data_dir, MD.STRATIFIED, {"strategy": "stratified"})


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of balanced L2 logistic regression (C = 1) on the ten selected
    columns, plus the intercept."""
    f = fitted_default(spark, data_dir)
    fm = fit_family(spark, data_dir, MD.LOGISTIC, {"C": "1.0"})
    coef = fm.model.coefficients.toArray()
    rows = [(f.stats.names[i], float(c)) for i, c in zip(fm.selected, coef)]
    rows.append(("(intercept)", float(fm.model.intercept)))
    return spark.createDataFrame(rows, "feature_name string, coefficient double")


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_scores(spark, data_dir, MD.TREE, {"max_depth": "8"})


def grown_forest(spark: SparkSession, data_dir: str, k: int | str | None = DEFAULT_K) -> tuple[GT.Ensemble, list[int]]:
    """100 class-balanced trees of depth 8 on bootstrap samples of all training trips, and the columns they were given."""

    def fit() -> tuple[GT.Ensemble, list[int]]:
        f = fitted_default(spark, data_dir)
        selected = [i for i, _ in FT.select_k_best(f.stats, k)]
        n = f.counts[0] + f.counts[1]
        weights = tuple(n / (2 * f.counts[c]) if f.counts[c] else 0.0 for c in (0, 1))
        rows = FT.slicer(selected).transform(f.encoded)
        return GT.forest(rows, FT.SELECTED, MD.LABEL, weights, len(selected), trees=100, max_depth=8), selected

    return _once(spark, data_dir, f"forest {k}", fit)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return grown_scores(spark, data_dir, lambda train, width: grown_forest(spark, data_dir)[0])


def grown_scores(spark: SparkSession, data_dir: str, fit: Callable[[DataFrame, int], GT.Ensemble],
                 k: int | str | None = DEFAULT_K) -> DataFrame:
    """Holdout scores of an ensemble that ``fit`` grows from the selected columns of all training trips."""
    f = fitted_default(spark, data_dir)
    selected = [i for i, _ in FT.select_k_best(f.stats, k)]
    pick = FT.slicer(selected)
    model = fit(pick.transform(f.encoded), len(selected))
    holdout = pick.transform(f.prep.encode(f.holdout))
    scored = holdout.select(KEY, LABEL, model.score(holdout, FT.SELECTED).alias("score"))
    return scored.select(KEY, LABEL, (F.col("score") > 0.5).cast("int").alias("predicted"), "score")


def extra_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 class-balanced trees of depth 8, each on all training trips, with cuts drawn at random in every node."""
    return grown_scores(
        spark, data_dir, lambda train, width: GT.randomise(train, FT.SELECTED, MD.LABEL, MD.WEIGHT, width, trees=100, max_depth=8)
    )


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 rounds of depth-3 trees on log-loss, from the training log-odds, with a Newton step in every leaf."""
    limits = GT.Growth(rounds=100, rate=0.1, max_depth=3)
    return grown_scores(spark, data_dir, lambda train, width: GT.boost(train, FT.SELECTED, MD.LABEL, width, limits))


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 rounds of boosted depth-3 trees on log-loss, starting from a first tree of full weight."""
    return _mean_boosted(spark, data_dir, rounds=100, rate=0.1, max_depth=3)


def _mean_boosted(spark: SparkSession, data_dir: str, rounds: int, rate: float, max_depth: int) -> DataFrame:
    """Holdout scores of boosted trees whose leaves hold mean gradients, over columns cut into 32 even bins."""
    limits = GT.Growth(rounds=rounds, rate=rate, max_depth=max_depth, mean=True, even_bins=32)
    return grown_scores(spark, data_dir, lambda train, width: GT.boost(train, FT.SELECTED, MD.LABEL, width, limits))


# At most 31 leaves, whichever split gains most first; no leaf has less than 20 trips.
LEAF_WISE = GT.Growth(rounds=100, rate=0.1, max_depth=30, max_leaves=31, min_rows=20, newton=True)


def hist_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 rounds of trees limited in leaves instead of depth, over columns binned into at most 255 bins."""
    return grown_scores(spark, data_dir, lambda train, width: GT.boost(train, FT.SELECTED, MD.LABEL, width, LEAF_WISE))


def _grid_setting(spark: SparkSession, data_dir: str, family: str, **chosen: str) -> dict[str, str]:
    """A setting of an optional family, which must be among those that the model grid offers."""
    rows = read_table(spark, data_dir, "model_grid").filter(F.col("family") == family).collect()
    offered = {r["param_name"]: list(r["param_values"]) for r in rows}
    missing = {k: v for k, v in chosen.items() if v not in offered.get(k, [])}
    if missing:
        raise ValueError(f"model_grid does not offer {missing} for {family}; it has {offered}")
    return chosen


def boost_depth_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    family = MD.BOOST_DEPTH_RATE
    chosen = _grid_setting(spark, data_dir, family, depth="6", learning_rate="0.1")
    return _mean_boosted(spark, data_dir, rounds=100, rate=float(chosen["learning_rate"]), max_depth=int(chosen["depth"]))


def boost_rounds_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    family = MD.BOOST_ROUNDS_DEPTH
    chosen = _grid_setting(spark, data_dir, family, n_estimators="100", max_depth="3")
    return _mean_boosted(spark, data_dir, rounds=int(chosen["n_estimators"]), rate=0.1, max_depth=int(chosen["max_depth"]))


def boost_rounds_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """An approximation: a depth that gives room for as many leaves stands in for the limit of leaves."""
    family = MD.BOOST_ROUNDS_LEAVES
    chosen = _grid_setting(spark, data_dir, family, n_estimators="100", num_leaves="31")
    return _mean_boosted(spark, data_dir, rounds=int(chosen["n_estimators"]), rate=0.1, max_depth=MD.leaves_to_depth(int(chosen["num_leaves"])))


def save_default_pipeline(spark: SparkSession, data_dir: str, folder: str | None = None) -> str:
    """Fit the default pipeline on all training trips and save it, preprocessing included; returns its folder."""
    folder = folder or scratch_path(spark, "default-pipeline")
    fit_family(spark, data_dir, "LogisticRegression", {"C": "1.0"}).pipeline.write().save(folder)
    return folder


def fit_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default unit: preprocessing, constant filter, top-10 selection and
    unweighted logistic regression (C = 1), scored on the holdout."""
    return holdout_scores(spark, data_dir, "LogisticRegression", {"C": "1.0"})


# Importances listed per fitted forest.
TOP_IMPORTANCES = 20


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top twenty encoded columns by mean impurity decrease in the random forest."""
    names = fitted_default(spark, data_dir).stats.names
    model, selected = grown_forest(spark, data_dir)
    shares = model.importances(len(selected))
    named = sorted(((names[i], float(v)) for i, v in zip(selected, shares, strict=True)), key=lambda t: (-t[1], t[0]))
    rows = [(r + 1, n, v) for r, (n, v) in enumerate(named[:TOP_IMPORTANCES])]
    ranked = spark.createDataFrame(rows, "rank int, feature_name string, importance double")
    path = scratch_path(spark, "feature-importance")
    ranked.write.parquet(path)
    return spark.read.parquet(path)


def baseline_vs_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does class-balanced logistic regression beat the majority baseline on the
    stratified holdout? Two rows, best holdout roc_auc first."""
    from spark_tabular.functions import metrics as M

    parts = []
    for name, family, params in (
        (MD.MOST_FREQUENT, MD.MOST_FREQUENT, {"strategy": "most_frequent"}),
        (MD.LOGISTIC, MD.LOGISTIC, {"C": "1.0"}),
    ):
        parts.append(holdout_scores(spark, data_dir, family, params).withColumn("model_name", F.lit(name)))
    scored = parts[0].unionByName(parts[1])
    ev = M.evaluate(scored, ["model_name"], LABEL, "predicted", "score")
    return ev.select(
        "model_name", "n", "accuracy", "balanced_accuracy", "precision", "recall", "f1", "f1_macro", "roc_auc"
    ).orderBy(F.col("roc_auc").desc_nulls_last(), "model_name")


# Reference SQL (DuckDB dialect) for the preprocessing jobs above.
def _prepared_sql() -> str:
    from spark_tabular.plans.trips import PREPARE_EXPERIMENT_SQL

    return PREPARE_EXPERIMENT_SQL


_NUMERIC = ("temperature_C", "humidity_percent", "wind_speed_kmh", "precipitation_mm", "event_attendance_est",
            "traffic_congestion_index", "holiday", "peak_hour", "weekday")
_CATEGORICAL = ("transport_type", "route_id", "origin_station", "destination_station", "weather_condition",
                "event_type", "season")

IMPUTE_MEDIAN_SQL = f"""
WITH p AS ({_prepared_sql()}),
m AS (SELECT {', '.join(f'median(CAST({c} AS DOUBLE)) AS {c}' for c in _NUMERIC)} FROM p WHERE part = 'train')
SELECT p.trip_id, {', '.join(f'coalesce(CAST(p.{c} AS DOUBLE), m.{c}) AS {c}' for c in _NUMERIC)}
FROM p CROSS JOIN m
"""

STANDARD_SCALE_SQL = f"""
WITH i AS ({IMPUTE_MEDIAN_SQL}),
p AS (SELECT trip_id, part FROM ({_prepared_sql()}) x),
s AS (SELECT {', '.join(f'avg(i.{c}) AS m_{c}, stddev_pop(i.{c}) AS s_{c}' for c in _NUMERIC)}
      FROM i JOIN p USING (trip_id) WHERE p.part = 'train')
SELECT i.trip_id, {', '.join(f'(i.{c} - m_{c}) / CASE WHEN s_{c} = 0 THEN 1 ELSE s_{c} END AS {c}' for c in _NUMERIC)}
FROM i CROSS JOIN s
"""

IMPUTE_CONSTANT_SQL = f"""
SELECT trip_id, {', '.join(f"coalesce({c}, 'unknown') AS {c}" for c in _CATEGORICAL)}
FROM ({_prepared_sql()}) p
"""

BALANCED_WEIGHTS_SQL = f"""
WITH t AS (SELECT trip_id, delayed FROM ({_prepared_sql()}) p WHERE part = 'train')
SELECT trip_id, delayed, count(*) OVER () / (2.0 * count(*) OVER (PARTITION BY delayed)) AS weight FROM t
"""

ONE_HOT_SQL = f"""
WITH p AS ({_prepared_sql()}),
l AS ({' UNION ALL '.join(f"SELECT trip_id, part, '{c}' AS source_column, coalesce({c}, 'unknown') AS v FROM p" for c in _CATEGORICAL)}),
vocab AS (SELECT DISTINCT source_column, v FROM l WHERE part = 'train')
SELECT l.trip_id, l.source_column, l.source_column || '_' || l.v AS feature_name
FROM l JOIN vocab USING (source_column, v)
"""
