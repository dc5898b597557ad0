import math
import random

import pytest
from pyspark.sql import functions as F

from spark_tabular.functions.stats import approx_medians, exact_medians
from spark_tabular.operators import features as FT
from spark_tabular.operators import models as MD
from spark_tabular.plans import modeling
from tests.helpers import assert_same, duck


def test_exact_medians_match_python(spark):
    rnd = random.Random(7)
    vals = [rnd.choice([None, rnd.randint(0, 50), rnd.random() * 100]) for _ in range(3001)]
    even = [float(v) for v in range(10)]
    rows = [(None if v is None else float(v), even[i % 10] if i < 10 else None) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = exact_medians(df, ["a", "b"], ranges=7)
    assert got == exact_medians(df, ["a", "b"])
    a = sorted(float(v) for v in vals if v is not None)
    m = len(a)
    expect = (a[(m - 1) // 2] + a[m // 2]) / 2
    assert got["a"] == pytest.approx(expect, abs=0)
    assert got["b"] == 4.5


def test_median_of_all_null_column_is_none(spark):
    df = spark.createDataFrame([(None,), (None,)], "a double")
    assert exact_medians(df, ["a"]) == {"a": None}


def test_approx_median_within_rank_bound(spark):
    rnd = random.Random(3)
    vals = [rnd.gauss(0, 1) for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in vals], "a double")
    got = approx_medians(df, ["a"])["a"]
    s = sorted(vals)
    m = len(s)
    lo, hi = s[max(1, math.floor(0.499 * m)) - 1], s[min(m, math.ceil(0.501 * m)) - 1]
    assert lo <= got <= hi


def _frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_small_imputation_fixture(spark):
    df = _frame(spark, [("a", 0, 20.0, "Bus"), ("b", 1, None, "Metro"), ("c", 0, 22.5, None)],
                "trip_id string, delayed int, temperature_C double, transport_type string")
    p = FT.fit_preprocessing(df, ["temperature_C", "transport_type"])
    assert p.medians["temperature_C"] == 21.25
    assert p.vocab["transport_type"] == ["Bus", "Metro", "unknown"]
    out = p.columns(df).collect()
    assert all(v is not None for r in out for v in r)


def test_perfect_separator_and_k_best(spark):
    rows = [("a", 0, 20.0, 30, "Bus"), ("b", 1, 21.0, 45, "Metro"), ("c", 0, 22.0, 60, "Bus"), ("d", 1, 23.0, 80, "Tram")]
    df = _frame(spark, rows, "trip_id string, delayed int, temperature_C double, traffic_congestion_index long, "
                             "transport_type string")
    p = FT.fit_preprocessing(df, ["temperature_C", "traffic_congestion_index", "transport_type"])
    enc = MD.training_frame(p, df, "delayed")
    stats = FT.column_stats(enc, p, "delayed")
    f = dict(zip(stats.names, stats.f_score))
    assert f["transport_type_Bus"] == math.inf
    kept = FT.select_k_best(stats, 2)
    names = [stats.names[i] for i, _ in kept]
    assert len(names) == 2 and "transport_type_Bus" in names


def test_unseen_category_encodes_to_zeros(spark):
    train = _frame(spark, [("a", 0, "Bus"), ("b", 1, "Metro")], "trip_id string, delayed int, transport_type string")
    hold = _frame(spark, [("c", 0, "Ferry"), ("d", 1, "Bus")], "trip_id string, delayed int, transport_type string")
    p = FT.fit_preprocessing(train, ["transport_type"])
    enc = {r["trip_id"]: r[FT.ENCODED].toArray().tolist() for r in p.encode(hold).collect()}
    assert enc["c"] == [0.0, 0.0]
    assert enc["d"] == [1.0, 0.0]
    long = FT.long_form(p, hold, "trip_id").collect()
    assert [r["trip_id"] for r in long] == ["d"]


def test_constant_column_is_filtered(spark):
    rows = [("a", 0, 1.0, 5.0), ("b", 1, 1.0, 6.0), ("c", 0, 1.0, 7.0)]
    df = _frame(spark, rows, "trip_id string, delayed int, const double, x double")
    p = FT.fit_preprocessing(df, ["const", "x"])
    stats = FT.column_stats(MD.training_frame(p, df, "delayed"), p, "delayed")
    assert [stats.names[i] for i in stats.non_constant] == ["x"]
    only_const = FT.fit_preprocessing(df, ["const"])
    st = FT.column_stats(MD.training_frame(only_const, df, "delayed"), only_const, "delayed")
    with pytest.raises(ValueError):
        FT.select_k_best(st, None)


@pytest.mark.parametrize(
    "job,sql",
    [
        (modeling.impute_median, modeling.IMPUTE_MEDIAN_SQL),
        (modeling.standard_scale, modeling.STANDARD_SCALE_SQL),
        (modeling.impute_constant, modeling.IMPUTE_CONSTANT_SQL),
        (modeling.balanced_weights, modeling.BALANCED_WEIGHTS_SQL),
        (modeling.one_hot, modeling.ONE_HOT_SQL),
    ],
    ids=["impute_median", "standard_scale", "impute_constant", "balanced_weights", "one_hot"],
)
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, sf):
    from tests.conftest import sf_dir

    d = sf_dir(sf)
    assert_same(job(spark, d), duck(d), sql, tol=1e-9)


def test_preprocess_long_form_laws(spark, sf001):
    df = modeling.preprocess(spark, sf001)
    assert df.filter(F.col("value").isNull() | F.isnan("value") | (F.col("value") == 0)).count() == 0
    pairs = df.select("feature_name", "position").distinct()
    assert pairs.count() == pairs.select("position").distinct().count() == pairs.select("feature_name").distinct().count()


def test_statistics_ignore_holdout_rows(spark, sf0001, tmp_path):
    """Other values in the holdout rows change no fitted statistic."""
    from spark_tabular.plans.prepared import prepared_from_dir

    held = prepared_from_dir(spark, sf0001).filter("part = 'holdout'").select("trip_id", F.lit(True).alias("held"))
    trips = spark.read.parquet(f"{sf0001}/transit_trips.parquet").join(held, "trip_id", "left")
    changed = trips.withColumns({
        "temperature_C": F.when(F.col("held"), F.lit(77.0)).otherwise(F.col("temperature_C")),
        "season": F.when(F.col("held"), F.lit("monsoon")).otherwise(F.col("season")),
    })
    changed.drop("held").write.parquet(str(tmp_path / "transit_trips.parquet"))
    for job in (modeling.anova_f, modeling.select_k_best):
        # The order of rows may change the last digits of sums.
        before, after = ({r["feature_name"]: r for r in job(spark, d).collect()} for d in (sf0001, str(tmp_path)))
        assert before.keys() == after.keys()
        assert all(after[name]["position"] == r["position"] and after[name]["f_score"] == pytest.approx(r["f_score"], rel=1e-9) for name, r in before.items())
    assert modeling.one_hot(spark, str(tmp_path)).filter("feature_name = 'season_monsoon'").isEmpty()


def test_column_statistics_match_numpy(spark, sf0001):
    """F of every column of the dense encoded matrix, by its definition."""
    from spark_tabular.plans.prepared import prepared_from_dir

    train = prepared_from_dir(spark, sf0001).filter("part = 'train'").select("trip_id", "delayed").toPandas().set_index("trip_id")["delayed"]
    cells = modeling.preprocess(spark, sf0001).toPandas()
    dense = cells.pivot(index="trip_id", columns="position", values="value").reindex(train.index).fillna(0.0)
    x, y = dense.to_numpy(), train.to_numpy()
    between = sum((y == c).sum() * (x[y == c].mean(0) - x.mean(0)) ** 2 for c in (0, 1))
    within = sum((y == c).sum() * x[y == c].var(0) for c in (0, 1)) / (len(y) - 2)
    varying = {int(p): between[i] / within[i] for i, p in enumerate(dense.columns) if x[:, i].min() < x[:, i].max()}
    found = {r["position"]: r["f_score"] for r in modeling.anova_f(spark, sf0001).collect()}
    assert found.keys() == varying.keys() == {r["position"] for r in modeling.variance_filter(spark, sf0001).collect()}
    assert all(found[p] == pytest.approx(f, rel=1e-6, abs=1e-9) for p, f in varying.items())

    ranked = sorted(found, key=lambda p: (-found[p], -p))
    best = {r["rank"]: r for r in modeling.select_k_best(spark, sf0001).collect()}
    assert [best[r]["position"] for r in range(1, 11)] == ranked[:10]
    assert {r["rank"]: r["position"] for r in modeling.select_k_best(spark, sf0001, "all").collect()} == dict(enumerate(ranked, 1))
    lineage = sorted(modeling.feature_lineage(spark, sf0001).collect(), key=lambda r: r["position"])
    names = {r["position"]: r["feature_name"] for r in best.values()}
    assert [r["feature_name"] for r in lineage] == [names[p] for p in sorted(names)]
    assert all(r["feature_name"].startswith(r["source_column"]) for r in lineage)


def test_vocabulary_of_many_values(spark):
    """Rare and common values, NULL, and values unseen in training."""
    from spark_tabular.operators import vocabulary as V

    train = spark.range(6000).select(
        F.col("id").cast("string").alias("k"), (F.col("id") % 2).alias("y"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("v"), "id")).alias("a"), F.lit("x").alias("b")
    )
    vocabulary = V.fit_vocabulary(train, ["b", "a"], "none", "y").persist()
    rows = sorted(vocabulary.collect(), key=lambda r: r["position"])
    assert [r["position"] for r in rows] == list(range(4002))
    assert [(r["source_column"], r["value"]) for r in rows] == [("b", "x"), *(("a", v) for v in sorted(["none", *(f"v{i}" for i in range(6000) if i % 3)]))]
    other = spark.createDataFrame([("p", "v1", "x"), ("q", None, "new"), ("r", "v0", None)], "k string, a string, b string")
    found = V.indicators(other, "k", ["b", "a"], "none", vocabulary, 6000).collect()
    assert sorted((r["k"], r["source_column"], r["value"]) for r in found) == [("p", "a", "v1"), ("p", "b", "x"), ("q", "a", "none")]


def test_summary_roles(spark, sf001):
    rows = {r["column_name"]: r for r in modeling.preprocessing_summary(spark, sf001).collect()}
    assert rows["trip_id"]["role"] == "dropped" and rows["delayed"]["role"] == "dropped"
    assert rows["actual_arrival_delay_min"]["role"] == "dropped" and rows["date"]["role"] == "dropped"
    assert rows["temperature_C"]["steps"] == ["median_impute", "standard_scale"]
    assert rows["holiday"]["role"] == "numeric"
    assert rows["season"]["fill_value"] == "unknown" and rows["season"]["n_categories"] >= 4
    assert float(rows["temperature_C"]["fill_value"]) == float(repr(float(rows["temperature_C"]["fill_value"])))


def test_approx_median_impute_within_rank_bound(spark, sf001):
    f = modeling.fitted_default(spark, sf001)
    got = {r["column_name"]: r["fill_value"] for r in modeling.approx_median_impute(spark, sf001).collect()}
    assert set(got) == set(f.prep.numeric)
    for c in f.prep.numeric:
        vals = sorted(
            r[0] for r in f.train.select(F.expr(f.prep.clean_sql[c]).alias("v")).filter("v IS NOT NULL").collect()
        )
        m = len(vals)
        lo, hi = vals[max(1, math.floor(0.499 * m)) - 1], vals[min(m, math.ceil(0.501 * m)) - 1]
        assert lo <= got[c] <= hi, c
        assert lo <= f.prep.medians[c] <= hi, c
