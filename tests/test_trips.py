import pytest

from spark_tabular.operators import quality
from spark_tabular.plans import trips as T
from tests.conftest import sf_dir
from tests.helpers import assert_same, duck

CASES = [
    (T.quarantine_invalid_trips, T.QUARANTINE_INVALID_TRIPS_SQL),
    (T.delay_share_by_route, T.DELAY_SHARE_BY_ROUTE_SQL),
    (T.repair_sentinel, T.REPAIR_SENTINEL_SQL),
    (T.prepare_features, T.PREPARE_FEATURES_SQL),
    (T.prepare_experiment, T.PREPARE_EXPERIMENT_SQL),
    (T.stratified_split, T.STRATIFIED_SPLIT_SQL),
    (T.stratified_folds, T.STRATIFIED_FOLDS_SQL),
    (T.class_balance, T.CLASS_BALANCE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, sf):
    d = sf_dir(sf)
    assert_same(job(spark, d), duck(d), sql)


def test_read_labeled_keeps_rows_and_text(spark, sf001):
    df = T.read_labeled(spark, sf001)
    con = duck(sf001)
    assert df.count() == con.execute("SELECT count(*) FROM transit_trips").fetchone()[0]
    nan = con.execute("SELECT count(*) FILTER (WHERE isnan(temperature_C)) FROM transit_trips").fetchone()[0]
    assert nan > 0
    assert df.filter("isnan(temperature_C)").count() == 0
    # The text 'None' stays text.
    assert df.filter("event_type = 'None'").count() > 0


def test_read_labeled_failures(spark, tmp_path):
    from spark_tabular.sources.readers import read_labeled

    with pytest.raises(FileNotFoundError):
        read_labeled(spark, str(tmp_path / "absent.parquet"))
    p = str(tmp_path / "nolabel.parquet")
    spark.createDataFrame([("T1", 1)], "trip_id string, x int").write.parquet(p)
    with pytest.raises(ValueError, match="delayed"):
        read_labeled(spark, p)


def test_drop_and_split_columns(spark, sf001):
    dl = T.drop_leakage(spark, sf001)
    assert dl.columns[0] == "trip_id"
    assert "actual_arrival_delay_min" not in dl.columns and "actual_departure_delay_min" not in dl.columns
    drt = T.drop_raw_time(spark, sf001)
    assert not {"date", "time", "scheduled_departure", "scheduled_arrival"} & set(drt.columns)
    sfl = T.split_features_label(spark, sf001)
    feats = sfl.first()["features"]
    assert "delayed" not in feats and "trip_id" not in feats and "date" in feats


def test_select_feature_set_order_and_missing(spark, sf001):
    from spark_tabular.operators.prepare import select_feature_set

    df = T.select_feature_set(spark, sf001)
    assert df.columns[:3] == ["trip_id", "delayed", "weather_condition"]
    with pytest.raises(ValueError, match="nope.*gone|gone.*nope"):
        select_feature_set(df, ["weather_condition", "nope", "gone"])


def test_repair_sentinel_variants(spark):
    from spark_tabular.operators.prepare import repair_sentinel

    # Made-up rows: sentinel spellings with odd spacing and case.
    rows = [("a", "None", 5), ("b", " none ", 5), ("c", "NONE\t", 5), ("d", "None ", 5), ("e", "no ne", 5),
            ("f", None, 5), ("g", "Concert", 5)]
    df = spark.createDataFrame(rows, "trip_id string, event_type string, event_attendance_est long")
    got = {r[0]: r[2] for r in repair_sentinel(df).collect()}
    assert got == {"a": 0, "b": 0, "c": 0, "d": 0, "e": 5, "f": 5, "g": 5}
    assert repair_sentinel(df.drop("event_type")).columns == ["trip_id", "event_attendance_est"]


def test_split_independent_of_partitioning(spark, sf001):
    from spark_tabular.operators.split import assign_parts

    df = T.prepare_features(spark, sf001).dropDuplicates(["trip_id"]).filter("delayed IN (0, 1)")
    a = {r[0]: (r[1], r[2]) for r in assign_parts(df).select("trip_id", "part", "fold").collect()}
    b = {r[0]: (r[1], r[2]) for r in assign_parts(df.repartition(5)).select("trip_id", "part", "fold").collect()}
    assert a == b


def test_class_quotas_rules():
    from spark_tabular.operators.split import class_quotas

    assert class_quotas({0: 100, 1: 300}, 0.2) == {0: 20, 1: 60}
    q = class_quotas({0: 5, 1: 6}, 0.2)
    assert sum(q.values()) == 3
    with pytest.raises(ValueError):
        class_quotas({0: 1, 1: 10}, 0.2)


def test_large_exports_are_dealt_to_more_tasks(spark, sf0001, monkeypatch):
    raw = T.read_labeled(spark, sf0001)
    monkeypatch.setattr(quality, "TASK_ROWS", 50)
    assert quality.quarantine_invalid_trips(raw).rdd.getNumPartitions() >= raw.count() / 50


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_clean_trips_are_the_same_with_fewer_columns(spark, sf):
    whole = T.clean_trips(spark, sf_dir(sf)).select("trip_id", "delayed", "season")
    few = T.clean_trips(spark, sf_dir(sf), "season")
    assert few.columns == whole.columns
    assert few.exceptAll(whole).isEmpty() and whole.exceptAll(few).isEmpty()


def test_rows_that_differ_elsewhere_stay_apart_with_fewer_columns(spark):
    rows = [("a", 1, 5, None), ("a", 1, None, 5), ("b", 1, None, None), ("b", 1, None, None), ("c", 0, 1, 1), ("c", 0, 1, 2)]
    df = spark.createDataFrame(rows, "trip_id string, delayed int, x int, y int")
    few = quality.narrowed(df, ["trip_id", "delayed"])
    assert set(few.columns) == {"trip_id", "delayed", *quality.DIGEST}
    marked = quality.quarantine_invalid_trips(few).select("trip_id", "reason").collect()
    assert sorted((r[0], r[1] is None) for r in marked) == [("a", False), ("a", False), ("b", True), ("c", False), ("c", False)]
