"""Jobs built on the default pipeline, score calibration and limits that must not bite."""

import os

import pytest

from spark_tabular.operators import models
from spark_tabular.plans import modeling, runs, scores
from spark_tabular.sources.readers import read_table

from .helpers import assert_same, duck


def test_calibration_bins_match_sql(spark, sf001):
    assert_same(scores.calibration_bins(spark, sf001), duck(sf001), scores.CALIBRATION_BINS_SQL)


def test_quality_gate_takes_any_number_of_thresholds(spark, sf001):
    limits = spark.createDataFrame([(f"metric_{k}", 0.5) for k in range(1500)] + [("f1", 0.6)], "metric_name string, min_value double")
    tracked, metrics = read_table(spark, sf001, "tracking_runs"), read_table(spark, sf001, "run_metrics")
    trained = tracked.where("parent_run_id is null and run_type = 'train' and status = 'FINISHED'").count()
    gate = runs.quality_gate_of(tracked, metrics, limits)
    assert gate.count() == 1501 * trained and gate.where("status != 'undefined'").count() <= trained


def test_too_deep_a_tree_is_refused():
    with pytest.raises(ValueError, match="deepest"):
        models._depth("31")
    assert models._depth("None") == models.MAX_TREE_DEPTH


def test_optional_family_must_be_offered(spark, sf0001):
    with pytest.raises(ValueError, match="model_grid"):
        modeling._grid_setting(spark, sf0001, "boost_depth_rate", depth="7")
    assert os.path.exists(os.path.join(sf0001, "model_grid.parquet"))
