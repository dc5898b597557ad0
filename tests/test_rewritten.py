"""Jobs see a table that was written anew within the session."""

import pytest

from spark_tabular.plans import experiments, modeling
from spark_tabular.session import scratch_path
from spark_tabular.sources.readers import read_table


def test_results_follow_the_table(spark, sf0001):
    folder = scratch_path(spark, "rewritten")
    trips = read_table(spark, sf0001, "transit_trips").distinct()
    trips.write.parquet(f"{folder}/transit_trips.parquet")
    before = modeling.impute_constant(spark, folder).count()
    trips.filter("hash(trip_id) % 2 = 0").write.mode("overwrite").parquet(f"{folder}/transit_trips.parquet")
    assert 0 < modeling.impute_constant(spark, folder).count() < before


def test_unknown_experiment_names_the_known_ones(spark, sf0001):
    with pytest.raises(ValueError, match="ablation, forward_selection, train"):
        experiments.run_experiment(spark, sf0001, "tuning")
