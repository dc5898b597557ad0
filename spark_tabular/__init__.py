"""spark_tabular: leakage-safe preparation, stratified splitting, feature selection,
cross-validated model search, evaluation and run tracking for labelled tables on Spark.

Every operator is a DataFrame-in, DataFrame-out function. Fitted preprocessing is
expressed with built-in ``pyspark.ml`` stages so that a fitted pipeline can be saved,
reloaded and applied to batch or streaming input alike.
"""

from spark_tabular.spec import TableSpec, TRIPS

__all__ = ["TableSpec", "TRIPS"]
