"""tidecast: many-series daily forecasting on Spark.

Every public function takes and returns DataFrames. Series are identified by
key columns (``keys``); ``keys=[]`` is the single-series case. Models, trials,
metrics and forecasts are ordinary Spark tables.
"""

__version__ = "0.1.0"
