"""Weekly sell-out analytics on Spark.

The package turns raw weekly sell-out feeds into clean weekly series, seasonality
profiles, outlier-capped forecast inputs and regression forecasts.  Every operator is
a DataFrame or Column expression, so Catalyst plans it and whole-stage code
generation runs it; Python only runs inside Arrow-batched stateful streaming code.

Layout:
  functions/  Column -> Column helpers (ISO week codes, rounding, strings, flags)
  sources/    table readers and writers (parquet, CSV, legacy text, JDBC)
  operators/  DataFrame -> DataFrame building blocks (netting, filters, joins,
              grouping statistics, series windows, parameters, arrays)
  plans/      the jobs: each takes (spark, data_dir) and returns a DataFrame
  streaming/  the continuously maintained net weekly volume
"""

__version__ = "0.1.0"
