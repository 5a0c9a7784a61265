"""The jobs.  Each job function takes (spark, data_dir) and returns a DataFrame;
``data_dir`` holds one ``<table>.parquet`` per input table.  Where a job's result
can be stated in plain SQL, a constant beside it holds that statement (DuckDB
dialect, tables as views under their names); the tests compare the two."""
