"""Predefined queries: functions that take `(spark, data_dir)` and return a DataFrame.

`data_dir` contains the input tables defined in `sources.inputs`. Queries that write tables use a
new scratch warehouse and return the results read back from it. To persist the tables, call the job
in `plans` or `streaming` with your own warehouse.
"""
