"""Built-in jobs that run over a directory of Parquet tables.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. Jobs
write only to scratch space, so they never modify the input and are safe to run at any time.

A module ``name`` has a companion ``name_sql`` that expresses the same results in plain DuckDB SQL.
Those queries are the jobs' specification, and the tests validate the jobs against them.
"""
