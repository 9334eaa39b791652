"""Predefined queries over archived tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries call the operators, streams and jobs with fixed parameters. Output is written to a new directory
under ``spark.checkpoint.dir`` that is deleted when the application ends. Where a result can be expressed
in plain SQL, a constant next to the query holds the DuckDB equivalent, and the tests compare the two.
"""
