"""Named jobs over a folder of Parquet tables.

Every job is a function ``job(spark, data_dir, **params) -> DataFrame``: it
reads the tables it needs from ``data_dir`` with their declared schemas,
composes operators, and returns the result lazily (streaming jobs return
what their sink holds once the available input is processed).  Beside most
jobs is ``<JOB>_SQL``: the same result stated in DuckDB SQL over views named
after the tables, used by the tests as an independent statement of what the
job must return.
"""
