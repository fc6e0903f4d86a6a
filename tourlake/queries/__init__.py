"""Ready-to-run jobs with the signature ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds the input tables described in :mod:`tourlake.sources.inputs`. Jobs that write
tables use a new directory under ``spark.checkpoint.dir`` and return the data read back from it.

Where a result can be expressed in plain SQL, the function is followed by a ``*_SQL`` reference query
in DuckDB's dialect, and the tests check that both give the same result.
"""
