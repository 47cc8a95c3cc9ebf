"""Ready-made jobs over the bundled table layout.

Every job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and returns its result lazily.
"""
