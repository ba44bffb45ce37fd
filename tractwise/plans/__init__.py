"""Job definitions, each a function ``(spark, data_dir) -> DataFrame``; see :mod:`tractwise.jobs`."""
