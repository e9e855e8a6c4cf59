"""Named jobs: each takes ``(spark, data_dir, ...)`` and returns a DataFrame.

``data_dir`` is the folder holding the stored tables as ``<name>.parquet``.
Parameters have the defaults a dashboard uses; every job reads whole tables.
"""
