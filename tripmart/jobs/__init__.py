"""Runnable jobs: each takes ``(spark, source_dir)`` and returns its result DataFrame.

``source_dir`` is a folder holding the operational tables as
``<name>.parquet``. Jobs that write tables write them under the session's
checkpoint folder (see :func:`tripmart.session.storage_root`).
"""
