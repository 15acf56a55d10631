"""Ready-to-run jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds one parquet table per name (``event_store.parquet``,
``landing_events.parquet``, ...). Report parameters default to the values the
operations team uses for the shipped history; every job passes them on to the
operator, which takes them as plain arguments.
"""
