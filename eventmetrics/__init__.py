"""eventmetrics: product-event analytics and experiment decisions on Spark.

Operators are plain DataFrame -> DataFrame functions grouped by layer:

* ``sources``   - landing CSV reading, validation, idempotent loading, export, alert sink
* ``operators`` - staging, facts, KPI marts, experiment statistics, monitors,
  data-quality checks and investigation queries
* ``plans``     - multi-step jobs: warehouse build, incremental refresh, daily run
* ``streaming`` - Structured Streaming ingest and continuously maintained marts
* ``functions`` - reusable Column expressions (UTC days, labels, JSON typing, statistics)
* ``jobs``      - ready-to-run entry points taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
