"""cabflow: taxi trip loading, modelling and quality checks on Apache Spark.

Layers: ``sources`` (landing files, raw table), ``operators`` (dedupe,
upsert, schema evolution, history, checks, quantiles), ``plans`` (staging,
star schema, marts, reports, the quality suite and runnable jobs) and
``streaming`` (incremental loads of newly landed files).
"""
