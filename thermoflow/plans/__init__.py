"""Ready-made jobs over the standard tables.

Each job is a function ``job(spark, data_dir, **params) -> DataFrame`` that
reads ``<data_dir>/<table>.parquet`` and returns its result; nothing is
collected. The tables are ``sensor_readings``, ``sensor_messages``,
``word_lines`` and ``sensor_temp`` (see ``thermoflow.sources.tables``).
"""
