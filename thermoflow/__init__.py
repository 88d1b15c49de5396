"""thermoflow: keyed time-series analytics (sensor readings, topics, text) on Spark.

The library is a set of DataFrame-to-DataFrame operators (``thermoflow.operators``),
column functions (``thermoflow.functions``), readers and writers
(``thermoflow.sources``, ``thermoflow.sinks``), Structured Streaming jobs
(``thermoflow.streaming``) and ready-made jobs over the standard tables
(``thermoflow.plans``).
"""

__version__ = "0.1.0"
