"""Making thermoflow's Python code available to Python workers.

Functions that run in executors (pandas UDFs, ``mapInPandas`` logic, data
sources, sinks) are pickled. When the package is installed on the executors
(``pip install`` or ``--py-files``) they are pickled by reference; otherwise
``ship_by_value`` makes Spark's cloudpickle carry the code itself.
"""

from __future__ import annotations

_shipped = False


def ship_by_value() -> None:
    """Pickle thermoflow's functions and classes by value (idempotent)."""
    global _shipped
    if _shipped:
        return
    from pyspark import cloudpickle

    import thermoflow
    cloudpickle.register_pickle_by_value(thermoflow)
    _shipped = True
