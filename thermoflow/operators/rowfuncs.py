"""User row logic (map, flat-map, filter) with per-task set-up and tear-down.

The logic runs in ``mapInPandas`` on Arrow batches: ``setup`` runs once per
task before the first batch (open a connection, load a model, build a lookup),
``fn(batch, resource)`` turns each pandas batch into zero or more output rows,
and ``teardown(resource)`` runs when the task's input is exhausted, even after
an error.
"""

from __future__ import annotations

from typing import Any, Callable

import pandas as pd
from pyspark.sql import DataFrame

from thermoflow.workers import ship_by_value


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame, Any], pd.DataFrame], schema: str,
             setup: Callable[[], Any] | None = None,
             teardown: Callable[[Any], None] | None = None) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of ``df``; see the module docstring."""
    ship_by_value()

    def run(batches):
        resource = setup() if setup else None
        try:
            for pdf in batches:
                out = fn(pdf, resource)
                if out is not None and len(out):
                    yield out
        finally:
            if teardown:
                teardown(resource)

    return df.mapInPandas(run, schema)
