"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links`` (``a, b``); the smallest id names it.

    Every round each id takes the smallest name among its neighbours, then the
    name that this one has itself, so that chains shorten quickly. Rounds are
    cut with checkpoints, so a lost executor costs one round at most.
    """
    checkpoint_root(links.sparkSession)
    # Not a union with the links turned round: that would find all links twice.
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = links.select(F.inline(ways).alias("id", "other")).distinct().checkpoint()
    names = both.groupBy("id").agg(F.least("id", F.min("other")).alias("component")).checkpoint()
    while True:
        near = (both.join(names.toDF("other", "near"), "other").groupBy("id").agg(F.min("near").alias("near")))
        lower = names.join(near, "id").select("id", "component", F.least("component", "near").alias("low"))
        jump = names.toDF("low", "beyond")
        after = (lower.join(jump, "low", "left")
                 .select("id", F.least("low", "beyond").alias("new"), "component")).checkpoint()
        if after.filter("new < component").isEmpty():
            return names
        names = after.select("id", F.col("new").alias("component"))
