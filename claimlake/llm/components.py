"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node of ``links(a, b)``.

    Every turn, each node takes the smallest root among its neighbours' and then the root
    of its root, so the turns grow with the logarithm of a chain's length.  Roots only ever
    decrease, so the turns end by themselves.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root")), "roots")
    while True:
        near = (
            both.join(roots, both.b == roots.node)
            .groupBy("a")
            .agg(F.min("root").alias("near"))
        )
        nearer = roots.join(near, roots.node == near.a).select("node", F.least("root", "near").alias("via"), "root")
        jump = roots.select(F.col("node").alias("via"), F.col("root").alias("far"))
        step = stored(
            nearer.join(jump, "via").select("node", F.least("via", "far").alias("root"), F.col("root").alias("before")),
            "roots",
        )
        changed = step.where("root < before").limit(1).count()
        roots = step.select("node", "root")
        if not changed:
            return roots
