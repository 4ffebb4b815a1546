"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import work_root, written


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Component of every vertex that has an edge: columns `id`, `component` (its smallest id).

    Each round maps every label to the smallest label next to it, follows that
    map once more, and contracts the edges with it. A round at least halves the
    labels that still have edges, so even a long chain ends after a
    logarithmic number of rounds. Rounds go on until no edge joins two labels.
    Edges with a null end are ignored. Lineage is cut by reliable checkpoints and written tables.
    """
    work_root(edges.sparkSession)
    rest = (
        edges.select(F.col(a).alias("a"), F.col(b).alias("b"))
        .where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    ends = F.explode(F.array("a", "b"))
    labels = rest.select(ends.alias("id")).distinct().withColumn("component", F.col("id"))
    while not rest.isEmpty():
        lowest = (
            rest.select(F.col("b").alias("id"), F.col("a").alias("to"))
            .unionByName(rest.select(F.col("a").alias("id"), F.col("a").alias("to")))
            .groupBy("id")
            .agg(F.min("to").alias("to"))
            .checkpoint()
        )
        further = lowest.select(F.col("id").alias("to"), F.col("to").alias("root"))
        # One label may belong to most vertices; a written table of known size is sent to them while it is small.
        jump = written(lowest.join(further, "to").select("id", "root"), "component-jumps")
        labels = (
            labels.join(jump.withColumnRenamed("id", "component"), "component", "left")
            .select("id", F.coalesce("root", "component").alias("component"))
            .checkpoint()
        )
        to_a = jump.select(F.col("id").alias("a"), F.col("root").alias("ra"))
        to_b = jump.select(F.col("id").alias("b"), F.col("root").alias("rb"))
        rest = (
            rest.join(to_a, "a")
            .join(to_b, "b")
            .where(F.col("ra") != F.col("rb"))
            .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b"))
            .distinct()
            .checkpoint()
        )
    return labels
