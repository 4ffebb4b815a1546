"""Clusters of candidate identities whose names differ by small OCR errors.

Two candidates with the same ballot number are linked when their names,
with white space removed, are within two code-point edits. Instead of
comparing every pair of names, each name emits its deletion neighbourhood
(every string left after deleting up to two characters): two strings within
two edits always share such a string, so an equi-join on (number, variant)
finds every candidate pair, which is then verified with `levenshtein`.
Clusters are the connected components of the verified links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.components import connected_components


def _deletions(s: str) -> str:
    """SQL array of the strings left after deleting one character of `s`."""
    return f"transform(filter(sequence(0, length({s})), i -> i >= 1), i -> concat(substring({s}, 1, i - 1), substring({s}, i + 1)))"


def deletion_neighbourhood(col: str, max_edits: int = 2) -> F.Column:
    """The string itself and all strings left after deleting up to `max_edits` characters."""
    level = f"array({col})"
    out = level
    for _ in range(max_edits):
        level = f"array_distinct(flatten(transform({level}, t -> {_deletions('t')})))"
        out = f"array_union({out}, {level})"
    return F.expr(out)


def name_links(candidates: DataFrame, max_edits: int = 2) -> tuple[DataFrame, DataFrame]:
    """(groups, edges): one group per (number, spaceless name) and verified links between groups."""
    nodes = candidates.select(
        "cid", "candidate_number", F.regexp_replace("name", r"(?U)\s", "").alias("key")
    )
    groups = nodes.groupBy("candidate_number", "key").agg(F.min("cid").alias("gid"))
    variants = groups.select(
        "gid", "candidate_number", "key", F.explode(deletion_neighbourhood("key", max_edits)).alias("variant")
    ).distinct()
    a = variants.select(F.col("gid").alias("a"), F.col("candidate_number").alias("n"), F.col("key").alias("ka"), "variant")
    b = variants.select(F.col("gid").alias("b"), F.col("candidate_number").alias("n"), F.col("key").alias("kb"), "variant")
    pairs = a.join(b, ["n", "variant"]).where(F.col("a") < F.col("b")).select("a", "b", "ka", "kb").distinct()
    # With a threshold, levenshtein returns -1 beyond it and stops early.
    edges = pairs.where(F.levenshtein("ka", "kb", max_edits) >= 0).select("a", "b")
    return groups, edges


def candidate_name_clusters(candidates: DataFrame, max_edits: int = 2) -> DataFrame:
    """Each candidate's cluster (smallest cid in its component) and the cluster's size."""
    groups, edges = name_links(candidates, max_edits)
    comp = connected_components(edges)
    nodes = candidates.select("cid", "candidate_number", F.regexp_replace("name", r"(?U)\s", "").alias("key"))
    tagged = nodes.join(groups, ["candidate_number", "key"]).join(comp, F.col("gid") == comp["id"], "left").select(
        "cid", F.coalesce("component", "gid").alias("cluster_id")
    )
    sizes = tagged.groupBy("cluster_id").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return tagged.join(sizes, "cluster_id").select("cid", "cluster_id", "cluster_size")
