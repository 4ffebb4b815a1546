"""Bounded-error estimates and sampling for very large stores: approximate
distinct unit counts, approximate turnout quantiles and a stratified recount
sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.columns import strip
from tallyspark.operators.filters import Filter, filter_stats


def approx_unit_counts(
    ballot_stats: DataFrame, locations: DataFrame, t: str, f: Filter | None = None, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct unit labels per subdistrict name.

    The sketch is merged map-side, so each group costs a fixed few kilobytes
    however many rows it has. With rsd 0.01 the estimate is exact for tiny
    groups and within a few percent elsewhere.
    """
    stats = filter_stats(ballot_stats, locations, t, f)
    return stats.groupBy(strip("subdistrict").alias("subdistrict")).agg(
        F.approx_count_distinct("unit", rsd).cast("double").alias("unit_count_estimate")
    )


def approx_turnout_quantiles(ballot_stats: DataFrame, locations: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of unit turnout ratio per (year, province, type)."""
    locs = locations.select("lid", "year", "province")
    rows = ballot_stats.where(F.col("total_voters") > 0).join(locs, ballot_stats["location_key"] == locs["lid"])
    ratio = F.col("voters_turnout").cast("double") / F.col("total_voters").cast("double")
    q = F.percentile_approx(ratio, [0.05, 0.5, 0.95], accuracy)
    per = rows.groupBy("year", "province", "type").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q"))
    return per.select("year", "province", "type", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))


def recount_audit_sample(ballot_stats: DataFrame, locations: DataFrame, k: int = 5, seed: int = 2566) -> DataFrame:
    """A uniform sample of min(k, n) units per constituency, reproducible for a seed.

    Units are ordered by a seeded hash of their lid, so the draw does not
    depend on partitioning; the per-stratum limit is applied before the
    shuffle (window group limit), and stratum sizes come from a separate
    partial aggregation, so a very large stratum never sits in one task.
    """
    units = locations.join(ballot_stats.select(F.col("location_key").alias("lid")).distinct(), "lid", "left_semi").select(
        "year", "province", "area", "lid"
    )
    stratum = ["year", "province", "area"]
    key = F.xxhash64(F.lit(int(seed)), F.col("lid"))
    ranked = units.withColumn("__n", F.row_number().over(Window.partitionBy(*stratum).orderBy(key, F.col("lid"))))
    sample = ranked.where(F.col("__n") <= k).drop("__n")
    sizes = units.groupBy(*stratum).agg(F.count(F.lit(1)).alias("__size"))
    joined = sample.join(sizes, [sample[c].eqNullSafe(sizes[c]) for c in stratum]).select(
        *[sample[c] for c in stratum], "lid", "__size"
    )
    return joined.select(
        *stratum, "lid", (F.col("__size") / F.least(F.lit(k), F.col("__size"))).cast("double").alias("weight")
    )
