"""Location filters and facet lists: the start of every dashboard analysis.

A filter is a mapping from a location level (year, province, area, district,
subdistrict, unit, location_type) to a list of accepted values. An empty or
missing list means no restriction; NULL never matches a value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark import labels
from tallyspark.functions.columns import strip

LEVELS = ("year", "province", "area", "district", "subdistrict", "unit", "location_type")
LOCATION_ATTRS = ("year", "province", "area", "unit", "location_type", "district", "subdistrict")

Filter = Mapping[str, Sequence[str]]


def filter_condition(f: Filter | None, prefix: str = "") -> Column:
    """AND of one IN per non-empty filter list; TRUE when nothing is chosen."""
    cond = F.lit(True)
    for level, values in (f or {}).items():
        if level not in LEVELS:
            raise ValueError(f"unknown location level: {level}")
        if values:
            cond = cond & F.col(prefix + level).isin(list(values))
    return cond


def filter_locations(locations: DataFrame, f: Filter | None) -> DataFrame:
    """Locations kept by the filter."""
    return locations.where(filter_condition(f))


def _attach(facts: DataFrame, key: str, locations: DataFrame, f: Filter | None) -> DataFrame:
    locs = filter_locations(locations, f).select(F.col("lid").alias("__lid"), *LOCATION_ATTRS)
    # Inner join: NULL and unknown keys drop out. Catalyst pushes the filter
    # into the locations scan; AQE picks broadcast or a skew-split sort-merge
    # join from the runtime size of the filtered locations.
    return facts.join(locs, facts[key] == locs["__lid"], "inner").drop("__lid")


def filter_facts(votes: DataFrame, locations: DataFrame, ballot_type: str, f: Filter | None = None) -> DataFrame:
    """Vote facts of one ballot type under the filter, with their location attributes."""
    facts = votes.where(F.col("election_type") == F.lit(ballot_type))
    return _attach(facts, "location_key", locations, f)


def filter_stats(ballot_stats: DataFrame, locations: DataFrame, ballot_type: str, f: Filter | None = None) -> DataFrame:
    """Ballot statistics of one ballot type under the filter, with their location attributes."""
    stats = ballot_stats.where(F.col("type") == F.lit(ballot_type))
    return _attach(stats, "location_key", locations, f)


def _clean_values(value: Column) -> Column:
    v = strip(value)
    return F.when(v.isNotNull() & (v != "") & (F.lower(v) != "nan"), v)


def facet_values(locations: DataFrame, column: str, f: Filter | None = None) -> DataFrame:
    """Distinct cleaned values of one location level under the filter, numbered in text order."""
    if column not in LEVELS:
        raise ValueError(f"unknown location level: {column}")
    values = (
        filter_locations(locations, f)
        .select(_clean_values(F.col(column)).alias("value"))
        .where(F.col("value").isNotNull())
        .distinct()
    )
    # The distinct values of one level form a small, bounded domain.
    return values.withColumn("position", F.row_number().over(Window.orderBy("value")))


def cascading_levels(mode: str, chosen: Filter | None = None) -> list[tuple[str, dict]]:
    """Each dropdown level with the filter its options are listed under."""
    chosen = dict(chosen or {})

    def pick(*levels):
        return {lv: list(chosen.get(lv) or []) for lv in levels}

    loc_filter = {} if mode == "all" else {"location_type": [mode]}
    out = [
        ("year", {**loc_filter}),
        ("province", {**loc_filter, **pick("year")}),
    ]
    if mode == labels.OUTSIDE:
        out.append(("unit", {**loc_filter, **pick("year", "province")}))
    elif mode == labels.DOMESTIC:
        out.append(("area", {**loc_filter, **pick("year", "province")}))
        out.append(("district", pick("year", "province", "area")))
        out.append(("subdistrict", pick("year", "province", "area", "district")))
        out.append(("unit", pick("year", "province", "area", "district", "subdistrict")))
    elif mode != "all":
        raise ValueError(f"unknown location mode: {mode}")
    return out


def cascading_facets(locations: DataFrame, mode: str = labels.DOMESTIC, chosen: Filter | None = None) -> DataFrame:
    """Options of every filter dropdown from one scan of locations.

    Each location row emits one (level, value) pair per level whose filter it
    passes; the pairs are cleaned, de-duplicated and numbered per level.
    """
    pairs = [
        F.when(filter_condition(flt), F.struct(F.lit(level).alias("level"), _clean_values(F.col(level)).alias("value")))
        for level, flt in cascading_levels(mode, chosen)
    ]
    exploded = (
        locations.select(F.explode(F.array(*pairs)).alias("p"))
        .select("p.level", "p.value")
        .where(F.col("level").isNotNull() & F.col("value").isNotNull())
        .distinct()
    )
    return exploded.withColumn("position", F.row_number().over(Window.partitionBy("level").orderBy("value")))
