"""Readers for the stored tables and reference tables, one Parquet dataset each.

A folder of tables holds `<name>.parquet` per table. Reading is lazy, so
Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

STORE_TABLES = ("locations", "parties", "candidates", "ballot_stats", "votes", "ledger")
REFERENCE_TABLES = ("templates", "coordinates", "icons")
LOG_TABLES = ("failures", "batches", "batch_changes")
RAW_TABLES = ("sheet_files", "ocr_responses", "manifest")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


@dataclass
class Tables:
    """Lazy access to the tables of one folder, by attribute name."""

    spark: SparkSession
    folder: str
    _cache: dict = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "folder"):
            raise AttributeError(name)
        cache = self.__dict__["_cache"]
        if name not in cache:
            cache[name] = read_table(self.spark, self.folder, name)
        return cache[name]


def open_tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition `df` by `keys` over at least as many partitions as the cluster has cores.

    Files differ much in size and may arrive as one or two partitions. Dealt
    out by key, CPU-heavy per-row work on them (parsing files, OCR text)
    spreads over all cores, for any amount of input.
    """
    parts = max(df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(parts, *keys)


def dealt_out(df: DataFrame, *keys: str) -> DataFrame:
    """Partition `df` by `keys`, or evenly without any, over as many partitions as a shuffle has.

    Adaptive execution merges partitions of little data. Where each row stands
    for much work or many rows, one task would then do it all.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
