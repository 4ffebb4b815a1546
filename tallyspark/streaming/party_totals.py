"""National party-list totals kept up to date as vote facts arrive.

The stream keeps Spark-managed state per (party, location): the running sum
of votes. Each micro-batch's changed keys are written to the result folder
under their epoch (overwriting on a retry), and the checkpoint records which
input files were consumed, so a restart neither loses nor double-counts rows.
Totals are read from the latest value of every key; sums are order-free, so
late rows of an old batch change nothing but the total they belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark import labels, schema
from tallyspark.plans.store import with_batch_id


def start_running_party_totals(
    spark: SparkSession, source: str, result: str, checkpoint: str, files_per_trigger: int = 4
) -> StreamingQuery:
    """Consume every vote file now in `source` (availableNow) and stop."""
    votes = spark.readStream.schema(with_batch_id(schema.VOTES)).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    per_key = (
        votes.where((F.col("election_type") == labels.PARTY_LIST) & F.col("party_key").isNotNull())
        .groupBy("party_key", "location_key")
        .agg(F.sum("votes_received").alias("votes"))
    )

    def write_epoch(changed: DataFrame, epoch: int) -> None:
        # The epoch is the partition value of the folder written.
        changed.write.mode("overwrite").parquet(f"{result}/epoch={epoch}")

    return (
        per_key.writeStream.outputMode("update")
        .foreachBatch(write_epoch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def party_totals_from_state(spark: SparkSession, result: str, parties: DataFrame) -> DataFrame:
    """Final totals: latest value per (party, location), summed per party, with party names."""
    state = spark.read.schema("party_key bigint, location_key string, votes bigint, epoch bigint").parquet(result)
    latest = state.groupBy("party_key", "location_key").agg(F.max_by("votes", "epoch").alias("votes"))
    per_party = latest.groupBy(F.col("party_key").alias("pid")).agg(
        F.sum("votes").cast("bigint").alias("votes"), F.count("location_key").cast("bigint").alias("n_locations")
    )
    names = F.broadcast(parties.select(F.col("pid"), F.col("name").alias("party")))
    return per_party.join(names, "pid", "left").select("pid", "party", "votes", "n_locations")
