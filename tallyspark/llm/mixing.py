"""Mix sources to target weights: how many words to take from each document.

Documents get a hash-random order within their source. Range slices of that
order are summed in parallel, running sums over the slice totals find the
slice that holds each source's cut, and only that slice is read closer. A
source whose target exceeds its size is repeated in whole epochs first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.words import word_count
from tallyspark.session import written
from tallyspark.sources.tables import read_table

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_EPOCHS = 2.0


def order_key(seed: int = 0) -> Column:
    """Hash-random place of a document, 0 to 2^63 - 1, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 1)


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, max_epochs: float = MAX_EPOCHS
) -> DataFrame:
    """Target words of each source: columns `source`, `source_size`, `target`.

    `sizes` has `source` and `size`. Sources take `weights` in code-point
    order, null last, over and over. They divide `share` times all words by
    weight; a target stops at `max_epochs` times its source's size and the
    excess goes to the others by weight. The windows run over one row for each
    source, not over documents.
    """
    one = Window.partitionBy(F.lit(0))
    place = F.row_number().over(one.orderBy(F.col("source").asc_nulls_last())) - 1
    full = (F.col("most") / F.col("weight")).alias("full")
    earlier = one.orderBy("full", "place").rowsBetween(Window.unboundedPreceding, -1)
    rest = F.lit(share) * F.sum("source_size").over(one) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(one) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", place)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")))
        .withColumn("most", F.lit(float(max_epochs)) * F.col("source_size"))
        .select("*", full)
        # What a unit of weight gets if all sources that fill up earlier are full; the greatest is the one that holds.
        .withColumn("level", rest / weight_left)
        .select("source", "source_size", F.least("most", F.col("weight") * F.max("level").over(one)).alias("target"))
    )


def source_cuts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Where each source's last epoch ends: `targets` with `epochs`, `cut` and `cut_words`.

    `sizes` has `source`, `size` and `place` (from `order_key`). After `epochs`
    whole passes, documents before `cut` are taken once more and each one at
    `cut` gives `cut_words`. Equal places share what is left evenly.
    """
    slices = 4 * int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    step = -(-(1 << 63) // slices)
    known, name = F.col("source").isNotNull().alias("known"), F.coalesce("source", F.lit("")).alias("name")
    rows = sizes.select(known, name, "place", "size", F.expr(f"place div {step}").alias("slice"))
    goals = targets.select(
        known, name, "source_size", "target", F.coalesce(F.floor(F.expr("floor(target) / nullif(source_size, 0)")), F.lit(0)).alias("epochs")
    ).withColumn("left", F.floor("target") - F.col("epochs") * F.col("source_size"))
    before = lambda *keys: Window.partitionBy("known", "name", *keys).rowsBetween(Window.unboundedPreceding, 0)
    # A source may hold most rows: its slices spread over tasks, and only their totals meet.
    slice_ends = (
        rows.groupBy("known", "name", "slice")
        .agg(F.sum("size").alias("in_slice"))
        .withColumn("end", F.sum("in_slice").over(before().orderBy("slice")))
        .withColumn("start", F.col("end") - F.col("in_slice"))
    )
    holds_cut = (F.col("start") <= F.col("left")) & (F.col("left") < F.col("end"))
    cut_slices = slice_ends.join(goals, ["known", "name"]).where(holds_cut).select("known", "name", "slice", "left", "start")
    cuts = (
        rows.join(cut_slices, ["known", "name", "slice"])
        .groupBy("known", "name", "slice", "left", "start", "place")
        .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
        .withColumn("end", F.col("start") + F.sum("size").over(before("slice").orderBy("place")))
        .withColumn("start", F.col("end") - F.col("size"))
        .where(holds_cut)
        .select("known", "name", F.col("place").alias("cut"), F.expr("(left - start) div n").alias("cut_words"))
    )
    return goals.join(cuts, ["known", "name"], "left").select(
        F.when(F.col("known"), F.col("name")).alias("source"), "source_size", "target", "epochs", "cut", "cut_words"
    )


def with_taken(docs: DataFrame, cuts: DataFrame) -> DataFrame:
    """`docs` (with `source`, `size`, `place`) and `source_size`, `target` and `taken` words."""
    own = cuts.withColumnRenamed("source", "cut_source")
    last = F.when(F.col("place") < F.col("cut"), F.col("size")).when(
        F.col("place") == F.col("cut"), F.least("cut_words", "size")
    )
    return (
        docs.join(own, F.col("source").eqNullSafe(F.col("cut_source")))
        .withColumn("taken", F.col("epochs") * F.col("size") + F.coalesce(last, F.lit(0)))
        .drop("cut_source", "cut", "cut_words", "epochs")
    )


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """The mixed corpus: `docs` with its own columns, a row for each time a document is taken.

    Documents stay whole, so a source may exceed its target by less than one
    document. Documents without words are never taken. Null sources are one
    source, repeated rows count each, and a null doc_id is a value like others.
    """
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "source", word_count("text").alias("size"), order_key().alias("place"))
    sizes = written(rows.select("source", "size", "place"), "mixing-sizes")
    cuts = written(source_cuts(sizes, source_targets(sizes, weights, share, max_epochs)), "mixing-cuts")
    taken = with_taken(rows, cuts).where(F.col("taken") > 0)
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    return taken.select(F.explode(F.array_repeat("doc", copies)).alias("doc")).select("doc.*")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document: doc_id, source, size, source_size, target, taken."""
    docs = read_table(spark, folder, "documents")
    sizes = written(docs.select("doc_id", "source", word_count("text").alias("size"), order_key().alias("place")), "mixing-sizes")
    cuts = source_cuts(sizes, source_targets(sizes))
    return with_taken(sizes, cuts).select("doc_id", "source", "size", "source_size", "target", "taken")
