"""Length buckets with the least padding, and token-budget batches inside them.

The histogram of all lengths decides the bucket boundaries: dynamic
programming finds the ones that pad least. The documents of a bucket are then
dealt, in hash-random order, to as few batches as hold them within the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.words import word_count
from tallyspark.session import written
from tallyspark.sources.tables import read_table

BUCKETS = 16
BUDGET = 16_384


def binned(length: Column) -> Column:
    """Length rounded up to 11 significant bits: exact to 2048, then at most 0.1% more."""
    step = F.pow(F.lit(2), F.greatest(F.length(F.bin(length)) - 11, F.lit(0))).cast("long")
    return F.ceil(length / step) * step


def best_bounds(histogram: list[tuple[int, int]], buckets: int = BUCKETS) -> list[int]:
    """Upper bucket lengths, ascending, that minimise padding over (length, count) pairs.

    With one more bucket, the cost of ending it at length x after i shorter
    lengths is a line in x. The lines come by falling slope and lengths grow,
    so the lowest line moves one way and a bucket takes linear time.
    """
    histogram = sorted(histogram)
    lengths = [x for x, _ in histogram]
    rows, words = [0], [0]
    for x, n in histogram:
        rows.append(rows[-1] + n)
        words.append(words[-1] + n * x)
    size = len(lengths)
    cost = [0] + [None] * size
    steps = []
    for _ in range(min(buckets, size)):
        lines, at, new, step = [], 0, [None] * (size + 1), [0] * (size + 1)
        for j in range(1, size + 1):
            if cost[j - 1] is not None:
                slope, base = -rows[j - 1], cost[j - 1] + words[j - 1]
                while len(lines) > at + 1:
                    (s1, b1, _), (s2, b2, _) = lines[-2:]
                    if (base - b1) * (s1 - s2) > (b2 - b1) * (s1 - slope):
                        break
                    lines.pop()
                lines.append((slope, base, j - 1))
            if not lines:
                continue
            x = lengths[j - 1]
            while at + 1 < len(lines) and lines[at + 1][0] * x + lines[at + 1][1] <= lines[at][0] * x + lines[at][1]:
                at += 1
            new[j], step[j] = lines[at][0] * x + lines[at][1] + rows[j] * x - words[j], lines[at][2]
        steps.append(step)
        cost = new
    bounds, j = [], size
    for step in reversed(steps):
        bounds.append(lengths[j - 1])
        j = step[j]
    return bounds[::-1]


def token_batches(docs: DataFrame, length: Column, buckets: int = BUCKETS, budget: int = BUDGET) -> DataFrame:
    """`docs` with `length`, `bucket` (padded length), `batch` (number in its bucket) and `slot`.

    A batch holds `budget` div `bucket` documents, at least one, so a document
    longer than the budget is a batch of its own; nothing is cut or dropped.
    Empty texts have length 0. Repeated rows and null ids are packed like any
    other row. Columns of `docs` with these names are replaced.
    """
    spark = docs.sparkSession
    slices = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    step = -(-(1 << 63) // slices)
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(17)), 1)
    rows = docs.select(F.struct(*[c for c in docs.columns if c not in ("length", "bucket", "batch", "slot")]).alias("doc"), length.alias("length"), place.alias("place"))
    light = written(rows.select("length", "place"), "packing-lengths")
    # At most 1024 bins for each doubling of the length, whatever the number of documents.
    histogram = light.groupBy(binned(F.col("length")).alias("length")).count().collect()
    bounds = best_bounds([(r["length"], r["count"]) for r in histogram], buckets) or [0]
    first_from = lambda n: F.element_at(F.filter(F.array(*[F.lit(b).cast("long") for b in bounds]), lambda b: b >= n), 1)
    # The length is bound as a lambda's variable, or it would be worked out again for each bound.
    bucket = F.get(F.transform(F.array("length"), first_from), F.lit(0))
    keyed = lambda df: df.withColumn("bucket", bucket).withColumn("slice", F.expr(f"place div {step}"))
    ahead = Window.partitionBy("bucket").orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    starts = (
        keyed(light)
        .groupBy("bucket", "slice")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("bucket", "slice", (F.sum("n").over(ahead) - F.col("n")).alias("start"), F.sum("n").over(Window.partitionBy("bucket")).alias("total"))
    )
    per_batch = F.greatest(F.lit(1), F.expr(f"{budget} div greatest(bucket, 1)"))
    position = F.col("start") + F.row_number().over(Window.partitionBy("bucket", "slice").orderBy("place", "length")) - 1
    return (
        keyed(rows)
        .join(starts, ["bucket", "slice"])
        .select("doc.*", "length", "bucket", position.alias("position"), F.ceil(F.col("total") / per_batch).alias("batches"))
        # Dealt in turn, so that copies of a document, which follow each other, go to different batches.
        .withColumn("batch", F.col("position") % F.col("batches"))
        .withColumn("slot", F.expr("position div batches"))
        .drop("position", "batches")
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Batch of every document, by number of words: doc_id, length, bucket, batch, slot."""
    docs = read_table(spark, folder, "documents")
    lengths = written(docs.select("doc_id", word_count("text").alias("words")), "packing-words")
    return token_batches(lengths, F.col("words")).drop("words")
