"""Link documents whose sets of word n-grams have a high Jaccard similarity.

A prefix join. Documents with equal sets are one class. Two similar sets share
one of their rarest n-grams, so only those are posted. Sets that share a
posting and fit in size and parity bits are candidates, and candidates are then
verified on their whole sets. Nothing is approximate but hashing n-grams to 64
bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.families import verified_components
from tallyspark.llm.words import mix, shingles, summed_counts
from tallyspark.session import written
from tallyspark.sources.tables import read_table

WIDTH = 3
PERCENT = 90
CELLS = 1 << 20
#: An n-gram that more sets hold is dealt out in blocks of this many.
BLOCK = 8192
#: Sets compared in one call, about.
BUCKET = 30_000


def ngram_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How many documents hold n-grams of each of `CELLS` hash cells, over all documents.

    The result has a fixed size. It only ranks n-grams by rarity, so cells that
    several n-grams share cost speed, never links.
    """

    def count(batch: pa.RecordBatch) -> np.ndarray:
        held, some = np.zeros(CELLS, np.int64), []
        for own in shingles(batch.column("text"), width):
            some.append((own >> np.uint64(44)).astype(np.int64))
            if len(some) == 1000:
                held += np.bincount(np.concatenate(some), minlength=CELLS)
                some = []
        return held + np.bincount(np.concatenate(some), minlength=CELLS) if some else held

    return summed_counts(docs.select("text"), count, CELLS)


def prefix_sets(docs: DataFrame, counts: np.ndarray, width: int, percent: int) -> DataFrame:
    """For each document: doc_id, n (set size), a 128-bit digest of the set, its rarest n-grams, and parity bits.

    Sets that are similar enough share one of the `prefix` n-grams. The number
    of parity bits in which two sets differ is at most the number of n-grams
    that only one of them has. Unrelated sets differ in half of the bits, so
    there are more than twice as many bits as similar sets can differ in.
    """
    counts = counts.astype(np.float32)
    apart = 2 * (100 - percent) / (100 + percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, one, two, prefix, bits = [], [], [], [], []
            for own in shingles(batch.column("text"), width):
                size = len(own)
                n.append(size)
                one.append(int(own.sum(dtype=np.uint64).view(np.int64)))
                two.append(int(mix(own).sum(dtype=np.uint64).view(np.int64)))
                first = np.lexsort((own, counts[own >> np.uint64(44)]))[: size - -(-percent * size // 100) + 1] if size else []
                prefix.append(own[first].view(np.int64))
                cells = max(512, 1 << int(2.4 * apart * size).bit_length())
                odd = np.bincount((own & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
                bits.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()), pa.array(prefix, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
                ["doc_id", "n", "one", "two", "prefix", "bits"],
            )

    schema = "doc_id long, n long, one long, two long, prefix array<long>, bits array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, schema)


def _folded(bits: list[np.ndarray]) -> dict[int, np.ndarray]:
    """For each length of the parity arrays: all arrays at least that long, combined down to it, by position."""
    sizes = np.array([len(x) for x in bits])
    found = {}
    for size in np.unique(sizes).tolist():
        found[size] = np.zeros((len(bits), size), np.uint64)
        for own in np.unique(sizes[sizes >= size]).tolist():
            rows = np.flatnonzero(sizes == own)
            wide = np.concatenate([bits[k] for k in rows]).view(np.uint64).reshape(len(rows), own // size, size)
            found[size][rows] = np.bitwise_xor.reduce(wide, axis=1)
    return found


def _near_linker(percent: int):
    """Links between sets that share a `cell` and may be similar, by their sizes and parity bits.

    Every set meets all others of its cell. Links that join parts already
    joined are left out, so there are fewer links than rows.
    """
    apart = (100 - percent) / (100 + percent)

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("cell")
        cell, ids, n = (rows[c].to_numpy() for c in ("cell", "id", "n"))
        bits = _folded(rows["bits"].to_list())
        words = np.array([len(x) for x in rows["bits"]])
        first, last = np.searchsorted(cell, cell), np.searchsorted(cell, cell, side="right")
        part, links = np.arange(len(rows)), []
        here, step = np.arange(len(rows)), 1
        while len(here := here[here + step < last[here]]):
            a, b = here, here + step
            near = (part[a] != part[b]) & (n[a] * 100 >= n[b] * percent) & (n[b] * 100 >= n[a] * percent)
            a, b = a[near], b[near]
            level = np.minimum(words[a], words[b])
            for size in np.unique(level).tolist():
                x, y = a[level == size], b[level == size]
                differ = np.bitwise_count(bits[size][x] ^ bits[size][y]).sum(axis=1, dtype=np.int64)
                fit = differ <= (n[x] + n[y]) * apart
                for i, j in zip(x[fit].tolist(), y[fit].tolist()):
                    if part[i] != part[j]:
                        links.append((ids[i], ids[j]))
                        own = part[first[i] : last[i]]
                        own[own == part[j]] = part[i]
            step += 1
        return pd.DataFrame(links, columns=["a", "b"])

    return link


def candidate_links(sets: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Links `a`, `b` that hold together every similar pair of classes.

    `sets` comes from `prefix_sets`. `classes` names each distinct set by one
    of its documents, `id`. Sets that share an n-gram of their prefixes meet in
    one place; a link needs fitting sizes and parity bits, however many share it.
    """
    named = sets.join(classes.select("id"), F.col("doc_id") == F.col("id"), "left_semi").where(F.col("n") > 0)
    postings = written(named.select(F.col("doc_id").alias("id"), F.explode("prefix").alias("gram")), "ngram-postings")
    # An n-gram of very many sets is dealt out in pairs of blocks, so that any two sets still meet.
    blocks = F.ceil(F.col("held") / BLOCK)
    held = postings.groupBy("gram").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") > 1).select("gram", "held", blocks.alias("blocks"))
    held = written(held, "ngram-holders")
    buckets = (held.agg(F.sum(F.col("held") * F.col("blocks"))).first()[0] or 0) // BUCKET + 1
    # Most n-grams of a prefix are in no other one. Only the others' sets get their parity bits along.
    shared = postings.join(held, "gram").withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
    shared = shared.select("id", "gram", "blocks", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    cell = F.when(F.col("blocks") == 1, F.col("gram")).otherwise(F.xxhash64("gram", F.least("own", "other"), F.greatest("own", "other")))
    sketches = sets.select(F.col("doc_id").alias("id"), "n", "bits")
    dealt = written(shared.select("id", cell.alias("cell")).distinct(), "ngram-cells").join(sketches, "id")
    dealt = dealt.select("id", "n", "bits", "cell").withColumn("bucket", F.pmod(F.xxhash64("cell"), F.lit(buckets)))
    return written(dealt.groupBy("bucket").applyInPandas(_near_linker(percent), "a long, b long"), "ngram-links")


def ngram_components(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Component of each document under links of similar sets: doc_id, n_shingles, component_id.

    Two documents link when 100 * shared n-grams >= `percent` * all their
    n-grams. `component_id` is the smallest doc_id that links reach, the own
    one at least. Empty and null texts link with nothing. Rows with one doc_id
    are one document, linked with what any of them is like. Rows without a
    doc_id take the component of equal sets, or null.
    """
    docs = docs.select("doc_id", "text")
    sets = written(prefix_sets(docs, ngram_counts(docs, width), width, percent), "ngram-sets")
    classes = (
        sets.where((F.col("n") > 0) & F.col("doc_id").isNotNull())
        .groupBy("n", "one", "two")
        .agg(F.min("doc_id").alias("id"))
    )
    classes = written(classes, "ngram-classes")
    linked = verified_components(docs, candidate_links(sets, classes, percent), width, percent)
    named = classes.select("n", "one", "two", "id").join(linked, "id", "left").select("n", "one", "two", F.coalesce("component", "id").alias("component"))
    found = sets.select("doc_id", "n", "one", "two").join(named, ["n", "one", "two"], "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def without_near_copies(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """`docs` with one document of each component: the one that names it. Rows without a doc_id stay."""
    parts = ngram_components(docs, width, percent).where(F.col("doc_id").isNotNull())
    ids = parts.groupBy("doc_id").agg((F.min("component_id") == F.col("doc_id")).alias("kept"), F.count(F.lit(1)).alias("n"))
    # Written tables have a known size, so small ones are sent to the texts, which then stay in place.
    odd = written(ids.where(~F.col("kept") | (F.col("n") > 1)), "near-copies")
    again = written(odd.where("kept").select("doc_id"), "repeated-documents")
    once = docs.join(odd.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    return once.unionByName(docs.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns))


def link_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy component of every document."""
    return ngram_components(read_table(spark, folder, "documents"))
