"""Verify which sets of a candidate family are similar, however large the family.

Candidate links join sets into families; every true link lies within one.
Large families are dealt out in blocks that share a few anchor sets. Most
members then hang together, and only those that do not are compared with the
rest. So near copies by the thousand cost little more than their number, and
no task holds a whole family.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.words import shingles
from tallyspark.operators.components import connected_components
from tallyspark.session import written

BLOCK = 64
ANCHORS = 16
#: Blocks are wider where sets from outside meet a whole family, since each goes to every block.
WIDE = 8


def _linker(percent: int):
    """Links between sets of different `component` in one block; each probing row meets all others.

    Links that join parts already joined are left out, so a block yields
    fewer links than it has rows.
    """

    def link(block: pd.DataFrame) -> pd.DataFrame:
        # A set may be in a block twice, to meet others and to be met; the copy that probes stays.
        block = block.sort_values("probe", ascending=False, kind="stable").drop_duplicates(["id", "items"])
        sets = [np.frombuffer(x, np.uint64) for x in block["items"]]
        sizes = np.array([len(s) for s in sets])
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        _, codes = np.unique(np.concatenate(sets), return_inverse=True)
        held = np.zeros(len(codes), np.int64)
        ids, part = block["id"].to_numpy(), np.unique(block["component"].to_numpy(), return_inverse=True)[1]
        links = []
        for k in np.flatnonzero(block["probe"].to_numpy()):
            if (part == part[k]).all():
                continue
            own = codes[starts[k] : starts[k] + sizes[k]]
            held[own] = 1
            both = np.add.reduceat(held[codes], starts)
            held[own] = 0
            for m in np.flatnonzero((100 * both >= percent * (sizes + sizes[k] - both)) & (part != part[k])):
                if part[m] != part[k]:
                    links.append((ids[k], ids[m]))
                    part[part == part[m]] = part[k]
        return pd.DataFrame(links, columns=["a", "b"])

    return link


def similar_components(members: DataFrame, percent: int) -> DataFrame:
    """Components of sets with 100 * intersection >= percent * union: `id`, `component`, for linked ids.

    `members` has `id`, `family` and `items`, the distinct 64-bit items of a
    set as binary, none empty.
    """
    spread = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), n)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    blocks_of = lambda n: F.ceil(n / BLOCK)
    columns = ("family", "block", "chunk", "id", "items", "component", "probe")

    def linked(dealt: DataFrame) -> DataFrame:
        """Links within each block. Blocks are dealt out one by one, or a family's would stay in one task."""
        keys = ("family", "block", "chunk")
        return dealt.repartition(*keys).groupBy(*keys).applyInPandas(_linker(percent), "a long, b long")

    # Written tables have a known size, so small ones are sent to the sets, which then stay in place.
    sizes = written(members.groupBy("family").agg(F.count(F.lit(1)).alias("n")), "set-sizes")
    rows = members.join(sizes, "family").withColumn("blocks", blocks_of(F.col("n"))).withColumn("own", spread(F.col("blocks"), 1))
    rows = rows.withColumn("component", F.col("id")).withColumn("probe", F.lit(True)).withColumn("chunk", F.lit(0).cast("long"))
    anchors = rows.where((F.col("blocks") > 1) & (spread(F.ceil(F.col("n") / ANCHORS), 2) == 0)).withColumn("block", every(F.col("blocks")))
    dealt = rows.withColumn("block", F.col("own")).select(*columns).unionByName(anchors.where(F.col("block") != F.col("own")).select(*columns))
    links = written(linked(dealt), "set-links")

    # In families of several blocks, whoever is outside the largest part still has to meet everyone.
    parts = (
        rows.where(F.col("blocks") > 1)
        .select("family", "id", "blocks")
        .join(connected_components(links), "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
    )
    parts = written(parts, "set-parts")
    main = (
        parts.groupBy("family", "component")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("family")
        .agg(F.max_by("component", F.struct("n", "component")).alias("main"), (F.sum("n") - F.max("n")).alias("outside"))
        .where(F.col("outside") > 0)
    )
    rest = (
        members.join(parts, ["family", "id"])
        .join(main, "family")
        .withColumn("blocks", F.ceil(F.col("blocks") / WIDE))
        .withColumn("chunks", F.ceil(blocks_of(F.col("outside")) / WIDE))
        .withColumn("own", spread(F.col("blocks"), 1))
    )
    probing = (
        rest.where(F.col("component") != F.col("main"))
        .withColumn("probe", F.lit(True))
        .withColumn("chunk", spread(F.col("chunks"), 3))
        .withColumn("block", every(F.col("blocks")))
    )
    met = rest.withColumn("probe", F.lit(False)).withColumn("block", F.col("own")).withColumn("chunk", every(F.col("chunks")))
    late = linked(probing.select(*columns).unionByName(met.select(*columns)))
    return connected_components(links.unionByName(late))


def verified_components(docs: DataFrame, candidates: DataFrame, width: int, percent: int) -> DataFrame:
    """Components `id`, `component` of the candidate links `a`, `b` that hold on the whole texts of `docs`."""
    families = written(connected_components(candidates).withColumnRenamed("component", "family"), "set-families")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = [own.tobytes() for own in shingles(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("family"), pa.array(items, pa.binary())], ["id", "family", "items"])

    texts = docs.select(F.col("doc_id").alias("id"), "text").join(families, "id").select("id", "family", "text")
    members = written(texts.mapInArrow(whole, "id long, family long, items binary").where(F.length("items") > 0), "set-members")
    return similar_components(members, percent)
