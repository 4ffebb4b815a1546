"""Exact top-k inner-product search by histogram selection.

Queries and candidates are scored in blocks. Histograms of the scores, each
round 256 times finer, close in on every query's k-th highest score; then only
scores that reach it are kept, ties going to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.session import written
from tallyspark.sources.tables import read_table

BINS = 256
QUERY_BLOCK = 256
ROW_BLOCK = 2048


def whole_vectors(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """`vec_id` and `ints`: floor(scale * x) of each component; without vectors that hold null, NaN or infinity."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", finite)).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))).alias("ints")
    )


def _matrix(rows: pd.Series) -> np.ndarray:
    """Rows of one width; shorter vectors end in zeros."""
    out = np.zeros((len(rows), max(map(len, rows), default=0)))
    for k, row in enumerate(rows):
        out[k, : len(row)] = row
    return out


def _blocks(size: int):
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for k in range(0, len(frame), size):
                part = frame.iloc[k : k + size]
                m = _matrix(part["ints"])
                yield pd.DataFrame({"ids": [part["vec_id"].to_numpy(np.int64).tobytes()], "width": m.shape[1], "data": [m.tobytes()]})

    return pack


def _scores(ids: bytes, width: int, data: bytes, own: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(candidate ids, scores by query and candidate); a query's own row scores minus infinity.

    Products of whole numbers are exact in doubles up to 2^53.
    """
    ids = np.frombuffer(ids, np.int64)
    m = np.frombuffer(data).reshape(len(ids), width)
    common = min(width, queries.shape[1])
    scores = queries[:, :common] @ m[:, :common].T
    scores[own[:, None] == ids[None, :]] = -np.inf
    return ids, scores


def _histograms(k: int, bins: int):
    """Counts of each block's scores in the bins of each query's interval, from the top to the block's own k-th."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for r in frame.itertuples(index=False):
                own, queries = np.asarray(r.query_ids), _matrix(pd.Series(list(r.query_ints)))
                _, scores = _scores(r.ids, r.width, r.data, own, queries)
                top = -np.sort(-scores, axis=1)[:, :k] if scores.shape[1] <= k else -np.sort(-np.partition(scores, -k, axis=1)[:, -k:], axis=1)
                low, step = np.asarray(r.lows)[:, None], float(r.step)
                at = np.floor((top - low) / step)
                q, c = np.nonzero(np.isfinite(top) & (at >= 0))
                # What lies above the interval counts in one more bin.
                found = pd.DataFrame({"query_id": own[q], "bin": np.minimum(at[q, c], bins).astype(np.int64)})
                yield found.groupby(["query_id", "bin"]).size().rename("n").reset_index()

    return count


def _reaching(k: int):
    def keep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for r in frame.itertuples(index=False):
                own, queries = np.asarray(r.query_ids), _matrix(pd.Series(list(r.query_ints)))
                ids, scores = _scores(r.ids, r.width, r.data, own, queries)
                q, c = np.nonzero((scores >= np.asarray(r.lows)[:, None]) & np.isfinite(scores))
                found = pd.DataFrame({"query_id": own[q], "vec_id": ids[c], "score": scores[q, c].astype(np.int64)})
                # Many ties at the k-th score: the smaller ids of a block are enough.
                yield found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)

    return keep


def top_scores(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k highest inner products of each query with all other vectors: query_id, rank, vec_id, score.

    `vectors` comes from `whole_vectors`. A query gets fewer rows if there are
    fewer candidates. Rows that repeat a vec_id are candidates each; as a query
    such an id counts once, with its smallest vector, and none of its rows is a
    candidate for it. No pair leaves a task unless it can be in a result.
    """
    spark = vectors.sparkSession
    rows = written(vectors.mapInPandas(_blocks(ROW_BLOCK), "ids binary, width int, data binary"), "search-rows")
    queries = vectors.where(is_query).groupBy("vec_id").agg(F.min("ints").alias("ints"))
    n_queries, longest = queries.count(), vectors.agg(F.max(F.aggregate("ints", F.lit(0.0), lambda s, x: s + x * x))).first()[0]
    # No product exceeds the greatest squared length.
    span = int(longest or 0) + 1
    blocks = F.pmod(F.xxhash64("vec_id"), F.lit(-(-n_queries // QUERY_BLOCK) or 1))
    states = written(queries.select(blocks.alias("block"), "vec_id", "ints", F.lit(-float(span)).alias("low")), "search-state")
    width = 2 * span + 1

    def paired(states: DataFrame, step: int) -> DataFrame:
        """Each block of queries with each block of rows; a block holds a few hundred queries."""
        one = F.sort_array(F.collect_list(F.struct("vec_id", "ints", "low")))
        packed = states.groupBy("block").agg(one.alias("q")).select(
            F.col("q.vec_id").alias("query_ids"), F.col("q.ints").alias("query_ints"), F.col("q.low").alias("lows"), F.lit(float(step)).alias("step")
        )
        return rows.crossJoin(packed)

    while width > 1:
        width = -(-width // BINS)
        counts = paired(states, width).mapInPandas(_histograms(k, BINS), "query_id long, bin long, n long")
        down = Window.partitionBy("query_id").orderBy(F.col("bin").desc())
        kth = (
            counts.groupBy("query_id", "bin")
            .agg(F.sum("n").alias("n"))
            .withColumn("reached", F.sum("n").over(down))
            .where(F.col("reached") >= k)
            .groupBy("query_id")
            .agg(F.max("bin").alias("bin"))
        )
        states = written(
            states.join(kth, F.col("vec_id") == F.col("query_id"), "left").select(
                "block", "vec_id", "ints", (F.col("low") + F.coalesce("bin", F.lit(0)) * width).alias("low")
            ),
            "search-state",
        )
    found = paired(states, 1).mapInPandas(_reaching(k), "query_id long, vec_id long, score long")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Ten highest scores of every hundredth embedding against all others."""
    vectors = whole_vectors(read_table(spark, folder, "embeddings"))
    return top_scores(vectors, F.col("vec_id") % 100 == 0)
