"""Approximate nearest neighbours by multiprobe p-stable hashing."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glyphdraw.functions.shipping import ship_by_value
from glyphdraw.llm.common import stored

ship_by_value(__name__)

TABLES = 2
PROJECTIONS = 16
SAMPLE = 4000
TARGET = 0.98
ROW_BLOCK = 20_000
QUERY_BLOCK = 2_000


class Hashing:
    """Tables of buckets: each cuts random Gaussian projections of a vector into cells of one width."""

    def __init__(self, dimensions: int, width: float, tables: int = TABLES, projections: int = PROJECTIONS):
        rng = np.random.default_rng(3)
        self.width, self.reach = width, math.inf
        self.maps = [(rng.normal(size=(dimensions, projections)), rng.uniform(0, 1, projections)) for _ in range(tables)]

    def buckets(self, vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per table, the distinct buckets of the vectors and the bucket of each vector."""
        out = []
        for a, b in self.maps:
            cells, of = np.unique(np.floor(vectors @ a / self.width + b).astype(np.int32), axis=0, return_inverse=True)
            out.append((cells, of.ravel()))
        return out

    def distances(self, query: np.ndarray, index) -> np.ndarray:
        """For each vector, how far the perturbation from the query's bucket to the vector's goes, in its nearer table.

        A bucket's estimated chance to hold a near neighbour falls with the
        summed squares of the gaps between the query's projections and the
        bucket's cells.
        """
        best = None
        for (a, b), (cells, of) in zip(self.maps, index):
            at = query @ a / self.width + b
            low = int(cells.min())
            steps = np.arange(low, int(cells.max()) + 1)[:, None]
            gaps = np.maximum(np.maximum(steps - at, at - steps - 1), 0) ** 2
            score = gaps[cells - low, np.arange(len(at))].sum(axis=1)[of]
            best = score if best is None else np.minimum(best, score)
        return best


def fit(sample: np.ndarray, k: int, target: float = TARGET) -> Hashing:
    """Cell width and probing reach that find ``target`` of the true neighbours within the sample.

    Neighbours lie closer among more vectors, so the reach is on the safe side
    for a larger table.
    """
    queries = sample[:200]
    nearest = []
    for i, q in enumerate(queries):
        d = ((sample - q) ** 2).sum(axis=1)
        d[i] = np.inf
        nearest.append(np.argsort(d)[:min(k, len(sample) - 1)])
    spans = [np.sqrt(((sample[n] - q) ** 2).sum(axis=1)) for q, n in zip(queries, nearest)]
    width = float(np.median(np.concatenate(spans))) if len(sample) > 1 else 1.0
    hashing = Hashing(sample.shape[1], width if width > 0 else float(np.abs(sample).max()))
    index = hashing.buckets(sample)
    reached = [hashing.distances(q, index)[n] for q, n in zip(queries, nearest)]
    if len(sample) > 1:
        hashing.reach = float(np.quantile(np.concatenate(reached), target))
    return hashing


def usable(vectors: DataFrame) -> DataFrame:
    """``id, vector`` of the rows that can be compared: finite, without nulls and not zero."""
    v = F.col("vector").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return vectors.select("id", v.alias("vector")).where(F.col("id").isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0))


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows found for each query: ``query_id, rank, id, score``.

    Both inputs have ``id`` and ``vector``.  ``score`` is the Euclidean distance
    in double precision; ties go to the smaller id.  A row with the query's own
    id is no candidate.  Rows with a null id, or a vector that is null, zero or
    holds null or non-finite components, take no part, nor do vectors whose
    length is not the most common one.  Without usable rows the result is empty.

    Queries meet all rows in blocks of bounded size, dealt by a hash of the id,
    so equal vectors spread evenly.  Within a block a query visits buckets in
    the order of their estimated success, merges the candidates of all tables
    and ranks them by exact distance.
    """
    rows = stored(usable(vectors), "neighbours")
    asked = stored(usable(queries), "neighbours")
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    empty = rows.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    if common is None:
        return empty
    rows, asked = (df.where(F.size("vector") == common["n"]) for df in (rows, asked))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toPandas()  # bounded by SAMPLE
    hashing = fit(np.vstack(sample["vector"]), k)
    row_blocks, query_blocks = max(1, math.ceil(common["count"] / ROW_BLOCK)), max(1, math.ceil(asked.count() / QUERY_BLOCK))

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def dealt(blocks: int):
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    left = asked.select("id", "vector", dealt(query_blocks).alias("q"), every(row_blocks).alias("r"))
    right = rows.select("id", "vector", dealt(row_blocks).alias("r"), every(query_blocks).alias("q"))

    def search(wanted: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(wanted) and len(block):
            ids, data = block["id"].to_numpy(), np.vstack(block["vector"])
            index = hashing.buckets(data)
            for query_id, q in zip(wanted["id"], wanted["vector"]):
                far = np.where(ids == query_id, np.inf, hashing.distances(q, index))
                # Fewer than k within reach: go on to the next buckets.
                reach = max(hashing.reach, np.partition(far, min(k, len(far)) - 1)[min(k, len(far)) - 1])
                near = np.flatnonzero((far <= reach) & (far < np.inf))
                score = np.sqrt(((data[near] - q) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], score))[:k]
                found += zip([query_id] * len(best), ids[near][best], score[best])
        return pd.DataFrame(found, columns=["query_id", "id", "score"]).astype({"query_id": "int64", "id": "int64", "score": "float64"})

    found = left.groupBy("q", "r").cogroup(right.groupBy("q", "r")).applyInPandas(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
