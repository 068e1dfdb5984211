"""Mine hard negatives: rows of another label that score just below an anchor's positives.

Rows are searched through cover trees.  Every node covers its rows by a centre
and a radius, which bounds their inner products with an anchor, so a search
skips nodes outside the windows of scores it looks for.  Rows get one more
component that brings them all to the same norm; on that sphere the bounds are
angles and hold for inner products, whatever the norms were.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glyphdraw.functions.shipping import ship_by_value
from glyphdraw.llm.common import stored

ship_by_value(__name__)

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
HARD = (30, 90, 100)  # a negative's score lies between these parts of the positive's
PIVOTS = 256  # at most; they are the top level of the tree and are known to every task
PART = 5_000  # rows in one tree
FANOUT, LEAF, BASE = 8, 1_000, 1.3
LOWEST, HIGHEST = -(2**62), 2**62


def lifted(vectors: np.ndarray, norm: float) -> np.ndarray:
    """Vectors with one more component, which gives each the norm ``norm``."""
    rest = np.maximum(norm**2 - (vectors**2).sum(axis=1), 0)
    return np.c_[vectors, np.sqrt(rest)]


def score_bounds(query: np.ndarray, centres: np.ndarray, angles: np.ndarray, norm: float) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of a query with any row within ``angles`` of lifted ``centres``, a little widened."""
    size = float(np.sqrt(query @ query))
    if not size or not norm:
        return np.full(len(centres), -1.0), np.full(len(centres), 1.0)
    between = np.arccos(np.clip(centres[:, :-1] @ query / (size * norm), -1, 1))
    slack = 1 + 1e-7 * size * norm
    return size * norm * np.cos(np.minimum(between + angles, np.pi)) - slack, size * norm * np.cos(np.maximum(between - angles, 0)) + slack


def angle(distance: np.ndarray, norm: float) -> np.ndarray:
    """Angle between points of a sphere at the given distance."""
    return 2 * np.arcsin(np.clip(distance / (2 * norm or 1), 0, 1))


class CoverTree:
    """Rows below nodes whose covering radii shrink level by level."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors.astype(np.float64)
        self.norm = float(np.sqrt((self.vectors**2).sum(axis=1).max(initial=0)))
        self.whole = None if self.norm**2 < 2**52 else vectors  # larger products need integers to be exact
        self.points = lifted(self.vectors, self.norm)
        self.below: dict[int, tuple] = {}
        self.leaves: dict[int, tuple] = {}
        self.root = self._grow(np.arange(len(ids)), np.linalg.norm(self.points - self.points[:1], axis=1))

    def _grow(self, members: np.ndarray, distance: np.ndarray) -> int:
        """Add the node of ``members``, given their distance to its centre."""
        node, radius = len(self.below) + len(self.leaves), distance.max(initial=0)
        if len(members) <= LEAF or not radius:
            self.leaves[node] = self.ids[members], self.labels[members], self.vectors[members], None if self.whole is None else self.whole[members]
            return node
        self.below[node] = ()
        # The farthest row becomes the next centre until all are covered by the radius of the next level.
        centres, nearest, owner = [], np.full(len(members), np.inf), np.zeros(len(members), np.int64)
        while len(centres) < FANOUT and (not centres or nearest.max() > radius / BASE):
            centres.append(int(nearest.argmax()) if centres else int(distance.argmin()))
            to = np.linalg.norm(self.points[members] - self.points[members[centres[-1]]], axis=1)
            owner[to < nearest] = len(centres) - 1
            nearest = np.minimum(nearest, to)
        groups = [owner == i for i in range(len(centres))]
        children = [self._grow(members[g], nearest[g]) for g in groups]
        self.below[node] = (np.array(children), self.points[members[centres]], angle(np.array([nearest[g].max() for g in groups]), self.norm))
        return node

    def search(self, query: np.ndarray, own: int, label: int, same: bool, low: np.ndarray, high: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
        """The ``k`` highest scores in each window ``low .. high``, ties to the smaller id: ``window, id, score``.

        Nodes come up by the best score that they may still add to a window.
        """
        point = query.astype(np.float64)
        exact = self.whole is not None or float(np.sqrt(point @ point)) * self.norm >= 2**52
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(low)
        least = low.copy()
        agenda = [(0.0, self.root, -np.inf, np.inf)]
        while agenda:
            _, node, bottom, top = heapq.heappop(agenda)
            if not ((top >= least) & (bottom <= high)).any():
                continue
            if node in self.below:
                children, centres, angles = self.below[node]
                bottoms, tops = score_bounds(point, centres, angles, self.norm)
                fits = (tops[:, None] >= least) & (bottoms[:, None] <= high)
                best = np.where(fits, np.minimum(tops[:, None], high), -np.inf).max(axis=1)
                for i in np.flatnonzero(fits.any(axis=1)).tolist():
                    heapq.heappush(agenda, (-best[i], int(children[i]), bottoms[i], tops[i]))
                continue
            ids, labels, vectors, whole = self.leaves[node]
            scores = (vectors.astype(np.int64) if whole is None else whole) @ query if exact else (vectors @ point).astype(np.int64)
            fits = np.flatnonzero((scores >= least.min()) & (scores <= high.max()) & ((labels == label) == same) & (ids != own))
            ids, scores = ids[fits], scores[fits]
            for w in range(len(low)) if len(fits) else ():
                inside = (scores >= least[w]) & (scores <= high[w])
                if inside.any():
                    some, values = np.r_[found[w][0], ids[inside]], np.r_[found[w][1], scores[inside]]
                    first = np.lexsort((some, -values))[:k]
                    found[w] = some[first], values[first]
                    if len(first) == k:
                        least[w] = values[first[-1]]
        for w, (ids, values) in enumerate(found):
            yield from zip(itertools.repeat(w), ids.tolist(), values.tolist())


def whole_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """``id, label, vector`` with each component multiplied by ``scale`` and rounded down.

    Rows with a null id or label, a null or empty vector, or a component that is
    null or not finite, are left out.
    """
    usable = "id is not null and label is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    return rows.where(usable).select(
        F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        F.transform("vector", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def in_cells(rows: DataFrame, pivots: int = PIVOTS, part: int = PART) -> tuple[DataFrame, DataFrame, float]:
    """Rows dealt to the nearest of some pivot rows, the cells with their covering angles, and the largest norm.

    A cell with more than ``part`` rows has several parts, dealt by id, so that
    very many equal or close rows do not meet in one task.
    """
    norm = float(rows.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))).first()[0] or 0)
    count = min(pivots, 1 + rows.count() // part)
    chosen = rows.orderBy(F.xxhash64("id"), "id", "vector").limit(count).select("vector").collect()
    tops = lifted(np.array([r.vector for r in chosen], dtype=np.float64).reshape(len(chosen), -1), norm) if chosen else np.zeros((0, 1))

    def deal(batches):
        for b in batches:
            points = lifted(np.stack(b["vector"]).astype(np.float64), norm)
            distance = np.sqrt(np.maximum(2 * norm**2 - 2 * points @ tops.T, 0))
            yield b.assign(cell=distance.argmin(axis=1), distance=distance.min(axis=1))

    dealt = stored(rows.mapInPandas(deal, "id long, label long, vector array<long>, cell int, distance double"), "hard-negatives")
    cells = dealt.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / part).cast("int").alias("parts"), F.max("distance").alias("radius"))
    centres = dealt.sparkSession.createDataFrame([(i, t.tolist()) for i, t in enumerate(tops)], "cell int, centre array<double>")
    cells = stored(cells.join(centres, "cell"), "hard-negatives")
    placed = dealt.join(F.broadcast(cells.select("cell", "parts")), "cell").select(
        "cell", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"), "id", "label", "vector")
    return placed, cells, norm


def best_scores(placed: DataFrame, cells: DataFrame, norm: float, anchors: DataFrame, same: bool, k: int) -> DataFrame:
    """The ``k`` best rows of the same or of other labels in each window of each anchor: ``anchor, window, rank, id, score``.

    ``anchors`` has ``id, label, vector`` and the arrays ``windows, low, high``.
    An anchor goes to the cells that may hold a score in one of its windows.
    Each task grows the tree of one part and then reads its anchors batch by batch.
    """
    tops = cells.orderBy("cell").collect()  # at most as many as pivots
    centres = np.array([t.centre for t in tops], dtype=np.float64)
    angles = angle(np.array([t.radius for t in tops]), norm) + 1e-7

    def visit(batches):
        for b in batches:
            visits = []
            for vector, low, high in zip(b["vector"], b["low"], b["high"]):
                bottom, top = score_bounds(vector.astype(np.float64), centres, angles, norm)
                fits = ((top[:, None] >= low) & (bottom[:, None] <= high)).any(axis=1)
                visits.append([(tops[i].cell, part) for i in np.flatnonzero(fits) for part in range(tops[i].parts)])
            b["cell"], b["part"] = [[c for c, _ in v] for v in visits], [[p for _, p in v] for v in visits]
            yield b

    def search(batches):
        tree, held, at = None, [], None
        for b in batches:
            for key, run in b.groupby(["cell", "part", "anchor"], sort=True):
                if not key[2]:
                    held = held + [run] if at == key[:2] and tree is None else [run]
                    tree, at = None, key[:2]
                    continue
                if at != key[:2]:
                    continue
                if tree is None:
                    rows = pd.concat(held)
                    tree, held = CoverTree(rows["id"].to_numpy(), rows["label"].to_numpy(), np.stack(rows["vector"])), []
                found = [
                    (anchor, int(windows[w]), i, score)
                    for anchor, label, vector, windows, low, high in zip(*[run[c] for c in ("id", "label", "vector", "windows", "low", "high")])
                    for w, i, score in tree.search(vector, anchor, label, same, low, high, k)]
                yield pd.DataFrame(found, columns=["anchor", "window", "id", "score"])

    spread = "id long, label long, vector array<long>, windows array<long>, low array<long>, high array<long>"
    visits = anchors.mapInPandas(visit, spread + ", cell array<int>, part array<int>")
    asked = visits.select(F.inline(F.arrays_zip("cell", "part")), F.lit(True).alias("anchor"), "id", "label", "vector", "windows", "low", "high")
    none = F.lit(None).cast("array<long>")
    rows = placed.select("cell", "part", F.lit(False).alias("anchor"), "id", "label", "vector", none.alias("windows"), none.alias("low"), none.alias("high"))
    found = rows.union(asked).repartition("cell", "part").sortWithinPartitions("cell", "part", "anchor").mapInPandas(
        search, "anchor long, window long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine(rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, hard: tuple[int, int, int] = HARD) -> DataFrame:
    """Hard negatives of each anchor and positive: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` and ``anchors`` come from ``whole_vectors``; ids are unique and all
    vectors have one length.  Scores are exact inner products.  An anchor's
    positives are its best rows of the same label; the negatives are the best
    rows of other labels with ``hard[0] * positive <= hard[2] * negative <=
    hard[1] * positive``, ties to the smaller id.  An anchor without positives,
    or a positive without such rows, gives no row.
    """
    rows = stored(rows, "hard-negatives")
    placed, cells, norm = in_cells(rows)
    anywhere = anchors.select("id", "label", "vector", *[F.array(F.lit(v).cast("long")).alias(c) for c, v in (("windows", 0), ("low", LOWEST), ("high", HIGHEST))])
    near = stored(best_scores(placed, cells, norm, anywhere, True, positives), "hard-negatives").select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    least, most, whole = hard
    score = F.col("positive_score")
    low, high = F.ceil(score * least / whole), F.floor(score * most / whole)
    windows = near.select("anchor", "positive_id", low.cast("long").alias("low"), high.cast("long").alias("high")).where("low <= high")
    listed = windows.groupBy("anchor").agg(F.collect_list(F.struct("positive_id", "low", "high")).alias("w"))  # at most as many as positives
    asked = anchors.join(listed, anchors["id"] == listed["anchor"]).select(
        "id", "label", "vector", F.col("w.positive_id").alias("windows"), F.col("w.low").alias("low"), F.col("w.high").alias("high"))
    found = best_scores(placed, cells, norm, asked, False, negatives).withColumnRenamed("window", "positive_id")
    return found.join(near, ["anchor", "positive_id"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
