"""Names drawn character by character, each by how often it follows the one before it.

A name starts at ``START`` and ends when ``END`` follows.  The draw at each
place is a hash of the seed, the name's position in the series and the place,
so a series is the same however it is split over tasks.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphdraw.functions.hashing import PURPOSE_NEXT, draw_hash
from glyphdraw.functions.shipping import ship_by_value
from glyphdraw.functions.text import counted, split_chars
from glyphdraw.functions.xxh64 import hash_long
from glyphdraw.operators.grouped_draws import grouped_intervals, grouped_lookup
from glyphdraw.operators.intervals import materialize

ship_by_value(__name__)

START = "start"  # longer than any character
END = ""
# Largest number of adjacent pairs that every task may hold, about 100 MB.
MAX_PAIRS = 2_500_000


def followers(names: DataFrame, text: str) -> DataFrame:
    """Sampling intervals of what follows each character in ``text``; repeated rows count each time."""
    towns = names.where(counted(F.col(text))).groupBy(text).agg(F.count(F.lit(1)).alias("n"))
    chars = split_chars(F.col(text))
    pairs = F.arrays_zip(F.concat(F.array(F.lit(START)), chars).alias("previous"), F.concat(chars, F.array(F.lit(END))).alias("following"))
    counts = towns.select("n", F.inline(pairs)).groupBy("previous", "following").agg(F.sum("n").alias("frequency"))
    return materialize(grouped_intervals(counts, "previous", "following"), "models")


class Chain:
    """The intervals of all characters, end to end on one line, for draws on whole arrays."""

    def __init__(self, pairs: pd.DataFrame):
        pairs = pairs.sort_values(["previous", "hi"])
        states, self.state = np.unique(pairs["previous"].to_numpy(object), return_inverse=True)
        self.total = pairs.groupby("previous")["total"].first().reindex(states).to_numpy(np.int64)
        self.base = np.cumsum(self.total) - self.total
        self.ends = self.base[self.state] + pairs["hi"].to_numpy(np.int64)
        self.following = pairs["following"].to_numpy(object)
        places = {c: i for i, c in enumerate(states)}
        self.next = np.array([places.get(c, -1) for c in self.following])  # nothing follows the end
        self.start = places[START]

    def walk(self, prefix: np.ndarray) -> np.ndarray:
        """One name for each hash of seed and position."""
        names = np.full(len(prefix), "", dtype=object)
        at, state, place = np.arange(len(prefix)), np.full(len(prefix), self.start), 1
        while len(at):
            drawn = np.mod(hash_long(np.full(len(at), place), prefix[at]), self.total[state])
            found = np.searchsorted(self.ends, self.base[state] + drawn, side="right")
            names[at] += self.following[found]
            going = self.next[found] >= 0
            at, state, place = at[going], self.next[found][going], place + 1
        return names


def series(positions: DataFrame, model: DataFrame, seed: int, most_pairs: int = MAX_PAIRS) -> DataFrame:
    """``position, name`` for each row of ``positions``.

    Tasks walk through the whole model while it has at most ``most_pairs``
    adjacent pairs.  Beyond that, one join per place draws the same names.
    """
    pairs = model.where("bucket = lo div width").select("previous", "following", "hi", "total")
    if pairs.count() > most_pairs:
        return _joined_series(positions, model, seed)
    shared = positions.sparkSession.sparkContext.broadcast(pairs.toPandas())

    def walk(batches):
        chain = Chain(shared.value)
        for b in batches:
            yield pd.DataFrame({"position": b["position"], "name": chain.walk(b["prefix"].to_numpy())})

    return positions.select("position", draw_hash(seed, PURPOSE_NEXT, F.col("position")).alias("prefix")).mapInPandas(walk, "position long, name string")


def _joined_series(positions: DataFrame, model: DataFrame, seed: int) -> DataFrame:
    going, ended, place = positions.select("position", F.lit("").alias("name"), F.lit(START).alias("previous")), [], 1
    while not going.isEmpty():
        hashed = draw_hash(seed, PURPOSE_NEXT, F.col("position"), F.lit(place).cast("long"))
        drawn = grouped_lookup(going, model, "previous", "following", hashed)
        longer = materialize(drawn.select("position", F.concat("name", "following").alias("name"), F.col("following").alias("previous")), "series")
        ended.append(longer.where(F.col("previous") == END).select("position", "name"))
        going, place = longer.where(F.col("previous") != END), place + 1
    return reduce(DataFrame.union, ended)


def new_names(known: DataFrame, text: str, wanted: int, seed: int) -> DataFrame:
    """``position, name``: at least ``wanted`` different names of the series that ``text`` does not hold.

    They are all such names up to some position, each at its first one.  Fails when a
    series of a million names and a thousand for each wanted one has too few.
    """
    spark, model = known.sparkSession, followers(known, text)
    if model.isEmpty():
        raise ValueError("the table holds no name to learn from")
    used = known.select(F.col(text).alias("name")).distinct()
    found, drawn, size = None, 0, 4 * wanted + 50_000
    while True:
        names = series(spark.range(drawn, drawn + size).toDF("position"), model, seed)
        fresh = names.groupBy("name").agg(F.min("position").alias("position")).join(used, "name", "left_anti")
        if found is not None:
            fresh = found.unionByName(fresh).groupBy("name").agg(F.min("position").alias("position"))
        found, drawn = materialize(fresh, "series"), drawn + size
        if (count := found.count()) >= wanted:
            return found
        if drawn > 1_000_000 + 1_000 * wanted:
            raise ValueError(f"too few new names can be formed: {wanted} are wanted, and {drawn} draws gave {count}")
        size = drawn
