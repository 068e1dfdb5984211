"""Learn how characters are romanised from whole names, and romanise names by it.

No table says which letters of ``OKA MACHI`` belong to which character of its
name.  Expectation maximisation finds out: every way to cut the letters into
one piece per character counts by how likely the pieces were in the round
before.  Shares are summed as integers, so the result does not depend on the
order or partitioning of rows.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glyphdraw.functions.shipping import ship_by_value
from glyphdraw.functions.text import split_chars
from glyphdraw.operators.intervals import materialize

ship_by_value(__name__)

LONGEST = 8  # letters of one character
PIECES = 64  # likeliest readings of a character that a round hands to the next
ROUNDS = 6
EVEN = 0.05  # how strongly the first round favours cuts into pieces of like length
UNIT = 1 << 20  # a whole name in integer shares
TRUST = 2  # names that the usual readings of a character weigh beside those after a certain other one
FIRST = ""  # stands before the first character
TINY = 1e-300  # keeps a name that cannot be cut from dividing by zero
BLOCK_NAMES, BLOCK_CELLS = 512, 1 << 24  # names, and their characters times pieces, that are cut at once


def _pieces(forms, numbers: dict[str, int]) -> np.ndarray:
    """The number of the piece of each form, length and start; -1 where the piece would pass the form's end."""
    at = np.full((len(forms), LONGEST + 1, max(map(len, forms)) + 1), -1)
    for row, form in enumerate(forms):
        for start in range(len(form) + 1):
            ends = range(start, min(len(form), start + LONGEST) + 1)
            at[row, : len(ends), start] = [numbers.setdefault(form[start:end], len(numbers)) for end in ends]
    return at


def _likely(characters, pieces: np.ndarray, numbers: dict[str, int], weights: dict[str, dict[str, float]] | None) -> np.ndarray:
    """How likely each character is to be read as each of the ``pieces`` in its row."""
    if weights is None:
        return (pieces >= 0).astype(float)
    likely, known = np.empty(pieces.shape), np.zeros(len(numbers) + 1)  # the last one stands for -1
    rows = defaultdict(list)
    for row, character in enumerate(characters):
        rows[character].append(row)
    for character, same in rows.items():
        found = {numbers[piece]: w for piece, w in weights.get(character, {}).items() if piece in numbers}
        known[list(found)] = list(found.values())
        likely[same] = known[pieces[same]]
        known[list(found)] = 0
    return likely


def _place_shares(places: np.ndarray, sizes: np.ndarray, units: np.ndarray, likely: np.ndarray, whole: np.ndarray):
    """``rows, shares`` of each place, from the last to the first, for many names at once; the longest names come first.

    ``shares[name, length, start]`` is the part of ``whole[name]`` that falls
    to that piece among all ways to cut the name's form; ``rows`` are the rows
    of ``likely`` that ``units[name, place]`` gives for it.
    """
    names, width = len(places), likely.shape[2]
    live = [int((places > place).sum()) for place in range(places[0])]  # names that reach the place
    by_end = np.zeros_like(likely)
    for length in range(min(LONGEST + 1, width)):
        by_end[:, length, length:] = likely[:, length, : width - length]
    ahead = np.zeros((places[0] + 1, names, width))
    ahead[0, :, 0] = 1
    padded = np.zeros((names, LONGEST + width))
    before_end = np.lib.stride_tricks.sliding_window_view(padded, width, axis=1)[:, ::-1]
    for place, n in enumerate(live):
        padded[:n, LONGEST:] = ahead[place, :n]
        reached = np.einsum("nls,nls->ns", by_end.take(units[:n, place], axis=0), before_end[:n])
        least = sizes[:n] - (places[:n] - place - 1) * LONGEST  # fewer letters leave too many for the places to come
        if least.max() > 0:
            reached[np.arange(width) < least[:, None]] = 0
        np.divide(reached, np.maximum(reached.max(axis=1, keepdims=True), TINY), out=ahead[place + 1, :n])
    every = np.arange(names)
    padded = np.zeros((names, width + LONGEST))
    padded[every, sizes] = ahead[places, every, sizes] > 0
    behind = np.lib.stride_tricks.sliding_window_view(padded, width, axis=1)
    for place, n in reversed(list(enumerate(live))):
        rows = units[:n, place]
        shares = likely.take(rows, axis=0)
        shares *= behind[:n]
        before = np.einsum("nls->ns", shares)
        total = np.einsum("ns,ns->n", before, ahead[place, :n])
        shares *= (ahead[place, :n] * (whole[:n] / np.maximum(total, TINY))[:, None])[:, None]
        yield rows, shares
        np.divide(before, np.maximum(before.max(axis=1, keepdims=True), TINY), out=padded[:n, :width])


def cuts(name: str, form: str, weights: dict[str, dict[str, float]] | None):
    """``place, piece, share`` of every likely way to give each character of ``name`` its piece of ``form``.

    The shares of a place sum to 1.  Without ``weights`` all pieces are
    equally likely; a form that cannot be cut gives nothing.
    """
    numbers = {}
    likely = _likely(name, np.repeat(_pieces([form], numbers), len(name), axis=0), numbers, weights)
    for (place,), shares in _place_shares(np.array([len(name)]), np.array([len(form)]), np.arange(len(name))[None], likely, np.ones(1)):
        for length, start in np.argwhere(shares[0] > 0):
            yield int(place), form[start : start + length], float(shares[0, length, start])


def _blocks(names: pd.DataFrame):
    """Rows of like lengths, few enough at a time for their arrays to stay small."""
    places, sizes = names["name"].str.len(), names["form"].str.len()
    for _, rows in names.assign(places=places, sizes=sizes).groupby(np.frexp(places)[1]):
        rows = rows.sort_values(["sizes", "places"])
        each = (LONGEST + 1) * int(rows["places"].max()) * (int(rows["sizes"].max()) + 1)
        most = min(BLOCK_NAMES, max(1, BLOCK_CELLS // each))
        yield from (rows.iloc[at : at + most].sort_values("places", ascending=False) for at in range(0, len(rows), most))


def _block_shares(block: pd.DataFrame, numbers: dict[str, int], keys: dict[tuple, int], weights, in_context: bool) -> pd.DataFrame:
    """``key, piece, n``: integer shares of one block, by the numbers of its keys (``previous, character``) and pieces."""
    places, sizes, alike = (block[c].to_numpy() for c in ("places", "sizes", "alike"))
    pieces = _pieces(block["form"].tolist(), numbers)
    units = np.zeros((len(block), places[0]), dtype=int)
    owner, key_of = [], []
    for row, name in enumerate(block["name"]):
        own = {}
        for place, key in enumerate(zip([FIRST, *name] if in_context else itertools.repeat(None), name)):
            if key not in own:
                own[key] = len(owner)
                owner.append(row)
                key_of.append(keys.setdefault(key, len(keys)))
            units[row, place] = own[key]
    characters = [character for _, character in keys]
    pieces = pieces[owner]
    likely = _likely([characters[key] for key in key_of], pieces, numbers, weights)
    sums = np.zeros(likely.shape)
    for rows, shares in _place_shares(places, sizes, units, likely, UNIT / alike):
        sums[rows] += np.rint(shares, out=shares)  # a name has one row at a place
    some = np.nonzero(sums)
    return pd.DataFrame({"key": np.array(key_of)[some[0]], "piece": pieces[some], "n": sums[some].astype(int)})


def _shares(forms: DataFrame, weights, in_context: bool) -> DataFrame:
    """``previous, character, piece, n``: integer shares summed over all names (``previous`` is null unless ``in_context``)."""
    shared = None if weights is None else forms.sparkSession.sparkContext.broadcast(weights)

    def count(batches):
        known = None if shared is None else shared.value
        for b in batches:
            if b.empty:
                continue
            numbers, keys = {}, {}
            parts = [_block_shares(block, numbers, keys, known, in_context).groupby(["key", "piece"], as_index=False).sum() for block in _blocks(b)]
            sums = pd.concat(parts).groupby(["key", "piece"], as_index=False)["n"].sum()
            previous, character = (np.array(part, dtype=object)[sums["key"]] for part in zip(*keys))
            yield pd.DataFrame({"previous": previous, "character": character, "piece": np.array(list(numbers), dtype=object)[sums["piece"]], "n": sums["n"]})

    counted = forms.mapInPandas(count, "previous string, character string, piece string, n long")
    return counted.groupBy("previous", "character", "piece").agg(F.sum("n").alias("n"))


def _spread(names: DataFrame) -> DataFrame:
    """Deal names evenly to all tasks: few bytes of them are much work."""
    spark = names.sparkSession
    return names.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))))


def _likeliest(shares: DataFrame, keys: list[str], most: int, score: Column) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(score.desc(), "piece")
    return shares.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= most).drop("_place")


def learn_readings(names: DataFrame, name: str, form: str, rounds: int = ROUNDS) -> DataFrame:
    """``previous, character, piece``: the usual reading of each character, and those that differ after a certain other one.

    ``previous`` is null for a usual reading and empty at the start of a name.  Every distinct name counts once, shared by
    its forms.  Names and forms must not be null or empty.  Between rounds the
    driver holds at most ``PIECES`` readings of each distinct character.
    """
    pairs = names.select(F.col(name).alias("name"), F.col(form).alias("form")).distinct()
    alike = F.count(F.lit(1)).over(Window.partitionBy("name"))
    forms = materialize(_spread(pairs.withColumn("alike", alike)), "readings")
    weights = None
    for done in range(rounds):
        kept = _likeliest(_shares(forms, weights, False), ["character"], PIECES, F.col("n")).toPandas()
        sums = defaultdict(dict)
        for character, piece, n in kept.sort_values(["character", "piece"])[["character", "piece", "n"]].itertuples(index=False):
            sums[character][piece] = n if done else n * math.exp(-EVEN * len(piece) ** 2)
        weights = {c: {p: n / sum(known.values()) for p, n in known.items()} for c, known in sums.items()}
    shares = materialize(_shares(forms, weights, True), "readings")
    sums = shares.groupBy("character", "piece").agg(F.sum("n").alias("n"))
    usual = sums.select("character", "piece", (TRUST * UNIT * F.col("n") / F.sum("n").over(Window.partitionBy("character"))).alias("usual"))
    top = _likeliest(usual, ["character"], 1, F.col("usual"))
    special = _likeliest(shares.join(usual, ["character", "piece"]), ["previous", "character"], 1, F.col("n") + F.col("usual"))
    differs = special.join(top.select("character", F.col("piece").alias("_piece"), F.col("usual").alias("_usual")), "character")
    differs = differs.where((F.col("piece") != F.col("_piece")) & (F.col("n") + F.col("usual") > F.col("_usual")))
    return top.select(F.lit(None).cast("string").alias("previous"), "character", "piece").union(differs.select("previous", "character", "piece"))


def romanised(names: DataFrame, name: str, readings: DataFrame, out: str) -> DataFrame:
    """``name, out`` for each distinct ``name``, from its characters alone.

    Characters without a reading are silent, so ``out`` can be empty but is
    never null.  Null and empty names are left out.
    """
    texts = names.select(F.col(name).alias("_name")).where(F.char_length(name) > 0).distinct()
    texts = materialize(_spread(texts).withColumn("_id", F.monotonically_increasing_id()), "readings")  # a name of many characters travels once, not with each
    chars = split_chars(F.col("_name"))
    before = F.concat(F.array(F.lit(FIRST)), chars)
    places = texts.select("_id", F.posexplode(F.arrays_zip(before.alias("previous"), chars.alias("character"))).alias("_place", "_c")).select("_id", "_place", "_c.*").where("character is not null")
    usual = readings.where("previous is null").select("character", F.col("piece").alias("_usual"))  # one row per character
    special = readings.where("previous is not null").select("previous", "character", F.col("piece").alias("_special"))
    read = places.join(F.broadcast(usual), "character", "left").join(special, ["previous", "character"], "left")
    pieces = F.array_sort(F.collect_list(F.struct("_place", F.coalesce("_special", "_usual", F.lit("")).alias("piece"))))
    forms = read.groupBy("_id").agg(F.trim(F.array_join(F.transform(pieces, lambda p: p["piece"]), "")).alias(out))
    return texts.join(forms, "_id").select(F.col("_name").alias(name), out)


def code_point_sum(text: Column) -> Column:
    """Sum of the code points of ``text``."""
    return F.aggregate(split_chars(text), F.lit(0).cast("long"), lambda total, c: total + F.ascii(c))
