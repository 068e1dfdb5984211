"""Join documents whose sets of word triples overlap by a given Jaccard similarity."""

from __future__ import annotations

import heapq
import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glyphdraw.functions.shipping import ship_by_value
from glyphdraw.llm.common import RunningHash, chunks, components, mixed, stored

ship_by_value(__name__)

SHINGLE = 3
SIMILARITY = (90, 100)
BLOCK = 2_000_000  # shingles
SENT = 500_000  # shingles that a task hands over at once
# Low bits that shingles lose when they are sent out to find similar sets: the rest packs better, and chance meetings stay rare and are compared anyway.
SIGN_CUT = np.uint64(16)
# Size of the counted slice of shingles, as a multiple of the share in which similar sets may differ.
SLICE = 2

# Bytes that end a word (space and the control characters from tab to carriage return), and A-Z lower-cased.
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_FOLD = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], dtype=np.uint8)


def shingle_sets(texts, width: int = SHINGLE):
    """Sorted distinct 64-bit hashes of the word runs of each text, as one array per text.

    A text with fewer words than ``width`` has its whole word sequence as the
    only run; one without words has none.  Words are hashed for many texts at
    once from running sums over the bytes.
    """
    hashed = RunningHash()
    for _, texts_ in chunks(texts, 1 << 20):
        data = _FOLD[np.frombuffer(b"\n".join(texts_) + b"\n", np.uint8)]
        inside = np.diff(np.r_[False, ~_SPACE[data]].astype(np.int8), append=0)
        first = np.flatnonzero(inside[:-1] == 1)
        end = np.flatnonzero(np.r_[inside[:-1], 0] == -1)
        word = hashed.read(data).of(first, end)
        cuts = np.searchsorted(first, np.cumsum([0, *(len(t) + 1 for t in texts_)]))
        run = np.zeros(len(word), dtype=np.uint64)
        for k in range(min(width, len(word))):
            run[:len(word) - k] = mixed(run[:len(word) - k] + word[k:] + np.uint64(k + 1))
        for a, b in itertools.pairwise(cuts.tolist()):
            if b - a >= width:
                yield np.unique(run[a:b - width + 1])
            elif b > a:
                whole = np.zeros(1, dtype=np.uint64)
                for k in range(b - a):
                    whole = mixed(whole + word[a + k] + np.uint64((k + 1) << 8 | (b - a)))
                yield whole
            else:
                yield word[:0]


def least_overlap(a, b, similarity: tuple[int, int] = SIMILARITY):
    """Smallest intersection with which sets of sizes ``a`` and ``b`` reach the similarity."""
    part, whole = similarity
    return -(-part * (a + b) // (whole + part))


def rare_part(shingles: np.ndarray, similarity: tuple[int, int] = SIMILARITY) -> tuple[np.ndarray, int]:
    """The shingles by which similar sets find each other, and how many of the most common ones to ignore.

    Under any order of all shingles, similar sets share one of their first
    ``n - least overlap + 1``.  The order used here begins with a fixed slice
    of the hash range, rarest first, and goes on by hash.  So only the slice
    has to be counted over the corpus, and passages that many documents quote
    come last.
    """
    part, whole = similarity
    first = len(shingles) + part * -len(shingles) // whole + 1 if len(shingles) else 0
    counted = int(np.searchsorted(shingles, np.uint64(min(2**64 - 1, SLICE * (whole - part) * 2**64 // whole))))
    return shingles[:max(first, counted)], max(0, counted - first)


# How soon a list counts as long; smaller values leave fewer lists to merge.
SKIP = 0.001


class OccurrenceSearch:
    """Finds, for each set of a block, earlier sets that share enough elements (T-occurrence search).

    Inverted lists are kept sorted.  For a query the longest lists are set
    aside; the short ones are merged with a heap, and a set seen often enough
    in them is looked up in the long lists by binary search.
    """

    def __init__(self, sets: list[np.ndarray], similarity: tuple[int, int] = SIMILARITY):
        self.sets, self.similarity, n = sets, similarity, max(1, len(sets))
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        _, element = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_inverse=True)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        self.elements = np.split(element, np.cumsum(self.sizes)[:-1])
        self.keys = np.sort(element * n + owner)
        self.bounds = np.searchsorted(self.keys, np.arange(element.max(initial=-1) + 2) * n)
        self.n = n

    def links(self):
        """Pairs of similar sets that join the block's groups: enough to connect each group, not all pairs."""
        root = list(range(len(self.sets)))

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        for q in np.argsort(self.sizes, kind="stable").tolist():
            for c in self._candidates(q, find):
                root[find(q)] = find(c)
                yield c, q

    def _candidates(self, q: int, find):
        part, whole = self.similarity
        mine, size = self.elements[q], int(self.sizes[q])
        if not size:
            return
        smallest = -(-part * size // whole)
        need = int(least_overlap(size, smallest, self.similarity))
        lengths = self.bounds[mine + 1] - self.bounds[mine]
        order = np.argsort(-lengths, kind="stable")
        aside = min(need - 1, int(need / (SKIP * math.log2(int(lengths[order[0]]) + 1) + 1)))
        long, short = mine[order[:aside]], mine[order[aside:]]
        merged = heapq.merge(*[(self.keys[self.bounds[e]:self.bounds[e + 1]] - e * self.n).tolist() for e in short.tolist() if self.bounds[e + 1] - self.bounds[e] > 1])
        for c, seen in itertools.groupby(merged):
            other = int(self.sizes[c])
            if (other, c) >= (size, q) or other < smallest or find(c) == find(q):
                continue
            required, count = int(least_overlap(size, other, self.similarity)), sum(1 for _ in seen)
            if count + aside < required:
                continue
            probe = long * self.n + c
            at = np.searchsorted(self.keys, probe)
            if count + int((self.keys[np.minimum(at, len(self.keys) - 1)] == probe).sum()) >= required:
                yield c


def similar_groups(docs: DataFrame, width: int = SHINGLE, similarity: tuple[int, int] = SIMILARITY, block: int = BLOCK) -> DataFrame:
    """Groups of documents linked by similar sets of word runs: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links.  A
    document without words (null, empty or blank text) has no shingles and is
    linked with nothing.  Documents with equal ids count as one vertex and
    keep a row each; a null id stays alone.  An empty table gives no rows.

    Equal sets collapse to one representative.  Representatives of like size
    that share one of their rarest shingles may be similar.  These candidates
    are gathered into clusters, and only their texts are read again.  A task searches about twice ``block`` shingles: some
    small clusters, or two parts of a large one, which is cut by set size and
    then into sub-blocks that meet in pairs.
    """
    columns = ["doc_id", "n", "d1", "d2", "signs", "spare"]

    def describe(batches):
        for b in batches:
            held, size = [], 0
            for doc, s in zip(b["doc_id"].astype("Int64"), shingle_sets(b["text"], width)):
                signs, spare = rare_part(s, similarity)
                held.append((doc, len(s), *_digest(s), (signs >> SIGN_CUT).astype(np.int64), spare))
                size += len(signs)
                if size > SENT:
                    yield pd.DataFrame(held, columns=columns).astype({"doc_id": "Int64"})
                    held, size = [], 0
            yield pd.DataFrame(held, columns=columns).astype({"doc_id": "Int64"})

    source = docs.select("doc_id", "text")
    described = stored(source.mapInPandas(describe, "doc_id long, n long, d1 long, d2 long, signs array<long>, spare int"), "ngram-join")
    full = described.where("n > 0 and doc_id is not null")
    # A representative can stand for several sets only when ids repeat.
    same = stored(full.groupBy("d1", "d2", "n").agg(F.min("doc_id").alias("rep"), F.min_by("spare", "doc_id").alias("spare")), "ngram-join")
    chosen = full.join(same.select(F.col("rep").alias("doc_id"), "d1", "d2", "n"), ["doc_id", "d1", "d2", "n"], "left_semi")
    signed = chosen.select(F.col("doc_id").alias("rep"), F.explode("signs").alias("sign")).repartition("sign")  # one shuffle serves the counts and the join
    shared = signed.groupBy("sign").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    place = F.row_number().over(Window.partitionBy("rep").orderBy(F.desc("sets"), "sign"))  # at most one row per shingle of a set
    band = _band(similarity)
    met = stored(
        signed.join(shared, "sign").withColumn("place", place).join(same.select("rep", "n", "spare"), "rep").where("place > spare")
        .select("rep", "sign", F.explode(F.array(band, band - 1)).alias("band")), "ngram-join")
    least = met.groupBy("sign", "band").agg(F.min("rep").alias("a"))
    clusters = components(met.join(least, ["sign", "band"]).select("a", F.col("rep").alias("b")).where("a <> b").distinct())
    sized = clusters.join(same.select(F.col("rep").alias("id"), "n"), "id")
    links = _search(source, sized, width, similarity, block)
    copies = described.where("n > 0 and doc_id is not null").select("doc_id", "d1", "d2", "n").join(same.select("d1", "d2", "n", "rep"), ["d1", "d2", "n"])
    edges = links.union(copies.select(F.col("rep").alias("a"), F.col("doc_id").alias("b")))
    found = components(edges.where("a <> b")).withColumnRenamed("id", "__member")
    return described.join(found, described["doc_id"] == found["__member"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def _digest(s: np.ndarray) -> tuple[int, int]:
    """Two 64-bit sums that tell sets apart."""
    with np.errstate(over="ignore"):
        return int(mixed(s).sum(dtype=np.uint64).astype(np.int64)), int(mixed(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).astype(np.int64))


def _band(similarity: tuple[int, int]):
    """Band of the set size ``n``; similar sets lie in the same band or the next."""
    return F.floor(F.log(F.col("n")) / math.log(similarity[1] / similarity[0]) + 1e-9).cast("int")


def _search(source: DataFrame, clusters: DataFrame, width: int, similarity: tuple[int, int], block: int) -> DataFrame:
    """Links ``a, b`` between the sets of each cluster (``id, component, n``)."""
    bins = max(1, math.ceil((clusters.agg(F.sum("n")).first()[0] or 0) / block))
    band = _band(similarity)
    members = clusters.groupBy("component").agg(F.sum("n").alias("shingles"))
    # A large cluster falls apart by size.
    units = clusters.join(members, "component").select(
        "id", "component", "n", F.explode(F.when(F.col("shingles") > block, F.array(band, band - 1)).otherwise(F.array(F.lit(-2)))).alias("unit"))
    cuts = units.groupBy("component", "unit").agg(F.ceil(F.sum("n") / block).cast("int").alias("cuts"))
    own = F.pmod(F.xxhash64("id"), F.col("cuts")).cast("int")
    # A sub-block meets every sub-block of its unit once; a small cluster has one and shares its bin.
    pairs = F.transform(F.sequence(F.lit(0), F.col("cuts") - 1), lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    dealt = units.join(cuts, ["component", "unit"]).select(
        "id", F.when(F.col("unit") > -2, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(bins))).alias("bin"), "unit", F.inline(pairs))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["id"].to_numpy()
        found = OccurrenceSearch(list(shingle_sets(group["text"], width)), similarity).links()
        return pd.DataFrame([(ids[a], ids[b]) for a, b in found], columns=["a", "b"], dtype="int64")

    return stored(
        dealt.join(source, F.col("id") == F.col("doc_id")).select("id", "text", "bin", "unit", "i", "j").distinct()  # within the join's partitions
        .groupBy("bin", "unit", "i", "j").applyInPandas(search, "a long, b long"), "ngram-join")


def drop_similar(docs: DataFrame, width: int = SHINGLE, similarity: tuple[int, int] = SIMILARITY) -> DataFrame:
    """One document row of each group, one with the smallest id, all columns kept.

    Every row is a document of its own here, also when ids repeat or are null;
    a null id comes last.  Rows are stored with a number, since numbers given
    anew by a second read could differ.
    """
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "ngram-join")
    groups = similar_groups(rows.select(F.col("__row").alias("doc_id"), "text"), width, similarity).select(F.col("doc_id").alias("__row"), "component_id")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "__row")
    linked = groups.join(groups.where("component_id < __row").select("component_id").distinct(), "component_id")
    named = stored(linked.join(rows.select("__row", "doc_id"), "__row"), "ngram-join")
    kept = named.groupBy("component_id").agg(F.min(place)["__row"].alias("kept"))
    dropped = named.join(kept, "component_id").where("__row <> kept").select("__row")
    return rows.join(dropped, "__row", "left_anti").select(*docs.columns)
