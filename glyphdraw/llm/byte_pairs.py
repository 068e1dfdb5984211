"""Encode texts into byte-level BPE ids, long ones in overlapping chunks, and decode ids into bytes.

The vocabulary's split pattern cuts a text into pieces, and each piece is
merged on its own.  Where a piece begins depends on where matching started, so
the chunks of a long text overlap: each is split on its own, and neighbours
are stitched where the pieces of both begin at the same place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glyphdraw.functions.shipping import ship_by_value
from glyphdraw.llm.common import stored
from glyphdraw.llm.packing import SPLIT

ship_by_value(__name__)

CHUNK = 20_000  # characters
OVERLAP = 500
# Every match of the split pattern ends where white space follows another character.
WORD_END = re.compile(r"(?<=\S)[ \t\r\n]")
LONG_RUN = 10_000  # characters of white space
LONG_SPACE = re.compile(rf"(?<!\s)\s{{{LONG_RUN}}}")
ENCODED = "doc_id long, ids binary"
PART = "doc_id long, row long, part int, first long, shared long, next long, text string"


def vocabulary(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """The encoding of a table of ranks; it knows no special tokens."""
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of a text; lone surrogates count as U+FFFD.

    The library's own splitting overflows its stack on very long runs of
    white space, so a text with such a run is split here.
    """
    if len(text) >= LONG_RUN and LONG_SPACE.search(text):
        safe = text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
        ids = [i for piece in regex.finditer(SPLIT, safe) for i in encoding._encode_single_piece(piece.group())]
    else:
        ids = encoding.encode_ordinary(text)
    return np.array(ids, dtype="<u4")


def overlapping(text: str, chunk: int, overlap: int) -> Iterator[tuple[int, int, int, int]]:
    """``first, shared, next, end`` of each chunk: it shares ``first:shared`` with the chunk before and ``next:end`` with the one after.

    An overlap reaches past a word end, so that neighbours always meet in it,
    and ends before the next one begins.
    """
    first = shared = 0
    while True:
        following = max(first + chunk, shared)
        word_end = WORD_END.search(text, following + 1)
        if word_end is None:
            yield first, shared, len(text), len(text)
            return
        end = min(len(text), max(following + overlap, word_end.end()))
        yield first, shared, following, end
        first, shared = following, end


def piece_starts(text: str) -> np.ndarray:
    """Where pieces of a chunk end at a word end, which holds however the text goes on."""
    ends = np.fromiter((m.end() for m in regex.finditer(SPLIT, text)), dtype=np.int64)
    words = np.fromiter((m.start() for m in WORD_END.finditer(text)), dtype=np.int64)
    return np.intersect1d(ends, words, assume_unique=True)


def encode(docs: DataFrame, ranks: dict[bytes, int], chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Token ids of every whole text: ``doc_id, ids`` with the ids as little-endian unsigned 32-bit integers.

    Each row of ``docs`` gives one row, also when ids repeat or are null; a
    null or empty text has no ids.  Texts above ``chunk`` characters are
    split, stitched and encoded in chunks that spread over all tasks.  Other
    columns are ignored, and an empty table gives no rows.
    """
    encoding = vocabulary(ranks)

    def whole(batches):
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"].astype("Int64"), "ids": [token_ids(encoding, t).tobytes() for t in b["text"]]})

    def cut(batches):
        for b in batches:
            for doc, row, text in zip(b["doc_id"].astype("Int64"), b["row"], b["text"]):
                for part, (first, shared, following, end) in enumerate(overlapping(text, chunk, overlap)):
                    yield pd.DataFrame({
                        "doc_id": pd.array([doc], "Int64"), "row": [row], "part": [part], "first": [first], "shared": [shared], "next": [following],
                        "text": [text[first:end]]})

    def split(batches):
        for b in batches:
            starts = [piece_starts(t) + first for t, first in zip(b["text"], b["first"])]
            b["doc_id"] = b["doc_id"].astype("Int64")
            yield b.assign(head=[s[s < shared] for s, shared in zip(starts, b["shared"])], tail=[s[s >= n] for s, n in zip(starts, b["next"])])

    def stitched(batches):
        for b in batches:
            ids = [token_ids(encoding, t).tobytes() for t in b["text"]]
            yield pd.DataFrame({"doc_id": b["doc_id"].astype("Int64"), "row": b["row"], "part": b["part"], "ids": ids})

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    long = F.length("text") > chunk
    parts = texts.where(long).withColumn("row", F.monotonically_increasing_id()).mapInPandas(cut, PART)
    parts = stored(parts.repartition("row", "part").mapInPandas(split, PART + ", head array<long>, tail array<long>"), "byte-pairs")
    in_order = Window.partitionBy("row").orderBy("part")
    met = F.array_min(F.array_intersect("tail", F.lead("head").over(in_order)))
    seams = parts.select("row", "part", "head", "tail").select("row", "part", met.alias("until")).withColumn("since", F.lag("until").over(in_order))
    since, until = F.coalesce("since", "first"), F.coalesce("until", F.col("first") + F.length("text"))
    pieces = parts.join(seams, ["row", "part"]).select(
        "doc_id", "row", "part", F.substr("text", (since - F.col("first") + 1).cast("int"), (until - since).cast("int")).alias("text"))
    encoded = pieces.mapInPandas(stitched, "doc_id long, row long, part int, ids binary").groupBy("row", "doc_id").agg(
        F.array_sort(F.collect_list(F.struct("part", "ids"))).alias("parts"))
    joined = F.unhex(F.array_join(F.transform("parts", lambda p: F.hex(p["ids"])), ""))
    return texts.where(~long).mapInPandas(whole, ENCODED).union(encoded.select("doc_id", joined.alias("ids")))


def decode(rows: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``: the bytes of the tokens in ``ids``, one after the other.

    Ids are packed as ``encode`` packs them; null gives null, and an id that
    the vocabulary lacks stops the job.  A column called ``decoded`` is replaced.
    """
    tokens = {i: token for token, i in ranks.items()}

    def join(batches):
        for b in batches:
            b["decoded"] = [None if ids is None else b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())) for ids in b["ids"]]
            yield b

    kept = rows.drop("decoded")
    return kept.mapInPandas(join, kept.withColumn("decoded", F.lit(b"")).schema)
