"""Pack tokenised documents into fixed windows beside their lexical neighbours."""

from __future__ import annotations

import array
import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphdraw.functions.shipping import ship_by_value
from glyphdraw.llm.common import crc, stored

ship_by_value(__name__)

WINDOW = 2048
END = 1
BLOCK_TOKENS = 3_000_000
# The split rule of the byte-level vocabulary.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same for texts cut before the last character of white space that a word follows.
CUT_SPLIT = SPLIT.replace(r"|\s+(?!\S)", "")
WHITE_RUN = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{2,}")
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def read_ranks(path: str) -> dict[bytes, int]:
    """Vocabulary of a rank file: a base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Token ids of texts of any length, in linear time.

    A text is cut before the last character of each run of white space that a
    word follows, so the split rule never has to look ahead.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.plain = tiktoken.Encoding("corpus", pat_str=CUT_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        ids, start = [], 0
        for run in WHITE_RUN.finditer(text):
            if run.end() < len(text):
                ids += self.plain.encode_ordinary(text[start:run.end() - 1])
                start = run.end() - 1
        return ids + self.plain.encode_ordinary(text[start:])


class TermWeights:
    """What BM25 needs to know of the whole corpus: the weight of each term id and the mean document length."""

    def __init__(self, documents: int, tokens: int, terms: np.ndarray, holders: np.ndarray):
        self.mean = tokens / max(1, documents)
        self.idf = np.zeros(int(terms.max(initial=0)) + 1)
        self.idf[terms] = np.log1p((documents - holders + 0.5) / (holders + 0.5))


class LexicalIndex:
    """BM25 inverted index over all token ids of one block of documents, weighted by the whole corpus."""

    def __init__(self, documents: list[np.ndarray], corpus: TermWeights, k1: float = 1.2, b: float = 0.75):
        sizes = np.array([len(d) for d in documents])
        ids = np.concatenate(documents).astype(np.int64)
        pairs, tf = np.unique(ids * len(sizes) + np.repeat(np.arange(len(sizes)), sizes), return_counts=True)
        term, self.doc = np.divmod(pairs, len(sizes))
        opens = np.r_[True, term[1:] != term[:-1]]
        self.starts = np.r_[np.flatnonzero(opens), len(term)]
        self.weight = corpus.idf[term] * tf * (k1 + 1) / (tf + k1 * (1 - b + b * sizes[self.doc] / corpus.mean))
        by_doc = np.argsort(self.doc, kind="stable")
        self.terms_of = (np.cumsum(opens) - 1)[by_doc]
        self.bounds = np.searchsorted(self.doc[by_doc], np.arange(len(sizes) + 1))
        # Terms that many documents hold are summed faster as whole rows.
        held = np.diff(self.starts)
        wide = np.flatnonzero(held * 4 > len(sizes))
        self.row = np.full(len(held), -1)
        self.row[wide] = np.arange(len(wide))
        self.rows = np.zeros((len(wide), len(sizes)))
        row = np.repeat(self.row, held)
        self.rows[row[row >= 0], self.doc[row >= 0]] = self.weight[row >= 0]

    def neighbours(self, doc: int, free: np.ndarray) -> Iterator[int]:
        """Free documents that share any term with ``doc``, best first."""
        terms = self.terms_of[self.bounds[doc]:self.bounds[doc + 1]]
        row = self.row[terms]
        scores = np.bincount(row[row >= 0], minlength=len(self.rows)) @ self.rows
        rare = terms[row < 0]
        lists = [slice(a, b) for a, b in zip(self.starts[rare].tolist(), self.starts[rare + 1].tolist())]
        scores = np.bincount(np.concatenate([np.arange(len(scores)), *[self.doc[s] for s in lists]]), np.concatenate([scores, *[self.weight[s] for s in lists]]))
        scores *= free
        while scores[best := int(scores.argmax())] > 0:
            yield best
            scores[best] = 0


def reading_order(documents: list[np.ndarray], corpus: TermWeights, window: int, filled: int = 0) -> Iterator[int]:
    """Every document of a block once, each window's seed followed by its best unused neighbours.

    ``filled`` tokens of the first window are taken.  The document that a
    window's end cuts seeds the next window; when a seed's neighbours run out,
    the next unused document takes over as seed.
    """
    index, free = LexicalIndex(documents, corpus), np.ones(len(documents))
    for doc in range(len(documents)):
        near, cut = iter(()), True
        while doc is not None and free[doc]:
            free[doc] = 0
            yield int(doc)
            if cut or filled // window != (filled + len(documents[doc])) // window:
                near, cut = index.neighbours(doc, free), False
            filled += len(documents[doc])
            doc = next(near, None)


class Sequences:
    """Cuts a run of documents into sequences of ``window`` ids and notes each piece."""

    def __init__(self, first_id: int, window: int):
        self.id, self.window, self.at = first_id, window, 0
        self.open: list[tuple] = []  # pieces of the sequence being filled, with their ids
        self.done: list[tuple] = []

    def add(self, doc_id, ids: np.ndarray) -> None:
        start = 0
        while start < len(ids):
            part = ids[start:start + self.window - self.at]
            self.open.append((doc_id, start, part, len(ids)))
            start, self.at = start + len(part), self.at + len(part)
            if self.at == self.window:
                self._close(self.open)
                self.open, self.at = [], 0

    def _close(self, pieces) -> None:
        offset = 0
        for doc_id, start, part, total in pieces:
            self.done.append((doc_id, start, len(part), crc(part.astype("<u4").tobytes()), total, self.id, offset))
            offset += len(part)
        self.id += 1

    def finish(self) -> None:
        """Give the last ids sequences whose lengths are powers of two, which need no padding."""
        rest, left = self.open, self.at
        while left:
            room, taken = 1 << (left.bit_length() - 1), []
            left -= room
            while room:
                doc_id, start, part, total = rest.pop(0)
                taken.append((doc_id, start, part[:room], total))
                if len(part) > room:
                    rest.insert(0, (doc_id, start + room, part[room:], total))
                room -= len(taken[-1][2])
            self._close(taken)
        self.open, self.at = [], 0

    def rows(self) -> pd.DataFrame:
        out, self.done = self.done, []
        frame = pd.DataFrame(out, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
        return frame.astype({"doc_id": "Int64"})


def term_weights(encoded: DataFrame) -> TermWeights:
    """Count documents, tokens and the documents of each term over the whole corpus (``ids``)."""
    def count(batches):
        holders, last, documents, tokens = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, 0
        for b in batches:
            for data in b["ids"]:
                ids = np.frombuffer(data, "<u4")
                if (top := int(ids.max())) >= len(holders):
                    holders, last = (np.pad(x, (0, top + 1 - len(x))) for x in (holders, last))
                places = np.arange(len(ids))
                last[ids] = places
                holders[ids[last[ids] == places]] += 1  # each term once, where it stands last
                documents, tokens = documents + 1, tokens + len(ids)
        held = np.flatnonzero(holders)
        yield pd.DataFrame({"term": np.r_[-2, -1, held], "n": np.r_[documents, tokens, holders[held]]})

    # At most one row per entry of the vocabulary.
    counts = encoded.select("ids").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas().sort_values("term")
    term, n = counts["term"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
    return TermWeights(int(n[term == -2].sum()), int(n[term == -1].sum()), term[term >= 0], n[term >= 0])


def pack(docs: DataFrame, ranks_path: str | None = None, window: int = WINDOW) -> DataFrame:
    """Pack every document row into sequences of at most ``window`` token ids.

    Returns a row per piece: the document, where the piece starts in it, its
    length, a checksum of its ids, the document's token count, the sequence
    and the offset there.  A document is its text's ids and the end id;
    null and empty texts are the end id alone.  ``ranks_path`` names the
    vocabulary's rank file (by default the one in ``TOKENIZER_DIR``).

    The token ids are stored once, since terms are weighted by how many
    documents of the whole corpus hold them.  The index is sharded: each
    partition of the stored ids is a shard, read in blocks of a bounded number
    of tokens, and neighbours are sought within a block.  So nothing is
    shuffled and a lost task is simply read again.  Sequences run on from
    block to block.  A shard's last
    ids go to sequences whose lengths are powers of two, so nothing is padded.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_ranks(path))  # one fixed vocabulary

    def encode(batches):
        encoder, end = Encoder(vocabulary.value), array.array("I", [END])
        for b in batches:
            ids = [(array.array("I", encoder.encode(text or "")) + end).tobytes() for text in b["text"]]
            yield pd.DataFrame({"doc_id": b["doc_id"].astype("Int64"), "ids": ids})

    encoded = stored(docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, ids binary"), "packing")
    corpus = docs.sparkSession.sparkContext.broadcast(term_weights(encoded))  # bounded by the vocabulary

    def pack_shard(batches):
        sequences, names, block, size = None, [], [], 0

        def fill():
            for i in reading_order(block, corpus.value, window, sequences.at):
                sequences.add(names[i], block[i])

        for b in batches:
            for doc_id, data, shard in b.itertuples(index=False):
                sequences = sequences or Sequences(int(shard) << 40, window)
                ids = np.frombuffer(data, "<u4")
                names.append(None if pd.isna(doc_id) else int(doc_id))
                block.append(ids)
                size += len(ids)
                if size >= BLOCK_TOKENS:
                    fill()
                    names, block, size = [], [], 0
                    yield sequences.rows()
        if sequences:
            if block:
                fill()
            sequences.finish()
            yield sequences.rows()

    return encoded.select("doc_id", "ids", F.spark_partition_id().alias("shard")).mapInPandas(pack_shard, PIECES)
