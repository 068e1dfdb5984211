"""Remove passages of bytes that also start earlier in the corpus.

The passages are found by content-chosen anchors instead of a Burrows-Wheeler
transform, which would need the sorted suffixes of the whole corpus.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphdraw.functions.shipping import ship_by_value
from glyphdraw.llm.common import RunningHash, stored, utf8

ship_by_value(__name__)

PASSAGE = 100
ANCHOR = 32
NULL_ID = -(1 << 63)
KEY = ["doc", "body"]  # id and text hash
SPANS = "anchor long, content long, doc long, body long, first int, starts int, copy boolean"


def _leftmost_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the leftmost minimum in every window of ``width`` values, by doubling the window."""
    low, at, size = values, np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        later = low[step:] < low[:-step]
        at = np.where(later, at[step:], at[:-step])
        low = np.minimum(low[step:], low[:-step])
        size += step
    return at


def spans(data: np.ndarray, hashed: RunningHash, passage: int = PASSAGE, anchor: int = ANCHOR):
    """Cut the passage starts of a text into spans that share an anchor.

    The anchor of a passage is its stretch of ``anchor`` bytes with the
    smallest hash, so equal passages have equal anchors at equal places.
    Returns arrays: hash of the anchor, hash of all bytes the span's passages
    cover (with the anchor's place), first start, number of starts.
    """
    hashed.read(data)
    places = np.arange(len(data) - anchor + 1)
    names = hashed.of(places, places + anchor)
    at = _leftmost_minimum(names, passage - anchor + 1)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    count = np.diff(np.r_[first, len(at)])
    content = hashed.of(first, first + count + passage - 1) + (at[first] - first).astype(np.uint64)
    return names[at[first]].view(np.int64), content.view(np.int64), first, count


def _earlier_copies(frame: pd.DataFrame, by: list[str]) -> np.ndarray:
    """True for rows whose ``by`` values also occur at an earlier place in the corpus."""
    order = np.lexsort((frame["first"], frame["body"], frame["doc"], *[frame[c] for c in reversed(by)]))
    rows = frame[[*by, *KEY, "first"]].to_numpy()[order]
    opens = np.r_[True, (rows[1:, :len(by)] != rows[:-1, :len(by)]).any(axis=1)]
    leader = rows[np.flatnonzero(opens)[np.cumsum(opens) - 1]] if len(rows) else rows
    copy = np.empty(len(rows), dtype=bool)
    copy[order] = (rows[:, len(by):] != leader[:, len(by):]).any(axis=1)
    return copy


def _read_spans(passage: int):
    def read(batches):
        """Spans of the texts; within a batch only the first span of equal ones can still be the corpus's first."""
        hashed = RunningHash()
        for b in batches:
            found = []
            for doc, body, text in zip(b["doc"], b["body"], b["text"]):
                data = np.frombuffer(utf8(text), np.uint8)
                if len(data) >= passage:
                    names, content, first, count = spans(data, hashed, passage)
                    found.append((names, content, np.full(len(first), doc), np.full(len(first), body), first.astype(np.int32), count.astype(np.int32)))
            if found:
                rows = pd.DataFrame(dict(zip(["anchor", "content", *KEY, "first", "starts"], map(np.concatenate, zip(*found)))))
                rows["copy"] = _earlier_copies(rows, ["anchor", "content"])
                # Known copies need no comparison: spread them.
                rows.loc[rows["copy"], "anchor"] = rows["doc"] ^ rows["body"]
                yield rows

    return read


def _compare_spans(batches):
    """Mark copies among the spans of a partition, and keep spans whose anchor occurs with other content for a closer look."""
    rows = pd.concat([*batches, pd.DataFrame(columns=["anchor", "content", *KEY, "first", "starts", "copy"])], ignore_index=True)
    known = rows[rows["copy"].astype(bool)]
    rows = rows[~rows["copy"].astype(bool)].astype({"anchor": "int64", "content": "int64", "doc": "int64", "body": "int64", "first": "int32", "starts": "int32"})
    copy = _earlier_copies(rows, ["anchor", "content"])
    yield pd.concat([known, rows[copy].assign(copy=True)])
    rest = rows[~copy].drop_duplicates(["anchor", "content"])
    yield rest[rest.duplicated("anchor", keep=False)].assign(copy=False)


def _compare_passages(passage: int):
    def compare(batches):
        """Compare the single passages of spans with equal anchors; yields stretches to remove."""
        hashed = RunningHash()
        rows = pd.concat([*batches, pd.DataFrame(columns=["anchor", *KEY, "first", "bytes"])], ignore_index=True).sort_values("anchor", kind="stable")
        part = (np.arange(len(rows)) // 20_000)
        part = pd.Series(part, index=rows.index).groupby(rows["anchor"]).transform("min")
        for _, group in rows.groupby(part):
            sizes = group["bytes"].map(len).to_numpy() - passage + 1
            lead = np.cumsum(np.r_[0, sizes[:-1] + passage - 1])
            hashed.read(np.frombuffer(b"".join(group["bytes"]), np.uint8))
            step = np.arange(sizes.sum()) - np.repeat(np.cumsum(np.r_[0, sizes[:-1]]), sizes)
            at = np.repeat(lead, sizes) + step
            each = pd.DataFrame({
                "name": hashed.of(at, at + passage).view(np.int64), **{k: np.repeat(group[k].to_numpy(np.int64), sizes) for k in KEY},
                "first": np.repeat(group["first"].to_numpy(np.int64), sizes) + step})
            each = each[_earlier_copies(each, ["name"])]
            doc, body, first = (each[c].to_numpy() for c in (*KEY, "first"))
            opens = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (body[1:] != body[:-1]) | (first[1:] != first[:-1] + 1)]) if len(each) else np.zeros(0, int)
            yield pd.DataFrame({"doc": doc[opens], "body": body[opens], "first": first[opens], "starts": np.diff(np.r_[opens, len(doc)])})

    return compare


def _cut_out(passage: int):
    def cut(batches):
        for b in batches:
            out = []
            for doc, text, cuts in zip(b["doc_id"], b["text"], b["cuts"]):
                data, removed, runs, kept, end = utf8(text), 0, 0, [], 0
                for first, starts in sorted((c["first"], c["starts"]) for c in (cuts if cuts is not None else ())):
                    last = min(first + starts + passage - 1, len(data))
                    if first > end or not runs:
                        runs += 1
                        kept.append(data[end:first])
                        end = first
                    removed, end = removed + max(0, last - end), max(end, last)
                kept.append(data[end:])
                out.append((doc, len(data), removed, runs, b"".join(kept)))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"doc_id": "Int64"})

    return cut


def without_repeats(docs: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """Every document less the bytes of passages that also start earlier: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    A byte goes when a string of ``passage`` bytes that covers it also starts
    earlier, in a document with a smaller id or before it in the same one.
    Different texts under one id, or without an id, are documents of their own,
    ordered by text hash.  Strings are judged on the input and never cross documents.  ``kept`` holds
    the remaining bytes, which need not be whole characters.  Null texts are
    empty and texts shorter than a passage stay whole.  Rows equal in
    id and text are one document, so none is a copy of the other.

    Every text is cut into spans of passage starts that share an anchor.
    Equal spans are found by hash, after each task has set aside the copies it
    sees itself.  Only spans whose anchor also stands in other content, such
    as the ends of a copied stretch, are read again and compared passage by
    passage.
    """
    source = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(NULL_ID)).alias("doc"), F.xxhash64("text").alias("body"))
    found = source.select(*KEY, "text").mapInPandas(_read_spans(passage), SPANS).repartition("anchor").mapInPandas(_compare_spans, SPANS)
    found = stored(found, "passages")
    close = found.where("not copy").select(*KEY, F.struct("anchor", "first", "starts").alias("span"))

    def read_again(batches):
        for b in batches:
            out = []
            for doc, body, text, looks in zip(b["doc"], b["body"], b["text"], b["looks"]):
                data = utf8(text)
                out += [(s["anchor"], doc, body, s["first"], data[s["first"]:s["first"] + s["starts"] + passage - 1]) for s in looks]
            yield pd.DataFrame(out, columns=["anchor", *KEY, "first", "bytes"])

    looks = close.groupBy(*KEY).agg(F.collect_list("span").alias("looks"))
    near = source.select(*KEY, "text").join(looks, KEY).mapInPandas(read_again, "anchor long, doc long, body long, first int, bytes binary")
    ends = stored(near.repartition("anchor").mapInPandas(_compare_passages(passage), "doc long, body long, first int, starts int"), "passages")
    cuts = found.where("copy").select(*KEY, "first", "starts").union(ends).groupBy(*KEY).agg(F.collect_list(F.struct("first", "starts")).alias("cuts"))
    return source.join(cuts, KEY, "left").select("doc_id", "text", "cuts").mapInPandas(
        _cut_out(passage), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")

