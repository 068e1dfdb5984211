"""Distribute documents over shards that are balanced in bytes, tokens and rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphdraw.llm.common import numbered, stored

BUCKETS = 4096
# Bytes decide most of a placement; tokens and rows follow them closely.
WEIGHTS = np.array([4.0, 1.0, 1.0])


def place(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each item: the one whose residual capacity has the largest dot product with the item.

    ``sizes`` has a row of (bytes, tokens, rows) per item.  Large items go first.
    """
    shares = sizes / np.maximum(sizes.sum(axis=0), 1) * shards
    left = np.ones((shards, sizes.shape[1]))
    chosen = np.zeros(len(sizes), dtype=int)
    for i in np.argsort(-(shares * WEIGHTS).sum(axis=1), kind="stable"):
        chosen[i] = np.argmax(left @ (shares[i] * WEIGHTS))
        left[chosen[i]] -= shares[i]
    return chosen


def assign_shards(docs: DataFrame, shards: int = 8, buckets: int = BUCKETS) -> DataFrame:
    """Shard and slot of every document row: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the UTF-8 length of the text plus one.  Equal texts form a
    group and stay together, unless the group exceeds a quarter of a shard;
    such a group is cut into pieces by document id.  Groups of at least
    ``1 / buckets`` of the corpus are placed on their own and the others by
    hash bucket, so the placement sees a bounded number of items (a few times
    ``buckets``) whatever the corpus size.  Slots number the rows of a shard
    from 0 without gaps: each item gets a range, and rows are numbered within
    their item only.  Null texts count as empty; repeated rows each get a slot;
    an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        (F.length(text) - F.length(F.replace(text, F.lit(" "))) + 1).cast("long").alias("tokens"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("content"),
    ), "shards")
    sums = [F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")]
    total = rows.agg(*sums).first()
    share = F.greatest(*[F.col(c) / max(total[c] or 0, 1) for c in ("bytes", "tokens", "rows")])
    large = (  # at most 3 * buckets rows
        rows.groupBy("content").agg(*sums).select("content", share.alias("share")).where(F.col("share") >= 1.0 / buckets)
        .select("content", F.when(F.col("share") > 0.25 / shards, F.ceil(F.col("share") * shards * 64)).otherwise(1).alias("pieces"))
    )
    piece = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.col("pieces"))
    rows = rows.join(F.broadcast(large), "content", "left").select(
        "doc_id", "size", "tokens", "text_crc32",
        F.when(F.col("pieces").isNull(), F.pmod("content", F.lit(buckets))).otherwise(F.col("content")).alias("item"),
        F.coalesce(piece, F.lit(-1)).alias("piece"),
    )
    items = rows.groupBy("item", "piece").agg(*sums).orderBy("item", "piece").collect()
    chosen = place(np.array([(r.bytes, r.tokens, r.rows) for r in items], dtype=float).reshape(-1, 3), shards)
    first, placed = [0] * shards, []
    for r, shard in zip(items, chosen.tolist()):
        placed.append((r.item, r.piece, shard, first[shard]))
        first[shard] += r.rows
    homes = docs.sparkSession.createDataFrame(placed, "item long, piece long, shard int, first long")
    slots = numbered(rows, ["item", "piece"], ["doc_id", "text_crc32"], "slot").join(F.broadcast(homes), ["item", "piece"])
    return slots.select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("slot")).alias("slot"))
