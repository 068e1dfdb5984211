"""Joins whose broadcast side is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest size of a broadcast side.  Above it the join shuffles both sides instead.
MAX_BROADCAST_BYTES = 512 << 20
ROW_BYTES = 64  # what a row takes in a hash table besides its values


def written_bytes(df: DataFrame) -> int:
    """Size of all rows, from the lengths of their values as text."""
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct(*df.columns))) + ROW_BYTES)).first()[0] or 0


def checked_join(big: DataFrame, small: DataFrame, on, how: str = "inner", max_bytes: int | None = None) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when it takes at most ``max_bytes``.

    Measuring ``small`` is one action over a narrow table; the broadcast keeps
    ``big`` (and its wide columns) in place.
    """
    if written_bytes(small) <= (MAX_BROADCAST_BYTES if max_bytes is None else max_bytes):
        small = F.broadcast(small)
    return big.join(small, on, how)
