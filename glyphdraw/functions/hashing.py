"""Reproducible uniform draws.

A draw is ``pmod(xxhash64(seed, purpose, id..., position), total)``: a pure
function of the request identity, so the same request gets the same draw on
every retry, restart, sink and partitioning.  ``rand()`` would depend on the
partition layout and change when a lost executor's task is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Purpose codes keep the hash streams of different draws apart.
PURPOSE_LENGTH = 1
PURPOSE_CHAR = 2
PURPOSE_ROW = 3
PURPOSE_NEXT = 4


def draw_hash(seed: int, purpose: int, *parts: Column) -> Column:
    """Signed 64-bit hash of ``(seed, purpose, *parts)``; integer parts are hashed as longs."""
    cols = [F.lit(int(seed)).cast("long"), F.lit(int(purpose)).cast("long")]
    for part in parts:
        cols.append(part)
    return F.xxhash64(*cols)


def uniform_below(hash_col: Column, total) -> Column:
    """Map a 64-bit hash onto ``[0, total)``."""
    bound = total if isinstance(total, Column) else F.lit(int(total)).cast("long")
    return F.pmod(hash_col, bound)


def int_div(col: Column, divisor: int) -> Column:
    """Floor division of a long column by a positive constant, exact in integers."""
    d = F.lit(int(divisor)).cast("long")
    return F.try_divide(col - F.pmod(col, d), d).cast("long")
