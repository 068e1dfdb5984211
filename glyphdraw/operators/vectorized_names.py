"""Name assembly in Arrow batches, without regrouping characters.

The JVM computes each request's hash prefix ``xxhash64(seed, purpose, id...)``;
``mapInArrow`` then extends the chain with positions 1..L on NumPy arrays
(``functions.xxh64``), bisects the interval ends of the broadcast character
model and joins each request's characters with ``binary_join`` — the same
draws as the join form, with no shuffle and no per-row Python objects.  The
model is broadcast only under the same checked size limit as the join form.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from glyphdraw.functions.hashing import PURPOSE_CHAR, draw_hash
from glyphdraw.functions.shipping import ship_by_value
from glyphdraw.functions.xxh64 import hash_long
from glyphdraw.operators import intervals

ship_by_value(__name__)

_MODELS: dict = {}


def _model(handle):
    """The broadcast model as (interval ends, characters), built once per worker."""
    key = handle.id if hasattr(handle, "id") else id(handle)
    if key not in _MODELS:
        his, chars = handle.value
        _MODELS[key] = (np.asarray(his, dtype=np.int64), pa.array(chars, type=pa.string()))
    return _MODELS[key]


def _broadcast_model(spark, model: intervals.IntervalModel):
    """Broadcast ``(interval ends, characters)`` once per model (every micro-batch reuses it)."""
    handle = getattr(model, "_arrow_handle", None)
    if handle is None:
        ordered = model.table.select("ch", "hi").orderBy("hi").collect()
        handle = spark.sparkContext.broadcast(([r.hi for r in ordered], [r.ch for r in ordered]))
        model._arrow_handle = handle
    return handle


def _names(prefix: np.ndarray, lengths: pa.Array, his: np.ndarray, chars: pa.Array, total: int) -> pa.Array:
    valid = lengths.is_valid().to_numpy(zero_copy_only=False)
    n = np.maximum(lengths.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64), 0)
    offsets = np.zeros(len(n) + 1, dtype=np.int64)
    np.cumsum(n, out=offsets[1:])
    starts = np.repeat(offsets[:-1], n)
    pos = np.arange(offsets[-1], dtype=np.int64) - starts + 1
    u = np.mod(hash_long(pos, np.repeat(prefix, n)), np.int64(total))
    picked = chars.take(pa.array(np.searchsorted(his, u, side="right")))
    names = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(offsets), picked), "")
    return pc.if_else(pa.array(valid), names, pa.nulls(len(n), pa.large_string())).cast(pa.string())


def assemble_names_arrow(requests: DataFrame, model: intervals.IntervalModel, id_cols: Sequence[str], length_col: str = "name_length", seed: int = 42, out_col: str = "name") -> DataFrame:
    """Same result as ``draws.assemble_names``, computed per Arrow batch."""
    if not model.broadcastable:
        raise ValueError("the character model is too large to broadcast; use the join form")
    handle = _broadcast_model(requests.sparkSession, model)
    total = model.total
    with_prefix = requests.withColumn("_prefix", draw_hash(seed, PURPOSE_CHAR, *[F.col(c) for c in id_cols]))
    schema = StructType([*requests.schema.fields, StructField(out_col, StringType())])
    cols = requests.columns

    def run(batches):
        his, chars = _model(handle)
        for b in batches:
            prefix = b.column("_prefix").to_numpy(zero_copy_only=False)
            names = _names(prefix, b.column(length_col), his, chars, total)
            yield pa.RecordBatch.from_arrays([b.column(c) for c in cols] + [names], names=cols + [out_col])

    return with_prefix.mapInArrow(run, schema)
