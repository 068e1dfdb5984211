"""Shared test helpers: DuckDB comparison and brute-force draws."""

from __future__ import annotations

import bisect
import datetime
import glob
import os
import struct

import duckdb
import xxhash


def normalise(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def multiset(rows):
    return sorted((tuple(normalise(x) for x in r) for r in rows), key=repr)


def duckdb_query(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        target = f"{path}/*.parquet" if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{target}')")
    rel = con.execute(sql)
    return rel.fetchall(), [d[0] for d in rel.description]


def spark_hash(seed: int, parts) -> int:
    """Spark's xxhash64 of ``(seed, purpose, parts...)`` recomputed in Python.

    Parts are ``("long", v)``, ``("int", v)`` or ``("str", v)``.
    """
    h = 42
    for kind, v in parts:
        if kind == "long":
            data = struct.pack("<q", v)
        elif kind == "int":
            data = struct.pack("<i", v)
        else:
            data = v.encode("utf-8")
        h = xxhash.xxh64(data, seed=h).intdigest()
    return struct.unpack("<q", struct.pack("<Q", h))[0]


def draw(seed, purpose, ids, pos, total):
    parts = [("long", seed), ("long", purpose), *ids, ("long", pos)]
    return spark_hash(seed, parts) % total


class BruteModel:
    """Intervals over values ordered by frequency descending, then value ascending."""

    def __init__(self, freq: dict):
        items = sorted(freq.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8") if isinstance(kv[0], str) else kv[0]))
        self.values = [v for v, _ in items]
        self.his = []
        run = 0
        for _, f in items:
            run += f
            self.his.append(run)
        self.total = run

    def pick(self, u):
        return self.values[bisect.bisect_right(self.his, u)]
