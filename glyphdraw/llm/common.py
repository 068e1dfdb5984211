"""Helpers shared by the corpus operators."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glyphdraw.functions.shipping import ship_by_value
from glyphdraw.session import new_work_dir
from glyphdraw.sources.tables import table_path

ship_by_value(__name__)

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``data_dir``, as Spark reads it (any Hadoop path)."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, which cuts its lineage."""
    path = f"{new_work_dir(df.sparkSession, job)}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """At most ``limit`` labelled documents outside the held-out quarter: ``doc_id, text, label``.

    The rows with the smallest hash of ``doc_id`` are taken, so the sample is
    uniform and the same in every run.  Its size bound makes the broadcast of
    the chosen labels safe.  Labels that are null or repeated with different
    values are not learned from.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("_top"))
        .where("label = _top").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
        .select("doc_id", F.col("label").cast("int").alias("label"))
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def utf8(text: str | None) -> bytes:
    """UTF-8 bytes of ``text`` (null: none)."""
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


def crc(data: bytes) -> int:
    """Unsigned CRC-32."""
    return zlib.crc32(data) & 0xFFFFFFFF


def chunks(texts, most_bytes: int) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8, cut into lists of about ``most_bytes``, each with its first position."""
    start, held, size = 0, [], 0
    for i, text in enumerate(texts):
        data = utf8(text)
        if held and size + len(data) > most_bytes:
            yield start, held
            start, held, size = i, [], 0
        held.append(data)
        size += len(data)
    if held:
        yield start, held


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit values (multiply and shift)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def components(edges: DataFrame, job: str = "components") -> DataFrame:
    """Connected components of undirected ``edges(a, b)``: ``id, component`` with the smallest member id.

    Every vertex keeps the smallest id seen so far; a round spreads the
    labels over the edges and then follows one label further (pointer
    jumping), so long chains need few rounds.  Minima combine before each
    shuffle, so a vertex with very many edges costs one row per task.  Labels
    are written to the shared folder after each round.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), job)
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("component")), job)
    while True:
        spread = both.join(labels, both["b"] == labels["id"]).groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        closer = labels.join(spread, "id").select("id", "component", F.least("component", "near").alias("near"))
        roots = labels.select(F.col("id").alias("root"), F.col("component").alias("root_component"))
        jumped = stored(
            closer.join(roots, closer["near"] == roots["root"])
            .select("id", F.least("near", "root_component").alias("component"), (F.least("near", "root_component") < F.col("component")).alias("moved")),
            job,
        )
        labels = jumped.select("id", "component")
        if jumped.where("moved").isEmpty():
            return labels


def numbered(df: DataFrame, by: list[str], order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("long") - 1)


class RunningHash:
    """Hashes of any stretches of a byte array from one pass of running sums.

    Equal stretches hash alike wherever they stand, in any array hashed by
    any instance.
    """

    BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse among 64-bit numbers

    def __init__(self):
        self.letter = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
        self.up = self.down = self.sums = np.zeros(0, dtype=np.uint64)

    def read(self, data: np.ndarray) -> "RunningHash":
        if len(self.up) < len(data):
            room = 2 * len(data)
            self.up, self.down = (np.cumprod(np.full(room, b, dtype=np.uint64)) for b in (self.BASE, pow(self.BASE, -1, 1 << 64)))
        self.sums = np.r_[np.uint64(0), np.cumsum(self.letter[data] * self.up[:len(data)])]
        return self

    def of(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each stretch ``first:end``."""
        return mixed((self.sums[end] - self.sums[first]) * self.down[first] + (end - first).astype(np.uint64))
