"""Clean a document corpus and pack it for training, stage by stage.

``STAGES`` names the stages in order.  Each takes ``(spark, docs, data_dir)``,
where ``docs`` is what the stage before it kept and ``data_dir`` holds the
``labels`` and ``benchmark`` tables.  All but the last return the columns of
``documents``; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphdraw.llm import decontamination, line_dedup, ngram_join, packing, toxicity
from glyphdraw.llm.common import stored, table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return toxicity.drop_toxic(docs, table(spark, data_dir, "labels"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents less later copies of long line runs; one that consists of such copies goes."""
    removed = "removed_lines"
    while removed in map(str.lower, docs.columns):
        removed = f"_{removed}"
    cut = line_dedup.cut_repeated_runs(docs, count=removed)
    kept = cut.where((F.col(removed) == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return kept.select(*[
        F.when(F.col(removed) > 0, F.length("text").cast(docs.schema[c].dataType)).otherwise(F.col(c)).alias(c) if c == "n_chars" else c
        for c in docs.columns])


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies (five-word shingles, similarity 0.8)."""
    return ngram_join.drop_similar(docs, width=5, similarity=(80, 100))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_leaks(docs, table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", cut_repeated_lines),
    ("n-gram Jaccard join", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored and read again by the next."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus")
    return docs
