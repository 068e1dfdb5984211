"""The corpus operators applied to whole tables, one flat result row per document, page, piece or match."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphdraw.llm import byte_pairs, decontamination, extraction, line_dedup, neighbours, ngram_join, packing, passage_dedup, quality, sharding, toxicity
from glyphdraw.llm.common import held_out, table


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie inside benchmark windows, and a digest of the items found."""
    found = decontamination.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of near equal bytes, with the slot of every document in its shard."""
    placed = sharding.assign_shards(table(spark, data_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, and whether its label was kept from the model."""
    scored = toxicity.score(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= toxicity.REJECT).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, and whether its label was kept from the model."""
    scored = quality.score(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= quality.ACCEPT).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of at most 2,048 tokens."""
    return packing.pack(table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of word triples reach a Jaccard similarity of 0.9."""
    return ngram_join.similar_groups(table(spark, data_dir, "documents"))


def lines_without_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document after later copies of repeated line runs are deleted."""
    cut = line_dedup.cut_repeated_runs(table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", F.col("removed_lines").cast("long").alias("n_removed"), F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings found for every hundredth one."""
    rows = table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = neighbours.nearest(rows.where(F.col("id") % 100 == 0), rows)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document after passages of 100 bytes that start earlier are removed."""
    cut = passage_dedup.without_repeats(table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, with its length in characters."""
    return extraction.extract(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def token_round_trip(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every document, and the bytes that they decode into, as digests.

    ``ranks_path`` names the vocabulary's rank file (by default the multilingual one in ``TOKENIZER_DIR``).
    """
    ranks = packing.read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    decoded = byte_pairs.decode(byte_pairs.encode(table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.floor(F.length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
