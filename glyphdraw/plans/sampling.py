"""Frequency-weighted sampling from the stored distributions.

The character model comes from ``char_weights`` (empty entry excluded), the
length model from the town names of ``address_book``; request identities come
from ``line_requests.line_id`` or from generated draw numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glyphdraw.functions.chisq import chi_square_p_value
from glyphdraw.operators import draws as D
from glyphdraw.operators.intervals import lookup
from glyphdraw.operators.thresholds import char_at_threshold as threshold_lookup
from glyphdraw.operators.thresholds import running_total_model
from glyphdraw.plans.models import name_models
from glyphdraw.sources.tables import read_table

CHAR = "machi_jp_char"


def _weights(spark, data_dir):
    return read_table(spark, data_dir, "char_weights")


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "line_requests").select("line_id")


def char_at_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """For thresholds derived from request records, the stored character the draw procedure returns.

    threshold = (offset * 1000003 + partition) mod total frequency, one per
    distinct (partition, offset) of ``name_requests``.
    """
    weights = _weights(spark, data_dir)
    total = weights.agg(F.sum("frequency").cast("long")).scalar()
    records = read_table(spark, data_dir, "name_requests").select("partition", "offset").distinct()
    thresholds = records.withColumn("threshold", F.pmod(F.col("offset") * F.lit(1000003) + F.col("partition"), total))
    found = threshold_lookup(thresholds, running_total_model(weights, CHAR))
    return found.select("partition", "offset", "threshold", CHAR)


def draw_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the integer draw ((line_id mod 1000003) * 7919) mod total to its character."""
    model = D.char_model(_weights(spark, data_dir), CHAR)
    draws = _lines(spark, data_dir).withColumn(
        "u", F.pmod(F.pmod(F.col("line_id"), F.lit(1000003)) * F.lit(7919), F.lit(model.total))
    )
    return lookup(draws, model, "u").select("line_id", "u", F.col("ch").alias(CHAR))


def weighted_char(spark: SparkSession, data_dir: str, seed: int = D.DEFAULT_SEED) -> DataFrame:
    """One frequency-weighted character per line request."""
    model = D.char_model(_weights(spark, data_dir), CHAR)
    return D.draw_chars(_lines(spark, data_dir), model, ["line_id"], seed).select("line_id", F.col("ch").alias(CHAR))


def weighted_draws_table(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = D.DEFAULT_SEED) -> DataFrame:
    """``(draw_id, machi_jp_char)`` for draws 0 to n - 1 from the stored distribution."""
    model = D.char_model(_weights(spark, data_dir), CHAR)
    ids = spark.range(int(n)).withColumnRenamed("id", "draw_id")
    return D.draw_chars(ids, model, ["draw_id"], seed).select("draw_id", F.col("ch").alias(CHAR))


def weighted_draws(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = D.DEFAULT_SEED) -> DataFrame:
    """``n`` independent weighted draws with replacement, numbered 0 to n - 1."""
    return weighted_draws_table(spark, data_dir, n, seed)


def draw_histogram(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = D.DEFAULT_SEED) -> DataFrame:
    """Counts of ``n`` weighted draws, most common first."""
    counts = weighted_draws_table(spark, data_dir, n, seed).groupBy(CHAR).agg(F.count(F.lit(1)).alias("draws"))
    w = Window.orderBy(F.col("draws").desc(), F.col(CHAR).asc())
    return counts.withColumn("position", F.row_number().over(w).cast("int"))


def sampler_check(spark: SparkSession, data_dir: str, n: int = 1_000_000, seed: int = D.DEFAULT_SEED, min_expected: float = 5.0) -> DataFrame:
    """Chi-square goodness of fit of ``n`` draws against the stored distribution.

    Characters expecting at least ``min_expected`` draws get their own bin;
    the rest share one pooled bin.  Observed counts are aggregated from the
    draws; the model side has one row per character.
    """
    weights = _weights(spark, data_dir)
    model = D.char_model(weights, CHAR)
    ids = spark.range(int(n)).withColumnRenamed("id", "draw_id")
    observed = D.draw_chars(ids, model, ["draw_id"], seed).groupBy("ch").agg(F.count(F.lit(1)).alias("observed"))
    expected = model.table.select("ch", ((F.col("hi") - F.col("lo")) * F.lit(float(n)) / F.lit(float(model.total))).alias("expected"))
    joined = expected.join(observed, "ch", "left").fillna(0, ["observed"])
    binned = joined.withColumn("bin", F.when(F.col("expected") >= min_expected, F.col("ch")).otherwise(F.lit(None)))
    bins = binned.groupBy("bin").agg(F.sum("observed").alias("o"), F.sum("expected").alias("e")).where(F.col("e") > 0)
    stat = bins.agg(
        F.count(F.lit(1)).cast("int").alias("bins"),
        F.sum((F.col("o") - F.col("e")) * (F.col("o") - F.col("e")) / F.col("e")).alias("chi_square"),
    )
    out = stat.select(F.lit(int(n)).cast("long").alias("draws"), "bins", "chi_square", (F.col("bins") - 1).cast("int").alias("degrees"))
    return out.withColumn("p_value", chi_square_p_value(F.col("chi_square"), F.col("degrees")))


def sample_lengths(spark: SparkSession, data_dir: str, seed: int = D.DEFAULT_SEED) -> DataFrame:
    """One name length per line request, weighted by how many stored names have it."""
    model = D.length_model(read_table(spark, data_dir, "address_book"))
    return D.draw_lengths(_lines(spark, data_dir), model, ["line_id"], seed).select("line_id", "name_length")


def fixed_length_names(spark: SparkSession, data_dir: str, seed: int = D.DEFAULT_SEED, method: str = "auto") -> DataFrame:
    """Names of length line_id mod 13 from independent weighted character draws."""
    model = D.char_model(_weights(spark, data_dir), CHAR)
    requests = _lines(spark, data_dir).withColumn("name_length", F.pmod(F.col("line_id"), F.lit(13)).cast("int"))
    return D.names_of_length(requests, model, ["line_id"], "name_length", seed, method=method).select("line_id", "name_length", "name")


def generate_names(spark: SparkSession, data_dir: str, seed: int = D.DEFAULT_SEED, method: str = "auto") -> DataFrame:
    """One invented town name per line request: a stored-name length, then weighted characters."""
    lengths, chars = name_models(spark, data_dir)
    return D.generate_names(_lines(spark, data_dir), lengths, chars, ["line_id"], seed, method=method).select("line_id", "name")


def random_address_rows(spark: SparkSession, data_dir: str, k: int = 1, seed: int = D.DEFAULT_SEED) -> DataFrame:
    """``k`` stored address rows chosen uniformly without replacement, reproducibly for a seed."""
    return D.random_rows(read_table(spark, data_dir, "address_book"), k, seed)
