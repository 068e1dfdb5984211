"""Character statistics of the stored address table and of a stored distribution.

Address jobs read ``address_book`` and analyse its town names
(``machi_jp``); distribution jobs read ``char_weights``, a stored
``(machi_jp_char, frequency, cumsum_frequency)`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glyphdraw.functions.text import code_points, split_chars, utf8_line
from glyphdraw.operators import characters as C
from glyphdraw.operators.draws import length_model_intervals
from glyphdraw.operators.intervals import sampling_intervals
from glyphdraw.session import new_work_dir
from glyphdraw.sources.tables import read_table, replace_table

ADDRESS = "address_book"
WEIGHTS = "char_weights"
NAME = "machi_jp"
CHAR = "machi_jp_char"
TEXT_COLUMNS = ("prefecture_jp", "citymachi_jp", "machi_jp", "prefecture_en", "citymachi_en", "machi_en")


def _names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ADDRESS)


def char_frequency_table(addresses: DataFrame) -> DataFrame:
    """``(machi_jp_char, frequency)`` over all town names."""
    return C.char_counts(addresses, NAME, CHAR)


def address_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per character occurrence of every town name, with its 1-based position."""
    occ = C.char_occurrences(_names(spark, data_dir), NAME, CHAR, keep=[NAME], with_position=True)
    return occ.select(NAME, "pos", CHAR)


def name_char_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null town name with the array of its code points."""
    names = _names(spark, data_dir).where(F.col(NAME).isNotNull())
    return names.select(NAME, split_chars(F.col(NAME)).alias("chars"))


def name_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every town name with its length in code points (null for null)."""
    return _names(spark, data_dir).select(NAME, code_points(F.col(NAME)).cast("int").alias("name_length"))


def char_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each character over all town names."""
    return char_frequency_table(_names(spark, data_dir))


def total_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total code points over all town names and the number of non-empty names."""
    return C.text_totals(_names(spark, data_dir), NAME)


def char_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each character's frequency, the total on every row and its share of the total."""
    freq = C.with_total(char_frequency_table(_names(spark, data_dir)))
    return freq.select(CHAR, "frequency", "total", (F.col("frequency") / F.col("total")).cast("double").alias("share"))


def chars_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters with a gap-free position by frequency, ties by code point."""
    return C.with_rank(char_frequency_table(_names(spark, data_dir)), CHAR).select(CHAR, "frequency", "position")


def top_characters(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent characters; ties at the boundary by code point."""
    ranked = C.with_rank(char_frequency_table(_names(spark, data_dir)), CHAR)
    return ranked.where(F.col("position") <= int(k)).select(CHAR, "frequency", "position")


def char_distribution_table(addresses: DataFrame) -> DataFrame:
    """``(machi_jp_char, frequency, cumsum_frequency)``, tied frequencies sharing one running total."""
    return C.with_running_total(char_frequency_table(addresses))


def char_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution with the published running total and separate sampling intervals."""
    dist = char_distribution_table(_names(spark, data_dir))
    return sampling_intervals(dist, CHAR).select(CHAR, "frequency", "cumsum_frequency", "lo", "hi")


def length_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of town-name lengths with the sampling interval of each length."""
    return length_model_intervals(_names(spark, data_dir)).select("name_length", "frequency", "lo", "hi")


def char_frequency_by_prefecture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character frequencies and running totals within each prefecture (null prefecture is a group)."""
    freq = C.char_counts(_names(spark, data_dir), NAME, CHAR, keys=["prefecture_jp"])
    return C.with_running_total(freq, keys=["prefecture_jp"]).select("prefecture_jp", CHAR, "frequency", "cumsum_frequency")


def prefecture_name_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling intervals of town-name characters and name lengths within each prefecture.

    Rows of kind ``char`` and ``length`` tile ``[0, total)`` per prefecture,
    most frequent value first, so a name can be drawn for one region.  A null
    prefecture is a group; names that are null or empty do not count.
    """
    names = _names(spark, data_dir).select("prefecture_jp", NAME)
    region = ["prefecture_jp", "kind"]
    chars = C.char_counts(names, NAME, "value", keys=["prefecture_jp"]).select("prefecture_jp", F.lit("char").alias("kind"), "value", "frequency", F.lit(0).alias("number"))
    size = F.char_length(NAME)
    lengths = names.where(size > 0).groupBy("prefecture_jp", size.alias("number")).agg(F.count(F.lit(1)).alias("frequency"))
    both = chars.unionByName(lengths.select("prefecture_jp", F.lit("length").alias("kind"), F.col("number").cast("string").alias("value"), "frequency", "number"))
    order = Window.partitionBy(*region).orderBy(F.desc("frequency"), "number", "value").rowsBetween(Window.unboundedPreceding, 0)
    hi = F.sum("frequency").over(order)
    return both.select(*region, "value", "frequency", (hi - F.col("frequency")).alias("lo"), hi.alias("hi"))


def column_char_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character frequencies of all six text columns in one scan and one shuffle."""
    return C.multi_column_char_counts(_names(spark, data_dir), TEXT_COLUMNS, "column_name", "ch")


def daily_char_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character frequencies per load date."""
    addresses = _names(spark, data_dir).withColumnRenamed("last_update", "date")
    return C.char_counts(addresses, NAME, CHAR, keys=["date"]).select("date", CHAR, "frequency")


def chars_for_coverage(spark: SparkSession, data_dir: str, coverage: float = 0.9) -> DataFrame:
    """The shortest frequency-ranked prefix of characters covering ``coverage`` of all characters."""
    return C.coverage_prefix(char_frequency_table(_names(spark, data_dir)), CHAR, coverage)


def alphabet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows counted and skipped, characters, alphabet size and astral characters."""
    return C.text_summary(_names(spark, data_dir), NAME)


def encode_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null town name as a UTF-8 response line ending in one newline byte."""
    names = _names(spark, data_dir).where(F.col(NAME).isNotNull())
    return names.select(NAME, utf8_line(F.col(NAME)).alias("line"))


# --- stored distribution -------------------------------------------------


def _weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WEIGHTS)


def char_width_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored entries that are not exactly one code point."""
    return C.width_violations(_weights(spark, data_dir), CHAR)


def distribution_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total frequency against the largest running total, and running totals against frequencies."""
    return C.distribution_consistency(_weights(spark, data_dir))


def chars_above_fraction(spark: SparkSession, data_dir: str, fraction: float = 0.5) -> DataFrame:
    """Stored rows whose running total reaches ``fraction`` of the total frequency."""
    weights = _weights(spark, data_dir)
    total = weights.agg(F.sum("frequency").cast("double")).scalar()
    return weights.where(F.col("cumsum_frequency").cast("double") >= F.lit(float(fraction)) * total).select(
        CHAR, "frequency", "cumsum_frequency"
    )


def sampling_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling intervals of the stored distribution, empty entry excluded, with the total."""
    weights = _weights(spark, data_dir).where(F.char_length(F.col(CHAR)) > 0).select(CHAR, "frequency")
    bounds = sampling_intervals(weights, CHAR)
    return C.with_total(bounds).select(CHAR, "frequency", "lo", "hi", "total")


# --- the published distribution --------------------------------------------


def char_distribution(spark: SparkSession, data_dir: str, output=None) -> DataFrame:
    """Count all town-name characters and publish the distribution with running totals.

    The distribution replaces the table at ``output`` — a folder, or a
    database table ``{"url", "table", "properties"}`` — (a fresh folder under
    the checkpoint root when not given) and is read back from there; the job
    fails when the stored total differs from the largest stored running total.
    """
    target = output or new_work_dir(spark, "char_distribution")
    stored = replace_table(char_distribution_table(_names(spark, data_dir)), target)
    check = stored.agg(F.sum("frequency").alias("total"), F.max("cumsum_frequency").alias("top")).first()
    if check["total"] != check["top"]:
        raise ValueError(f"stored distribution is inconsistent: total {check['total']} != largest running total {check['top']}")
    return stored
