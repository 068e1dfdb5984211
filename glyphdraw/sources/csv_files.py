"""Lines of plain CP932 text files, read in blocks by several tasks and still numbered as in the file."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glyphdraw.functions.shipping import ship_by_value
from glyphdraw.sources.archives import CSV_ENCODING

ship_by_value(__name__)


def _decoded(line: bytes) -> str | None:
    try:
        return bytes(line).decode(CSV_ENCODING)
    except UnicodeDecodeError:
        return None


def csv_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the ``*.csv`` files: ``member, block, place, raw_line, decodable``.

    ``member`` is the file name and ``block`` where the block of the file
    that holds the line starts; ``place`` rises by one from line to line of a
    block.  Lines end at LF or CRLF; CP932 has neither byte inside a
    character, so a file can be cut at line feeds before it is decoded.
    """
    files = spark.read.option("lineSep", "\n").option("pathGlobFilter", "*.[cC][sS][vV]").text(folder)
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    lines = files.select(name.alias("member"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"), F.col("value").cast("binary").alias("line"))
    decode = F.pandas_udf(lambda raw: pd.Series([_decoded(x) for x in raw], dtype=object), "string")
    read = lines.select("member", "block", "place", decode("line").alias("text"))
    return read.select("member", "block", "place", F.regexp_replace("text", r"\r\z", "").alias("raw_line"), F.col("text").isNotNull().alias("decodable"))


def with_line_numbers(some: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``line_no``, from 1 in each file, to ``some`` rows of the stored ``lines``.

    Only the blocks are put in order: one row each, with their numbers of lines.
    """
    blocks = lines.groupBy("member", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("member").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    return some.join(blocks.select("member", "block", "first", before.alias("before")), ["member", "block"]).withColumn(
        "line_no", F.col("before") + F.col("place") - F.col("first") + 1)
