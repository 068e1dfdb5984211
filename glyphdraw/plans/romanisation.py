"""Romanised forms for town names that have none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphdraw.functions.text import counted
from glyphdraw.operators.intervals import materialize
from glyphdraw.operators.readings import code_point_sum, learn_readings, romanised
from glyphdraw.session import new_work_dir
from glyphdraw.sources.tables import read_table, replace_table

TOWN, FORM = "machi_jp", "machi_en"
HELD_OUT = 5  # one name in so many is never learned from, to measure the readings by


def town_readings(addresses: DataFrame, target: str) -> DataFrame:
    """Learn from the romanised town names that are not held out, and store the readings as table ``target``.

    ``operators.readings.romanised`` applies them to any names, invented ones included.
    """
    has_form = F.col(FORM).isNotNull() & ~F.col(FORM).isin("", "NA")
    learned = addresses.where(counted(F.col(TOWN)) & has_form & (code_point_sum(F.col(TOWN)) % HELD_OUT != 0))
    return replace_table(learn_readings(learned, TOWN, FORM), target)


def romanised_names(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The romanised form of every stored town name, predicted from its characters: ``machi_jp, held_out, machi_en``.

    The readings are stored as ``<output>/town_readings``.
    """
    target = output or new_work_dir(spark, "romanised_names")
    addresses = read_table(spark, data_dir, "address_book").select(TOWN, FORM)
    towns = materialize(addresses.distinct(), "towns")  # many addresses share a town; what follows looks at each once
    named = romanised(towns, TOWN, town_readings(towns, f"{target}/town_readings"), FORM)
    return named.select(TOWN, (code_point_sum(F.col(TOWN)) % HELD_OUT == 0).alias("held_out"), FORM)
