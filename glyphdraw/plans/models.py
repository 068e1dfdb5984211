"""The name model of a data folder: lengths from stored town names, characters from the stored distribution."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

from glyphdraw.operators import draws as D
from glyphdraw.sources.tables import read_table


def name_models(spark: SparkSession, data_dir: str) -> tuple[D.IntervalModel, D.IntervalModel]:
    """Length model from ``address_book`` and character model from ``char_weights``.

    The two models are independent, so their jobs run concurrently.
    """
    with ThreadPoolExecutor(max_workers=2) as pool:
        lengths = pool.submit(D.length_model, read_table(spark, data_dir, "address_book"))
        chars = pool.submit(D.char_model, read_table(spark, data_dir, "char_weights"))
        return lengths.result(), chars.result()
