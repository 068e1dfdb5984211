"""Character frequencies kept up to date as address rows arrive.

The running counts live in the streaming aggregation's state (in the
checkpoint), so a restart continues from them without recounting; each
micro-batch publishes the complete counts, whose size is the alphabet, as a
new version of the table (readers take the newest).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glyphdraw.operators.characters import char_counts
from glyphdraw.session import new_work_dir
from glyphdraw.sources.streams import stream_table
from glyphdraw.sources.tables import current_version, read_current, replace_table, table_path
from glyphdraw.streaming.sinks import run


def running_char_counts(addresses: DataFrame, table: str, checkpoint: str, text_col: str = "machi_jp", trigger: dict | None = None, wait: bool = True):
    """Keep ``(machi_jp_char, frequency)`` of a stream of address rows in ``table``."""
    counts = char_counts(addresses, text_col, "machi_jp_char")

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, table)

    return run(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, trigger, wait)


def streaming_char_frequency(spark: SparkSession, data_dir: str, output: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``address_book`` and return the published running character counts.

    A table that was replaced since the last call is counted anew: each of
    its versions has counts and a checkpoint of its own.
    """
    target = output or new_work_dir(spark, "streaming_char_frequency")
    version = current_version(spark, table_path(data_dir, "address_book"))
    addresses = stream_table(spark, data_dir, "address_book", max_files_per_trigger, version)
    running_char_counts(addresses, f"{target}/counts", f"{target}/checkpoint" + (f"-{version.rsplit('/', 1)[1]}" if version else ""))
    return read_current(spark, f"{target}/counts")
