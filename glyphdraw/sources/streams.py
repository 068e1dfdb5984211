"""Streaming readers and sinks: table folders, Kafka topics, sockets and the console.

Tables arrive as Parquet files; a streaming scan watches a folder, so a table
stored as one file is streamed from its folder with a file-name filter.  The
Kafka and socket adapters take every address as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glyphdraw.functions.shipping import ship_by_value
from glyphdraw.session import configure
from glyphdraw.sources.tables import current_version, table_path


ship_by_value(__name__)

def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None, version: str | None = None) -> DataFrame:
    """Stream the Parquet table ``name`` of ``data_dir`` (a file or a folder of files).

    Of a table stored in versions, ``version`` is streamed, or the one that is newest at the start.
    """
    configure(spark)
    path = table_path(data_dir, name)
    path = version or current_version(spark, path) or path
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(data_dir)


def read_kafka(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest", **options) -> DataFrame:
    """Subscribe to ``topic`` (needs the spark-sql-kafka connector on the classpath)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def write_kafka_batch(df: DataFrame, servers: str, topic: str) -> None:
    """Append a batch of ``(key, value)`` string rows to a topic."""
    df.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value").write.format("kafka").option(
        "kafka.bootstrap.servers", servers
    ).option("topic", topic).save()


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited lines from a socket (not replayable; use a folder stream for recovery)."""
    return spark.readStream.format("socket").option("host", host).option("port", int(port)).load()


def start_console(stream: DataFrame, num_rows: int = 10_000, checkpoint: str | None = None, output_mode: str = "append"):
    """Show a stream's rows on the console, up to ``num_rows`` per micro-batch."""
    writer = stream.writeStream.format("console").option("numRows", int(num_rows)).option("truncate", "false").outputMode(output_mode)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()


class LineSender:
    """Sends the binary ``response`` column of a batch as lines, one connection per partition.

    ``connect`` is a zero-argument callable returning an object with
    ``sendall(bytes)`` and ``close()``, for example
    ``functools.partial(socket.create_connection, (host, port))``.  It runs
    on the executors, so it must be picklable.
    """

    def __init__(self, connect, column: str = "response"):
        self.connect = connect
        self.column = column

    def send_partition(self, rows):
        conn = None
        try:
            for row in rows:
                if conn is None:
                    conn = self.connect()
                conn.sendall(bytes(row[self.column]))
        finally:
            if conn is not None:
                conn.close()

    def __call__(self, batch: DataFrame) -> None:
        batch.select(self.column).foreachPartition(self.send_partition)
