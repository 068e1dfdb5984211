"""Parquet tables kept one file (or folder) per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glyphdraw.session import configure
from glyphdraw.sources import jdbc


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (column pruning and filters reach the scan).

    A table stored in versions (see ``replace_table``) reads as its newest
    committed version, so one job's output folder can be another's input.
    """
    configure(spark)
    path = table_path(data_dir, name)
    return spark.read.parquet(current_version(spark, path) or path)


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def committed(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write into ``folder`` finished (its ``_SUCCESS`` marker exists)."""
    fs, p = _fs(spark, f"{folder}/_SUCCESS")
    return fs.exists(p)


def subfolders(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Names of the subfolders of ``folder`` starting with ``prefix``, sorted."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory() and st.getPath().getName().startswith(prefix))


def new_version_name() -> str:
    """A version folder name that sorts by creation time."""
    import datetime
    import uuid

    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"version={stamp}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, target: str) -> str | None:
    """Path of the newest committed version of the folder table ``target``."""
    for name in reversed(subfolders(spark, target, "version=")):
        if committed(spark, f"{target}/{name}"):
            return f"{target}/{name}"
    return None


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """The stored folder table ``target``: its newest committed version."""
    path = current_version(spark, target)
    if path is None:
        raise FileNotFoundError(f"no committed version under {target}")
    return spark.read.parquet(path)


def replace_table(df: DataFrame, target, partition_by=None) -> DataFrame:
    """Replace a stored table with ``df`` and return the stored table, read back.

    ``target`` is a folder or a database table given as
    ``{"url": ..., "table": ..., "properties": {...}}`` (JDBC, dropped and
    recreated).  A folder table is replaced by writing a new version
    subfolder; readers (``read_current``) take the newest committed version,
    so a replace is atomic for them and no earlier file is deleted.  Reading
    back returns what was stored, not the plan that produced it.
    """
    spark = df.sparkSession
    if isinstance(target, dict):
        props = target.get("properties") or {}
        jdbc.overwrite_table(df, target["url"], target["table"], props)
        back = jdbc.read_table(spark, target["url"], target["table"], props)
        upper = {c.upper(): c for c in back.columns}
        return back.select(*[back[upper.get(c.upper(), c)].alias(c) for c in df.columns])
    path = f"{target.rstrip('/')}/{new_version_name()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
