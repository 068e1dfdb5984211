"""Character statistics and frequency-weighted name generation on Spark.

The package turns text columns (town names of postal address tables by
default) into character distributions, draws reproducible weighted samples
from them and answers streamed name requests.  Every public function takes
and returns Spark DataFrames; the modules are grouped as

* ``functions`` – column expressions (code-point splitting, hashing draws,
  request-time parsing, chi-square tail probability),
* ``sources``   – readers and writers (ZIP archives, CP932 CSV, JDBC, Kafka
  records, Parquet tables),
* ``operators`` – DataFrame → DataFrame building blocks,
* ``plans``     – complete jobs over a folder of Parquet tables,
* ``streaming`` – Structured Streaming jobs.

``python -m glyphdraw JOB DATA_DIR`` runs one job from the command line.
"""

__version__ = "0.1.0"
