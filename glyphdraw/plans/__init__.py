"""Complete jobs over a folder of Parquet tables.

Each job takes ``(spark, data_dir, **parameters)`` and returns a DataFrame.
Jobs that store results take an output folder; when it is not given they use
a fresh folder under the session's checkpoint root.
"""
