"""Readers and writers: Parquet tables, ZIP archives, CP932 CSV, JDBC and Kafka records."""
