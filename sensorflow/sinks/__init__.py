"""Sinks: headerless CSV files, Kafka message bodies, and keyed upserts into JDBC
tables and stored table folders."""
