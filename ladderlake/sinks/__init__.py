"""Sinks: snapshot documents, published Parquet and CSV tables, and a serving table over JDBC."""
