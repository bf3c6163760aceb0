"""Readers and writers: data tables, topics, CSV files and JDBC."""
