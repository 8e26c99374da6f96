"""Readers: files (CSV, text, JSON lines, Avro), JDBC databases, the catalog."""
