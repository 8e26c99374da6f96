"""Writers: CSV, text, JSON lines and Avro files."""
