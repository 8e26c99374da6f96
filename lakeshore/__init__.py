"""Spark-native batch and streaming jobs for cloud data-engineering work."""
