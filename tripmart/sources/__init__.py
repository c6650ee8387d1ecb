"""Readers, declared schemas, weather-file ingest and snapshot storage."""
