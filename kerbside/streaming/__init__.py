"""Structured Streaming: message decoding, fan-out ingest, live tables, arrival bursts."""
