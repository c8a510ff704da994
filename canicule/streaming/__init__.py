"""Structured Streaming: a heatwave store kept current batch by batch, streams
of readings, and exactly-once ingestion of text files and delivery archives."""
