"""Structured Streaming jobs: scoring as data arrives, and the request log, registry and workload kept
current from streams of calls. Each job keeps a checkpoint and survives a restart without losing or
repeating work."""
