"""Structured Streaming jobs that keep the layers current as files land."""
