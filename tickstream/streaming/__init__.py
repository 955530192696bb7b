"""Structured Streaming jobs and the stateful step that carries the previous bar."""
