"""Structured Streaming jobs: the producer, the topic consumers and the live tables."""
