"""Structured Streaming jobs over count batches as they land."""
