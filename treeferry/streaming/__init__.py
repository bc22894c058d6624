"""Structured Streaming jobs. No watermarks are used, so late data is never dropped and state never expires."""
