"""Structured Streaming jobs. No job sets a watermark, so late data is never dropped."""
