"""Streaming queries that update results incrementally. Late data is always accepted, so none uses a watermark."""
