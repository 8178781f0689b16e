"""Streaming jobs that update tables from new files. None uses a watermark, so late data is kept."""
