"""Structured Streaming jobs that read log lines from a collector's landing folder."""
