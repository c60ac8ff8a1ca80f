"""Data sources for logs and labels, and sinks for results."""
