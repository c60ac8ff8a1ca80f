"""Batch jobs that keep warehouse tables up to date. All jobs are safe to rerun."""
