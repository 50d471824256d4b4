"""Structured Streaming jobs that update training data and recommendations between daily runs.

Each job takes a streaming DataFrame and returns a ``DataStreamWriter``; the caller sets the
checkpoint location and trigger, then starts the query.
"""
