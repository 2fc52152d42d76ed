"""Structured Streaming jobs over the telemetry and insight topics.

Each live job reads a topic as a stream, keeps per-match state that is checkpointed with the
query, and writes each micro-batch to a sink whose result does not depend on where batches
are cut or on a stop and restart.
"""
