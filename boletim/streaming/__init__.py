"""Structured Streaming jobs over the panel update topic.

The topic is read as a stream with the Kafka source's columns.  Progress
lives in a checkpoint folder, and every sink write is keyed by batch id or
merged idempotently, so a stopped and restarted query resumes without loss
and without double counting.
"""
