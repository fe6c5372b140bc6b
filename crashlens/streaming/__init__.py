"""Structured Streaming jobs over arriving crash report versions and records.

Each job is a streaming transformation plus a sink with a checkpoint
location, so a restarted query resumes from its saved progress. Sinks are
either Spark's exactly-once file sink (append-only tables) or a
``foreachBatch`` merge whose reducer is idempotent, so a batch replayed
after a failure changes nothing.
"""
